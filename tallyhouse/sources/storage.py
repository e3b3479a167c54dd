"""Helpers for storing financial data in plain Parquet: shared scratch space, schema validation and crash-safe rewrites.

Each table supports a single writer at a time and requires a file system with atomic directory renames.
"""

import hashlib
import logging
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyhouse.sources.files import (
    UNIQUE_ATTEMPT_OPTIONS,
    ZSTD_OPTIONS,
    resolve_hadoop_path,
    read_partitions,
)
from tallyhouse.sources.indexes import SYNCED_INDEXES, ORDER_NUMBER_INDEX

log = logging.getLogger(__name__)

# Writer options for order files. An adaptively sized Bloom filter lets order_no lookups skip almost every row group.
ORDER_WRITE_OPTIONS = {
    **ZSTD_OPTIONS,
    "parquet.bloom.filter.enabled#order_no": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Read up to this many footers on the driver, which is faster than launching a job. Above that, use the executors.
FOOTERS_ON_DRIVER = 500
FOOTER_READER_THREADS = 32


class SchemaDriftError(ValueError):
    """Raised when a table does not match its declared schema."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the folder named by ``spark.checkpoint.dir`` and return that folder.

    Only a local session may fall back to a temporary folder. On a cluster it would be lost with its machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory for the working copies of a dry run."""
    return f"{ensure_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"


def validate_schema(
    spark: SparkSession,
    path: str,
    declared: StructType,
    dates: Collection[date] | None = None,
) -> None:
    """Raise ``SchemaDriftError``, naming the file and column, if a declared column is missing, reordered or retyped.

    Reading with an explicit schema would silently fill a renamed column with nulls, and a rewrite would then persist
    them. For a date-partitioned table, pass ``dates`` to skip the files in all other date partitions.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if dates is not None:
        included_dates = {*dates, None}
        files = [file for file in files if parse_partition_date(file) in included_dates]
    validate_file_schemas(spark, files, declared)


def read_validated(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Validate the files under a path as in ``validate_schema`` and return a DataFrame over exactly those files."""
    df = spark.read.schema(declared).parquet(path)
    validate_file_schemas(spark, df.inputFiles(), declared)
    return df


def validate_file_schemas(
    spark: SparkSession, files: list[str], declared: StructType
) -> None:
    """Validate a list of file URIs as in ``validate_schema``. Spark inspects only one file per distinct schema."""
    for file in sorted(_sample_file_per_schema(spark, files)):
        actual = spark.read.parquet(unquote(file)).schema
        for field in declared:
            if f"/{field.name}=" in file:
                continue
            if field.name not in actual.names:
                raise SchemaDriftError(f"{file}: column {field.name} is missing")
            if actual[field.name].dataType != field.dataType:
                actual_type = actual[field.name].dataType.simpleString()
                declared_type = field.dataType.simpleString()
                raise SchemaDriftError(
                    f"{file}: column {field.name} is {actual_type}, not {declared_type}"
                )

        # Partitioning by date moves the date column to the end, so exclude date columns from the order check.
        declared_order = [
            field.name for field in declared if field.dataType != DateType()
        ]
        actual_order = [name for name in actual.names if name in declared_order]
        for name, actual_name in zip(declared_order, actual_order):
            if name != actual_name:
                raise SchemaDriftError(
                    f"{file}: column {name} is out of order, {actual_name} stands in its place"
                )


def _sample_file_per_schema(spark: SparkSession, files: list[str]) -> Collection[str]:
    """Return one file per distinct footer schema, running at most one Spark job.

    Python tasks cannot access Hadoop-only file systems, so those footers are read by threads in the driver JVM.
    """
    if len(files) <= 1:
        return files
    if _read_footer_schema(files[0]) == files[0]:
        reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        hadoop_conf = spark._jsc.hadoopConfiguration()
        skip_row_groups = (
            spark._jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        to_path = spark._jvm.org.apache.hadoop.fs.Path

        def read_schema(file: str) -> str:
            footer = reader.readFooter(
                hadoop_conf, to_path(unquote(file)), skip_row_groups
            )
            return footer.getFileMetaData().getSchema().toString()

    elif len(files) <= FOOTERS_ON_DRIVER:
        read_schema = _read_footer_schema
    else:

        @F.arrow_udf("string")
        def read_schema_udf(paths: pa.Array) -> pa.Array:
            return pa.array(map(_read_footer_schema, paths.to_pylist()), pa.string())

        files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
            len(files) // 100 + 1
        )
        return [
            file
            for _, file in files_df.groupBy(read_schema_udf("file"))
            .agg(F.min("file"))
            .collect()
        ]

    with ThreadPoolExecutor(min(FOOTER_READER_THREADS, len(files) // 20 + 1)) as pool:
        return dict(zip(pool.map(read_schema, files), files)).values()


def _read_footer_schema(file: str) -> str:
    """Return the column names and types from a Parquet footer.

    If pyarrow cannot open the file, return its URI so that it counts as a distinct schema.
    """
    try:
        columns = pq.read_metadata(file.replace("s3a://", "s3://", 1)).schema
    except (OSError, pa.ArrowException):
        return file
    return repr(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in columns
        ]
    )


def parse_partition_date(file: str) -> date | None:
    """Return the partition date from a file path, or None if the file is not in a date partition."""
    match = re.search(r"_date=(\d{4}-\d\d-\d\d)/[^/]+$", file)
    return match and date.fromisoformat(match[1])


def compute_partition_versions(files: Iterable[str]) -> dict[str, str]:
    """Map each ISO partition date in ``files`` to a digest that changes whenever the partition is written.

    Spark includes the ID of the write job in every file name, so hashing the names is enough and no file is opened.
    """
    names_by_date = defaultdict(list)
    for file in files:
        if day := parse_partition_date(file):
            names_by_date[day.isoformat()].append(file.rpartition("/")[2])
    return {
        day: hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()[:16]
        for day, names in names_by_date.items()
    }


def exclude_dates(
    rows: DataFrame, date_column: str, dates: Collection[str]
) -> DataFrame:
    """Filter out rows on the given ISO dates, keeping null dates. On a stored table, those partitions are pruned."""
    if not dates:
        return rows
    return rows.where(
        F.col(date_column).isNull() | ~F.col(date_column).isin(sorted(dates))
    )


def list_partition_dates(
    spark: SparkSession, table_path: str, date_column: str
) -> set[date]:
    """Return the dates for which a table has a partition directory."""
    fs, pattern = resolve_hadoop_path(spark, f"{table_path}/{date_column}=*")
    return {
        date.fromisoformat(status.getPath().getName().partition("=")[2])
        for status in fs.globStatus(pattern)
    }


def clear_date_partitions(
    rows: DataFrame, table_path: str, date_column: str, dates: Collection[date]
) -> None:
    """Truncate the given date partitions of a table that has the same schema as ``rows``.

    Dynamic partition overwrite only replaces partitions that receive rows, so one that should become empty would
    otherwise keep its stale data.
    """
    empty_df = rows.drop(date_column).limit(0)
    for day in dates:
        fs, partition_path = resolve_hadoop_path(
            rows.sparkSession, f"{table_path}/{date_column}={day}"
        )
        if fs.exists(partition_path):
            empty_df.write.mode("overwrite").parquet(partition_path.toString())


@contextmanager
def staged_rewrite(
    rows: DataFrame,
    table_path: str,
    date_column: str,
    dates: Collection[date] | None,
    verify: Callable[[DataFrame], None] | None = None,
    changing: Collection[str] | None = None,
) -> Iterator[DataFrame]:
    """Stage ``rows`` for a crash-safe overwrite of the ``dates`` partitions, or an append if ``dates`` is None.

    An overwrite deletes a partition's old files before the new ones are in place, and an append may commit only some
    of its files. The rows are therefore written to ``_staging`` first, and the ``with`` block writes from the yielded
    copy. If the block fails, the next job completes the write with ``finish_interrupted_rewrite``. Partitions in
    ``dates`` that receive no rows are truncated. ``verify`` can validate the staged copy and raise before the table is
    modified. Appended rows must have a unique ``id``.

    Indexes are updated as part of the same change: their deltas are staged too, and applied after the block. A rewrite
    that keeps every row can list the modified columns in ``changing`` to skip indexes that contain none of them.
    """
    spark = rows.sparkSession
    fs, staging_path = resolve_hadoop_path(spark, f"{table_path}/_staging/rows")
    observation = Observation()
    observed_df = rows.observe(observation, F.collect_set(date_column).alias("dates"))
    observed_df.write.mode("overwrite").options(**ZSTD_OPTIONS).parquet(
        staging_path.toString()
    )
    staged_df = spark.read.schema(rows.schema).parquet(staging_path.toString())
    if verify:
        try:
            verify(staged_df)
        except Exception:
            fs.delete(staging_path, True)
            raise

    _, marker_dir = resolve_hadoop_path(
        spark, f"{table_path}/_staging/{uuid.uuid4().hex}"
    )
    staged_paths = [staging_path]
    for index in SYNCED_INDEXES:
        if (changing is None or set(changing) & set(index.columns)) and index.layout(
            spark, table_path
        ).read():
            fs.createNewFile(marker_dir.suffix(f"/{index.name}"))
            if dates is not None:
                staged_paths.append(
                    resolve_hadoop_path(spark, f"{table_path}/_staging/{index.name}")[1]
                )
                old_df = read_partitions(
                    spark, table_path, rows.schema, date_column, dates
                )
                index.difference(old_df, staged_df).write.mode("overwrite").parquet(
                    staged_paths[-1].toString()
                )

    empty_dates = set(dates or ()) - set(observation.get["dates"])
    for day in empty_dates:
        fs.mkdirs(marker_dir.suffix(f"/emptied/{date_column}={day}"))
    if dates is None:
        fs.createNewFile(marker_dir.suffix("/append"))
    fs.createNewFile(marker_dir.suffix("/ready"))

    yield staged_df

    clear_date_partitions(staged_df, table_path, date_column, empty_dates)
    _update_indexes(staged_df, table_path, marker_dir.toString())

    # Remove only the directories created above. Delete the marker first, so recovery never publishes a partial copy.
    fs.delete(marker_dir.suffix("/ready"), False)
    for directory in (marker_dir, *staged_paths):
        fs.delete(directory, True)
    log.info(
        "wrote %d dates of %s",
        len(observation.get["dates"]) + len(empty_dates),
        table_path,
    )

    # Compaction drops the change IDs used for deduplication, so it is only safe once the change cannot be replayed.
    if ORDER_NUMBER_INDEX.layout(spark, table_path).read():
        ORDER_NUMBER_INDEX.compact_if_due(
            spark, table_path, rebuild=lambda: index_order_numbers(spark, table_path)
        )


def index_order_numbers(spark: SparkSession, table_path: str) -> None:
    """Build the order number index from the full order table, deriving the bucket count from its size."""
    ORDER_NUMBER_INDEX.build(
        read_validated(spark, table_path, ORDER_NUMBER_INDEX.table), table_path
    )


def finish_interrupted_rewrite(
    spark: SparkSession, table_path: str, date_column: str
) -> None:
    """Complete an interrupted ``staged_rewrite``, including its index updates. Every job calls this before writing.

    Rows are sorted by ``id`` if that column exists, matching the interrupted job. The staged copy is kept until the
    table's next rewrite overwrites it.
    """
    fs, pattern = resolve_hadoop_path(spark, f"{table_path}/_staging/*/ready")
    for ready_marker in fs.globStatus(pattern):
        marker_dir = ready_marker.getPath().getParent()
        if fs.exists(marker_dir.suffix("/finished")):
            continue
        log.warning("completing the interrupted rewrite %s", marker_dir)
        staged_df = spark.read.parquet(f"{table_path}/_staging/rows")
        df, mode = staged_df, "overwrite"
        if fs.exists(marker_dir.suffix("/append")):
            committed_df = spark.read.schema(df.schema).parquet(table_path)
            committed_df = committed_df.where(
                F.col("id") >= df.agg(F.min("id")).first()[0]
            )
            df = df.join(committed_df, "id", "left_anti").select(*df.columns)
            mode = "append"
        (
            df.hint("rebalance", date_column)
            .sortWithinPartitions(date_column, *{"id"}.intersection(df.columns))
            .write.mode(mode)
            .options(
                partitionOverwriteMode="dynamic",
                **UNIQUE_ATTEMPT_OPTIONS,
                **ORDER_WRITE_OPTIONS,
            )
            .partitionBy(date_column)
            .parquet(table_path)
        )
        clear_date_partitions(
            df,
            table_path,
            date_column,
            list_partition_dates(spark, f"{marker_dir}/emptied", date_column),
        )
        _update_indexes(staged_df, table_path, marker_dir.toString())
        fs.createNewFile(marker_dir.suffix("/finished"))


def _update_indexes(rows: DataFrame, table_path: str, marker_dir: str) -> None:
    """Apply a staged change to each index that has a marker in ``marker_dir``. This is idempotent."""
    spark = rows.sparkSession
    fs, marker_path = resolve_hadoop_path(spark, marker_dir)
    for index in SYNCED_INDEXES:
        if (
            not fs.exists(marker_path.suffix(f"/{index.name}"))
            or not index.layout(spark, table_path).read()
        ):
            continue
        if fs.exists(marker_path.suffix("/append")):
            entries_df = index.entries_of(rows)
        else:
            staging_path = f"{table_path}/_staging/{index.name}"
            entries_df = spark.read.schema(f"{index.entry_schema}, sign int").parquet(
                staging_path
            )
        index.add(entries_df, table_path, change=marker_path.getName())
