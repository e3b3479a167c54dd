"""Secondary indexes: a subset of a table's columns, bucketed by key and stored under its ``_indexes`` directory.

A change touches every bucket, so rewriting the affected buckets would rewrite the whole index. Changes are therefore
append-only deltas: ``sign`` is 1 for an inserted entry and -1 for a deleted one. The current entries are those with a
positive net sign. Every row carries its ``change`` ID, so rows appended again by a restarted job are deduplicated.

An index is valid only while its layout metadata is present. Otherwise it is built the next time it is needed.
The jobs that use an index also compact it, so a stream can run indefinitely without a maintenance window.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.sources.files import (
    UNIQUE_ATTEMPT_OPTIONS,
    CompletionMarker,
    get_directory_size,
    resolve_hadoop_path,
)
from tallyhouse.sources.schemas import (
    LEDGER_RECORD_SCHEMA,
    STATEMENT_LINE_SCHEMA,
    STORED_ORDER_SCHEMA,
)

# Target number of entries per bucket and minimum bucket count when building an index.
ENTRIES_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8

# Deltas are compacted once the average file count or size per bucket exceeds these thresholds.
FILES_PER_BUCKET = 8
BYTES_PER_BUCKET = 128 << 20

# Maximum number of key hashes to broadcast for a lookup. Larger lookups use a shuffle join.
BROADCAST_KEYS = 2_000_000


def compute_bucket_count(num_entries: int) -> int:
    return max(MIN_BUCKETS, math.ceil(num_entries / ENTRIES_PER_BUCKET))


@dataclass(frozen=True)
class Index:
    """Base index over selected ``columns`` of a ``table``. The first column is the key; null keys are not indexed."""

    name: str
    table: StructType
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def entry_schema(self) -> str:
        return StructType([self.table[name] for name in self.columns]).toDDL()

    def path(self, table_path: str) -> str:
        return f"{table_path}/_indexes/{self.name}"

    def layout(self, spark: SparkSession, table_path: str) -> CompletionMarker:
        return CompletionMarker(spark, f"{self.path(table_path)}.json")

    def discard(self, spark: SparkSession, table_path: str) -> None:
        """Invalidate the index. Call this before any untracked change to the table or the index files."""
        if self.layout(spark, table_path).read():
            self.layout(spark, table_path).write(None)

    def entries_of(self, rows: DataFrame, sign: int = 1) -> DataFrame:
        return rows.where(F.col(self.key).isNotNull()).select(
            *self.columns, F.lit(sign).alias("sign")
        )

    def difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the signed delta between the index entries of the old and new rows."""
        union_df = self.entries_of(old_df, -1).unionByName(self.entries_of(new_df))
        return (
            union_df.groupBy(*self.columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .where(F.col("sign") != 0)
        )

    def drift(self, rows: DataFrame, table_path: str) -> DataFrame:
        """Return the signed delta needed to sync the index with the full table.

        ``wanted`` is an entry's expected count (0 or 1), and ``held`` is the sum of its stored signs.
        """
        expected_df = self.entries_of(rows, 0).withColumns(
            {"change": F.lit(""), "wanted": F.lit(1)}
        )
        stored_df = self._stored(rows.sparkSession, table_path).select(
            *self.columns, "sign", "change"
        )
        return (
            expected_df.unionByName(stored_df.withColumn("wanted", F.lit(0)))
            .repartition(*self.columns)
            .distinct()
            .groupBy(*self.columns)
            .agg(F.max("wanted").alias("wanted"), F.sum("sign").alias("held"))
            .withColumn("sign", (F.col("wanted") - F.col("held")).cast("int"))
            .where(F.col("sign") != 0)
        )

    def build(
        self, rows: DataFrame, table_path: str, buckets: int | None = None, **metadata
    ) -> None:
        """Build the index from the full table, replacing any existing entries."""
        self.discard(rows.sparkSession, table_path)
        layout = {"buckets": buckets or compute_bucket_count(rows.count()), **metadata}
        self._write(
            self.entries_of(rows).withColumn("change", F.lit("")),
            table_path,
            layout,
            "overwrite",
        )
        self.layout(rows.sparkSession, table_path).write(layout)

    def add(self, entries_df: DataFrame, table_path: str, change: str) -> None:
        """Append signed entries. Idempotent for a given ``change`` ID."""
        layout = self.layout(entries_df.sparkSession, table_path).read()
        self._write(
            entries_df.withColumn("change", F.lit(change)), table_path, layout, "append"
        )

    def _write(
        self, entries_df: DataFrame, table_path: str, layout: dict, mode: str
    ) -> None:
        raise NotImplementedError

    def _stored(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Return all raw signed entries, before deduplication and netting."""
        raise NotImplementedError

    @staticmethod
    def _netted(stored_df: DataFrame) -> DataFrame:
        columns = [name for name in stored_df.columns if name not in ("sign", "change")]
        return (
            stored_df.distinct()
            .groupBy(*columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return self._netted(stored_df).where(F.col("sign") > 0).drop("sign")


class UniqueIndex(Index):
    """Index on a unique key, partitioned by bucket so that a lookup lists and reads only the relevant directories.

    Deltas are stored in separate bucket directories, so they can be compacted without rewriting the base entries.
    """

    def entries(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Return all current entries."""
        return self._current(self._stored(spark, table_path))

    def find(self, keys: DataFrame, table_path: str) -> DataFrame:
        """Look up the current entries for the key column of ``keys``. Hash collisions may add false positives."""
        spark = keys.sparkSession
        key_hash = F.xxhash64(self.key)
        layout = self._built_layout(spark, table_path)
        keys = keys.select(self.key).dropna()
        num_keys, buckets = keys.agg(
            F.count("*"), F.collect_set(self._bucket(layout))
        ).first()

        stored_df = self._read(spark, self._roots(table_path, layout), buckets)
        hashes_df = keys.select(key_hash.alias("key_hash"))
        hashes_df = (
            hashes_df.distinct()
            if num_keys > BROADCAST_KEYS
            else F.broadcast(hashes_df)
        )
        return self._current(
            stored_df.join(hashes_df, key_hash == F.col("key_hash"), "left_semi")
        )

    def compact_if_due(
        self, spark: SparkSession, table_path: str, rebuild: Callable[[], None]
    ) -> None:
        """Compact deltas into one file per bucket if they exceed a threshold. They must not be replayed afterwards.

        Compaction reads and writes only the deltas. It writes to the inactive one of two directories and then switches
        the layout to it, so neither a crash nor a concurrent read exposes a partial result. Once the cumulative bytes
        compacted would reach the size of the base entries, the index is rebuilt instead, which also updates the bucket
        count for its current size.
        """
        layout = self._built_layout(spark, table_path)
        base_dir, delta_dir = self._roots(table_path, layout)
        num_files, num_bytes = get_directory_size(spark, delta_dir)
        if (
            num_files <= FILES_PER_BUCKET * layout["buckets"]
            and num_bytes <= BYTES_PER_BUCKET * layout["buckets"]
        ):
            return

        total_bytes = layout.get("folded_bytes", 0) + num_bytes
        if (
            total_bytes
            >= get_directory_size(spark, base_dir)[1]
            - get_directory_size(spark, f"{base_dir}/_changes")[1]
        ):
            return rebuild()
        net_df = self._netted(
            self._read(spark, [delta_dir], range(layout["buckets"]))
        ).where(F.col("sign") != 0)
        layout |= {"folds": layout.get("folds", 0) + 1, "folded_bytes": total_bytes}
        _, next_delta_dir = self._roots(table_path, layout)
        self._write_buckets(
            net_df.withColumn("change", F.lit("folded")),
            next_delta_dir,
            layout,
            "overwrite",
        )
        self.layout(spark, table_path).write(layout)

    def _stored(self, spark: SparkSession, table_path: str) -> DataFrame:
        layout = self._built_layout(spark, table_path)
        return self._read(
            spark, self._roots(table_path, layout), range(layout["buckets"])
        )

    def _built_layout(self, spark: SparkSession, table_path: str) -> dict:
        if not (layout := self.layout(spark, table_path).read()):
            raise FileNotFoundError(
                f"the index {self.path(table_path)} has not been built"
            )
        return layout

    def _roots(self, table_path: str, layout: dict) -> tuple[str, str]:
        """Return the base directory and the active delta directory."""
        return (
            self.path(table_path),
            f"{self.path(table_path)}/_changes/{layout.get('folds', 0) % 2}",
        )

    def _read(
        self, spark: SparkSession, roots: Iterable[str], buckets: Collection[int]
    ) -> DataFrame:
        schema = f"{self.entry_schema}, sign int, change string"
        bucket_dirs = []
        for root in roots:
            fs, path = resolve_hadoop_path(spark, root)
            if fs.exists(path):
                bucket_dirs += [
                    f"{root}/bucket={n}"
                    for n in buckets
                    if fs.exists(path.suffix(f"/bucket={n}"))
                ]
        if not bucket_dirs:
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*bucket_dirs)
        )

    def _bucket(self, layout: dict) -> Column:
        return F.pmod(F.hash(self.key), F.lit(layout["buckets"]))

    def _write(
        self, entries_df: DataFrame, table_path: str, layout: dict, mode: str
    ) -> None:
        base_dir, delta_dir = self._roots(table_path, layout)
        self._write_buckets(
            entries_df, delta_dir if mode == "append" else base_dir, layout, mode
        )

    def _write_buckets(
        self, entries_df: DataFrame, root: str, layout: dict, mode: str
    ) -> None:
        (
            entries_df.withColumn("bucket", self._bucket(layout))
            .repartition(layout["buckets"], self.key)
            .sortWithinPartitions("bucket", self.key)
            .write.mode(mode)
            .options(partitionOverwriteMode="static", **UNIQUE_ATTEMPT_OPTIONS)
            .partitionBy("bucket")
            .parquet(root)
        )


class RefIndex(Index):
    """Index on a non-unique key, stored as a sorted, bucketed Spark table so that grouping by key avoids a shuffle.

    The second column is the row ID. Hot keys are salted with its hash (``piece``) to spread them across all buckets.
    They are recorded in the layout from the first write that detects them, and readers must handle them separately.
    """

    def entries(
        self, spark: SparkSession, table_path: str, hot_keys: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the current entries split into regular keys (partitioned by key and ``piece``) and hot keys."""
        stored_df = self._stored(spark, table_path)
        is_hot = F.col(self.key).isin(hot_keys)
        return self._current(stored_df.where(~is_hot)), self._current(
            stored_df.where(is_hot).drop("piece")
        )

    def is_fragmented(self, spark: SparkSession, table_path: str) -> bool:
        """Return whether enough delta files have accumulated to justify a rebuild."""
        buckets = self.layout(spark, table_path).read()["buckets"]
        return (
            get_directory_size(spark, self.path(table_path))[0]
            > (FILES_PER_BUCKET + 1) * buckets
        )

    def _stored(self, spark: SparkSession, table_path: str) -> DataFrame:
        with self._in_catalog(
            spark, table_path, self.layout(spark, table_path).read()
        ) as table_name:
            return spark.table(table_name)

    def _write(
        self, entries_df: DataFrame, table_path: str, layout: dict, mode: str
    ) -> None:
        spark, hot_keys = entries_df.sparkSession, layout.setdefault("hot_keys", [])
        hot_df = entries_df.where(
            F.xxhash64(self.key).isin(find_hot_keys(entries_df, [self.key]))
        )
        if new_hot_keys := [
            key
            for (key,) in hot_df.select(self.key).distinct().collect()
            if key not in hot_keys
        ]:
            hot_keys += new_hot_keys
            if mode == "append":
                self.layout(spark, table_path).write(layout)

        salt = F.when(
            F.col(self.key).isin(hot_keys), F.hash(self.columns[1])
        ).otherwise(0)
        salted_df = entries_df.select(
            *self.columns, "sign", "change", salt.alias("piece")
        )
        with self._in_catalog(spark, table_path, layout) as table_name:
            salted_df.repartition(
                layout["buckets"], self.key, "piece"
            ).write.insertInto(table_name, mode == "overwrite")

    @contextmanager
    def _in_catalog(
        self, spark: SparkSession, table_path: str, layout: dict
    ) -> Iterator[str]:
        """Temporarily register the index as an external table, since Spark keeps bucket specs only in the catalog."""
        table_name = f"tallyhouse_{self.name}_{uuid.uuid4().hex}"
        options = {"path": self.path(table_path), **UNIQUE_ATTEMPT_OPTIONS}
        options_sql = ", ".join(
            f"'{option}' {_quote_sql_string(value)}"
            for option, value in options.items()
        )
        spark.sql(
            f"""CREATE TABLE {table_name} ({self.entry_schema}, sign int, change string, piece int) USING parquet
            OPTIONS ({options_sql})
            CLUSTERED BY ({self.key}, piece) SORTED BY ({self.key}) INTO {layout["buckets"]} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


ORDER_NUMBER_INDEX = UniqueIndex(
    "order_numbers", STORED_ORDER_SCHEMA, ("order_no", "id", "business_date")
)
LEDGER_KEY_INDEX = UniqueIndex("keys", LEDGER_RECORD_SCHEMA, ("idempotency_key",))
ORDER_REF_INDEX = RefIndex(
    "order_refs",
    STORED_ORDER_SCHEMA,
    (
        "channel_ref",
        "id",
        "order_no",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "created_at",
        "business_date",
    ),
)
LINE_REF_INDEX = RefIndex(
    "line_refs",
    STATEMENT_LINE_SCHEMA,
    ("channel_ref", "line_id", "amount", "currency", "status", "statement_date"),
)

# Indexes kept in sync on every staged write, for tables that have them.
SYNCED_INDEXES = (ORDER_NUMBER_INDEX, ORDER_REF_INDEX, LINE_REF_INDEX)
