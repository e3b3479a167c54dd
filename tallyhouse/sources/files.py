"""Helpers for paths and sidecar metadata files on any Hadoop-compatible file system."""

import json
import secrets
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Writer options for appends. A killed job leaves completed task output in _temporary/<attempt id>, and the next append
# with the same attempt ID (always 0 by default) would commit that output along with its own.
UNIQUE_ATTEMPT_OPTIONS = {
    "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
}

# Writer options for large tables. Identifiers, keys, hashes and refs are hex strings, which Snappy barely compresses.
ZSTD_OPTIONS = {"compression": "zstd"}


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_directory_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes, or ``(0, 0)`` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return 0, 0
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_partitions(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    partition_column: str,
    partition_values: Iterable,
) -> DataFrame:
    """Read the given partitions, skipping missing ones. Unlike a filter, this avoids listing the other partitions."""
    fs, root = resolve_hadoop_path(spark, table_path)
    partition_dirs = [
        f"/{partition_column}={value}" for value in sorted(partition_values)
    ]
    partition_dirs = [
        table_path + subdir
        for subdir in partition_dirs
        if fs.exists(root.suffix(subdir))
    ]
    if not partition_dirs:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_dirs)
    )


class HighWaterMark:
    """An offset in a sidecar file that lets jobs skip processed rows. Reads as 0 if missing or partially written."""

    def __init__(self, spark: SparkSession, location: str):
        self.files, self.path = resolve_hadoop_path(spark, location)

    def read(self) -> int:
        if (
            not self.files.exists(self.path)
            or self.files.getFileStatus(self.path).getLen() != 8
        ):
            return 0
        with closing(self.files.open(self.path)) as stream:
            return stream.readLong()

    def move_to(self, offset: int) -> None:
        with closing(self.files.create(self.path, True)) as stream:
            stream.writeLong(offset)


class CompletionMarker:
    """A JSON marker file recording that a step has completed. Reads as None if missing or partially written."""

    def __init__(self, spark: SparkSession, location: str):
        self.files, self.path = resolve_hadoop_path(spark, location)

    def read(self) -> dict | None:
        if not self.files.exists(self.path):
            return None
        with closing(self.files.open(self.path)) as stream:
            try:
                return json.loads(stream.readAllBytes())
            except ValueError:
                return None

    def write(self, content: dict | None) -> None:
        with closing(self.files.create(self.path, True)) as stream:
            stream.write(json.dumps(content).encode())
