"""Shared streaming helpers: size-limited micro-batches and schema validation that keeps drifted files out of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.storage import validate_file_schemas

# Default limit on how much data a micro-batch reads from an inbox.
MAX_BATCH_MEGABYTES = 4096


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, schema: StructType, batch_megabytes: float
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog into micro-batches, oldest files first.

    A file larger than the limit forms its own batch. Only inboxes may be rate-limited: with a partially loaded ledger,
    a retry could be accepted before its idempotency key is known.
    """
    batch_bytes = max(int(batch_megabytes * 2**20), 1)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox_dir)
    )


def start_batch_query(
    stream_df: DataFrame,
    source_dfs: list[DataFrame],
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that validates each micro-batch's files from ``source_dfs`` and then calls ``process_batch``.

    Filters and aggregations lose file lineage, so each file's path is added to the stream as a separate metadata row.
    A file with a missing, renamed or retyped column fails the query before its batch modifies a table or commits state.
    Once the file is replaced under the same name, the stream can resume from that batch.

    Each batch is first materialized to Parquet, so it is computed only once and downstream processing can use adaptive
    query execution, which Spark disables in stateful streams.
    """
    spark = stream_df.sparkSession
    batch_path = f"{output_dir}/last_batch"
    for source_index, source_df in enumerate(source_dfs):
        file_metadata = F.struct(
            F.lit(source_index).alias("source"), "_metadata.file_path"
        ).alias("arrival")
        first_rows_df = source_df.where(F.col("_metadata.row_index") == 0)
        stream_df = stream_df.unionByName(
            first_rows_df.select(file_metadata), allowMissingColumns=True
        )

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(batch_path)
        materialized_df = spark.read.schema(batch_df.schema).parquet(batch_path)
        input_files = (
            materialized_df.where(F.col("arrival.source").isNotNull())
            .select("arrival.*")
            .collect()
        )
        for source_index, source_df in enumerate(source_dfs):
            validate_file_schemas(
                spark,
                [file for index, file in input_files if index == source_index],
                source_df.schema,
            )
        process_batch(
            materialized_df.where(F.col("arrival").isNull()).drop("arrival"), batch_id
        )

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(validate_and_process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )
