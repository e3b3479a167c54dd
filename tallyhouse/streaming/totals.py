"""Streaming aggregates: daily charge totals per merchant, and service levels over sliding windows.

Each batch computes the new values of the affected groups and upserts them instead of incrementing the stored rows, so
replaying a batch after a restart is idempotent. Late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import FAILURE_RATE_LIMIT, SUCCESS_STATUS_RANGE
from tallyhouse.functions.payments import business_date
from tallyhouse.sources.schemas import LOG_ENTRY_SCHEMA, MONEY_TOTAL_TYPE, ORDER
from tallyhouse.sources.storage import (
    finish_interrupted_rewrite,
    staged_rewrite,
    list_partition_dates,
)
from tallyhouse.streaming.inbox import (
    MAX_BATCH_MEGABYTES,
    start_batch_query,
    read_inbox_stream,
)

CHARGE_TOTAL_SCHEMA = """merchant_id string, currency string, business_date date, rows_written bigint,
    total_charged decimal(38,4), first_insert timestamp, last_insert timestamp"""
SERVICE_PERIOD_SCHEMA = """period_start timestamp, phase string, requests bigint, failures bigint, failure_rate double,
    avg_ms double, max_ms double, breached boolean, utc_date date"""


def stream_charge_totals(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    zone: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Maintain ``totals``: the order count and amount charged per merchant, currency and business date."""
    totals_path = f"{output_dir}/totals"
    spark.createDataFrame([], CHARGE_TOTAL_SCHEMA).write.mode("ignore").partitionBy(
        "business_date"
    ).parquet(totals_path)
    finish_interrupted_rewrite(spark, totals_path, "business_date")
    group_keys = ["merchant_id", "currency", "business_date"]

    def upsert_totals(updates: DataFrame, batch_id: int) -> None:
        dates = [
            row.business_date
            for row in updates.select("business_date").distinct().collect()
        ]
        existing = (
            spark.read.schema(CHARGE_TOTAL_SCHEMA)
            .parquet(totals_path)
            .where(F.col("business_date").isin(dates))
        )

        merged = existing.join(updates, group_keys, "left_anti").unionByName(updates)
        with staged_rewrite(merged, totals_path, "business_date", dates) as staged:
            (
                staged.hint("rebalance", "business_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("business_date")
                .parquet(totals_path)
            )

    orders = read_inbox_stream(spark, inbox, ORDER, batch_megabytes)
    running_totals = (
        orders.withColumn("business_date", business_date("created_at", zone))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rows_written"),
            F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_charged"),
            F.min("created_at").alias("first_insert"),
            F.max("created_at").alias("last_insert"),
        )
    )
    return start_batch_query(
        running_totals, [orders], upsert_totals, output_dir, interval
    )


def stream_service_levels(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Maintain ``periods``: failure rate and latency per phase over 10-minute windows that slide every 5 minutes.

    Every batch is appended to ``calls``, partitioned by date. Duplicates of a call share a timestamp, so the affected
    windows can be recomputed from their own date partitions alone, and the stream is stateless.
    """
    calls_path = f"{output_dir}/calls"
    periods_path = f"{output_dir}/periods"
    spark.createDataFrame([], SERVICE_PERIOD_SCHEMA).write.mode("ignore").partitionBy(
        "utc_date"
    ).parquet(periods_path)
    finish_interrupted_rewrite(spark, periods_path, "utc_date")
    sliding_window = F.window("logged_at", "10 minutes", "5 minutes")

    def upsert_periods(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumns(
                {
                    "utc_date": business_date("logged_at", "UTC"),
                    "batch_id": F.lit(batch_id),
                }
            )
            .hint("rebalance", "utc_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("utc_date", "batch_id")
            .parquet(calls_path)
        )
        affected_windows = batch.select(sliding_window).distinct()
        start_dates, end_dates, min_start, max_end = affected_windows.agg(
            F.collect_set(business_date("window.start", "UTC")),
            F.collect_set(business_date("window.end", "UTC")),
            F.min(F.unix_seconds("window.start")),
            F.max(F.unix_seconds("window.end")),
        ).first()
        if not start_dates:
            return

        call_dates = list_partition_dates(spark, calls_path, "utc_date").intersection(
            start_dates + end_dates
        )
        updates = (
            spark.read.schema(LOG_ENTRY_SCHEMA)
            .parquet(
                *[f"{calls_path}/utc_date={day}" for day in call_dates],
                recursiveFileLookup=True,
            )
            .where(
                F.col("logged_at").between(
                    F.timestamp_seconds(F.lit(min_start)),
                    F.timestamp_seconds(F.lit(max_end)),
                )
            )
            .distinct()
            .groupBy(sliding_window, "phase")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(~F.col("http_status").between(*SUCCESS_STATUS_RANGE)).alias(
                    "failures"
                ),
                F.avg("duration_ms").alias("avg_ms"),
                F.max("duration_ms").alias("max_ms"),
            )
            .join(affected_windows, "window", "left_semi")
            .withColumns(
                {
                    "period_start": F.col("window.start"),
                    "failure_rate": F.col("failures") / F.col("requests"),
                }
            )
            .withColumn("breached", F.col("failure_rate") >= FAILURE_RATE_LIMIT)
            .withColumn("utc_date", business_date("period_start", "UTC"))
            .drop("window")
            .persist()
        )

        existing = (
            spark.read.schema(SERVICE_PERIOD_SCHEMA)
            .parquet(periods_path)
            .where(F.col("utc_date").isin(start_dates))
        )
        join_condition = (
            existing.period_start == updates.period_start
        ) & existing.phase.eqNullSafe(updates.phase)
        merged = existing.join(updates, join_condition, "left_anti").unionByName(
            updates
        )
        with staged_rewrite(merged, periods_path, "utc_date", start_dates) as staged:
            (
                staged.hint("rebalance", "utc_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("utc_date")
                .parquet(periods_path)
            )
        updates.unpersist()

    request_log = read_inbox_stream(spark, inbox, LOG_ENTRY_SCHEMA, batch_megabytes)
    return start_batch_query(
        request_log, [request_log], upsert_periods, output_dir, interval
    )
