"""Service health metrics: request outcomes, latency, service levels, concurrency and outages.

The log contains duplicate rows, so every job deduplicates requests first. A null run or phase forms its own group,
which keeps live, warm-up and thundering-herd traffic separate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import (
    FAILURE_RATE_LIMIT,
    SUCCESS_STATUS_RANGE,
    OUTCOME_STATUSES,
    P99_LIMIT_MS,
)
from tallyhouse.operators.ordered import exact_percentile, with_running_sums
from tallyhouse.sources.schemas import LOG_ENTRY_SCHEMA, REQUEST

# The status logged when no response was received, and the lowest server error status.
HTTP_NO_RESPONSE = 0
HTTP_SERVER_ERROR = 500


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged requests per run and phase by idempotency outcome, derived from the HTTP status."""
    log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(f"{data_dir}/request_log.parquet")
    outcomes = [
        F.when(F.col("http_status") == status, outcome)
        for outcome, status in OUTCOME_STATUSES.items()
    ]
    return (
        log.select("request_id", "run_id", "phase", "http_status")
        .distinct()
        .groupBy(
            "run_id",
            "phase",
            F.coalesce(*outcomes, F.lit("UNEXPECTED")).alias("outcome"),
        )
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "outcome_share",
            F.col("requests")
            / F.sum("requests").over(Window.partitionBy("run_id", "phase")),
        )
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum, maximum and exact percentiles of latency per phase."""
    log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(f"{data_dir}/request_log.parquet")
    histogram = (
        log.select("request_id", "phase", "duration_ms")
        .distinct()
        .groupBy("phase", "duration_ms")
        .agg(F.count("*").alias("requests"), F.count("duration_ms").alias("timed"))
    )
    return (
        with_running_sums(histogram, ["phase"], ["duration_ms"], rank=F.col("timed"))
        .groupBy("phase")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("timed").alias("timed_requests"),
            F.try_divide(
                F.sum(F.col("duration_ms") * F.col("timed")), F.sum("timed")
            ).alias("avg_ms"),
            F.min("duration_ms").alias("min_ms"),
            exact_percentile("duration_ms", "rank", 0.5).alias("median_ms"),
            exact_percentile("duration_ms", "rank", 0.95).alias("p95_ms"),
            exact_percentile("duration_ms", "rank", 0.99).alias("p99_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def service_level_report(
    spark: SparkSession, data_dir: str, tolerated_statuses: Sequence[int] = ()
) -> DataFrame:
    """Report response and failure rates per run and phase, and check each against the service level thresholds.

    Conflicts and missing responses count as failures, because the caller's request was not fulfilled. A thundering herd
    against an idempotent service is expected to get 409s, which can be listed in ``tolerated_statuses``.
    """
    log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(f"{data_dir}/request_log.parquet")
    status = F.col("http_status")
    histogram = (
        log.drop("logged_at")
        .distinct()
        .groupBy("run_id", "phase", "duration_ms")
        .agg(
            F.count("*").alias("requests"),
            F.count("duration_ms").alias("timed"),
            F.count_if(status != HTTP_NO_RESPONSE).alias("answered"),
            F.count_if(status < HTTP_SERVER_ERROR).alias("not_5xx"),
            F.count_if(
                ~status.between(*SUCCESS_STATUS_RANGE)
                & ~status.isin(list(tolerated_statuses))
            ).alias("failures"),
        )
    )
    total_requests = F.sum("requests")
    return (
        with_running_sums(
            histogram, ["run_id", "phase"], ["duration_ms"], rank=F.col("timed")
        )
        .groupBy("run_id", "phase")
        .agg(
            total_requests.alias("requests"),
            (F.sum("answered") / total_requests).alias("answered_rate"),
            (F.sum("not_5xx") / total_requests).alias("not_5xx_rate"),
            (F.sum("failures") / total_requests).alias("failure_rate"),
            exact_percentile("duration_ms", "rank", 0.99).alias("p99_ms"),
        )
        .withColumn("failure_ok", F.col("failure_rate") < FAILURE_RATE_LIMIT)
        .withColumn("latency_ok", F.col("p99_ms") < P99_LIMIT_MS)
    )


def peak_concurrency(
    spark: SparkSession, data_dir: str, pool_size: int = 10
) -> DataFrame:
    """Compute the peak number of in-flight requests per UTC hour, and how many arrived while the pool was full."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")

    arrival = F.struct(F.col("received_at").alias("at"), F.lit(1).alias("step"))
    completion = F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("step"))
    concurrency_deltas = (
        requests.where(F.col("completed_at") > F.col("received_at"))
        .select("request_id", "received_at", "completed_at")
        .distinct()
        .select(F.inline(F.array(arrival, completion)))
        .groupBy("at")
        .agg(
            F.sum("step").alias("net_change"),
            F.count_if(F.col("step") == 1).alias("arrivals"),
        )
    )
    return (
        with_running_sums(concurrency_deltas, [], ["at"], in_flight=F.col("net_change"))
        .where(F.col("arrivals") > 0)
        .groupBy(F.window("at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("requests"),
            F.max("in_flight").alias("peak_in_flight"),
            F.min_by("at", F.struct(-F.col("in_flight"), "at")).alias("peak_at"),
            F.sum(
                F.when(F.col("in_flight") > pool_size, F.col("arrivals")).otherwise(0)
            ).alias("over_pool"),
        )
    )


def outage_periods(
    spark: SparkSession, data_dir: str, slot_minutes: int = 10, error_share: float = 0.2
) -> DataFrame:
    """Find periods of consecutive time slots where at least ``error_share`` of live requests got no response or 5xx."""
    log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(f"{data_dir}/request_log.parquet")
    is_unanswered = F.col("http_status") == HTTP_NO_RESPONSE
    outage_slots = (
        log.where(F.col("phase") == "live")
        .select("request_id", "http_status", "logged_at")
        .distinct()
        .groupBy(F.window("logged_at", f"{slot_minutes} minutes").alias("slot"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(
                is_unanswered | (F.col("http_status") >= HTTP_SERVER_ERROR)
            ).alias("errors"),
            F.count_if(is_unanswered).alias("unanswered"),
        )
        .where(F.col("errors") / F.col("requests") >= error_share)
    )

    # An unpartitioned window is safe here: the number of slots is bounded by the time range, not the traffic volume.
    slot_window = Window.orderBy("slot")
    return (
        outage_slots.withColumn(
            "starts_period", F.col("slot.start") != F.lag("slot.end").over(slot_window)
        )
        .withColumn("period", F.count_if("starts_period").over(slot_window))
        .groupBy("period")
        .agg(
            F.min("slot.start").alias("started_at"),
            F.max("slot.end").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.sum("unanswered").alias("unanswered"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        )
        .drop("period")
    )
