"""Streaming jobs for create-order requests: store orders, label request outcomes and detect retry storms.

The winner of each idempotency key is kept in Spark's state store with no expiry, so the cost of a batch does not grow
with the history. Use the RocksDB state store on a cluster. ``dropDuplicatesWithinWatermark`` would be simpler, but it
drops late requests and evicts old keys, which would lose some payments and duplicate others.
"""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.payments import business_date, payload_hash
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.plans.idempotency import (
    ATTEMPT_COLUMNS,
    label_outcomes,
    exclude_used_keys,
)
from tallyhouse.plans.intake import (
    append_payments,
    resume_intake,
    read_orders_for_dates,
)
from tallyhouse.plans.validation import check_requests
from tallyhouse.sources.files import read_partitions
from tallyhouse.sources.schemas import LEDGER_RECORD_SCHEMA, REQUEST
from tallyhouse.sources.storage import finish_interrupted_rewrite, staged_rewrite
from tallyhouse.streaming.inbox import (
    MAX_BATCH_MEGABYTES,
    start_batch_query,
    read_inbox_stream,
)

OUTCOME_SCHEMA = """request_id bigint, idempotency_key string, received_at timestamp, completed_at timestamp,
    request_hash string, outcome string, http_status int, winner_request_id bigint, utc_date date, batch_id bigint"""
HOURLY_OUTCOMES_SCHEMA = "hour_start timestamp, outcome string, http_status int, requests bigint, utc_date date"

KEY_OCCURRENCE_SCHEMA = """idempotency_key string, request_id bigint, received_at timestamp, body_hash binary, utc_date date,
    batch_id bigint"""
STORM_ALERT_SCHEMA = """idempotency_key string, started_at timestamp, ended_at timestamp, requests bigint,
    distinct_bodies bigint, utc_date date"""

# A retry storm is at least STORM_MIN_REQUESTS requests with the same key and no gap longer than STORM_GAP_SECONDS.
STORM_MIN_REQUESTS = 10
STORM_GAP_SECONDS = 60


def select_winner_per_key(
    validated_requests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the winner of each idempotency key in a batch, given streams of validated requests and ledger records.

    Ledger records take precedence over requests, and earlier batches over later ones. ``is_request`` is false when the
    winner is a ledger record.
    """
    requests = validated_requests.where(
        F.col("accepted") & F.col("idempotency_key").isNotNull()
    )
    candidates = requests.withColumns(
        {"request_hash": payload_hash(), "is_request": F.lit(True)}
    ).unionByName(
        ledger.withColumn("is_request", F.lit(False)), allowMissingColumns=True
    )
    return (
        candidates.withColumn("batch_time", F.current_timestamp())
        .groupBy("idempotency_key")
        .agg(
            F.min(
                F.struct("is_request", "batch_time", *ATTEMPT_COLUMNS, "request_hash")
            ).alias("winner")
        )
        .select("idempotency_key", "winner.*")
    )


def stream_orders(
    spark: SparkSession,
    inbox: str,
    table_path: str,
    output_dir: str,
    zone: str,
    ledger_path: str | None = None,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
    *,
    secret: str,
) -> StreamingQuery:
    """Validate incoming requests and append their orders, deduplicated by idempotency key if a ledger is given.

    Each batch's invalid requests are written to ``rejected``. Requests whose order is already stored are skipped, so
    duplicate rows and replayed batches are safe. A batch reads only its own date partitions of the order table, its own
    buckets of the order number index, and the ledger files that the stream has not yet processed. The stream fails if a
    new order number collides with one stored on any date. ``secret`` makes the order numbers unguessable.
    """
    last_id, started_at = resume_intake(table_path, ledger_path, spark), datetime.now(
        UTC
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_id
        batch = batch.distinct()
        rejected = batch.where(~F.col("accepted")).select(*REQUEST.names, "errors")
        rejected.hint("rebalance").write.mode("overwrite").parquet(
            f"{output_dir}/rejected/batch_id={batch_id}"
        )

        payments = batch.where(F.col("accepted"))
        if not ledger_path:
            payments = payments.withColumn(
                "idempotency_key", F.lit(None).cast("string")
            )
        elif not payments.where(F.col("batch_time") < started_at).isEmpty():
            # A batch replayed after a restart has not seen the keys that other jobs recorded in the meantime.
            has_key = F.col("idempotency_key").isNotNull()
            payments = exclude_used_keys(
                payments.where(has_key), ledger_path
            ).unionByName(payments.where(~has_key))

        if dates := payments.agg(
            F.collect_set(business_date("received_at", zone))
        ).first()[0]:
            existing_orders = read_orders_for_dates(spark, table_path, dates)
            _, last_id = append_payments(
                payments,
                existing_orders,
                last_id,
                table_path,
                ledger_path,
                zone,
                secret,
            )

    sources = [read_inbox_stream(spark, inbox, REQUEST, batch_megabytes)]
    requests = check_requests(sources[0]).drop("amount_text")
    if ledger_path:
        sources.append(
            spark.readStream.schema(LEDGER_RECORD_SCHEMA).parquet(ledger_path)
        )
        winners = select_winner_per_key(requests, sources[1])
        winning_requests = winners.where(F.col("is_request")).withColumn(
            "accepted", F.lit(True)
        )
        rejected_or_unkeyed = requests.where(
            ~F.col("accepted") | F.col("idempotency_key").isNull()
        )
        requests = rejected_or_unkeyed.unionByName(
            winning_requests, allowMissingColumns=True
        )
    return start_batch_query(requests, sources, write_batch, output_dir, interval)


def stream_request_outcomes(
    spark: SparkSession,
    inbox: str,
    ledger_path: str,
    output_dir: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Label incoming requests, write each outcome exactly once to ``outcomes`` and maintain ``hourly`` counts.

    The ledger is read-only and supplies the keys recorded by other jobs. The winner of a key never expires, so requests
    that arrive in event-time order get the same outcomes as in a single batch run. A batch lists and reads only its own
    date partitions of the existing outcomes.
    """
    outcomes_path = f"{output_dir}/outcomes"

    def read_outcomes(dates: set[date]) -> DataFrame:
        return read_partitions(spark, outcomes_path, OUTCOME_SCHEMA, "utc_date", dates)

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct()
        validated = batch.where(F.col("accepted").isNotNull())
        winners = batch.where(F.col("accepted").isNull())
        utc_date = business_date("received_at", "UTC")
        dates = set(validated.agg(F.collect_set(utc_date)).first()[0])

        # A batch replayed after a restart ignores the output of its previous attempt and then overwrites it.
        duplicates = (
            read_outcomes(dates)
            .where(F.col("batch_id") < batch_id)
            .join(validated, "request_id", "left_semi")
        )
        (
            label_outcomes(
                validated.join(duplicates, "request_id", "left_anti"), winners
            )
            .withColumns({"utc_date": utc_date, "batch_id": F.lit(batch_id)})
            .hint("rebalance", "utc_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("utc_date", "batch_id")
            .parquet(outcomes_path)
        )

        # Recompute the counts for the batch's dates instead of incrementing them, to avoid double counting.
        (
            read_outcomes(dates)
            .withColumn("hour_start", F.window("received_at", "1 hour")["start"])
            .groupBy("utc_date", "hour_start", "outcome", "http_status")
            .agg(F.count("*").alias("requests"))
            .repartition("utc_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("utc_date")
            .parquet(f"{output_dir}/hourly")
        )

    raw_requests = read_inbox_stream(spark, inbox, REQUEST, batch_megabytes)
    requests = check_requests(raw_requests)

    # The ledger may be a single file, which a streaming source accepts only as a glob pattern.
    ledger = spark.readStream.schema(LEDGER_RECORD_SCHEMA).parquet(
        re.sub(r"([^/]+)/*$", r"{\1}", ledger_path)
    )
    attempts = requests.select("idempotency_key", "accepted", *ATTEMPT_COLUMNS)
    combined = attempts.unionByName(
        select_winner_per_key(requests, ledger), allowMissingColumns=True
    )
    return start_batch_query(
        combined, [raw_requests, ledger], label_batch, output_dir, interval
    )


def detect_retry_storms(occurrences: DataFrame) -> DataFrame:
    """Sessionize each key's distinct requests into bursts and return the storms containing an ``is_new`` request."""
    key = "idempotency_key"
    occurrences = occurrences.withColumn(
        "slot", F.floor(F.unix_seconds("received_at") / STORM_GAP_SECONDS)
    )

    # A slot as long as the maximum gap cannot contain two bursts, so the windows need one row per slot, even for hot keys.
    key_window = Window.partitionBy(key).orderBy("slot")
    burst_window = Window.partitionBy(key, "burst")
    gap_us = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(key_window)
    )
    storm_slots = (
        occurrences.groupBy(key, "slot")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("requests"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("starts_burst", gap_us > STORM_GAP_SECONDS * 1_000_000)
        .withColumn("burst", F.count_if("starts_burst").over(key_window))
        .select(
            key,
            "slot",
            F.min("first_at").over(burst_window).alias("started_at"),
            F.max("last_at").over(burst_window).alias("ended_at"),
            F.sum("requests").over(burst_window).alias("requests"),
            F.bool_or("is_new").over(burst_window).alias("has_news"),
        )
        .where(F.col("has_news") & (F.col("requests") >= STORM_MIN_REQUESTS))
    )

    body_hashes = occurrences.select(key, "slot", "body_hash").distinct()
    return (
        salted_join(body_hashes, storm_slots, [key, "slot"], sample_from=occurrences)
        .groupBy(key, "started_at", "ended_at", "requests")
        .agg(F.count_distinct("body_hash").alias("distinct_bodies"))
    )


def stream_retry_storms(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Maintain ``alerts`` with one row per retry storm, counting invalid requests and including ongoing storms.

    A late request may extend a burst or merge two, so every batch is appended to ``sightings`` and the bursts of its
    keys are recomputed for the surrounding dates.
    """
    occurrences_path = f"{output_dir}/sightings"
    alerts_path = f"{output_dir}/alerts"
    spark.createDataFrame([], STORM_ALERT_SCHEMA).write.mode("ignore").partitionBy(
        "utc_date"
    ).parquet(alerts_path)
    finish_interrupted_rewrite(spark, alerts_path, "utc_date")

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "utc_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("utc_date", "batch_id")
            .parquet(occurrences_path)
        )

        # An existing burst affected by a new request is either too short to extend beyond the adjacent date, or already
        # has an alert that records its date range.
        batch_dates = [
            row.utc_date for row in batch.select("utc_date").distinct().collect()
        ]
        dates = {
            day + timedelta(offset) for day in batch_dates for offset in (-1, 0, 1)
        }
        alerts = spark.read.schema(STORM_ALERT_SCHEMA).parquet(alerts_path)
        spans = alerts.select(
            F.sequence("utc_date", business_date("ended_at", "UTC")).alias("dates")
        ).distinct()
        dates |= {
            day
            for span in spans.collect()
            if dates.intersection(span.dates)
            for day in span.dates
        }
        date_filter = F.col("utc_date").isin(sorted(dates))

        history = (
            spark.read.schema(KEY_OCCURRENCE_SCHEMA)
            .parquet(occurrences_path)
            .where(date_filter)
        )
        occurrences = (
            salted_join(
                history, batch.select("idempotency_key").distinct(), ["idempotency_key"]
            )
            .groupBy("idempotency_key", "request_id", "received_at", "body_hash")
            .agg((F.max("batch_id") == batch_id).alias("is_new"))
            .persist()
        )
        storms = detect_retry_storms(occurrences).withColumn(
            "utc_date", business_date("started_at", "UTC")
        )

        # Bursts only grow, so an alert is superseded if and only if its time range is contained in another alert's.
        alert_window = Window.partitionBy("idempotency_key").orderBy(
            "started_at", F.desc("requests")
        )
        current_alerts = (
            alerts.where(date_filter)
            .unionByName(storms)
            .withColumn(
                "covered_to",
                F.max("ended_at").over(
                    alert_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .where(
                F.col("covered_to").isNull() | (F.col("covered_to") < F.col("ended_at"))
            )
            .drop("covered_to")
        )
        with staged_rewrite(current_alerts, alerts_path, "utc_date", dates) as staged:
            (
                staged.hint("rebalance", "utc_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("utc_date")
                .parquet(alerts_path)
            )
        occurrences.unpersist()
        batch.unpersist()

    requests = read_inbox_stream(spark, inbox, REQUEST, batch_megabytes)
    keyed_requests = requests.where(F.col("idempotency_key").isNotNull()).select(
        "idempotency_key",
        "request_id",
        "received_at",
        F.unhex(F.sha2("body", 256)).alias("body_hash"),
        business_date("received_at", "UTC").alias("utc_date"),
    )
    return start_batch_query(
        keyed_requests, [requests], update_alerts, output_dir, interval
    )
