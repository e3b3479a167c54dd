"""Idempotency key handling: deduplicate retries, replay responses from the ledger, and analyze key usage.

Keys are compared exactly, are global across merchants and never expire. An empty string is a valid key. A null key
means the client sent none, and such a request is never treated as a retry. A rejected request does not consume its key.

A retry storm skews a large share of all requests onto one key. The first request per key is therefore always found
with an aggregate rather than a window, so that partial aggregation reduces the hot key before the shuffle.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import OUTCOME_STATUSES, REJECTED_STATUS
from tallyhouse.functions.json_text import with_parsed_json
from tallyhouse.functions.payments import (
    DEFAULT_SECRET,
    order_number,
    payload_hash,
    response_json,
)
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.operators.ordered import (
    exact_percentile,
    with_previous_row,
    with_running_sums,
)
from tallyhouse.plans.validation import check_requests
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS, ZSTD_OPTIONS
from tallyhouse.sources.indexes import LEDGER_KEY_INDEX
from tallyhouse.sources.schemas import (
    LEDGER_RECORD_SCHEMA,
    MONEY_TOTAL_TYPE,
    ORDER,
    REQUEST,
    STATEMENT_LINE_SCHEMA,
    STATUS_EVENT_SCHEMA,
)
from tallyhouse.sources.storage import (
    validate_file_schemas,
    ensure_checkpoint_dir,
    new_work_dir,
    read_validated,
)

# Columns retained from an accepted request. The first two are the sort key that determines the earliest request.
ATTEMPT_COLUMNS = [
    "received_at",
    "request_id",
    "completed_at",
    "merchant_id",
    "amount",
    "currency",
]


def deduplicate_retries(
    accepted: DataFrame, per_merchant: bool = False, all_keyed: bool = False
) -> DataFrame:
    """Keep the first request per key and all keyless requests, adding ``attempts`` and ``last_attempt_at``.

    Set ``all_keyed`` if no key is null. This groups by the key alone, so a later join on it needs no extra shuffle.
    """
    group_keys = (
        ["idempotency_key", "merchant_id"] if per_merchant else ["idempotency_key"]
    )
    if not all_keyed:
        group_keys.append(
            F.when(F.col("idempotency_key").isNull(), F.col("request_id")).alias(
                "keyless_id"
            )
        )
    return (
        accepted.groupBy(*group_keys)
        .agg(
            F.min(F.struct(*ATTEMPT_COLUMNS)).alias("first"),
            F.count("*").alias("attempts"),
            F.max("received_at").alias("last_attempt_at"),
        )
        .select("idempotency_key", "first.*", "attempts", "last_attempt_at")
    )


def deduplicate_requests(
    spark: SparkSession, data_dir: str, per_merchant: bool = False
) -> DataFrame:
    """Return the first valid request per idempotency key, along with all valid keyless requests.

    With ``per_merchant``, keys are scoped to each merchant instead of being global.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    accepted = (
        check_requests(requests)
        .where(F.col("accepted"))
        .select("idempotency_key", *ATTEMPT_COLUMNS)
        .distinct()
    )
    return deduplicate_retries(accepted, per_merchant).select(
        "request_id",
        "idempotency_key",
        "merchant_id",
        "amount",
        "currency",
        "received_at",
        "attempts",
        "last_attempt_at",
    )


def exclude_used_keys(
    requests: DataFrame, ledger_path: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the requests whose key is null or not yet in the ledger. Non-null input keys must be unique.

    Only the buckets of the ledger's key index that the keys map to are read. If ``requests`` is expensive to
    compute, pass its source table as ``keys_from``.
    """
    open_ledger_index(requests.sparkSession, ledger_path)
    used_keys = LEDGER_KEY_INDEX.find(
        requests if keys_from is None else keys_from, ledger_path
    )
    return requests.join(used_keys, "idempotency_key", "left_anti")


def open_ledger_index(spark: SparkSession, ledger_path: str) -> None:
    """Add unindexed ledger files to the key index, including files from other writers, so that it covers every key.

    The index is rebuilt if it does not exist or if an indexed file has been deleted or modified.
    """
    layout_file = LEDGER_KEY_INDEX.layout(spark, ledger_path)
    files = _list_file_versions(spark, ledger_path)
    layout = layout_file.read()
    if not layout or not files.keys() >= set(layout["files"]):
        LEDGER_KEY_INDEX.build(
            read_validated(spark, ledger_path, LEDGER_RECORD_SCHEMA),
            ledger_path,
            files=[*files],
        )
    elif unindexed_files := [
        files[version] for version in files.keys() - set(layout["files"])
    ]:
        validate_file_schemas(spark, unindexed_files, LEDGER_RECORD_SCHEMA)
        records = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(
            *map(unquote, unindexed_files)
        )
        LEDGER_KEY_INDEX.add(
            LEDGER_KEY_INDEX.entries_of(records), ledger_path, change=uuid.uuid4().hex
        )
        layout_file.write({**layout, "files": [*files]})
        LEDGER_KEY_INDEX.compact_if_due(
            spark, ledger_path, rebuild=lambda: compact_ledger_index(spark, ledger_path)
        )


def compact_ledger_index(spark: SparkSession, ledger_path: str) -> None:
    """Rebuild the ledger's key index with one file per bucket and a bucket count sized for the current ledger."""
    files = _list_file_versions(spark, ledger_path)
    LEDGER_KEY_INDEX.build(
        read_validated(spark, ledger_path, LEDGER_RECORD_SCHEMA),
        ledger_path,
        files=[*files],
    )


def _list_file_versions(spark: SparkSession, ledger_path: str) -> dict[str, str]:
    """Return ledger file URIs keyed by a hash of path, size and modification time, without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(ledger_path)
    )
    return dict(
        files.select(
            F.hex(F.xxhash64("path", "length", "modificationTime")),
            "_metadata.file_path",
        ).collect()
    )


def extend_ledger(
    spark: SparkSession, requests_path: str, ledger_path: str, secret: str
) -> None:
    """Append a record, including the payload hash and response, for each key that is not yet in the ledger.

    Existing records are never modified, and reruns are idempotent.
    """
    requests = read_validated(spark, requests_path, REQUEST)
    keyed_requests = check_requests(
        requests.where(F.col("idempotency_key").isNotNull())
    ).where(F.col("accepted"))
    records = (
        exclude_used_keys(
            deduplicate_retries(keyed_requests), ledger_path, keys_from=requests
        )
        .withColumns(
            {
                "order_no": order_number(secret),
                "status": F.lit("INIT"),
                "created_at": F.col("received_at"),
            }
        )
        .withColumns({"request_hash": payload_hash(), "response_body": response_json()})
        .select(*LEDGER_RECORD_SCHEMA.names)
    )
    records.write.mode("append").options(
        **UNIQUE_ATTEMPT_OPTIONS, **ZSTD_OPTIONS
    ).parquet(ledger_path)


def new_idempotency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new request keys to a working copy of the ledger and return the added records."""
    ledger_path = f"{new_work_dir(spark)}/ledger"
    original_ledger = read_validated(
        spark, f"{data_dir}/idempotency_record.parquet", LEDGER_RECORD_SCHEMA
    )
    original_ledger.write.parquet(ledger_path)
    extend_ledger(
        spark, f"{data_dir}/payment_request.parquet", ledger_path, DEFAULT_SECRET
    )

    updated_ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(ledger_path)
    return updated_ledger.join(original_ledger, "idempotency_key", "left_anti")


def ledger_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a working copy of the ledger, append new request keys, and return the updated index entries."""
    ledger_path = f"{new_work_dir(spark)}/ledger"
    read_validated(
        spark, f"{data_dir}/idempotency_record.parquet", LEDGER_RECORD_SCHEMA
    ).write.parquet(ledger_path)
    extend_ledger(
        spark, f"{data_dir}/payment_request.parquet", ledger_path, DEFAULT_SECRET
    )
    open_ledger_index(spark, ledger_path)
    return LEDGER_KEY_INDEX.entries(spark, ledger_path)


def replay_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored response, byte for byte, for each retry of a completed payment in the ledger."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(
        f"{data_dir}/idempotency_record.parquet"
    )

    keyed_requests = requests.where(F.col("idempotency_key").isNotNull())
    attempts = (
        check_requests(keyed_requests)
        .where(F.col("accepted"))
        .select(
            "request_id",
            "idempotency_key",
            "received_at",
            "merchant_id",
            "amount",
            "currency",
        )
        .distinct()
    )
    records = ledger.drop("received_at").withColumnRenamed(
        "request_id", "winner_request_id"
    )
    return (
        salted_join(attempts, records, ["idempotency_key"], sample_from=keyed_requests)
        .where(F.col("request_id") != F.col("winner_request_id"))
        .where(F.col("completed_at") <= F.col("received_at"))
        .where(payload_hash() == F.col("request_hash"))
        .select("request_id", "idempotency_key", "order_no", "response_body")
    )


def label_outcomes(checked_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``outcome``, ``http_status``, ``winner_request_id`` and ``request_hash`` to distinct checked requests.

    The winning request for a key is its ledger record, regardless of timestamp, or else its first accepted request.
    """
    is_accepted_with_key = F.col("accepted") & F.col("idempotency_key").isNotNull()
    ensure_checkpoint_dir(checked_requests.sparkSession)
    requests = checked_requests.select(
        "request_id",
        "idempotency_key",
        "accepted",
        "received_at",
        "completed_at",
        F.when(is_accepted_with_key, payload_hash()).alias("request_hash"),
    ).checkpoint()

    request_struct = F.struct(
        "received_at", "request_id", "request_hash", "completed_at"
    )
    winners = (
        requests.where(is_accepted_with_key)
        .groupBy("idempotency_key")
        .agg(F.min(request_struct).alias("first"))
        .join(
            ledger.select("idempotency_key", request_struct.alias("recorded")),
            "idempotency_key",
            "left",
        )
        .select("idempotency_key", F.coalesce("recorded", "first").alias("winner"))
    )

    outcome = (
        F.when(~F.col("accepted"), "REJECTED")
        .when(
            F.col("idempotency_key").isNull()
            | (F.col("request_id") == F.col("winner.request_id")),
            "CREATED",
        )
        .when(F.col("request_hash") != F.col("winner.request_hash"), "KEY_REUSED")
        .when(F.col("winner.completed_at") <= F.col("received_at"), "REPLAYED")
        .otherwise("IN_PROGRESS")
    )
    status_cases = [
        F.when(F.col("outcome") == name, status)
        for name, status in OUTCOME_STATUSES.items()
    ]
    return (
        salted_join(requests, winners, ["idempotency_key"], "left")
        .withColumn("outcome", outcome)
        .withColumn("http_status", F.coalesce(*status_cases, F.lit(REJECTED_STATUS)))
        .withColumn(
            "winner_request_id", F.when(F.col("accepted"), F.col("winner.request_id"))
        )
        .drop("accepted", "winner")
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every request as created, replayed, in progress, key reused or rejected."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(
        f"{data_dir}/idempotency_record.parquet"
    )

    checked_requests = (
        check_requests(requests)
        .select("idempotency_key", "accepted", *ATTEMPT_COLUMNS)
        .distinct()
    )
    outcomes = label_outcomes(checked_requests, ledger)
    return outcomes.select(
        "request_id", "idempotency_key", "outcome", "http_status", "winner_request_id"
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate charges and overcharged amount per key and currency if idempotency were not enforced."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    charges = (
        check_requests(requests.where(F.col("idempotency_key").isNotNull()))
        .where(F.col("accepted"))
        .select("idempotency_key", "currency", "received_at", "request_id", "amount")
        .distinct()
    )
    payments = charges.groupBy("idempotency_key", "currency").agg(
        F.count("*").alias("rows_written"),
        F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_charged"),
        F.min_by("amount", F.struct("received_at", "request_id")).alias("amount_due"),
    )
    return payments.select(
        "idempotency_key",
        "currency",
        "rows_written",
        "total_charged",
        (F.col("rows_written") - 1).alias("duplicate_charges"),
        (F.col("total_charged") - F.col("amount_due")).alias("overcharged"),
        F.when(F.col("rows_written") == 1, "IDEMPOTENT")
        .otherwise("DUPLICATED")
        .alias("verdict"),
    )


def key_scope_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys used by multiple merchants, where the first merchant's payment blocks the others' requests."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    ensure_checkpoint_dir(spark)
    key_usage = (
        check_requests(requests.where(F.col("idempotency_key").isNotNull()))
        .where(F.col("accepted"))
        .select("idempotency_key", "merchant_id", "received_at", "request_id")
        .distinct()
        .groupBy("idempotency_key", "merchant_id")
        .agg(
            F.count("*").alias("requests"),
            F.min(F.struct("received_at", "request_id")).alias("first"),
        )
        .checkpoint()
    )
    shared_keys = (
        key_usage.groupBy("idempotency_key")
        .agg(
            F.count("*").alias("merchants"),
            F.min_by("merchant_id", "first").alias("owner"),
        )
        .where(F.col("merchants") > 1)
    )

    is_blocked = F.col("merchant_id") != F.col("owner")
    return (
        salted_join(key_usage, shared_keys, ["idempotency_key"])
        .groupBy("idempotency_key", "merchants")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("owner").alias("owner_merchant_id"),
            F.sum(F.when(is_blocked, F.col("requests"))).alias("blocked_requests"),
            F.min(F.when(is_blocked, F.col("first.received_at"))).alias(
                "first_blocked_at"
            ),
        )
    )


def retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry behavior per merchant: key usage, retry counts, retry intervals and longest retry duration.

    A payment is one merchant's accepted requests with the same key. Every request after the first is a retry.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    accepted = (
        check_requests(requests)
        .where(F.col("accepted"))
        .select(
            "merchant_id",
            "idempotency_key",
            F.unix_micros("received_at").alias("received_us"),
            "request_id",
        )
        .distinct()
    )
    attempts = with_previous_row(
        accepted, ["merchant_id", "idempotency_key"], ["received_us", "request_id"]
    )
    has_key = F.col("idempotency_key").isNotNull()

    payment_stats = (
        attempts.groupBy("merchant_id", "idempotency_key")
        .agg(
            F.count("*").alias("attempts"),
            ((F.max("received_us") - F.min("received_us")) / 1000).alias("span_ms"),
        )
        .groupBy("merchant_id")
        .agg(
            F.sum(F.when(has_key, 0).otherwise(F.col("attempts"))).alias(
                "keyless_requests"
            ),
            F.count_if(has_key).alias("payments"),
            F.count_if(has_key & (F.col("attempts") > 1)).alias("retried_payments"),
            F.sum(F.when(has_key, F.col("attempts") - 1).otherwise(0)).alias("retries"),
            F.max(F.when(has_key, F.col("attempts"))).alias("max_attempts"),
            F.max(F.when(has_key, F.col("span_ms"))).alias("max_span_ms"),
        )
    )

    gap_histogram = (
        attempts.where(has_key & F.col("previous").isNotNull())
        .groupBy(
            "merchant_id",
            ((F.col("received_us") - F.col("previous.received_us")) / 1000).alias(
                "gap_ms"
            ),
        )
        .count()
    )
    gap_percentiles = (
        with_running_sums(
            gap_histogram, ["merchant_id"], ["gap_ms"], rank=F.col("count")
        )
        .groupBy("merchant_id")
        .agg(
            exact_percentile("gap_ms", "rank", 0.5).alias("median_gap_ms"),
            exact_percentile("gap_ms", "rank", 0.95).alias("p95_gap_ms"),
        )
    )
    return payment_stats.join(gap_percentiles, "merchant_id", "left")


def key_expiry_comparison(
    spark: SparkSession,
    data_dir: str,
    lifetimes: Sequence[int] = (60, 3600, 86_400, 604_800),
) -> DataFrame:
    """Compute the duplicate charges that a key cache would allow for each TTL in ``lifetimes``, in seconds.

    Every accepted request resets its key's TTL. A retry that arrives after the key has expired is treated as new and
    charged again. The result has one row per TTL and currency that has keyed requests.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")

    # A key cannot expire within a time bucket of the shortest TTL, so only a bucket's first request can be charged again.
    # Duplicate rows affect neither that request nor the bucket's last timestamp, so no deduplication is needed.
    time_buckets = (
        check_requests(requests.where(F.col("idempotency_key").isNotNull()))
        .where(F.col("accepted"))
        .groupBy(
            "idempotency_key",
            F.floor(F.unix_seconds("received_at") / min(lifetimes)).alias("slot"),
        )
        .agg(
            F.min(F.struct("received_at", "request_id", "amount", "currency")).alias(
                "first"
            ),
            F.max("received_at").alias("last_at"),
        )
    )
    last_used_at = F.lag("last_at").over(
        Window.partitionBy("idempotency_key").orderBy("slot")
    )
    is_expired = F.col("idle_seconds") > F.col("lifetime_seconds")
    return (
        time_buckets.withColumn(
            "idle_seconds",
            (F.unix_micros("first.received_at") - F.unix_micros(last_used_at))
            / 1_000_000,
        )
        .withColumn("lifetime_seconds", F.explode(F.lit(sorted(set(lifetimes)))))
        .groupBy("lifetime_seconds", "first.currency")
        .agg(
            F.count_if(is_expired).alias("duplicate_charges"),
            F.sum(
                F.when(is_expired, F.col("first.amount"))
                .otherwise(0)
                .cast(MONEY_TOTAL_TYPE)
            ).alias("overcharged"),
        )
    )


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger records whose order is missing or shared, or whose hash or response does not match the order."""
    ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(
        f"{data_dir}/idempotency_record.parquet"
    )
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")

    records = with_parsed_json(ledger, F.col("response_body"), "orderNo variant")
    response_order_no = F.col("json.orderNo")
    order_no_matches = (F.schema_of_variant(response_order_no) == "STRING") & (
        response_order_no.cast("string") == F.col("order_no")
    )
    records = records.select(
        "idempotency_key",
        "order_no",
        "request_hash",
        order_no_matches.alias("names_its_order"),
    )

    ledger_orders = (
        ledger.groupBy("order_no")
        .agg(F.count("*").alias("record_count"))
        .join(orders, "order_no", "left")
        .select(
            "order_no",
            "record_count",
            F.when(F.col("id").isNotNull(), payload_hash()).alias("order_hash"),
        )
    )
    findings = F.array(
        F.when(F.col("order_hash").isNull(), "NO_ORDER"),
        F.when(F.col("record_count") > 1, "SHARED_ORDER"),
        F.when(F.col("order_hash") != F.col("request_hash"), "HASH_MISMATCH"),
        F.when(~F.col("names_its_order").eqNullSafe(True), "BAD_RESPONSE"),
    )
    return (
        salted_join(records, ledger_orders, ["order_no"], sample_from=ledger)
        .select("idempotency_key", F.explode(findings).alias("finding"), "order_no")
        .where(F.col("finding").isNotNull())
    )


def payment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger record with its retry count, order, status callbacks and statement totals.

    Each source is first reduced to one row per join key to avoid join fan-out.
    """
    ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(
        f"{data_dir}/idempotency_record.parquet"
    )
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    retry_counts = (
        requests.select("idempotency_key", "request_id", F.lit(False).alias("won_key"))
        .unionByName(
            ledger.select("idempotency_key", "request_id", F.lit(True).alias("won_key"))
        )
        .groupBy("idempotency_key", "request_id")
        .agg(F.bool_or("won_key").alias("won_key"))
        .groupBy("idempotency_key")
        .agg(F.count_if(~F.col("won_key")).alias("retry_count"))
    )
    callback_stats = events.groupBy("order_no").agg(
        F.count_distinct("event_id").alias("event_count"),
        F.max("event_at").alias("last_event_at"),
    )
    line_counts = lines.groupBy("channel_ref").agg(F.count("*").alias("line_count"))
    settlements = (
        lines.where(F.col("status") == "SUCCESS")
        .groupBy("channel_ref", "currency")
        .agg(F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("settled_amount"))
    )

    ledger_order_numbers = ledger.select("order_no").distinct()
    ledger_orders = orders.select(
        "order_no", "status", "amount", "currency", "channel_ref"
    )
    ledger_orders = ledger_orders.join(ledger_order_numbers, "order_no", "left_semi")
    ledger_orders = salted_join(
        ledger_orders, line_counts, ["channel_ref"], "left", sample_from=orders
    )
    ledger_orders = salted_join(
        ledger_orders,
        settlements,
        ["channel_ref", "currency"],
        "left",
        sample_from=orders,
    )
    order_details = ledger_order_numbers.join(callback_stats, "order_no", "left").join(
        ledger_orders, "order_no", "left"
    )

    records = ledger.select("idempotency_key", "order_no").join(
        retry_counts, "idempotency_key", "left"
    )
    return salted_join(
        records, order_details, ["order_no"], "left", sample_from=ledger
    ).select(
        "idempotency_key",
        "order_no",
        F.zeroifnull("retry_count").alias("retry_count"),
        F.zeroifnull("event_count").alias("event_count"),
        "last_event_at",
        "status",
        "amount",
        "currency",
        "channel_ref",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("settled_amount").alias("settled_amount"),
    )
