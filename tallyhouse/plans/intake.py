"""Order intake: turn captured requests into stored orders and public responses.

Without a ledger, the idempotency key is ignored and every retry charges the payer again. With a ledger, retries are
deduplicated into a single order. Both modes are safe to rerun, because each order stores its originating request id.
"""

from collections.abc import Collection
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.functions.payments import (
    RESPONSE_FIELDS,
    DEFAULT_SECRET,
    business_date,
    order_number,
    payload_hash,
    response_json,
)
from tallyhouse.operators.screens import prefilter_by_keys
from tallyhouse.plans.idempotency import (
    ATTEMPT_COLUMNS,
    deduplicate_retries,
    exclude_used_keys,
)
from tallyhouse.plans.order_table import (
    create_order_table,
    open_order_table,
    enforce_constraints,
)
from tallyhouse.plans.validation import check_requests
from tallyhouse.sources.files import (
    UNIQUE_ATTEMPT_OPTIONS,
    ZSTD_OPTIONS,
    HighWaterMark,
    CompletionMarker,
    read_partitions,
)
from tallyhouse.sources.indexes import BROADCAST_KEYS, ORDER_NUMBER_INDEX
from tallyhouse.sources.schemas import (
    LEDGER_RECORD_SCHEMA,
    ORDER,
    REQUEST,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import (
    ORDER_WRITE_OPTIONS,
    validate_file_schemas,
    parse_partition_date,
    compute_partition_versions,
    ensure_checkpoint_dir,
    new_work_dir,
    read_validated,
    staged_rewrite,
    exclude_dates,
)


def assign_ids_by_arrival(requests: DataFrame, last_id: int) -> DataFrame:
    """Sort distinct requests by arrival time and add a consecutive ``id``, starting after ``last_id``.

    A global window would run in a single task. Instead, each sorted partition numbers its own rows and is then offset
    by the row count of the preceding partitions. The checkpoint keeps the ids stable if an executor is lost.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    sorted_requests = (
        requests.orderBy("received_at", "request_id")
        .withColumns(
            {
                "partition": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )

    # Only one row per partition is collected to the driver.
    partition_stats = (
        sorted_requests.groupBy("partition")
        .agg(F.count("*"), F.max("serial"))
        .collect()
    )
    offsets = np.zeros(
        max((row.partition for row in partition_stats), default=0) + 1, np.int64
    )
    for partition_id, row_count, max_serial in sorted(partition_stats):
        last_id += row_count
        offsets[partition_id] = last_id - max_serial
    return sorted_requests.select(
        *requests.columns,
        (F.col("serial") + F.lit(offsets)[F.col("partition")]).alias("id"),
    )


def build_new_orders(
    accepted: DataFrame, last_id: int, zone: str, secret: str
) -> DataFrame:
    """Build an ``INIT`` order for each distinct accepted request, with ids in arrival order after ``last_id``.

    Orders use the request time rather than the processing time, so a backfill lands on the correct business date. If a
    request has an idempotency key, its order also carries the payload hash and response body for the ledger. The result
    is evenly range-partitioned by time, so it can be written by date without another shuffle.
    """
    has_idempotency_key = F.col("idempotency_key").isNotNull()
    return (
        assign_ids_by_arrival(
            accepted.select("idempotency_key", *ATTEMPT_COLUMNS), last_id
        )
        .withColumns(
            {
                "order_no": order_number(secret),
                "status": F.lit("INIT"),
                "channel_ref": F.lit(None).cast("string"),
                "created_at": F.col("received_at"),
                "updated_at": F.col("received_at"),
                "business_date": business_date("received_at", zone),
            }
        )
        .withColumn("request_hash", F.when(has_idempotency_key, payload_hash()))
        .withColumn("response_body", F.when(has_idempotency_key, response_json()))
        .select(*STORED_ORDER_SCHEMA.names)
    )


def resume_intake(table_path: str, ledger_path: str | None, spark: SparkSession) -> int:
    """Recover from an interrupted intake and return the highest id ever assigned.

    A high-water mark stores the id up to which intake is complete, including the ledger. Only date partitions that any
    job has written since the last intake started are scanned for higher ids, so no other data file is opened. The table
    and ledger are created empty if they do not exist.
    """
    spark.createDataFrame([], STORED_ORDER_SCHEMA).write.mode("ignore").partitionBy(
        "business_date"
    ).parquet(table_path)
    open_order_table(spark, table_path)
    high_water_mark = HighWaterMark(spark, f"{table_path}/_intake").read()
    start_marker = CompletionMarker(spark, f"{table_path}/_intake_start")
    previous_state = start_marker.read()
    if not previous_state or previous_state["bookmark"] > high_water_mark:
        previous_state = {"last_id": 0, "versions": {}}

    orders = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path)
    files = orders.inputFiles()
    versions = compute_partition_versions(files)
    unchanged_dates = {
        day for day, _ in versions.items() & previous_state["versions"].items()
    }
    validate_file_schemas(
        spark,
        [
            file
            for file in files
            if str(parse_partition_date(file)) not in unchanged_dates
        ],
        STORED_ORDER_SCHEMA,
    )
    newer_orders = exclude_dates(orders, "business_date", unchanged_dates).where(
        F.col("id") > high_water_mark
    )
    max_newer_id, newer_key_count = newer_orders.agg(
        F.max("id"), F.count("idempotency_key")
    ).first()
    last_id = max(max_newer_id or high_water_mark, previous_state["last_id"])

    if ledger_path:
        spark.createDataFrame([], LEDGER_RECORD_SCHEMA).write.mode("ignore").parquet(
            ledger_path
        )
    if ledger_path and newer_key_count:
        missing_records = (
            exclude_used_keys(
                newer_orders.where(F.col("idempotency_key").isNotNull()), ledger_path
            )
            .withColumnRenamed("created_at", "received_at")
            .select(*LEDGER_RECORD_SCHEMA.names)
        )
        missing_records.write.mode("append").options(
            **UNIQUE_ATTEMPT_OPTIONS, **ZSTD_OPTIONS
        ).parquet(ledger_path)
    if ledger_path or not newer_key_count:
        start_marker.write(
            {"bookmark": high_water_mark, "last_id": last_id, "versions": versions}
        )
    return last_id


def read_orders_for_dates(
    spark: SparkSession, table_path: str, dates: Collection[date]
) -> DataFrame:
    """Read the stored orders for the given business dates, listing and validating only those partitions' files."""
    orders = read_partitions(
        spark, table_path, STORED_ORDER_SCHEMA, "business_date", dates
    )
    validate_file_schemas(spark, orders.inputFiles(), STORED_ORDER_SCHEMA)
    return orders


def append_payments(
    payments: DataFrame,
    existing_orders: DataFrame,
    last_id: int,
    table_path: str,
    ledger_path: str | None,
    zone: str,
    secret: str,
) -> tuple[DataFrame, int]:
    """Append an order per unprocessed payment and a ledger record per key. Return the new orders and the last id.

    ``existing_orders`` holds the stored orders for the payments' business dates. An order's date is derived from its
    request time, so only those dates can contain already processed requests. New order numbers are checked for
    uniqueness across all dates using the index, and any collision fails the whole batch.

    Orders are staged with their ids before being appended, and each row contains the fields of its ledger record. After
    a failure at any point, ``resume_intake`` therefore produces the same tables as an uninterrupted run.
    """
    processed_ids = existing_orders.select("request_id").dropna()
    processed_ids = (
        processed_ids
        if processed_ids.count() > BROADCAST_KEYS
        else F.broadcast(processed_ids)
    )
    new_payments = payments.join(processed_ids, "request_id", "left_anti")
    orders = build_new_orders(new_payments, last_id, zone, secret)
    write_metrics = Observation()

    def validate_orders(df: DataFrame) -> None:
        enforce_constraints(df, ["order_no"], ORDER_NUMBER_INDEX.find(df, table_path))

    with staged_rewrite(
        orders, table_path, "business_date", None, validate_orders
    ) as staged_orders:
        (
            staged_orders.observe(
                write_metrics,
                F.count("*").alias("orders"),
                F.count("idempotency_key").alias("keys"),
            )
            .sortWithinPartitions("business_date", "id")
            .write.mode("append")
            .options(**UNIQUE_ATTEMPT_OPTIONS, **ORDER_WRITE_OPTIONS)
            .partitionBy("business_date")
            .parquet(table_path)
        )
        if write_metrics.get["keys"]:
            records = staged_orders.where(
                F.col("idempotency_key").isNotNull()
            ).withColumnRenamed("created_at", "received_at")
            records = records.select(*LEDGER_RECORD_SCHEMA.names)
            records.write.mode("append").options(
                **UNIQUE_ATTEMPT_OPTIONS, **ZSTD_OPTIONS
            ).parquet(ledger_path)

    last_id += write_metrics.get["orders"]
    HighWaterMark(payments.sparkSession, f"{table_path}/_intake").move_to(last_id)
    return orders, last_id


def store_orders(
    accepted: DataFrame,
    table_path: str,
    zone: str,
    ledger_path: str | None,
    secret: str,
) -> DataFrame:
    """Append orders for the accepted requests and return them, along with any already stored for those requests.

    Duplicate requests count once. Keyed duplicates are dropped together with retries, which avoids an extra shuffle.
    Only the order partitions and index buckets that the batch touches are read.
    """
    spark = accepted.sparkSession
    last_id = resume_intake(table_path, ledger_path, spark)
    [dates] = accepted.agg(F.collect_set(business_date("received_at", zone))).first()
    existing_orders = read_orders_for_dates(spark, table_path, dates).where(
        F.col("id") <= last_id
    )

    if ledger_path:
        keyless = accepted.where(F.col("idempotency_key").isNull()).distinct()
        keyed = accepted.where(F.col("idempotency_key").isNotNull())
        first_attempts = exclude_used_keys(
            deduplicate_retries(keyed, all_keyed=True), ledger_path, keys_from=keyed
        )
        payments = first_attempts.unionByName(keyless, allowMissingColumns=True)
    else:
        payments = accepted.distinct().withColumn(
            "idempotency_key", F.lit(None).cast("string")
        )

    new_orders, _ = append_payments(
        payments, existing_orders, last_id, table_path, ledger_path, zone, secret
    )
    orders_with_request_id = existing_orders.dropna(subset="request_id")
    candidate_ids = prefilter_by_keys(
        accepted.select("request_id"), orders_with_request_id, ["request_id"]
    ).distinct()
    return new_orders.unionByName(
        orders_with_request_id.join(candidate_ids, "request_id", "left_semi")
    )


def take_in_requests(
    spark: SparkSession,
    requests_path: str,
    table_path: str,
    output_dir: str,
    zone: str,
    ledger_path: str | None = None,
    *,
    secret: str,
) -> None:
    """Validate a batch of requests and store their orders, one per idempotency key if a ledger is given.

    Invalid requests are written to ``rejected`` with all their error codes. Each order's response is written to
    ``responses`` as gzipped JSON lines. The ``secret`` makes the order numbers unguessable.
    """
    requests = read_validated(spark, requests_path, REQUEST)
    checked = check_requests(requests).drop("amount_text").persist()

    rejected = (
        checked.where(~F.col("accepted")).select(*REQUEST.names, "errors").distinct()
    )
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/rejected")

    orders = store_orders(
        checked.where(F.col("accepted")), table_path, zone, ledger_path, secret
    )

    # Always report INIT so that a rerun writes the same responses, even if an order's status has since changed.
    responses = orders.withColumn("status", F.lit("INIT")).select(response_json())
    responses.write.mode("overwrite").option("compression", "gzip").text(
        f"{output_dir}/responses"
    )
    checked.unpersist()


def order_intake(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Ingest requests into a working copy of the order table, ignoring idempotency keys, and return the new orders."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    take_in_requests(
        spark,
        f"{data_dir}/payment_request.parquet",
        table_path,
        work_dir,
        zone,
        secret=DEFAULT_SECRET,
    )

    orders = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path)
    return orders.where(F.col("request_id").isNotNull()).select(
        "request_id", *ORDER.names, "business_date"
    )


def idempotent_order_intake(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Ingest requests into working copies of the order table and the ledger, and return the new orders."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    ledger_path = f"{work_dir}/ledger"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    read_validated(
        spark, f"{data_dir}/idempotency_record.parquet", LEDGER_RECORD_SCHEMA
    ).write.parquet(ledger_path)
    requests_path = f"{data_dir}/payment_request.parquet"
    take_in_requests(
        spark,
        requests_path,
        table_path,
        work_dir,
        zone,
        ledger_path,
        secret=DEFAULT_SECRET,
    )

    orders = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path)
    return orders.where(F.col("request_id").isNotNull()).select(
        "request_id",
        "idempotency_key",
        "request_hash",
        "id",
        "order_no",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "created_at",
        "business_date",
    )


def create_orders(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    secret: str = DEFAULT_SECRET,
) -> DataFrame:
    """Preview the orders that intake without a ledger would add, with request id and key, without storing them."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    stored_orders = spark.read.schema(ORDER).parquet(
        f"{data_dir}/payment_order.parquet"
    )

    accepted = (
        check_requests(requests)
        .where(F.col("accepted"))
        .select("idempotency_key", *ATTEMPT_COLUMNS)
        .distinct()
    )
    last_id = stored_orders.agg(F.max("id")).first()[0] or 0
    orders = build_new_orders(accepted, last_id, zone, secret)
    return orders.select("request_id", "idempotency_key", *ORDER.names, "business_date")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted request the id that intake would use, in arrival order after the highest stored id."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    stored_orders = spark.read.schema(ORDER).parquet(
        f"{data_dir}/payment_order.parquet"
    )

    accepted = (
        check_requests(requests)
        .where(F.col("accepted"))
        .select("request_id", "received_at")
        .distinct()
    )
    return assign_ids_by_arrival(
        accepted, last_id=stored_orders.agg(F.max("id")).first()[0] or 0
    )


def assign_order_numbers(
    spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET
) -> DataFrame:
    """Assign each accepted request the public order number that intake would generate with the same secret."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    accepted = (
        check_requests(requests)
        .where(F.col("accepted"))
        .select("request_id", "received_at")
        .distinct()
    )
    return accepted.select("request_id", order_number(secret).alias("order_no"))


def order_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's public response fields as typed columns, aliased to their API names."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    return orders.select(
        *[
            F.col(column).alias(field_name)
            for field_name, column in RESPONSE_FIELDS.items()
        ]
    )


def export_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the public response of every order to ``responses`` as JSON lines, and return the lines as written."""
    export_path = f"{output_dir or new_work_dir(spark)}/responses"
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    orders.select(response_json()).write.mode("overwrite").text(export_path)

    exported = spark.read.text(export_path).withColumnRenamed("value", "response_json")
    return exported.select(
        F.get_json_object("response_json", "$.orderNo").alias("order_no"),
        "response_json",
    )
