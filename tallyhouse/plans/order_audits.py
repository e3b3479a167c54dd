"""Audits, control totals and anomaly checks for the order table.

Amounts are summed as exact decimals, separately for each currency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE, FINAL_STATUSES, TEST_MERCHANTS
from tallyhouse.functions.payments import business_date
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.operators.ordered import with_previous_row, with_running_sums
from tallyhouse.sources.schemas import MONEY_TOTAL_TYPE, ORDER, STATEMENT_LINE_SCHEMA


def charge_audit(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("merchant_id", "currency"),
    merchants: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row count, distinct order count, total charged, and first and last insert times for each group.

    Pass only the load-test merchant and an empty ``by`` to get a single-row audit of a load test.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    if merchants is not None:
        orders = orders.where(F.col("merchant_id").isin(list(merchants)))
    return orders.groupBy(*by).agg(
        F.count("*").alias("rows_written"),
        F.count_distinct("order_no").alias("distinct_orders"),
        F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_charged"),
        F.min("created_at").alias("first_insert"),
        F.max("created_at").alias("last_insert"),
    )


def order_count(
    spark: SparkSession, data_dir: str, expected: Sequence[str] = TEST_MERCHANTS
) -> DataFrame:
    """Count orders per merchant. Expected merchants with no orders are included with a count of 0."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    expected_merchants = spark.tvf.explode(F.lit(list(expected))).toDF("merchant_id")
    return (
        orders.unionByName(expected_merchants, allowMissingColumns=True)
        .groupBy("merchant_id")
        .agg(F.count("id").alias("order_count"))
    )


def total_charged(
    spark: SparkSession, data_dir: str, expected: Sequence[str] = TEST_MERCHANTS
) -> DataFrame:
    """Sum charges per merchant and currency. Expected merchants with no orders are included with a total of 0."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    expected_merchants = spark.tvf.explode(F.lit(sorted(set(expected)))).toDF(
        "merchant_id"
    )
    return (
        orders.groupBy("merchant_id", "currency")
        .agg(F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_charged"))
        .join(expected_merchants, "merchant_id", "full")
        .withColumn("total_charged", F.zeroifnull("total_charged"))
    )


def with_business_date(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Add each order's business date and flag the orders where it differs from the UTC date."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    dated_orders = orders.select(
        *ORDER.names, business_date("created_at", zone).alias("business_date")
    )
    return dated_orders.withColumn(
        "differs_from_utc", F.col("business_date") != business_date("created_at", "UTC")
    )


def business_day_totals(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute control totals per business day and currency, with each day's start and end timestamps."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    amount = F.col("amount").cast(MONEY_TOTAL_TYPE)
    is_success = F.col("status") == "SUCCESS"

    # With daylight saving time a day has 23, 24 or 25 hours, so resolve both boundaries in the time zone.
    midnight_suffix = F.lit(f" 00:00:00 {zone}")
    totals = orders.groupBy(
        business_date("created_at", zone).alias("business_date"), "currency"
    ).agg(
        F.count("*").alias("order_count"),
        F.sum(amount).alias("total_amount"),
        F.count_if(is_success).alias("success_count"),
        F.sum(F.when(is_success, amount).otherwise(0)).alias("success_amount"),
    )
    return totals.select(
        "business_date",
        "currency",
        F.to_timestamp(F.concat("business_date", midnight_suffix)).alias("day_start"),
        F.to_timestamp(F.concat(F.date_add("business_date", 1), midnight_suffix)).alias(
            "day_end"
        ),
        "order_count",
        "total_amount",
        "success_count",
        "success_amount",
    )


def merchant_volume_rollup(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Report weekly volume, settled amount and success rate per non-test merchant, with subtotals in each currency."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    status = F.col("status")
    metrics = {
        "order_count": F.count("*"),
        "success_count": F.count_if(status == "SUCCESS"),
        "failed_count": F.count_if(status == "FAILED"),
        "open_count": F.count_if(~status.isin(FINAL_STATUSES)),
        "success_amount": F.sum(
            F.when(status == "SUCCESS", F.col("amount"))
            .otherwise(0)
            .cast(MONEY_TOTAL_TYPE)
        ),
    }

    # Grouping sets replicate each input row once per set, so pre-aggregate to the finest grain first.
    weekly_totals = (
        orders.where(~F.col("merchant_id").isin(*TEST_MERCHANTS))
        .groupBy(
            "currency",
            "merchant_id",
            F.trunc(business_date("created_at", zone), "week").alias("week_start"),
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    keys = ["currency", "merchant_id", "week_start"]
    by_merchant = F.grouping("merchant_id") == 0
    by_week = F.grouping("week_start") == 0
    grain = (
        F.when(by_merchant & by_week, "MERCHANT_WEEK")
        .when(by_merchant, "MERCHANT")
        .when(by_week, "WEEK")
        .otherwise("CURRENCY")
    )
    return (
        weekly_totals.groupingSets(
            [
                keys,
                ["currency", "merchant_id"],
                ["currency", "week_start"],
                ["currency"],
            ],
            *keys,
        )
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in metrics])
        .select("grain", *keys, *metrics)
        .withColumn(
            "success_rate",
            F.try_divide(
                "success_count", F.col("success_count") + F.col("failed_count")
            ),
        )
    )


def audit_sample(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Draw a deterministic monetary-unit sample of the successful orders.

    Sampling points are evenly spaced over each currency's running total in id order, so selection probability grows
    with the amount and an order at least as large as the sampling interval is always selected.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    successful_orders = orders.where(F.col("status") == "SUCCESS").select(
        "id", "order_no", "merchant_id", "currency", "amount"
    )
    running_totals = with_running_sums(
        successful_orders,
        ["currency"],
        ["id"],
        running_total=F.col("amount").cast(MONEY_TOTAL_TYPE),
    )

    # Use integer division: decimal division rounds, which could assign a sampling point to an adjacent order.
    def count_points_up_to(cumulative_amount: Column) -> Column:
        return F.call_function(
            "div", cumulative_amount * points, F.col("last_running_total")
        )

    hits = count_points_up_to(F.col("running_total")) - count_points_up_to(
        F.col("running_total") - F.col("amount")
    )
    return (
        running_totals.withColumn("hits", hits.cast("int"))
        .where(F.col("hits") > 0)
        .drop("last_running_total")
    )


def suspected_duplicate_orders(
    spark: SparkSession, data_dir: str, pause_seconds: int = 60
) -> DataFrame:
    """Find likely double charges: bursts of same merchant, amount and currency with no gap over ``pause_seconds``."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    payment_keys = ["merchant_id", "amount", "currency"]

    # A time bucket of pause_seconds cannot contain two bursts. The window sees one row per bucket, even for a hot key.
    time_buckets = (
        orders.where(F.col("status") != "FAILED")
        .groupBy(
            *payment_keys,
            F.floor(F.unix_seconds("created_at") / pause_seconds).alias("slot"),
        )
        .agg(
            F.min(F.struct("created_at", "id")).alias("first"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("order_count"),
        )
    )
    bucket_window = Window.partitionBy(*payment_keys).orderBy("slot")
    gap_us = F.unix_micros("first.created_at") - F.unix_micros(
        F.lag("last_at").over(bucket_window)
    )
    bursts = (
        time_buckets.withColumn("starts_burst", gap_us > pause_seconds * 1_000_000)
        .withColumn("burst", F.count_if("starts_burst").over(bucket_window))
        .groupBy(*payment_keys, "burst")
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("order_count").alias("order_count"),
        )
    )
    return bursts.where(F.col("order_count") > 1).select(
        F.col("first.id").alias("first_order_id"),
        *payment_keys,
        F.col("first.created_at").alias("first_at"),
        "last_at",
        "order_count",
        (F.col("amount") * (F.col("order_count") - 1))
        .cast(MONEY_TOTAL_TYPE)
        .alias("overcharged"),
    )


def duplicate_charge_refunds(
    spark: SparkSession, data_dir: str, pause_seconds: int = 60
) -> DataFrame:
    """List each suspected duplicate (every order in a burst except the first) with a recommended action.

    The action depends on the amount the channel settled under the order's ref, net of reversals. A positive amount
    calls for a refund, unless other orders share the ref and the amount cannot be attributed to a single order.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    payment_keys = ["merchant_id", "amount", "currency"]
    settlement_keys = ["channel_ref", "currency"]
    charges = orders.where(F.col("status") != "FAILED").select(
        "id", "order_no", *payment_keys, "channel_ref", "created_at"
    )
    gap_us = F.unix_micros("created_at") - F.unix_micros("previous.created_at")
    duplicates = with_previous_row(charges, payment_keys, ["created_at", "id"]).where(
        gap_us <= pause_seconds * 1_000_000
    )

    settled_totals = (
        lines.where(F.col("status") == "SUCCESS")
        .groupBy(*settlement_keys)
        .agg(F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("settled_amount"))
        .join(
            orders.groupBy(*settlement_keys).agg(F.count("*").alias("holders")),
            settlement_keys,
        )
    )
    action = (
        F.when(F.col("settled_amount").isNull(), "NOT_SETTLED")
        .when(F.col("holders") > 1, "INVESTIGATE")
        .when(F.col("settled_amount") > 0, "REFUND")
        .otherwise("ALREADY_REVERSED")
    )
    return salted_join(
        duplicates, settled_totals, settlement_keys, "left", sample_from=orders
    ).select(
        "id",
        "order_no",
        *payment_keys,
        F.col("previous.id").alias("repeats_id"),
        F.zeroifnull("settled_amount").alias("settled_amount"),
        action.alias("action"),
    )


def id_sequence_audit(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    tolerated_us: int = 1_000_000,
) -> DataFrame:
    """Find gaps in the id sequence, and orders whose timestamp or business date precedes the previous order's."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    backwards_us = F.unix_micros("previous.created_at") - F.unix_micros("created_at")
    return (
        with_previous_row(orders.select("id", "created_at"), [], ["id", "created_at"])
        .where(F.col("previous").isNotNull())
        .select(
            "id",
            F.col("previous.id").alias("previous_id"),
            (F.col("id") - F.col("previous.id") - 1).alias("missing_ids"),
            F.greatest(backwards_us, F.lit(0)).alias("backwards_us"),
            (
                business_date("created_at", zone)
                < business_date("previous.created_at", zone)
            ).alias("earlier_day"),
        )
        .where(
            (F.col("missing_ids") > 0)
            | (F.col("backwards_us") > tolerated_us)
            | F.col("earlier_day")
        )
    )
