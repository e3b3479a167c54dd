"""Reports on reconciliation discrepancies by merchant, age, amount and cause."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.functions.payments import business_date, start_of_day
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.plans.reconciliation import match_items, pair_across_midnight
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS
from tallyhouse.sources.schemas import MONEY_TOTAL_TYPE, ORDER, STATEMENT_LINE_SCHEMA
from tallyhouse.sources.storage import validate_schema, new_work_dir

RECONCILED_RESULTS = ["MATCHED", "TIMING_DIFFERENCE"]
MONEY_DISCREPANCIES = [
    "AMOUNT_MISMATCH",
    "MISSING_IN_LOCAL",
    "MISSING_IN_CHANNEL",
    "DUPLICATE_IN_LOCAL",
    "DUPLICATE_IN_CHANNEL",
]
CANDIDATE_ZONES = ("UTC", "America/Toronto", "America/Vancouver", "Europe/London")

OPEN_ITEM_SCHEMA = """channel_ref string, currency string, opened_on date, cleared_on date, opening_balance decimal(38,4),
    last_balance decimal(38,4)"""
REGISTER_STEP_SCHEMA = "step int, through date"


def merchant_reconciliation(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Summarize reconciled and disputed order counts and amounts per merchant and currency."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )

    is_reconciled = F.col("result").isin(RECONCILED_RESULTS)
    is_not_expected = F.col("result") == "NOT_EXPECTED"
    is_disputed = ~is_reconciled & ~is_not_expected
    amount = F.col("local_amount").cast(MONEY_TOTAL_TYPE)
    return (
        pair_across_midnight(items)
        .where(F.col("order_id").isNotNull())
        .groupBy("merchant_id", F.col("local_currency").alias("currency"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_reconciled).alias("agreed_count"),
            F.count_if(is_not_expected).alias("not_expected_count"),
            F.count_if(is_disputed).alias("disputed_count"),
            F.sum(
                F.when(
                    is_reconciled & (F.col("local_status") == "SUCCESS"), amount
                ).otherwise(0)
            ).alias("agreed_amount"),
            F.sum(F.when(is_disputed, amount).otherwise(0)).alias("disputed_amount"),
        )
        .withColumn("dispute_rate", F.col("disputed_count") / F.col("order_count"))
    )


def discrepancy_aging(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Bucket open discrepancies by age as of the latest statement date, excluding timing differences."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )

    age = F.col("age_days")
    age_band = (
        F.when(age > 30, "OVER_30")
        .when(age > 7, "8_TO_30")
        .when(age > 1, "2_TO_7")
        .otherwise("UP_TO_1")
    )
    return (
        pair_across_midnight(items)
        .where(~F.col("result").isin(*RECONCILED_RESULTS, "NOT_EXPECTED"))
        .withColumn(
            "age_days",
            F.datediff(lines.agg(F.max("statement_date")).scalar(), "business_date"),
        )
        .withColumns(
            {
                "currency": F.coalesce("local_currency", "channel_currency"),
                "age_band": age_band,
            }
        )
        .groupBy("currency", "result", "age_band")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(
                F.abs(F.coalesce("local_amount", "channel_amount")).cast(
                    MONEY_TOTAL_TYPE
                )
            ).alias("open_amount"),
            F.min("business_date").alias("oldest_date"),
        )
    )


def top_discrepancies(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE, places: int = 10
) -> DataFrame:
    """Return the top ``places`` monetary discrepancies by absolute difference per business date and currency."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )

    # Spark also applies the rank limit before the shuffle, so no task receives all rows for a date.
    rank_window = Window.partitionBy("business_date", "currency").orderBy(
        F.abs("difference").desc(),
        F.asc_nulls_last("order_id"),
        F.asc_nulls_last("line_id"),
    )
    return (
        items.where(F.col("result").isin(MONEY_DISCREPANCIES))
        .withColumn("currency", F.coalesce("local_currency", "channel_currency"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "business_date",
            "currency",
            "place",
            "order_id",
            "line_id",
            "order_no",
            "merchant_id",
            "channel_ref",
            "result",
            "difference",
        )
    )


def amount_mismatch_causes(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    max_fee_percent: int = 5,
) -> DataFrame:
    """Group amount mismatches by currency and likely cause, to separate systematic channel behavior from errors.

    The first matching rule applies: reversed sign, major and minor units confused in either direction, rounding of
    less than a cent, a fee of up to ``max_fee_percent``, partial payment, and otherwise overpayment.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )

    local_amount = F.col("local_amount")
    channel_amount = F.col("channel_amount")
    shortfall = F.col("difference")
    cause = (
        F.when(channel_amount < 0, "SIGN")
        .when(
            (channel_amount == local_amount * 100)
            | (channel_amount * 100 == local_amount),
            "MINOR_UNITS",
        )
        .when(F.abs(shortfall) * 100 < 1, "ROUNDING")
        .when((shortfall * 100).between(0, local_amount * max_fee_percent), "FEE")
        .when(shortfall > 0, "PART_PAYMENT")
        .otherwise("EXCESS")
    )
    return (
        items.where(F.col("result") == "AMOUNT_MISMATCH")
        .groupBy(F.col("local_currency").alias("currency"), cause.alias("cause"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.sum(local_amount.cast(MONEY_TOTAL_TYPE)).alias("local_total"),
            F.sum("difference").alias("difference"),
        )
    )


def running_channel_balance(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute the running difference between daily local and channel totals per currency.

    Orders are not matched to statement lines. Timing differences net out across days, while real losses remain.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    is_success = F.col("status") == "SUCCESS"
    amount = F.col("amount").cast(MONEY_TOTAL_TYPE)
    local_amounts = orders.where(is_success).select(
        "currency",
        business_date("created_at", zone).alias("business_date"),
        amount.alias("local_amount"),
    )
    channel_amounts = lines.where(is_success).select(
        "currency",
        F.col("statement_date").alias("business_date"),
        amount.alias("channel_amount"),
    )

    closing_balance = F.sum("difference").over(
        Window.partitionBy("currency").orderBy("business_date")
    )
    return (
        local_amounts.unionByName(channel_amounts, allowMissingColumns=True)
        .groupBy("currency", "business_date")
        .agg(
            F.zeroifnull(F.sum("local_amount")).alias("local_total"),
            F.zeroifnull(F.sum("channel_amount")).alias("channel_total"),
        )
        .withColumn("difference", F.col("local_total") - F.col("channel_total"))
        .withColumns(
            {
                "opening_balance": closing_balance - F.col("difference"),
                "closing_balance": closing_balance,
            }
        )
    )


def advance_open_items(
    spark: SparkSession,
    orders_path: str,
    statement_path: str,
    register_dir: str,
    zone: str,
    through: date,
) -> None:
    """Incrementally update the open item register with all unprocessed dates up to and including ``through``.

    The balance per channel reference and currency is the sum of successful orders minus successful statement lines.
    An item opens on the date the balance becomes nonzero and clears on the next date it returns to zero. Orders post
    on their business date. A line posts on the earliest date, on or after its statement date, for which it was
    delivered by the cutoff (noon of the following day).

    Each step reads the previous step's ``open`` items and the new postings, then writes its own ``open`` and
    ``cleared`` partitions. A step is committed only once it is recorded in the ``steps`` log, so reruns are idempotent.
    """
    validate_schema(spark, orders_path, ORDER)
    validate_schema(spark, statement_path, STATEMENT_LINE_SCHEMA)
    spark.createDataFrame([], REGISTER_STEP_SCHEMA).write.mode("ignore").parquet(
        f"{register_dir}/steps"
    )
    steps = spark.read.schema(REGISTER_STEP_SCHEMA).parquet(f"{register_dir}/steps")
    step, last_closed_date = steps.agg(F.count("*"), F.max("through")).first()
    if last_closed_date and through <= last_closed_date:
        return

    orders = (
        spark.read.schema(ORDER)
        .parquet(orders_path)
        .where(F.col("created_at") < start_of_day(through, zone, 1))
    )
    lines = (
        spark.read.schema(STATEMENT_LINE_SCHEMA)
        .parquet(statement_path)
        .where(F.col("statement_date") <= through)
    )
    previous_open_items = spark.createDataFrame([], OPEN_ITEM_SCHEMA)
    is_new = F.col("day") <= through
    if last_closed_date:
        period_start = start_of_day(last_closed_date, zone, days_later=1)
        orders = orders.where(F.col("created_at") >= period_start)
        lines = lines.where(
            (F.col("statement_date") > last_closed_date)
            | (F.col("delivered_at") > period_start)
        )
        previous_open_items = spark.read.schema(OPEN_ITEM_SCHEMA).parquet(
            f"{register_dir}/open/step={step - 1}"
        )
        is_new &= F.col("day") > last_closed_date

    cutoff_adjusted_time = F.from_utc_timestamp("delivered_at", zone) - timedelta(
        hours=12, microseconds=1
    )
    posting_date = F.greatest(
        "statement_date", business_date(cutoff_adjusted_time, "UTC")
    )
    account_key = ["channel_ref", "currency"]
    brought_forward = previous_open_items.withColumnsRenamed(
        {"opened_on": "day", "last_balance": "amount"}
    )
    postings = (
        orders.select(
            *account_key,
            "status",
            "amount",
            business_date("created_at", zone).alias("day"),
        )
        .unionByName(
            lines.select(
                *account_key,
                "status",
                (-F.col("amount")).alias("amount"),
                posting_date.alias("day"),
            )
        )
        .where(
            (F.col("status") == "SUCCESS") & F.col("channel_ref").isNotNull() & is_new
        )
        .unionByName(brought_forward, allowMissingColumns=True)
        .groupBy(*account_key, "day")
        .agg(
            F.sum("amount").alias("change"),
            F.max("opening_balance").alias("carried_opening"),
        )
    )

    # Postings are pre-aggregated to one row per date, so a hot placeholder reference cannot skew the window.
    account_window = Window.partitionBy(*account_key).orderBy("day")
    balance = F.col("balance")
    previous_balance_is_zero = balance == F.col("change")
    items = (
        postings.withColumn("balance", F.sum("change").over(account_window))
        .where((balance != 0) | ~previous_balance_is_zero)
        .withColumn(
            "opened_on",
            F.max(F.when(previous_balance_is_zero, F.col("day"))).over(account_window),
        )
        .groupBy(*account_key, "opened_on")
        .agg(
            F.max(F.when(balance == 0, F.col("day"))).alias("cleared_on"),
            F.min_by(F.coalesce("carried_opening", balance), "day").alias(
                "opening_balance"
            ),
            F.max_by(balance, F.when(balance != 0, F.col("day"))).alias("last_balance"),
        )
        .persist()
    )
    items.where(F.col("cleared_on").isNull()).write.mode("overwrite").parquet(
        f"{register_dir}/open/step={step}"
    )
    items.where(F.col("cleared_on").isNotNull()).write.mode("overwrite").parquet(
        f"{register_dir}/cleared/step={step}"
    )
    items.unpersist()

    commit_record = spark.createDataFrame(
        [(step, through)], REGISTER_STEP_SCHEMA
    ).repartition(1)
    commit_record.write.mode("append").options(**UNIQUE_ATTEMPT_OPTIONS).parquet(
        f"{register_dir}/steps"
    )


def read_open_items(spark: SparkSession, register_dir: str) -> DataFrame:
    """Read the register's open items and its history of cleared items as of the last committed step."""
    last_step = (
        spark.read.schema(REGISTER_STEP_SCHEMA).parquet(f"{register_dir}/steps").count()
        - 1
    )
    open_items = spark.read.schema(OPEN_ITEM_SCHEMA).parquet(
        f"{register_dir}/open/step={last_step}"
    )
    cleared_items = spark.read.schema(f"{OPEN_ITEM_SCHEMA}, step int").parquet(
        f"{register_dir}/cleared"
    )
    return open_items.unionByName(
        cleared_items.where(F.col("step") <= last_step).drop("step")
    )


def open_item_register(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Build a new open item register over all dates and return its open and cleared items."""
    register_dir = new_work_dir(spark)
    orders_path = f"{data_dir}/payment_order.parquet"
    statement_path = f"{data_dir}/channel_statement.parquet"
    advance_open_items(
        spark, orders_path, statement_path, register_dir, zone, through=date.max
    )
    return read_open_items(spark, register_dir)


def split_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders with multiple statement lines, e.g. as split settlements, repeated charges or reversals."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    unique_ref_orders = (
        orders.groupBy("channel_ref")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct("id", "amount", "currency")).alias("holder"),
        )
        .where(F.col("holders") == 1)
        .select(
            "channel_ref",
            F.col("holder.id").alias("order_id"),
            "holder.amount",
            "holder.currency",
        )
    )
    line_totals = lines.groupBy(
        "channel_ref", F.col("currency").alias("line_currency")
    ).agg(
        F.count("*").alias("lines"),
        F.min("statement_date").alias("first_date"),
        F.max("statement_date").alias("last_date"),
        F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
    )

    amount = F.col("amount")
    is_same_currency = F.col("line_currency") == F.col("currency")
    channel_total = F.sum(F.when(is_same_currency, F.col("total")).otherwise(0))
    classification = (
        F.when(~F.every(is_same_currency), "MIXED_CURRENCY")
        .when(channel_total == amount, "SPLIT")
        .when((F.min("smallest") == amount) & (F.max("largest") == amount), "REPEATED")
        .when(channel_total == 0, "REVERSED")
        .otherwise("UNEXPLAINED")
    )
    return (
        salted_join(line_totals, unique_ref_orders, ["channel_ref"], sample_from=lines)
        .groupBy("order_id", "channel_ref", "amount", "currency")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            channel_total.alias("channel_total"),
            classification.alias("verdict"),
        )
        .where(F.col("line_count") > 1)
    )


def day_cutoff_comparison(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = CANDIDATE_ZONES
) -> DataFrame:
    """Count the false discrepancies that each candidate time zone would cause if it defined the business day.

    Only references with exactly one order and one statement line are included, since those match unambiguously.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    pairs = (
        orders.select("channel_ref", "created_at")
        .unionByName(
            lines.select("channel_ref", "statement_date"), allowMissingColumns=True
        )
        .where(F.col("channel_ref").isNotNull())
        .groupBy("channel_ref")
        .agg(
            ((F.count("created_at") == 1) & (F.count("statement_date") == 1)).alias(
                "is_pair"
            ),
            F.max("created_at").alias("created_at"),
            F.max("statement_date").alias("statement_date"),
        )
        .where(F.col("is_pair"))
    )
    day_offset = F.col("days_off")
    return (
        pairs.withColumn("zone_name", F.explode(F.lit(sorted(set(zones)))))
        .withColumn(
            "days_off",
            F.datediff(
                business_date("created_at", F.col("zone_name")), "statement_date"
            ),
        )
        .groupBy("zone_name", "statement_date")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(day_offset == 0).alias("same_day"),
            F.count_if(day_offset < 0).alias("order_earlier"),
            F.count_if(day_offset > 0).alias("order_later"),
            (F.count_if(day_offset != 0) / F.count("*")).alias("off_day_rate"),
        )
    )


def closing_time_comparison(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    waits: Sequence[int] = (6, 12, 24, 72, 168),
) -> DataFrame:
    """Count late-arriving statement lines for each candidate grace period, in hours after the business day ends.

    Every line delivered after the grace period causes a false discrepancy and forces a restatement of its date.
    """
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    # Lines arrive in batch files, so pre-aggregating by delivery leaves few rows to explode.
    day_end = F.to_timestamp(
        F.concat(F.date_add("statement_date", 1), F.lit(f" 00:00:00 {zone}"))
    )
    deliveries = (
        lines.groupBy("statement_date", "delivered_at")
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "delay_hours",
            (F.unix_micros("delivered_at") - F.unix_micros(day_end)) / 3_600_000_000,
        )
    )
    is_late = F.col("delay_hours") > F.col("wait_hours")
    return (
        deliveries.withColumn("wait_hours", F.explode(F.lit(sorted(set(waits)))))
        .groupBy("wait_hours", "statement_date")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(is_late, F.col("lines")).otherwise(0)).alias("late_lines"),
        )
        .groupBy("wait_hours")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("late_lines") > 0).alias("restated_days"),
            F.sum("late_lines").alias("late_lines"),
            (F.sum("late_lines") / F.sum("lines")).alias("late_rate"),
        )
    )
