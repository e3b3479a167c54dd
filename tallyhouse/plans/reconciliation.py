"""Daily reconciliation: match each business day's orders against the channel's statement.

Orders and lines are matched on business date and channel ref. Refs are not unique, so only the first order and the
first line per key are paired, and the rest are reported as duplicates. Every line and every order with a ref therefore
appears in exactly one item, and no amount is dropped or double-counted.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.functions.payments import business_date, is_within_dates, start_of_day
from tallyhouse.operators.hot_keys import find_hot_keys, salted_join
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.plans.lifecycle import merge_status_events
from tallyhouse.plans.order_table import create_order_table
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS
from tallyhouse.sources.schemas import (
    DAILY_REPORT_SCHEMA,
    ITEM_SCHEMA,
    MONEY_TOTAL_TYPE,
    ORDER,
    STATEMENT_LINE_SCHEMA,
)
from tallyhouse.sources.storage import (
    validate_schema,
    clear_date_partitions,
    parse_partition_date,
    new_work_dir,
    list_partition_dates,
)

MATCH_KEY = ["business_date", "channel_ref"]
CHANNEL_COLUMNS = ["line_id", "channel_amount", "channel_currency", "channel_status"]
REPORT_GROUP_COLUMNS = ["business_date", "local_currency", "channel_currency", "result"]

# Change-detection state for a closed day: the sum of its line hashes and a digest of its statement file names.
CLOSED_DAY_SCHEMA = "business_date date, late_lines bigint, revision int, line_hashes decimal(38,0), files string"


def match_items(orders: DataFrame, lines: DataFrame, *carried: str) -> DataFrame:
    """Match orders to statement lines and classify every item. ``orders`` must have a ``business_date`` column.

    The result has the item columns plus the order's ``order_no`` and ``merchant_id``. ``carried`` names pass-through
    columns present on both sides; a matched pair takes the order's values. Both sides share a single shuffle.
    """
    combined = _union_orders_and_lines(orders, lines, *carried)
    has_order = F.col("order_id").isNotNull()

    # A placeholder ref can skew a day's data. Hot keys are few, so precompute and broadcast their first order and line.
    # Their remaining rows are always duplicates, so they can be salted across tasks, along with the lines that have no
    # ref.
    hot_key_first_ids = (
        combined.where(F.xxhash64(*MATCH_KEY).isin(find_hot_keys(combined, MATCH_KEY)))
        .groupBy(*MATCH_KEY)
        .agg(
            F.min(F.when(has_order, F.struct("created_at", "order_id")))[
                "order_id"
            ].alias("first_order_id"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    is_hot_duplicate = (F.col("order_id") != F.col("first_order_id")) | (
        F.col("line_id") != F.col("first_line_id")
    )
    salt = F.when(
        F.col("surplus") | F.col("channel_ref").isNull(),
        F.struct("order_id", "line_id"),
    )
    flagged = combined.join(
        F.broadcast(hot_key_first_ids), MATCH_KEY, "left"
    ).withColumn("surplus", is_hot_duplicate)
    return _classify_items(
        _match_first_occurrences(
            flagged.withColumn("loner", salt), ["channel_ref", "loner"]
        ),
        *carried,
    )


def match_bucketed_items(
    orders: DataFrame, lines: DataFrame, lines_without_ref: DataFrame
) -> DataFrame:
    """Shuffle-free ``match_items`` for inputs that are co-bucketed by ref and ``piece`` and have no hot refs."""
    # A union preserves the bucketing of its inputs only if the bucket columns are renamed.
    combined = _union_orders_and_lines(orders, lines, "piece").withColumnsRenamed(
        {"channel_ref": "ref", "piece": "part"}
    )
    paired = _match_first_occurrences(
        combined.withColumn("surplus", F.lit(False)), ["ref", "part"]
    )
    paired = paired.withColumnRenamed("ref", "channel_ref")
    null_ref_items = _union_orders_and_lines(orders.limit(0), lines_without_ref)
    return _classify_items(paired.unionByName(null_ref_items, allowMissingColumns=True))


def _union_orders_and_lines(
    orders: DataFrame, lines: DataFrame, *carried: str
) -> DataFrame:
    """Union the orders that have a ref with all lines, leaving the other side's item columns null in each row."""
    local = orders.where(F.col("channel_ref").isNotNull()).select(
        *MATCH_KEY,
        *carried,
        "order_no",
        "merchant_id",
        "created_at",
        F.col("id").alias("order_id"),
        F.col("amount").alias("local_amount"),
        F.col("currency").alias("local_currency"),
        F.col("status").alias("local_status"),
    )
    channel = lines.select(
        F.col("statement_date").alias("business_date"),
        "channel_ref",
        *carried,
        "line_id",
        F.col("amount").alias("channel_amount"),
        F.col("currency").alias("channel_currency"),
        F.col("status").alias("channel_status"),
    )
    return local.unionByName(channel, allowMissingColumns=True)


def _match_first_occurrences(combined: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge the first line into the first order per date and ``group_cols``, and flag the rest as ``is_duplicate``."""
    has_order = F.col("order_id").isNotNull()
    has_line = F.col("line_id").isNotNull()

    # Lines sort before orders, by descending ID, so the first line immediately precedes the first order.
    match_window = Window.partitionBy(*group_cols, "business_date")
    match_window = match_window.orderBy("created_at", "order_id", F.desc("line_id"))
    line = F.when(has_line, F.struct(*CHANNEL_COLUMNS))
    return (
        combined.withColumns(
            {
                "line": F.coalesce(line, F.lag(line).over(match_window)),
                "follows_order": F.lag("order_id").over(match_window).isNotNull(),
                "precedes_order": F.lead("order_id").over(match_window).isNotNull(),
                "precedes_line": F.lead("line_id").over(match_window).isNotNull(),
            }
        )
        .where(has_order | ~F.col("precedes_order"))
        .withColumns({name: F.col(f"line.{name}") for name in CHANNEL_COLUMNS})
        .withColumn(
            "is_duplicate",
            F.col("surplus") | F.col("follows_order") | F.col("precedes_line"),
        )
    )


def _classify_items(items: DataFrame, *carried: str) -> DataFrame:
    has_order = F.col("order_id").isNotNull()
    has_line = F.col("line_id").isNotNull()
    is_duplicate = F.col("is_duplicate")
    result = (
        F.when(is_duplicate & has_order, "DUPLICATE_IN_LOCAL")
        .when(is_duplicate, "DUPLICATE_IN_CHANNEL")
        .when(~has_order, "MISSING_IN_LOCAL")
        .when(~has_line & (F.col("local_status") == "SUCCESS"), "MISSING_IN_CHANNEL")
        .when(~has_line, "NOT_EXPECTED")
        .otherwise(_mismatch_type(if_equal="MATCHED"))
    )
    classified = items.withColumn("result", result).withColumn(
        "difference", _amount_difference()
    )
    return classified.select(*ITEM_SCHEMA.names, "order_no", "merchant_id", *carried)


def pair_across_midnight(items: DataFrame) -> DataFrame:
    """Match each unmatched order to an unmatched line with the same ref on the next day, or else the previous day.

    Adds the line's ``statement_date``. A ref has at most one unmatched item per date, so each window partition is
    bounded by the number of dates.
    """
    has_order = F.col("order_id").isNotNull()
    has_line = F.col("line_id").isNotNull()
    items = items.withColumn("statement_date", F.when(has_line, F.col("business_date")))
    is_unmatched = F.col("result").isin(
        "MISSING_IN_LOCAL", "MISSING_IN_CHANNEL", "NOT_EXPECTED"
    )

    # A single expression prevents predicate pushdown below the items' shuffle, so both branches reuse that exchange.
    is_candidate = F.when(is_unmatched, F.col("channel_ref").isNotNull()).otherwise(
        False
    )

    ref_window = Window.partitionBy("channel_ref").orderBy("day")

    def at_day_offset(value: Column, offset: int) -> Column:
        return F.max(value).over(ref_window.rangeBetween(offset, offset))

    # An order can match the previous day's line only if there is no order two days earlier, which would take priority.
    line = F.when(has_line, F.struct("statement_date", *CHANNEL_COLUMNS))
    is_prev_line_available = at_day_offset(F.col("order_id"), -2).isNull()
    matched_line = F.coalesce(
        at_day_offset(line, 1), F.when(is_prev_line_available, at_day_offset(line, -1))
    )
    is_line_matched = F.col("line_id").isin(
        at_day_offset(F.col("partner.line_id"), -1),
        at_day_offset(F.col("partner.line_id"), 1),
    )

    result = F.when(
        has_order & has_line, _mismatch_type(if_equal="TIMING_DIFFERENCE")
    ).otherwise(F.col("result"))
    resolved = (
        items.where(is_candidate)
        .withColumn("day", F.unix_date("business_date"))
        .withColumn("partner", F.when(has_order, matched_line))
        .withColumn("taken", is_line_matched)
        .where(~F.col("taken").eqNullSafe(True))
        .withColumns(
            {
                name: F.coalesce(f"partner.{name}", name)
                for name in ["statement_date", *CHANNEL_COLUMNS]
            }
        )
        .withColumn("result", result)
        .withColumn("difference", _amount_difference())
        .select(*items.columns)
    )
    return items.where(~is_candidate).unionByName(resolved)


def _mismatch_type(if_equal: str) -> Column:
    """Return the first mismatch between an item's order and line, or ``if_equal``. Amounts must match exactly."""
    return (
        F.when(
            F.col("local_currency") != F.col("channel_currency"), "CURRENCY_MISMATCH"
        )
        .when(F.col("local_amount") != F.col("channel_amount"), "AMOUNT_MISMATCH")
        .when(F.col("local_status") != F.col("channel_status"), "STATUS_MISMATCH")
        .otherwise(if_equal)
    )


def _amount_difference() -> Column:
    """Return local minus channel amount, treating a missing side as 0. Null for a currency mismatch."""
    difference = F.zeroifnull("local_amount") - F.zeroifnull("channel_amount")
    return F.when(
        F.col("result") != "CURRENCY_MISMATCH", difference.cast(MONEY_TOTAL_TYPE)
    )


def reconcile(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Match statement lines to orders by business day and channel ref, and classify every match and discrepancy."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )
    return items.select(*ITEM_SCHEMA.names)


def resolve_day_boundary(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Reconcile, then resolve false discrepancies where an order and its line fall on opposite sides of midnight."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    items = match_items(
        orders.withColumn("business_date", business_date("created_at", zone)), lines
    )
    return pair_across_midnight(items).select(
        "business_date",
        "statement_date",
        "channel_ref",
        "order_id",
        "line_id",
        "local_amount",
        "local_currency",
        "channel_amount",
        "channel_currency",
        "result",
        "difference",
    )


def duplicate_channel_refs(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """List orders and lines that duplicate a channel ref within a day, each with the ID of the retained first row."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    local = orders.select(
        F.lit("LOCAL").alias("side"),
        business_date("created_at", zone).alias("business_date"),
        "channel_ref",
        "created_at",
        F.col("id").alias("row_id"),
        "amount",
        "currency",
    )
    channel = lines.select(
        F.lit("CHANNEL").alias("side"),
        F.col("statement_date").alias("business_date"),
        "channel_ref",
        F.col("line_id").alias("row_id"),
        "amount",
        "currency",
    )
    combined = local.unionByName(channel, allowMissingColumns=True).where(
        F.col("channel_ref").isNotNull()
    )

    group_cols = ["channel_ref", "business_date", "side"]
    duplicate_groups = (
        combined.groupBy(*group_cols)
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("created_at", "row_id", "amount", "currency")).alias("kept"),
        )
        .where(F.col("size") > 1)
    )
    same_amount_and_currency = (F.col("amount") == F.col("kept.amount")) & (
        F.col("currency") == F.col("kept.currency")
    )
    return (
        with_running_sums(
            salted_join(combined, duplicate_groups, group_cols),
            group_cols,
            ["created_at", "row_id"],
            occurrence=F.lit(1),
        )
        .where(F.col("occurrence") > 1)
        .select(
            "side",
            "row_id",
            *MATCH_KEY,
            "occurrence",
            F.col("kept.row_id").alias("kept_id"),
            "amount",
            "currency",
            same_amount_and_currency.alias("same_money"),
        )
    )


def reconcile_days(
    spark: SparkSession,
    orders_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
    first_date: date | None = None,
    last_date: date | None = None,
    dates: Sequence[date] | None = None,
) -> None:
    """Write the classified ``items`` and the daily ``report`` for all dates, a date range or a list of dates.

    A rerun overwrites only the selected date partitions. Either input may be an export or a stored table; the date
    selection prunes the partitions of a stored table, and is pushed down as a ``created_at`` filter on an export.
    """

    def is_selected(day: date) -> bool:
        return (first_date or day) <= day <= (last_date or day) and (
            dates is None or day in dates
        )

    validate_schema(
        spark,
        orders_path,
        ORDER,
        [
            *filter(
                is_selected, list_partition_dates(spark, orders_path, "business_date")
            )
        ],
    )
    statement_dates = list_partition_dates(spark, statement_path, "statement_date")
    validate_schema(
        spark,
        statement_path,
        STATEMENT_LINE_SCHEMA,
        [*filter(is_selected, statement_dates)],
    )
    orders = spark.read.schema(ORDER).parquet(orders_path)
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(statement_path)

    date_filter = (
        F.lit(True) if dates is None else F.col("business_date").isin(list(dates))
    )
    created_at_filter = (
        F.lit(True) if dates is None else is_within_dates("created_at", dates, zone)
    )
    if first_date:
        date_filter &= F.col("business_date") >= first_date
        created_at_filter &= F.col("created_at") >= start_of_day(first_date, zone)
    if last_date:
        date_filter &= F.col("business_date") <= last_date
        created_at_filter &= F.col("created_at") < start_of_day(
            last_date, zone, days_later=1
        )
    if "business_date" in orders.columns:
        orders = orders.where(date_filter)
    else:
        orders = orders.where(created_at_filter).withColumn(
            "business_date", business_date("created_at", zone)
        )
    lines = lines.withColumn("business_date", F.col("statement_date")).where(
        date_filter
    )

    items_path = f"{output_dir}/items"
    report_path = f"{output_dir}/report"
    items = match_items(orders, lines).select(*ITEM_SCHEMA.names)
    observation = Observation()
    (
        items.hint("rebalance", "business_date")
        .observe(observation, F.collect_set("business_date").alias("dates"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(items_path)
    )
    written_dates = observation.get["dates"]

    report = (
        spark.read.schema(ITEM_SCHEMA)
        .parquet(items_path)
        .where(F.col("business_date").isin(written_dates))
        .groupBy(*REPORT_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("item_count"),
            F.sum(F.col("local_amount").cast(MONEY_TOTAL_TYPE)).alias("local_total"),
            F.sum(F.col("channel_amount").cast(MONEY_TOTAL_TYPE)).alias(
                "channel_total"
            ),
            F.sum("difference").alias("difference"),
        )
    )
    (
        report.repartition("business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(report_path)
    )

    # Clear selected dates that no longer have any items, so they don't keep stale results from an earlier run.
    for df, path in [(items, items_path), (report, report_path)]:
        unwritten_dates = list_partition_dates(spark, path, "business_date") - set(
            written_dates
        )
        clear_date_partitions(
            df, path, "business_date", [*filter(is_selected, unwritten_dates)]
        )


def daily_reconciliation(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Reconcile every business day and return the report: count, totals and difference per currency and result."""
    work_dir = new_work_dir(spark)
    reconcile_days(
        spark,
        f"{data_dir}/payment_order.parquet",
        f"{data_dir}/channel_statement.parquet",
        work_dir,
        zone,
    )
    return (
        spark.read.schema(DAILY_REPORT_SCHEMA)
        .parquet(f"{work_dir}/report")
        .select(*DAILY_REPORT_SCHEMA.names)
    )


def close_due_days(
    spark: SparkSession,
    orders_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
    now: datetime | None = None,
    day: date | None = None,
) -> None:
    """Close one business day, or every day that is due, and restate closed days whose lines have since changed.

    A day is due at noon the next day and closes with the lines delivered by that cutoff, regardless of when this job
    runs. Those ``items`` (view ``CLOSING``) are immutable. When a late-arriving line is added to the day, corrects one
    of its lines or moves one to another date, a second set (view ``RESTATED``) is rewritten. For a stored statement
    table, a closed day is reread only if its files have changed.

    The ``closed_days`` log is written last, so after an interruption the next run processes exactly the unfinished
    days. ``now`` overrides the current time, to replay a past run.
    """
    now = now.replace(tzinfo=now.tzinfo or ZoneInfo(zone)) if now else datetime.now(UTC)
    validate_schema(spark, orders_path, ORDER)
    validate_schema(spark, statement_path, STATEMENT_LINE_SCHEMA)
    log_path = f"{output_dir}/closed_days"
    spark.createDataFrame([], CLOSED_DAY_SCHEMA).write.mode("ignore").parquet(log_path)
    log = spark.read.schema(CLOSED_DAY_SCHEMA).parquet(log_path)
    closed_days = dict(
        log.groupBy("business_date").agg(F.max_by(F.struct("*"), "revision")).collect()
    )

    orders = spark.read.schema(ORDER).parquet(orders_path)
    if "business_date" not in orders.columns:
        orders = orders.withColumn("business_date", business_date("created_at", zone))
    statement = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(statement_path)
    hashers = defaultdict(hashlib.sha256)
    for file in sorted(statement.inputFiles()):
        hashers[parse_partition_date(file)].update(file.encode())
    digests = {file_date: hasher.hexdigest() for file_date, hasher in hashers.items()}
    unchanged_dates = [
        closed_day
        for closed_day, entry in closed_days.items()
        if entry.files == digests.get(closed_day, "")
    ]

    closes_at = F.to_timestamp(
        F.concat(F.date_add("business_date", 1), F.lit(f" 12:00:00 {zone}"))
    )
    is_delivered = F.col("delivered_at") <= now
    is_late = F.col("delivered_at") > closes_at
    lines = statement.withColumn("business_date", F.col("statement_date"))
    unclosed_orders = orders.where(
        ~F.col("business_date").isin([*closed_days])
        & ~is_within_dates("created_at", closed_days, zone)
    )
    line_hash = F.xxhash64(*STATEMENT_LINE_SCHEMA.names).cast("decimal(38,0)")
    due_days = (
        lines.unionByName(
            unclosed_orders.select("business_date"), allowMissingColumns=True
        )
        .unionByName(log.select("business_date"), allowMissingColumns=True)
        .where(~F.col("business_date").isin(unchanged_dates))
        .groupBy("business_date")
        .agg(
            F.count_if(is_delivered & is_late).alias("late_lines"),
            F.zeroifnull(F.sum(F.when(is_delivered, line_hash))).alias("line_hashes"),
            F.count_if(~is_delivered).alias("awaited_lines"),
        )
        .where(closes_at <= now)
    )
    if day:
        due_days = due_days.where(F.col("business_date") == day)

    dates_to_close = []
    dates_to_restate = []
    dates_without_lines = []
    new_entries = []
    for due_day, late_lines, line_hashes, pending_lines in due_days.collect():
        previous = closed_days.get(due_day)
        digest = None if pending_lines else digests.get(due_day)
        if not previous:
            dates_to_close.append(due_day)
        if (line_hashes != previous.line_hashes) if previous else late_lines:
            dates_to_restate.append(due_day)
            if line_hashes == 0:
                dates_without_lines.append(due_day)
        if not previous or (line_hashes, digest) != (
            previous.line_hashes,
            previous.files,
        ):
            new_entries.append(
                (
                    due_day,
                    late_lines,
                    previous.revision + 1 if previous else 0,
                    line_hashes,
                    digest,
                )
            )

    def match_for_dates(dates: list[date], line_filter: Column) -> DataFrame:
        date_filter = F.col("business_date").isin(dates)
        day_orders = orders.where(
            date_filter & is_within_dates("created_at", dates, zone)
        )
        return match_items(day_orders, lines.where(date_filter & line_filter))

    closing = match_for_dates(dates_to_close, ~is_late)
    restated = match_for_dates(dates_to_restate, is_delivered)

    # A day with no lines left may produce no rows, in which case dynamic overwrite would keep its stale partition.
    for empty_day in dates_without_lines:
        empty_df = restated.select(*ITEM_SCHEMA.names).drop("business_date").limit(0)
        empty_df.write.mode("overwrite").parquet(
            f"{output_dir}/items/business_date={empty_day}/view=RESTATED"
        )
    (
        closing.select(*ITEM_SCHEMA.names, F.lit("CLOSING").alias("view"))
        .unionByName(
            restated.select(*ITEM_SCHEMA.names, F.lit("RESTATED").alias("view"))
        )
        .hint("rebalance", "business_date", "view")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date", "view")
        .parquet(f"{output_dir}/items")
    )

    if new_entries:
        new_entries_df = spark.createDataFrame(
            new_entries, CLOSED_DAY_SCHEMA
        ).repartition(1)
        new_entries_df.write.mode("append").options(**UNIQUE_ATTEMPT_OPTIONS).parquet(
            log_path
        )


def scheduled_day_close(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Close all business days, and compare each day's counts at close with its counts after late-arriving lines."""
    work_dir = new_work_dir(spark)
    orders_path = f"{data_dir}/payment_order.parquet"
    statement_path = f"{data_dir}/channel_statement.parquet"
    close_due_days(
        spark,
        orders_path,
        statement_path,
        work_dir,
        zone,
        now=datetime(9999, 1, 1, tzinfo=UTC),
    )

    items = spark.read.schema(f"{ITEM_SCHEMA.toDDL()}, view string").parquet(
        f"{work_dir}/items"
    )
    closed_days = spark.read.schema(CLOSED_DAY_SCHEMA).parquet(
        f"{work_dir}/closed_days"
    )
    count_final = F.when(F.col("late_lines") > 0, F.col("count_restated")).otherwise(
        F.col("count_at_close")
    )
    return (
        items.groupBy("business_date", "result")
        .agg(
            F.count_if(F.col("view") == "CLOSING").alias("count_at_close"),
            F.count_if(F.col("view") == "RESTATED").alias("count_restated"),
        )
        .join(closed_days, "business_date")
        .select(
            "business_date",
            "result",
            "count_at_close",
            count_final.alias("count_final"),
            "late_lines",
        )
    )


def restate_changed_days(
    spark: SparkSession,
    changes_path: str,
    orders_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
) -> None:
    """Rerun reconciliation for every date in the unprocessed files of a merge's change log.

    Each merge appends new files to its change log. Their names are recorded in ``restated`` once their dates are done,
    so an interruption between merge and restatement loses nothing, and processed changes are never reread.
    """
    restated_path = f"{output_dir}/restated"
    spark.createDataFrame([], "file string").write.mode("ignore").parquet(restated_path)
    processed_files = {
        row.file
        for row in spark.read.schema("file string").parquet(restated_path).collect()
    }
    log_files = {
        file.rpartition("/")[2]
        for file in spark.read.parquet(changes_path).inputFiles()
    }
    pending_files = sorted(log_files - processed_files)
    if not pending_files:
        return

    changes = spark.read.parquet(*[f"{changes_path}/{file}" for file in pending_files])
    dates = changes.select(
        F.explode(F.array(*[name for name, dtype in changes.dtypes if dtype == "date"]))
    )
    dates = [row[0] for row in dates.dropna().distinct().collect()]
    reconcile_days(spark, orders_path, statement_path, output_dir, zone, dates=dates)

    file_names_df = spark.createDataFrame(
        [(file,) for file in pending_files], "file string"
    )
    file_names_df.repartition(1).write.mode("append").options(
        **UNIQUE_ATTEMPT_OPTIONS
    ).parquet(restated_path)


def apply_events_and_restate(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
) -> None:
    """Merge callbacks into the order table, and rerun reconciliation for the dates whose orders changed."""
    merge_status_events(spark, events_path, table_path, f"{output_dir}/callbacks")
    restate_changed_days(
        spark,
        f"{output_dir}/callbacks/changes",
        table_path,
        statement_path,
        output_dir,
        zone,
    )


def reconcile_after_status_events(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Count orders by result before and after pending callbacks, to show which results were caused by stale data."""
    work_dir = new_work_dir(spark)
    export_path = f"{data_dir}/payment_order.parquet"
    table_path = f"{work_dir}/orders"
    statement_path = f"{data_dir}/channel_statement.parquet"
    create_order_table(spark, export_path, table_path, zone)
    reconcile_days(spark, export_path, statement_path, work_dir, zone)

    # Checkpoint the initial results because their files are about to be overwritten.
    before = spark.read.schema(ITEM_SCHEMA).parquet(f"{work_dir}/items")
    before = (
        before.select(
            F.col("order_id").alias("id"), F.col("result").alias("result_before")
        )
        .dropna()
        .checkpoint()
    )

    apply_events_and_restate(
        spark,
        f"{data_dir}/status_event.parquet",
        table_path,
        statement_path,
        work_dir,
        zone,
    )
    after = spark.read.schema(ITEM_SCHEMA).parquet(f"{work_dir}/items")
    after = after.select(
        F.col("order_id").alias("id"), F.col("result").alias("result_after")
    )

    orders = spark.read.schema(ORDER).parquet(export_path)
    return (
        orders.join(before, "id", "left")
        .join(after, "id", "left")
        .fillna("NO_REF", ["result_before", "result_after"])
        .groupBy(
            business_date("created_at", zone).alias("business_date"),
            "currency",
            "result_before",
            "result_after",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_amount"),
        )
    )
