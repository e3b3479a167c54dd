"""Order lifecycle: apply the channel's status events (callbacks) and report on the resulting status history.

The valid transitions are INIT to PROCESSING or FAILED, and PROCESSING to SUCCESS or FAILED. Events are applied in
event-time order, not arrival order. Any other event is ignored and does not block later ones.

An order therefore has at most two transitions, and both can be found with aggregations. No job collects or sorts the
events of a single order, since a flapping order can have millions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import (
    BUSINESS_ZONE,
    FINAL_STATUSES,
    OPEN_STATUSES,
    ORDER_STATUSES,
)
from tallyhouse.functions.payments import business_date
from tallyhouse.operators.hot_keys import find_hot_keys, salted_join
from tallyhouse.operators.ordered import exact_percentile, with_running_sums
from tallyhouse.operators.screens import prefilter_by_keys, split_by_prefilter
from tallyhouse.plans.order_table import MUTABLE_COLUMNS, create_order_table
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS
from tallyhouse.sources.schemas import (
    MONEY_TOTAL_TYPE,
    ORDER,
    ORDER_LOOKUP_SCHEMA,
    STATEMENT_LINE_SCHEMA,
    STATUS_EVENT_SCHEMA,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import (
    ORDER_WRITE_OPTIONS,
    ensure_checkpoint_dir,
    finish_interrupted_rewrite,
    new_work_dir,
    read_validated,
    staged_rewrite,
)

# Field order matters: structs compare field by field, so the smaller of two transitions is the earlier one.
TRANSITION_FIELDS = ["event_at", "event_id", "to_status", "channel_ref"]


def replay_events(
    orders: DataFrame, events: DataFrame, from_stored_status: bool = False
) -> DataFrame:
    """Replay status events against their orders, starting from INIT or, optionally, from the stored status.

    Adds ``start_status``, the applied transitions ``first_move``, ``second_move`` and ``last_move`` (null if absent),
    the resulting ``replayed_status``, and ``replayed_ref``, the first non-null channel ref among the applied events.
    """
    transition = F.struct(*TRANSITION_FIELDS)
    to_status = F.col("to_status")
    is_final = to_status.isin(FINAL_STATUSES)
    earliest_transitions = events.groupBy("order_no").agg(
        F.min(F.when(to_status.isin("PROCESSING", "FAILED"), transition)).alias(
            "from_init"
        ),
        F.min(F.when(is_final, transition)).alias("from_processing"),
    )

    # A SUCCESS that precedes PROCESSING is rejected. Only those orders need a second pass to find a later final status.
    entered_processing = F.col("from_init.to_status") == "PROCESSING"
    has_early_final = F.col("from_processing") < F.col("from_init")
    early_final_orders = earliest_transitions.where(
        entered_processing & has_early_final
    ).select("order_no", "from_init")
    final_events = events.where(is_final).select("order_no", *TRANSITION_FIELDS)
    later_final_events = (
        salted_join(
            final_events.distinct(),
            early_final_orders,
            ["order_no"],
            sample_from=final_events,
        )
        .where(transition > F.col("from_init"))
        .groupBy("order_no")
        .agg(F.min(transition).alias("later_final"))
    )

    starts_in_init = F.col("start_status") == "INIT"
    starts_in_processing = F.col("start_status") == "PROCESSING"
    first_transition = F.when(starts_in_init, F.col("from_init")).when(
        starts_in_processing, F.col("from_processing")
    )
    final_transition = F.when(has_early_final, F.col("later_final")).otherwise(
        F.col("from_processing")
    )
    return (
        orders.join(earliest_transitions, "order_no", "left")
        .join(later_final_events, "order_no", "left")
        .withColumn(
            "start_status", F.col("status") if from_stored_status else F.lit("INIT")
        )
        .withColumns(
            {
                "first_move": first_transition,
                "second_move": F.when(
                    starts_in_init & entered_processing, final_transition
                ),
            }
        )
        .withColumns(
            {
                "last_move": F.coalesce("second_move", "first_move"),
                "replayed_status": F.coalesce(
                    "second_move.to_status", "first_move.to_status", "start_status"
                ),
                "replayed_ref": F.coalesce(
                    "first_move.channel_ref", "second_move.channel_ref"
                ),
            }
        )
        .drop("from_init", "from_processing", "later_final")
    )


def refused_events(events: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the distinct events rejected by a replay, with the order's status at the time and the rejection reason.

    An event that repeats the current status is a no-op and is not included.
    """
    transitions = replayed.select(
        "order_no", "start_status", "first_move", "second_move"
    )
    transition = F.struct(*TRANSITION_FIELDS)
    to_status = F.col("to_status")
    status_before_event = (
        F.when(transition > F.col("second_move"), F.col("second_move.to_status"))
        .when(transition > F.col("first_move"), F.col("first_move.to_status"))
        .otherwise(F.col("start_status"))
    )
    was_applied = F.col("event_id").isin(
        F.col("first_move.event_id"), F.col("second_move.event_id")
    )
    reason = (
        F.when(F.col("start_status").isNull(), "UNKNOWN_ORDER")
        .when(was_applied | (to_status == F.col("met_status")), None)
        .when(to_status.isin(ORDER_STATUSES), "ILLEGAL_MOVE")
        .otherwise("UNKNOWN_STATUS")
    )
    return (
        salted_join(
            events.select(*STATUS_EVENT_SCHEMA.names).distinct(),
            transitions,
            ["order_no"],
            "left",
            sample_from=events,
        )
        .withColumn("met_status", status_before_event)
        .select(
            "event_id",
            "order_no",
            "met_status",
            "to_status",
            "event_at",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def merge_status_events(
    spark: SparkSession, events_path: str, table_path: str, output_dir: str
) -> None:
    """Update the stored orders with the status events that occurred after their last update.

    Rejected events, including those for unknown orders, are appended to ``refused``, and updated orders are logged in
    ``changes``. Only the date partitions of updated orders are rewritten, and the merge is idempotent.
    """
    ensure_checkpoint_dir(spark)
    events = read_validated(spark, events_path, STATUS_EVENT_SCHEMA)
    finish_interrupted_rewrite(spark, table_path, "business_date")
    stored_orders = read_validated(spark, table_path, STORED_ORDER_SCHEMA)

    # Deduplicate after filtering out old events. Hot keys are deduplicated first, as salting can't split identical rows.
    is_hot_key = F.xxhash64("order_no").isin(find_hot_keys(events, ["order_no"]))
    partially_deduplicated = events.where(~is_hot_key).unionByName(
        events.where(is_hot_key).distinct()
    )
    last_updates = prefilter_by_keys(
        stored_orders.select("order_no", "updated_at"), events, ["order_no"]
    )
    pending_events = (
        salted_join(
            partially_deduplicated,
            last_updates,
            ["order_no"],
            "left",
            sample_from=events,
        )
        .where(F.col("updated_at").isNull() | (F.col("event_at") > F.col("updated_at")))
        .select(*STATUS_EVENT_SCHEMA.names)
        .distinct()
        .checkpoint()
    )
    matched_orders = prefilter_by_keys(
        stored_orders.select("id", "order_no", "status", "business_date"),
        pending_events,
        ["order_no"],
    )
    matched_orders = matched_orders.join(
        pending_events.select("order_no").distinct(), "order_no", "left_semi"
    )
    replayed = replay_events(
        matched_orders, pending_events, from_stored_status=True
    ).checkpoint()

    # A rerun filters out events that precede an applied one, so append rather than overwrite to keep earlier rejections.
    rejected = refused_events(pending_events, replayed)
    rejected_path = f"{output_dir}/refused"
    rejected.limit(0).write.mode("ignore").parquet(rejected_path)
    newly_rejected = rejected.join(
        spark.read.schema(rejected.schema).parquet(rejected_path),
        "event_id",
        "left_anti",
    )
    newly_rejected.hint("rebalance").write.mode("append").options(
        **UNIQUE_ATTEMPT_OPTIONS
    ).parquet(rejected_path)

    changed_orders = replayed.where(F.col("first_move").isNotNull())
    applied_event_count = F.when(F.col("second_move").isNull(), 1).otherwise(2)
    change_log = changed_orders.select(
        "id", "business_date", applied_event_count.alias("applied_events")
    )
    change_log.write.mode("append").options(**UNIQUE_ATTEMPT_OPTIONS).parquet(
        f"{output_dir}/changes"
    )

    affected_dates = [
        row.business_date
        for row in changed_orders.select("business_date").distinct().collect()
    ]
    candidates, unchanged_orders = split_by_prefilter(
        stored_orders.where(F.col("business_date").isin(affected_dates)),
        changed_orders,
        ["id"],
    )
    merged_orders = (
        candidates.join(
            changed_orders.select(
                "id", "replayed_status", "replayed_ref", "last_move.event_at"
            ),
            "id",
            "left",
        )
        .withColumns(
            {
                "status": F.coalesce("replayed_status", "status"),
                "channel_ref": F.coalesce("channel_ref", "replayed_ref"),
                "updated_at": F.coalesce("event_at", "updated_at"),
            }
        )
        .select(*STORED_ORDER_SCHEMA.names)
    )

    # Unchanged orders stay clustered by date from the read through staging, so only the merged rows need rebalancing.
    output_orders = merged_orders.hint("rebalance", "business_date").unionByName(
        unchanged_orders
    )
    with staged_rewrite(
        output_orders,
        table_path,
        "business_date",
        affected_dates,
        changing=MUTABLE_COLUMNS,
    ) as staged_orders:
        (
            staged_orders.sortWithinPartitions("business_date", "id")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **ORDER_WRITE_OPTIONS)
            .partitionBy("business_date")
            .parquet(table_path)
        )


def apply_status_events(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Merge status events into a working copy of the order table and return it with applied event counts per order."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    merge_status_events(spark, f"{data_dir}/status_event.parquet", table_path, work_dir)

    orders = (
        spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path).select(*ORDER.names)
    )
    changes = spark.read.parquet(f"{work_dir}/changes").select("id", "applied_events")
    return orders.join(changes, "id", "left").fillna({"applied_events": 0})


def illegal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status events that are rejected when every order is replayed from INIT."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )
    return refused_events(events, replay_events(orders, events))


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``history``, an SCD Type 2 table with one row per order and status and its validity interval."""
    history_path = f"{output_dir or new_work_dir(spark)}/history"
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    creation_event = F.struct(
        F.col("created_at").alias("event_at"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit("INIT").alias("to_status"),
        F.lit(None).cast("string").alias("channel_ref"),
    )
    next_step = F.get("steps", F.col("step_no") + 1)
    history = (
        replay_events(orders, events)
        .select(
            "order_no",
            F.array(creation_event, "first_move", "second_move").alias("steps"),
        )
        .select("order_no", "steps", F.posexplode("steps").alias("step_no", "step"))
        .where(F.col("step").isNotNull())
        .select(
            "order_no",
            "step_no",
            F.col("step.to_status").alias("status"),
            "step.event_id",
            F.col("step.event_at").alias("valid_from"),
            next_step["event_at"].alias("valid_to"),
            next_step.isNull().alias("is_current"),
        )
    )
    history.write.mode("overwrite").parquet(history_path)
    return spark.read.schema(history.schema).parquet(history_path)


def status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order's point-in-time status for each lookup, and when that status took effect."""
    lookups = spark.read.schema(ORDER_LOOKUP_SCHEMA).parquet(
        f"{data_dir}/order_lookup.parquet"
    )
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    # Later events never undo a transition, so one replay per order covers lookups at any timestamp.
    queried_orders = orders.join(
        lookups.select("order_no").distinct(), "order_no", "left_semi"
    )
    histories = replay_events(queried_orders, events).select(
        "order_no", "created_at", "first_move", "second_move"
    )
    lookup_time = F.col("asked_at")
    order_existed = F.col("created_at") <= lookup_time
    effective_transition = F.coalesce(
        F.when(F.col("second_move.event_at") <= lookup_time, F.col("second_move")),
        F.when(F.col("first_move.event_at") <= lookup_time, F.col("first_move")),
    )
    return (
        salted_join(lookups, histories, ["order_no"], "left")
        .withColumn("move", effective_transition)
        .select(
            "lookup_id",
            "order_no",
            "asked_at",
            F.when(order_existed, F.coalesce("move.to_status", F.lit("INIT"))).alias(
                "status"
            ),
            F.when(order_existed, F.coalesce("move.event_at", "created_at")).alias(
                "status_since"
            ),
        )
    )


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose stored status or channel ref differs from a full replay of their events."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    stored_status = F.col("stored_status")
    replayed_status = F.col("replayed_status")
    drift_type = (
        F.when(stored_status == replayed_status, "REF_ONLY")
        .when(
            stored_status.isin(FINAL_STATUSES) & replayed_status.isin(FINAL_STATUSES),
            "CONFLICT",
        )
        .when(
            (stored_status == "INIT") | replayed_status.isin(FINAL_STATUSES), "BEHIND"
        )
        .otherwise("AHEAD")
    )
    return (
        replay_events(orders, events)
        .withColumnsRenamed({"status": "stored_status", "channel_ref": "stored_ref"})
        .where(
            (stored_status != replayed_status)
            | ~F.col("stored_ref").eqNullSafe(F.col("replayed_ref"))
        )
        .select(
            "order_no",
            "stored_status",
            "replayed_status",
            "stored_ref",
            "replayed_ref",
            drift_type.alias("drift"),
        )
    )


def stuck_orders(
    spark: SparkSession, data_dir: str, patience_hours: int = 24
) -> DataFrame:
    """Return open orders idle for more than ``patience_hours``, with the status of their latest statement line.

    Idle time is measured against the table's latest ``created_at``, so the result does not depend on the run date.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    micros_per_hour = 3_600_000_000
    reference_time = orders.agg(F.max("created_at")).scalar()
    idle_orders = (
        orders.where(F.col("status").isin(OPEN_STATUSES))
        .withColumn(
            "idle_us", F.unix_micros(reference_time) - F.unix_micros("updated_at")
        )
        .where(F.col("idle_us") > patience_hours * micros_per_hour)
        .select(
            "order_no",
            "merchant_id",
            "status",
            "amount",
            "currency",
            "channel_ref",
            "idle_us",
        )
    )
    line_summary = lines.groupBy("channel_ref").agg(
        F.count("*").alias("line_count"),
        F.max(F.struct("statement_date", "line_id", "status")).alias("last_line"),
    )
    return salted_join(
        idle_orders, line_summary, ["channel_ref"], "left", sample_from=orders
    ).select(
        "order_no",
        "merchant_id",
        "status",
        "amount",
        "currency",
        F.floor(F.col("idle_us") / micros_per_hour).alias("idle_hours"),
        F.zeroifnull("line_count").alias("line_count"),
        "last_line.line_id",
        F.col("last_line.status").alias("channel_status"),
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute the count and total amount of open orders per currency at the end of each business day."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    closed_at = F.when(
        F.col("replayed_status").isin(FINAL_STATUSES),
        F.greatest("last_move.event_at", "created_at"),
    )
    open_delta = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step"))
    close_delta = F.struct(closed_at.alias("at"), F.lit(-1).alias("step"))
    daily_totals = (
        replay_events(orders, events)
        .select("currency", "amount", F.inline(F.array(open_delta, close_delta)))
        .where(F.col("at").isNotNull())
        .groupBy("currency", business_date("at", zone).alias("business_date"))
        .agg(
            F.count_if(F.col("step") == 1).alias("opened"),
            F.count_if(F.col("step") == -1).alias("closed"),
            F.sum((F.col("amount") * F.col("step")).cast(MONEY_TOTAL_TYPE)).alias(
                "net_amount"
            ),
        )
    )

    cumulative_window = Window.partitionBy("currency").orderBy("business_date")
    return daily_totals.select(
        "currency",
        "business_date",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed"))
        .over(cumulative_window)
        .alias("open_count"),
        F.sum("net_amount").over(cumulative_window).alias("open_amount"),
    )


def time_to_final_status(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Summarize the latency from creation to final status per business date and status, with exact percentiles."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    elapsed_us = F.unix_micros("last_move.event_at") - F.unix_micros("created_at")
    histogram = (
        replay_events(orders, events)
        .where(F.col("replayed_status").isin(FINAL_STATUSES))
        .groupBy(
            business_date("created_at", zone).alias("business_date"),
            F.col("replayed_status").alias("final_status"),
            (F.greatest(elapsed_us, F.lit(0)) / 1_000_000).alias("seconds"),
        )
        .agg(F.count("*").alias("orders"))
    )
    group_columns = ["business_date", "final_status"]
    return (
        with_running_sums(histogram, group_columns, ["seconds"], rank=F.col("orders"))
        .groupBy(*group_columns)
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum(F.col("seconds") * F.col("orders")) / F.sum("orders")).alias(
                "avg_seconds"
            ),
            exact_percentile("seconds", "rank", 0.5).alias("median_seconds"),
            exact_percentile("seconds", "rank", 0.95).alias("p95_seconds"),
            exact_percentile("seconds", "rank", 0.99).alias("p99_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
