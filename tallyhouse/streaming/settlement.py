"""Streaming jobs that track order settlement: current statuses and open reconciliation discrepancies.

In both jobs, a late row can invalidate an earlier result. Each batch is therefore appended to a history table
partitioned by business date, and the affected results are recomputed from that history. A batch replayed after a
restart overwrites its own history partitions and produces the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.payments import business_date
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.plans.lifecycle import refused_events, replay_events
from tallyhouse.plans.reconciliation import MATCH_KEY, match_items
from tallyhouse.sources.schemas import (
    ITEM_SCHEMA,
    ORDER,
    STATEMENT_LINE_SCHEMA,
    STATUS_EVENT_SCHEMA,
)
from tallyhouse.sources.storage import (
    validate_schema,
    finish_interrupted_rewrite,
    staged_rewrite,
)
from tallyhouse.streaming.inbox import (
    MAX_BATCH_MEGABYTES,
    start_batch_query,
    read_inbox_stream,
)

CURRENT_STATUS_SCHEMA = """order_no string, status string, channel_ref string, updated_at timestamp, applied_events int,
    refused_events bigint, business_date date"""


def stream_order_status(
    spark: SparkSession,
    inbox: str,
    orders_path: str,
    output_dir: str,
    zone: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Maintain ``current_status`` from callbacks that may be late, duplicated or out of order.

    Callbacks with no matching order are written to ``unknown_orders`` and reprocessed if the order appears later.
    Each file of the order table is read once and the creation time of each order is kept in the state store, so a batch
    looks up only the orders that it references.
    """
    validate_schema(spark, orders_path, ORDER)
    history_path = f"{output_dir}/history"
    status_path = f"{output_dir}/current_status"
    unknown_path = f"{output_dir}/unknown_orders"
    spark.createDataFrame([], CURRENT_STATUS_SCHEMA).write.mode("ignore").partitionBy(
        "business_date"
    ).parquet(status_path)
    finish_interrupted_rewrite(spark, status_path, "business_date")

    def upsert_statuses(combined: DataFrame, batch_id: int) -> None:
        known_orders = combined.where(F.col("created_at").isNotNull())
        batch = combined.where(F.col("event_id").isNotNull()).select(
            *STATUS_EVENT_SCHEMA.names
        )
        if (
            batch_id
            and not known_orders.where(
                F.col("called_at") < F.col("stored_at")
            ).isEmpty()
        ):
            pending = (
                spark.read.schema(STATUS_EVENT_SCHEMA)
                .parquet(unknown_path)
                .where(F.col("batch_id") < batch_id)
            )
            pending = pending.select(*STATUS_EVENT_SCHEMA.names).distinct()
            batch = batch.unionByName(
                salted_join(pending, known_orders.select("order_no"), ["order_no"])
            )
        orders = (
            known_orders.join(
                batch.select("order_no").distinct(), "order_no", "left_semi"
            )
            .select(
                "order_no",
                "created_at",
                business_date("created_at", zone).alias("business_date"),
            )
            .persist()
        )
        dates = [
            row.business_date
            for row in orders.select("business_date").distinct().collect()
        ]
        date_filter = F.col("business_date").isin(dates)

        new_events = salted_join(
            batch.distinct(),
            orders.drop("created_at"),
            ["order_no"],
            "left",
            sample_from=batch,
        )
        new_events = new_events.persist()
        unmatched = new_events.where(F.col("business_date").isNull()).select(
            *STATUS_EVENT_SCHEMA.names
        )
        unmatched.hint("rebalance").write.mode("overwrite").parquet(
            f"{unknown_path}/batch_id={batch_id}"
        )
        (
            new_events.where(F.col("business_date").isNotNull())
            .withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "business_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("business_date", "batch_id")
            .parquet(history_path)
        )
        new_events.unpersist()

        history = (
            spark.read.schema(new_events.schema)
            .parquet(history_path)
            .where(date_filter)
            .select(*STATUS_EVENT_SCHEMA.names)
        )
        events = salted_join(history, orders.select("order_no"), ["order_no"]).persist()
        replayed = replay_events(orders, events).persist()
        refused_counts = (
            refused_events(events, replayed)
            .groupBy("order_no")
            .agg(F.count("*").alias("refused_events"))
        )
        updates = replayed.join(refused_counts, "order_no", "left").select(
            "order_no",
            F.col("replayed_status").alias("status"),
            F.col("replayed_ref").alias("channel_ref"),
            F.coalesce("last_move.event_at", "created_at").alias("updated_at"),
            F.size(F.array_compact(F.array("first_move", "second_move"))).alias(
                "applied_events"
            ),
            F.zeroifnull("refused_events").alias("refused_events"),
            "business_date",
        )

        existing = (
            spark.read.schema(CURRENT_STATUS_SCHEMA)
            .parquet(status_path)
            .where(date_filter)
        )
        merged = existing.join(orders, "order_no", "left_anti").unionByName(updates)
        with staged_rewrite(merged, status_path, "business_date", dates) as staged:
            (
                staged.hint("rebalance", "business_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("business_date")
                .parquet(status_path)
            )
        for cached in (replayed, events, orders):
            cached.unpersist()

    callbacks = read_inbox_stream(spark, inbox, STATUS_EVENT_SCHEMA, batch_megabytes)

    # Rewriting the order table replaces its files, so files may go missing and the same orders arrive again in new ones.
    order_reader = spark.readStream.schema(ORDER).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    is_order = F.col("created_at").isNotNull()
    batch_time = F.current_timestamp()
    creation_times = (
        order_reader.parquet(orders_path)
        .unionByName(callbacks.select("order_no"), allowMissingColumns=True)
        .withColumns(
            {
                "stored_at": F.when(is_order, batch_time),
                "called_at": F.when(~is_order, batch_time),
            }
        )
        .groupBy("order_no")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("created_at", "stored_at", "called_at")
            ]
        )
    )
    combined = callbacks.unionByName(creation_times, allowMissingColumns=True)
    return start_batch_query(
        combined, [callbacks], upsert_statuses, output_dir, interval
    )


def stream_reconciliation(
    spark: SparkSession,
    orders_inbox: str,
    lines_inbox: str,
    output_dir: str,
    zone: str,
    interval: str | None = None,
    batch_megabytes: float = MAX_BATCH_MEGABYTES,
) -> StreamingQuery:
    """Maintain ``open_items``, the discrepancies between all orders and statement lines received so far.

    An unmatched item is provisional: it is replaced or removed when its counterpart arrives. If a late order or line
    ranks first for its date and channel ref, the previously top-ranked row is reclassified as a duplicate.
    """
    history_path = f"{output_dir}/history"
    open_items_path = f"{output_dir}/open_items"
    spark.createDataFrame([], ITEM_SCHEMA).write.mode("ignore").partitionBy(
        "business_date"
    ).parquet(open_items_path)
    finish_interrupted_rewrite(spark, open_items_path, "business_date")

    def update_open_items(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "business_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("business_date", "batch_id")
            .parquet(history_path)
        )
        dates = [
            row.business_date
            for row in batch.select("business_date").distinct().collect()
        ]
        date_filter = F.col("business_date").isin(dates)

        # Lines with a null channel ref never match, so only those in the current batch need processing.
        history = (
            spark.read.schema(batch.schema)
            .parquet(history_path)
            .where(date_filter)
            .select(*batch.columns)
        )
        affected = (
            salted_join(history, batch.select(*MATCH_KEY).distinct(), MATCH_KEY)
            .unionByName(batch.where(F.col("channel_ref").isNull()))
            .persist()
        )
        is_order = F.col("id").isNotNull()
        lines = affected.where(~is_order).withColumnRenamed(
            "business_date", "statement_date"
        )
        updates = match_items(affected.where(is_order), lines).where(
            ~F.col("result").isin("MATCHED", "NOT_EXPECTED")
        )

        # An item is keyed by its order ID, or by its line ID if it has no order.
        affected_ids = affected.select(
            is_order.alias("has_order"), F.coalesce("id", "line_id").alias("item_id")
        )
        unaffected = (
            spark.read.schema(ITEM_SCHEMA)
            .parquet(open_items_path)
            .where(date_filter)
            .withColumns(
                {
                    "has_order": F.col("order_id").isNotNull(),
                    "item_id": F.coalesce("order_id", "line_id"),
                }
            )
            .join(affected_ids, ["has_order", "item_id"], "left_anti")
        )
        merged = unaffected.select(*ITEM_SCHEMA.names).unionByName(
            updates.select(*ITEM_SCHEMA.names)
        )
        with staged_rewrite(merged, open_items_path, "business_date", dates) as staged:
            (
                staged.hint("rebalance", "business_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("business_date")
                .parquet(open_items_path)
            )
        affected.unpersist()
        batch.unpersist()

    orders = read_inbox_stream(spark, orders_inbox, ORDER, batch_megabytes)
    lines = read_inbox_stream(
        spark, lines_inbox, STATEMENT_LINE_SCHEMA, batch_megabytes
    )
    orders_and_lines = (
        orders.where(F.col("channel_ref").isNotNull())
        .withColumn("business_date", business_date("created_at", zone))
        .unionByName(
            lines.withColumnRenamed("statement_date", "business_date"),
            allowMissingColumns=True,
        )
        .drop("updated_at", "delivered_at")
    )
    return start_batch_query(
        orders_and_lines, [orders, lines], update_open_items, output_dir, interval
    )
