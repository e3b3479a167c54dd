"""Match stored orders and statement lines using their channel ref indexes, without shuffling either side.

The two indexes are co-bucketed, so all orders and lines for a ref are in one pair of buckets. Hot refs, such as
placeholders, are salted across all buckets, and only their entries are shuffled. Once built, the indexes are maintained
by every job that modifies their tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.plans.lifecycle import merge_status_events
from tallyhouse.plans.order_table import create_order_table
from tallyhouse.plans.reconciliation import match_bucketed_items, match_items
from tallyhouse.plans.statements import create_statement_table, merge_statement_feed
from tallyhouse.sources.indexes import (
    LINE_REF_INDEX,
    ORDER_REF_INDEX,
    compute_bucket_count,
)
from tallyhouse.sources.schemas import (
    ITEM_SCHEMA,
    STATEMENT_LINE_SCHEMA,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import (
    finish_interrupted_rewrite,
    new_work_dir,
    read_validated,
)


def index_channel_refs(
    spark: SparkSession,
    table_path: str,
    statement_path: str,
    buckets: int | None = None,
) -> None:
    """Index the stored orders and lines by ref. ``buckets`` defaults to a number derived from the total row count.

    Rerunning compacts the indexes and salts any ref that has become hot through many small updates.
    """
    finish_interrupted_rewrite(spark, table_path, "business_date")
    finish_interrupted_rewrite(spark, statement_path, "statement_date")
    orders = read_validated(spark, table_path, STORED_ORDER_SCHEMA)
    lines = read_validated(spark, statement_path, STATEMENT_LINE_SCHEMA)
    buckets = buckets or compute_bucket_count(orders.count() + lines.count())
    ORDER_REF_INDEX.build(orders, table_path, buckets)
    LINE_REF_INDEX.build(lines, statement_path, buckets)


def _load_indexed_sides(
    spark: SparkSession, table_path: str, statement_path: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Return two ``(orders, lines)`` pairs of index entries: one for regular refs and one for hot refs.

    First completes any interrupted rewrite, and rebuilds indexes that are missing, fragmented or not co-bucketed.
    """
    finish_interrupted_rewrite(spark, table_path, "business_date")
    finish_interrupted_rewrite(spark, statement_path, "statement_date")
    sides = [(ORDER_REF_INDEX, table_path), (LINE_REF_INDEX, statement_path)]
    layouts = [index.layout(spark, path).read() for index, path in sides]
    are_co_bucketed = all(layouts) and layouts[0]["buckets"] == layouts[1]["buckets"]
    if not are_co_bucketed or any(
        index.is_fragmented(spark, path) for index, path in sides
    ):
        index_channel_refs(spark, table_path, statement_path)
        layouts = [index.layout(spark, path).read() for index, path in sides]

    hot_refs = sorted({ref for layout in layouts for ref in layout["hot_keys"]})
    return list(zip(*[index.entries(spark, path, hot_refs) for index, path in sides]))


def reconcile_by_index(
    spark: SparkSession, table_path: str, statement_path: str
) -> DataFrame:
    """Classify the items of all dates, like ``reconcile``. Only lines without a ref are read from the base tables."""
    regular, hot = _load_indexed_sides(spark, table_path, statement_path)
    null_ref_lines = read_validated(spark, statement_path, STATEMENT_LINE_SCHEMA).where(
        F.col("channel_ref").isNull()
    )
    return (
        match_bucketed_items(*regular, null_ref_lines)
        .unionByName(match_items(*hot))
        .select(*ITEM_SCHEMA.names)
    )


def match_refs(spark: SparkSession, table_path: str, statement_path: str) -> DataFrame:
    """Return each ref's order and line counts across all dates and its first order and line, using only the indexes."""

    def summarize_refs(
        orders: DataFrame, lines: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        first_order = F.min(
            F.struct("created_at", "id", "status", "business_date")
        ).alias("first_order")
        first_line = F.min(F.struct("line_id", "amount", "statement_date")).alias(
            "first_line"
        )
        local = orders.groupBy(*group_cols).agg(
            F.count("*").alias("order_count"), first_order
        )
        channel = lines.groupBy(*group_cols).agg(
            F.count("*").alias("line_count"), first_line
        )
        return local.join(channel, group_cols, "full").select(
            "channel_ref",
            F.zeroifnull("order_count").alias("order_count"),
            F.zeroifnull("line_count").alias("line_count"),
            F.col("first_order.id").alias("order_id"),
            F.col("first_order.status").alias("order_status"),
            "first_order.business_date",
            "first_line.line_id",
            F.col("first_line.amount").alias("line_amount"),
            "first_line.statement_date",
        )

    regular, hot = _load_indexed_sides(spark, table_path, statement_path)
    return summarize_refs(*regular, ["channel_ref", "piece"]).unionByName(
        summarize_refs(*hot, ["channel_ref"])
    )


def _create_indexed_copies(
    spark: SparkSession, data_dir: str, work_dir: str, zone: str
) -> tuple[str, str]:
    table_path = f"{work_dir}/orders"
    statement_path = f"{work_dir}/statement"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    create_statement_table(
        spark, f"{data_dir}/channel_statement.parquet", statement_path
    )
    index_channel_refs(spark, table_path, statement_path)
    return table_path, statement_path


def indexed_reconciliation(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Index working copies of both tables, and classify every match and discrepancy using the indexes."""
    return reconcile_by_index(
        spark, *_create_indexed_copies(spark, data_dir, new_work_dir(spark), zone)
    )


def channel_ref_index(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Index working copies of both tables, merge in the callbacks and statement feed, and join the indexes by ref."""
    work_dir = new_work_dir(spark)
    table_path, statement_path = _create_indexed_copies(spark, data_dir, work_dir, zone)
    merge_status_events(
        spark, f"{data_dir}/status_event.parquet", table_path, f"{work_dir}/callbacks"
    )
    merge_statement_feed(
        spark, f"{data_dir}/statement_feed.parquet", statement_path, f"{work_dir}/feed"
    )
    return match_refs(spark, table_path, statement_path)
