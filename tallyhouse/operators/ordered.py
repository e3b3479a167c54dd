"""Running sums, previous-row lookups and exact percentiles within groups of any size.

A standard window sorts an entire group in one task. Here the rows are range-partitioned into slices of roughly equal
size. Each slice is windowed independently, then corrected with values carried over from earlier slices. Only the first
and last group of a slice can span other slices, so the carry-over table has at most two rows per slice and is safe to
broadcast.

The group and order columns must form a unique key, because range partitioning cannot split rows with equal keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.storage import ensure_checkpoint_dir


def with_running_sums(
    df: DataFrame, group_by: list[str], order_by: list[str], **values: Column
) -> DataFrame:
    """For each named non-null value, add its inclusive running sum as ``<name>`` and group total as ``last_<name>``.

    For example, ``place=F.lit(1)`` numbers the rows of each group, and ``last_place`` is then the size of the group.
    """
    slices, n_partitions = _assign_range_slices(df, group_by, order_by)

    group_window = Window.partitionBy("group").orderBy("slice")
    earlier_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_over = (
        slices.groupBy("slice", "group")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "slice",
            "group",
            F.count("*").over(all_slices).alias("pieces"),
            F.struct(
                *[F.sum(name).over(earlier_slices).alias(name) for name in values]
            ).alias("in_earlier_slices"),
            F.struct(
                *[F.sum(name).over(all_slices).alias(name) for name in values]
            ).alias("in_all_slices"),
        )
        .where(F.col("pieces") > 1)
    )

    slice_window = Window.partitionBy("slice", *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, value in values.items():
        sums[name] = F.zeroifnull(f"in_earlier_slices.{name}") + F.sum(value).over(
            running_window
        )
        sums[f"last_{name}"] = F.coalesce(
            f"in_all_slices.{name}", F.sum(value).over(total_window)
        )
    return (
        slices.repartitionById(n_partitions, "slice")
        .join(F.broadcast(carry_over), ["slice", "group"], "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def with_previous_row(
    df: DataFrame, group_by: list[str], order_by: list[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's order columns, which is null for the first row of a group."""
    slices, n_partitions = _assign_range_slices(df, group_by, order_by)
    sort_key = F.struct(*order_by)

    carry_over = (
        slices.groupBy("slice")
        .agg(F.max(F.struct("group", sort_key.alias("handed_over"))).alias("last_row"))
        .withColumn("last_row", F.lag("last_row").over(Window.orderBy("slice")))
        .select("slice", "last_row.group", "last_row.handed_over")
    )

    slice_window = Window.partitionBy("slice", *group_by).orderBy(*order_by)
    return (
        slices.repartitionById(n_partitions, "slice")
        .join(F.broadcast(carry_over), ["slice", "group"], "left")
        .select(
            *df.columns,
            F.coalesce(F.lag(sort_key).over(slice_window), "handed_over").alias(
                "previous"
            ),
        )
    )


def exact_percentile(value_col: str, rank_col: str, quantile: float) -> Column:
    """Build an aggregate that linearly interpolates n sorted values at zero-based position ``quantile * (n - 1)``.

    Spark's built-in ``percentile`` buffers all distinct values of a group in memory. This version reads a histogram
    with one row per value, where ``rank_col`` is the cumulative count added by ``with_running_sums``.
    """
    position = (F.col(f"last_{rank_col}") - 1) * quantile
    lower = F.min(F.when(F.col(rank_col) > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col(rank_col) > F.ceil(position), F.col(value_col)))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def _assign_range_slices(
    df: DataFrame, group_by: list[str], order_by: list[str]
) -> tuple[DataFrame, int]:
    """Return the rows with ``slice`` and ``group`` columns, and the partition count that gives one partition per slice.

    Range boundaries are sampled, so the slices are checkpointed to keep them consistent across reads. ``group`` is a
    struct, which makes joins on it null-safe.
    """
    ensure_checkpoint_dir(df.sparkSession)
    slices = (
        df.repartitionByRange(*group_by, *order_by)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return slices.withColumn("group", F.struct(*group_by)), n_partitions
