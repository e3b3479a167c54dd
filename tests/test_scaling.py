"""Tests that skewed keys are distributed across tasks and that query plans avoid unnecessary reads and shuffles."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from tallyhouse.operators import screens
from tallyhouse.operators.hot_keys import find_hot_keys, salted_join
from tallyhouse.operators.ordered import (
    exact_percentile,
    with_previous_row,
    with_running_sums,
)
from tallyhouse.plans import (
    idempotency,
    intake,
    intake_sql,
    order_audits,
    order_table,
    reconciliation,
)
from tallyhouse.sources.storage import ensure_checkpoint_dir
from tests.support import (
    assert_equals_sql,
    make_statement_line,
    order,
    collect_sorted_rows,
    write_tables,
)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0, a sixth have a null key and the rest have unique keys."""
    id_col = F.col("id")
    key_col = F.when(id_col % 2 == 0, 0).when(id_col % 3 > 0, id_col)
    return spark.range(6000).select(
        "id", key_col.alias("key"), (F.hash("id") % 1000).alias("value")
    )


def test_sampling_finds_exactly_the_hot_keys(spark):
    id_col = F.col("id")
    df = spark.range(900_000).select(
        F.when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col % 900).alias("key")
    )
    expected_hashes_df = (
        df.where(F.col("key").isNull() | (F.col("key") == -1))
        .select(F.xxhash64("key"))
        .distinct()
    )
    assert sorted(find_hot_keys(df, ["key"])) == [
        key_hash for (key_hash,) in collect_sorted_rows(expected_hashes_df)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_avoids_skew(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(200).select(
        (F.col("id") % 100).alias("key"), F.col("id").alias("found")
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)

    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, ["key"], how)
    )
    assert largest_partition_fraction(salted_df) < 0.25


@pytest.mark.parametrize("words", [1, screens.SCREEN_WORDS])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, skewed, monkeypatch, words
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    lookup_df = spark.range(200).select(
        F.nullif(F.col("id") % 100, F.lit(7)).alias("key"), F.col("id").alias("found")
    )
    for how in ("left", "left_anti"):
        assert collect_sorted_rows(
            screens.sparse_join(skewed, lookup_df, ["key"], how)
        ) == collect_sorted_rows(skewed.join(lookup_df, ["key"], how))


@pytest.mark.parametrize("group_by", [["key"], []])
def test_range_partitioned_windows_match_plain_windows_and_avoid_skew(
    skewed, as_if_large, group_by
):
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy("value", "id")

    sums_df = with_running_sums(skewed, group_by, ["value", "id"], total=F.col("value"))
    expected_sums_df = skewed.withColumns(
        {
            "a": F.sum("value").over(ordered_window),
            "b": F.sum("value").over(group_window),
        }
    )
    assert collect_sorted_rows(sums_df) == collect_sorted_rows(expected_sums_df)
    assert largest_partition_fraction(sums_df) < 0.2

    lagged_df = with_previous_row(skewed, group_by, ["value", "id"]).withColumn(
        "previous", F.col("previous.id")
    )
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        skewed.withColumn("previous", F.lag("id").over(ordered_window))
    )


def test_histogram_percentiles_match_builtin_percentile(skewed, as_if_large):
    quantiles = [0.0, 0.5, 0.99, 1.0]
    ranked_df = with_running_sums(
        skewed.groupBy("value").count(), [], ["value"], rank=F.col("count")
    )
    actual = ranked_df.agg(
        *[exact_percentile("value", "rank", quantile) for quantile in quantiles]
    ).first()
    assert list(actual) == pytest.approx(
        skewed.agg(F.percentile("value", quantiles)).first()[0]
    )


def test_reconciliation_avoids_skew_from_placeholder_ref(spark, tmp_path, as_if_large):
    orders = [order(order_id, channel_ref="PENDING") for order_id in range(2000)]
    lines = [
        make_statement_line(line_id, "PENDING" if line_id % 2 else None)
        for line_id in range(2000)
    ]
    items_df = reconciliation.reconcile(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )
    assert largest_partition_fraction(items_df) < 0.2


def test_intake_recovers_from_executor_loss(
    spark, awkward_dir, as_if_large, monkeypatch
):
    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss_and_write(writer, path):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", simulate_executor_loss_and_write)
    orders_df = intake.idempotent_order_intake(spark, awkward_dir)
    assert_equals_sql(orders_df, intake_sql.IDEMPOTENT_ORDER_INTAKE_SQL, awkward_dir)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_reconciliation_shuffles_once_and_prunes_unused_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(reconciliation.reconcile(spark, sample_dir), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "order_no" not in plan and "delivered_at" not in plan


def test_request_body_is_parsed_once_without_python_udfs(spark, sample_dir, capsys):
    plan = get_query_plan(idempotency.deduplicate_requests(spark, sample_dir), capsys)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_filters_and_projections_are_pushed_down_to_scan(spark, sample_dir, capsys):
    assert "PushedFilters: [In(merchant_id" in get_query_plan(
        order_table.merchant_orders(spark, sample_dir), capsys
    )
    assert "channel_ref" not in get_query_plan(
        order_audits.charge_audit(spark, sample_dir), capsys
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
