"""Tests for reconciliation: result classification, control totals, partial reruns and the scheduled day close."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import order_table, reconciliation, statements
from tallyhouse.sources.schemas import DAILY_REPORT_SCHEMA, ITEM_SCHEMA
from tests.support import (
    TIME_ZONE,
    timestamp_at,
    date_at,
    make_status_event,
    make_feed_line,
    make_statement_line,
    order,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def test_reconcile_classifies_each_result_type(spark, tmp_path):
    orders = [order(order_id) for order_id in range(1, 6)]
    orders += [
        order(6, status="FAILED"),
        order(7, channel_ref="CH_1"),
        order(8, channel_ref=None),
    ]
    lines = [
        make_statement_line(1, "CH_1"),
        make_statement_line(2, "CH_2", "10.0001"),
        make_statement_line(3, "CH_3", "7", currency="USD"),
        make_statement_line(4, "CH_4", status="FAILED"),
        make_statement_line(5, "CH_1"),
        make_statement_line(6, None),
    ]
    items_df = reconciliation.reconcile(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    assert collect_sorted_rows(
        items_df.select(
            "order_id", "line_id", "result", items_df.difference.cast("string")
        )
    ) == [
        (None, 5, "DUPLICATE_IN_CHANNEL", "-10.0000"),
        (None, 6, "MISSING_IN_LOCAL", "-10.0000"),
        (1, 1, "MATCHED", "0.0000"),
        (2, 2, "AMOUNT_MISMATCH", "-0.0001"),
        (3, 3, "CURRENCY_MISMATCH", None),
        (4, 4, "STATUS_MISMATCH", "0.0000"),
        (5, None, "MISSING_IN_CHANNEL", "10.0000"),
        (6, None, "NOT_EXPECTED", "10.0000"),
        (7, None, "DUPLICATE_IN_LOCAL", "10.0000"),
    ]


def test_day_boundary_matching_prefers_next_day_line_over_previous_day(spark, tmp_path):
    orders = [
        order(days, channel_ref="A", created_at=timestamp_at(days=days))
        for days in (0, 2, 5)
    ]
    lines = [make_statement_line(days, "A", days=days) for days in (-1, 1, 4)]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    assert collect_sorted_rows(
        reconciliation.resolve_day_boundary(spark, data_dir),
        "order_id",
        "line_id",
        "result",
    ) == [
        (None, -1, "MISSING_IN_LOCAL"),
        (0, 1, "TIMING_DIFFERENCE"),
        (2, None, "MISSING_IN_CHANNEL"),
        (5, 4, "TIMING_DIFFERENCE"),
    ]


def test_daily_report_totals_match_both_sources(spark, awkward_dir):
    report_df = reconciliation.daily_reconciliation(spark, awkward_dir)
    orders_df = spark.read.parquet(f"{awkward_dir}/payment_order.parquet").dropna(
        subset="channel_ref"
    )
    lines_df = spark.read.parquet(f"{awkward_dir}/channel_statement.parquet")

    for side, source_df in [("local", orders_df), ("channel", lines_df)]:
        totals_df = (
            report_df.groupBy(f"{side}_currency").agg(F.sum(f"{side}_total")).dropna()
        )
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(
            source_df.groupBy("currency").agg(F.sum("amount"))
        )


def test_rerun_overwrites_only_requested_date_partitions(spark, tmp_path):
    orders_path = write_rows(tmp_path / "orders", "payment_order", [])
    initial_lines_path = write_rows(
        tmp_path / "first",
        "channel_statement",
        [make_statement_line(days, "A", days=days) for days in range(4)],
    )
    rerun_lines_path = write_rows(
        tmp_path / "later",
        "channel_statement",
        [make_statement_line(8, "A", "5"), make_statement_line(9, "A", "5", days=1)],
    )

    reconciliation.reconcile_days(
        spark, orders_path, initial_lines_path, str(tmp_path), TIME_ZONE
    )
    reconciliation.reconcile_days(
        spark,
        orders_path,
        rerun_lines_path,
        str(tmp_path),
        TIME_ZONE,
        date_at(1),
        date_at(2),
    )

    report_df = spark.read.schema(DAILY_REPORT_SCHEMA).parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "business_date", "channel_total") == [
        (date_at(0), 10),
        (date_at(1), 5),
        (date_at(3), 10),
    ]
    assert collect_sorted_rows(
        spark.read.schema(ITEM_SCHEMA).parquet(f"{tmp_path}/items"), "line_id"
    ) == [(0,), (3,), (9,)]


def test_days_close_when_due_and_preserve_closing_snapshot(spark, tmp_path):
    orders = [
        order(1),
        order(2),
        order(3, created_at=timestamp_at(days=1)),
        order(4, created_at=timestamp_at(days=2)),
    ]
    on_time_line = make_statement_line(1, "CH_1", delivered_at=timestamp_at(days=1))
    late_line = make_statement_line(2, "CH_2", delivered_at=timestamp_at(days=4))
    lines = [on_time_line, late_line, make_statement_line(3, "CH_3", days=1)]
    paths = write_rows(tmp_path / "a", "payment_order", orders), write_rows(
        tmp_path / "b", "channel_statement", lines
    )

    def run_close(now, day=None):
        reconciliation.close_due_days(spark, *paths, str(tmp_path), TIME_ZONE, now, day)
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/closed_days"), "business_date", "late_lines"
        )

    assert run_close(timestamp_at(-0.000001, days=1)) == []
    assert run_close(timestamp_at(days=1)) == [(date_at(0), 0)]
    assert run_close(timestamp_at(days=3), day=date_at(2)) == [
        (date_at(0), 0),
        (date_at(2), 0),
    ]
    closing_files = set(tmp_path.glob("items/*/view=CLOSING/*"))

    assert run_close(timestamp_at(days=5)) == [
        (date_at(0), 0),
        (date_at(0), 1),
        (date_at(1), 0),
        (date_at(2), 0),
    ]
    assert run_close(timestamp_at(days=6)) == [
        (date_at(0), 0),
        (date_at(0), 1),
        (date_at(1), 0),
        (date_at(2), 0),
    ]
    assert closing_files < set(tmp_path.glob("items/*/view=CLOSING/*"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/items"), "view", "order_id", "result"
    ) == [
        ("CLOSING", 1, "MATCHED"),
        ("CLOSING", 2, "MISSING_IN_CHANNEL"),
        ("CLOSING", 3, "MATCHED"),
        ("CLOSING", 4, "MISSING_IN_CHANNEL"),
        ("RESTATED", 1, "MATCHED"),
        ("RESTATED", 2, "MATCHED"),
    ]


def test_late_line_is_restated_after_amount_and_date_corrections(spark, tmp_path):
    orders_path = write_rows(
        tmp_path / "orders",
        "payment_order",
        [order(1), order(2, created_at=timestamp_at(days=2))],
    )
    lines = [
        make_statement_line(1, "CH_1", "9", delivered_at=timestamp_at(days=3)),
        make_statement_line(2, "CH_2", days=2, delivered_at=timestamp_at(days=4)),
    ]
    statement_path = f"{tmp_path}/statement"
    statements.create_statement_table(
        spark,
        write_rows(tmp_path / "export", "channel_statement", lines),
        statement_path,
    )

    def merge_and_close(*feed_lines):
        if feed_lines:
            feed_path = write_rows(
                tmp_path / "feed", "statement_feed", list(feed_lines)
            )
            statements.merge_statement_feed(
                spark, feed_path, statement_path, f"{tmp_path}/merge"
            )
        reconciliation.close_due_days(
            spark,
            orders_path,
            statement_path,
            str(tmp_path),
            TIME_ZONE,
            timestamp_at(days=9),
        )
        items_df = spark.read.parquet(f"{tmp_path}/items").where(F.col("order_id") == 1)
        return [result for _, result in collect_sorted_rows(items_df, "view", "result")]

    assert merge_and_close() == ["MISSING_IN_CHANNEL", "AMOUNT_MISMATCH"]
    unaffected_files = set(tmp_path.glob(f"items/business_date={date_at(2)}/*/*"))
    assert merge_and_close(make_feed_line(1, f"1,CH_1,10,CAD,SUCCESS,{date_at()}")) == [
        "MISSING_IN_CHANNEL",
        "MATCHED",
    ]
    assert (
        merge_and_close(
            make_feed_line(1, f"1,CH_1,10,CAD,SUCCESS,{date_at(1)}", days=6)
        )
        == ["MISSING_IN_CHANNEL"] * 2
    )
    assert (
        set(tmp_path.glob(f"items/business_date={date_at(2)}/*/*")) == unaffected_files
    )

    merge_and_close(make_feed_line(1, f"1,CH_1,10,CAD,SUCCESS,{date_at()}", days=7))
    assert (
        spark.read.parquet(f"{tmp_path}/items")
        .where(F.col("business_date") == date_at(1))
        .isEmpty()
    )


def test_late_status_events_restate_only_affected_dates(spark, tmp_path):
    orders_path = f"{tmp_path}/orders"
    statement_path = write_rows(tmp_path / "statement", "channel_statement", [])
    orders = [
        order(i, status="PROCESSING", created_at=timestamp_at(days=i)) for i in (0, 1)
    ]
    order_table.create_order_table(
        spark,
        write_rows(tmp_path / "export", "payment_order", orders),
        orders_path,
        TIME_ZONE,
    )

    first_day_files_by_run = []
    for i in (0, 1):
        events_path = write_rows(
            tmp_path / "events",
            "status_event",
            [make_status_event(i, f"PO_{i}", "SUCCESS", 99_999)],
        )
        reconciliation.apply_events_and_restate(
            spark, events_path, orders_path, statement_path, str(tmp_path), TIME_ZONE
        )
        first_day_files_by_run.append(
            set(tmp_path.glob(f"items/business_date={date_at()}/*"))
        )

    assert first_day_files_by_run[0] == first_day_files_by_run[1]
    items_df = spark.read.parquet(f"{tmp_path}/items")
    assert collect_sorted_rows(items_df, "order_id", "result") == [
        (0, "MISSING_IN_CHANNEL"),
        (1, "MISSING_IN_CHANNEL"),
    ]


@pytest.mark.parametrize(
    "job, choice",
    [
        (
            reconciliation.reconcile_days,
            {"first_date": date(2024, 3, 10), "last_date": date(2024, 3, 10)},
        ),
        (reconciliation.reconcile_days, {"dates": [date(2024, 3, 10)]}),
        (reconciliation.close_due_days, {"day": date(2024, 3, 10)}),
    ],
    ids=["range", "list", "close"],
)
def test_dst_day_bounds_are_pushed_down_to_export_scan(
    spark, tmp_path, monkeypatch, capsys, job, choice
):
    timestamps = [
        "03-10T04:59:59.999999",
        "03-10T05:00:00",
        "03-11T03:59:59.999999",
        "03-11T04:00:00",
    ]
    orders = [
        order(order_id, created_at=datetime.fromisoformat(f"2024-{timestamp}Z"))
        for order_id, timestamp in enumerate(timestamps)
    ]
    paths = write_rows(tmp_path / "a", "payment_order", orders), write_rows(
        tmp_path / "b", "channel_statement", []
    )
    original_match_items = reconciliation.match_items

    def explain_and_match(orders_df, lines_df):
        orders_df.explain("formatted")
        return original_match_items(orders_df, lines_df)

    monkeypatch.setattr(reconciliation, "match_items", explain_and_match)
    job(spark, *paths, str(tmp_path), TIME_ZONE, **choice)

    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert (
        "GreaterThanOrEqual(created_at" in pushed_filters
        and "LessThan(created_at" in pushed_filters
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/items"), "order_id") == [
        (1,),
        (2,),
    ]
