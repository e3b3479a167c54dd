"""Tests for reports on small tables with hand-computed expected rows. Each case covers a tie or a boundary value."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans import (
    discrepancies,
    discrepancies_sql,
    idempotency,
    lifecycle,
    order_audits,
)
from tests.support import (
    TIME_ZONE,
    assert_equals_sql,
    timestamp_at,
    body,
    date_at,
    make_status_event,
    make_statement_line,
    order,
    make_request,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, orders=(), lines=(), **tables):
        return job(
            spark,
            write_tables(
                tmp_path,
                payment_order=list(orders),
                channel_statement=list(lines),
                **tables,
            ),
        )

    return run_report


def test_merchant_reconciliation_counts_timing_differences_as_reconciled_and_excludes_failed_amounts(
    report,
):
    orders = [
        order(1),
        order(2, "20"),
        order(3, status="FAILED"),
        order(4, status="INIT"),
        order(5, "40"),
    ]
    lines = [
        make_statement_line(1, "CH_1"),
        make_statement_line(2, "CH_2", "20", days=1),
        make_statement_line(3, "CH_3", status="FAILED"),
        make_statement_line(4, "stray"),
    ]
    assert collect_sorted_rows(
        report(discrepancies.merchant_reconciliation, orders, lines)
    ) == [("M-1", "CAD", 5, 3, 1, 1, 30, 40, 0.2)]


def test_aging_buckets_end_at_1_7_and_30_days_inclusive(report):
    orders = [
        order(age, created_at=timestamp_at(days=-age))
        for age in (-1, 1, 2, 7, 8, 30, 31)
    ]
    assert collect_sorted_rows(
        report(
            discrepancies.discrepancy_aging,
            orders,
            [make_statement_line(1, None, "-5")],
        )
    ) == [
        ("CAD", "MISSING_IN_CHANNEL", "2_TO_7", 2, 20, date_at(-7)),
        ("CAD", "MISSING_IN_CHANNEL", "8_TO_30", 2, 20, date_at(-30)),
        ("CAD", "MISSING_IN_CHANNEL", "OVER_30", 1, 10, date_at(-31)),
        ("CAD", "MISSING_IN_CHANNEL", "UP_TO_1", 2, 20, date_at(-1)),
        ("CAD", "MISSING_IN_LOCAL", "UP_TO_1", 1, 5, date_at()),
    ]


def test_top_discrepancies_breaks_ties_by_order_id_and_limits_to_ten(report):
    orders = [order(order_id) for order_id in range(1, 9)]
    lines = [
        make_statement_line(3, None),
        make_statement_line(2, None),
        make_statement_line(9, None, "-11"),
    ]
    top_discrepancies_df = report(discrepancies.top_discrepancies, orders, lines)
    assert collect_sorted_rows(
        top_discrepancies_df, "place", "order_id", "line_id", "difference"
    ) == [
        (1, None, 9, 11),
        *[(order_id + 1, order_id, None, 10) for order_id in range(1, 9)],
        (10, None, 2, -10),
    ]


def test_rounding_excludes_one_cent_and_fee_includes_five_percent(report):
    channel_amounts = [
        "-100",
        "10000",
        "1",
        "99.9901",
        "99.99",
        "95",
        "94.9999",
        "100.01",
    ]
    orders = [order(i, "100") for i in range(len(channel_amounts))]
    lines = [
        make_statement_line(i, f"CH_{i}", amount)
        for i, amount in enumerate(channel_amounts)
    ]
    causes_df = report(discrepancies.amount_mismatch_causes, orders, lines)
    assert collect_sorted_rows(causes_df, "cause", "item_count", "difference") == [
        ("EXCESS", 1, Decimal("-0.01")),
        ("FEE", 2, Decimal("5.01")),
        ("MINOR_UNITS", 2, -9801),
        ("PART_PAYMENT", 1, Decimal("5.0001")),
        ("ROUNDING", 1, Decimal("0.0099")),
        ("SIGN", 1, 200),
    ]


def test_running_balance_clears_timing_differences_and_carries_losses_forward(report):
    orders = [order(1), order(2, "5", channel_ref=None), order(3, status="FAILED")]
    lines = [
        make_statement_line(1, "CH_1", days=1),
        make_statement_line(2, "refund", "-2", days=3),
        make_statement_line(3, "CH_3", status="FAILED"),
    ]
    assert collect_sorted_rows(
        report(discrepancies.running_channel_balance, orders, lines)
    ) == [
        ("CAD", date_at(0), 15, 0, 15, 0, 15),
        ("CAD", date_at(1), 0, 10, -10, 15, 5),
        ("CAD", date_at(3), 0, -2, 2, 5, 7),
    ]


def test_split_settlements_classifies_refs_with_multiple_lines(report):
    amounts_by_order = {
        1: ["4", "6"],
        2: ["10", "10"],
        3: ["10", "-10"],
        4: ["10", "1"],
        5: ["10"],
        6: ["10"],
    }
    lines = [
        make_statement_line(10 * order_id + i, f"CH_{order_id}", amount)
        for order_id, amounts in amounts_by_order.items()
        for i, amount in enumerate(amounts)
    ]
    lines.append(make_statement_line(99, "CH_5", currency="USD"))
    settlements_df = report(
        discrepancies.split_settlements, map(order, amounts_by_order), lines
    )
    assert collect_sorted_rows(
        settlements_df, "order_id", "channel_total", "verdict"
    ) == [
        (1, 10, "SPLIT"),
        (2, 20, "REPEATED"),
        (3, 0, "REVERSED"),
        (4, 11, "UNEXPLAINED"),
        (5, 10, "MIXED_CURRENCY"),
    ]


def test_orders_at_day_boundaries_shift_date_in_other_time_zones(report):
    orders = [
        order(1, created_at=timestamp_at(-12 * 3600)),
        order(2, created_at=timestamp_at(12 * 3600 - 0.000001)),
        order(3),
    ]
    lines = [
        make_statement_line(1, "CH_1"),
        make_statement_line(2, "CH_2"),
        make_statement_line(3, "CH_3"),
        make_statement_line(4, "CH_3"),
    ]
    assert collect_sorted_rows(
        report(discrepancies.day_cutoff_comparison, orders, lines)
    ) == [
        ("America/Toronto", date_at(), 2, 2, 0, 0, 0.0),
        ("America/Vancouver", date_at(), 2, 1, 1, 0, 0.5),
        ("Europe/London", date_at(), 2, 1, 0, 1, 0.5),
        ("UTC", date_at(), 2, 1, 0, 1, 0.5),
    ]


def test_line_delivered_exactly_at_end_of_grace_period_is_on_time(report):
    lines = [
        make_statement_line(1, "A", delivered_at=timestamp_at(18 * 3600)),
        make_statement_line(
            2, "B", days=1, delivered_at=timestamp_at(0.000001, days=2)
        ),
    ]
    assert collect_sorted_rows(
        report(discrepancies.closing_time_comparison, lines=lines)
    ) == [
        (6, 2, 1, 1, 0.5),
        (12, 2, 1, 1, 0.5),
        *[(hours, 2, 0, 0, 0.0) for hours in (24, 72, 168)],
    ]


def test_open_item_register_tracks_partial_settlement_clearing_and_reopening(report):
    lines = [
        make_statement_line(1, "CH_1", "4", delivered_at=timestamp_at(days=1)),
        make_statement_line(
            2, "CH_1", "5", delivered_at=timestamp_at(0.000001, days=1)
        ),
    ]
    lines += [
        make_statement_line(3, "CH_1", "1", days=3),
        make_statement_line(4, "CH_1", "2", days=5),
        make_statement_line(5, "CH_2"),
    ]
    assert collect_sorted_rows(
        report(discrepancies.open_item_register, [order(1), order(2)], lines)
    ) == [
        ("CH_1", "CAD", date_at(0), date_at(3), 6, 1),
        ("CH_1", "CAD", date_at(5), None, -2, -2),
    ]


def test_incremental_register_matches_full_recompute_after_interruption(
    spark, sample_dir, tmp_path, stop_at_write
):
    def advance_register(end_date):
        paths = (
            f"{sample_dir}/payment_order.parquet",
            f"{sample_dir}/channel_statement.parquet",
        )
        discrepancies.advance_open_items(
            spark, *paths, str(tmp_path), TIME_ZONE, end_date
        )

    advance_register(date_at(8))
    stop_at_write("/steps", after=1)
    with pytest.raises(InterruptedError):
        advance_register(date_at(20))
    for end_date in (date_at(9), date_at(9), date.max):
        advance_register(end_date)

    items_df = discrepancies.read_open_items(spark, str(tmp_path))
    assert_equals_sql(items_df, discrepancies_sql.OPEN_ITEM_REGISTER_SQL, sample_dir)


def test_retry_with_same_timestamp_has_zero_gap(report):
    requests = [
        make_request(1, "a"),
        make_request(2, "a"),
        make_request(2, "a"),
        make_request(3, "a", 2),
        make_request(4, "b"),
        make_request(5),
    ]
    requests += [make_request(6, "a", 9, body="{"), make_request(7, body=body("M-2"))]
    assert collect_sorted_rows(
        report(idempotency.retry_profile, payment_request=requests)
    ) == [
        ("M-1", 1, 2, 1, 2, 3, 2000.0, 1000.0, 1900.0),
        ("M-2", 1, 0, 0, 0, None, None, None, None),
    ]


def test_key_idle_for_exactly_its_ttl_is_not_expired(report):
    requests = [
        make_request(1, "a"),
        make_request(2, "a", 60),
        make_request(3, "a", 120.000001),
        make_request(4, "a", 3721),
    ]
    assert collect_sorted_rows(
        report(idempotency.key_expiry_comparison, payment_request=requests)
    ) == [
        (60, "CAD", 2, 20),
        (3600, "CAD", 1, 10),
        (86_400, "CAD", 0, 0),
        (604_800, "CAD", 0, 0),
    ]


def test_payment_trace_joins_do_not_fan_out(report):
    ledger = [
        {
            "idempotency_key": key,
            "request_id": request_id,
            "order_no": f"PO_{request_id}",
        }
        for request_id, key in [(1, "a"), (9, "gone")]
    ]
    requests = [
        make_request(1, "a"),
        make_request(2, "a"),
        make_request(2, "a"),
        make_request(3, "a", body="{"),
    ]
    events = [
        make_status_event(1, "PO_1", "PROCESSING", 1),
        make_status_event(2, "PO_1", "bogus", 5),
        make_status_event(2, "PO_1", "bogus", 5),
    ]
    lines = [
        make_statement_line(1, "CH_1", "4"),
        make_statement_line(2, "CH_1", currency="USD"),
        make_statement_line(3, "CH_1", status="FAILED"),
    ]
    tables = {
        "idempotency_record": ledger,
        "payment_request": requests,
        "status_event": events,
    }
    assert collect_sorted_rows(
        report(idempotency.payment_trace, [order(1)], lines, **tables)
    ) == [
        ("a", "PO_1", 2, 2, timestamp_at(5), "SUCCESS", 10, "CAD", "CH_1", 3, 4),
        ("gone", "PO_9", 0, 0, None, None, None, None, None, 0, 0),
    ]


def test_audit_sample_assigns_boundary_point_to_earlier_order(report):
    orders = [
        order(1, "0.9999"),
        order(2, "0.0001"),
        order(3, "0.5"),
        order(4, "198.5"),
        order(5, status="FAILED"),
    ]
    sample_df = report(order_audits.audit_sample, orders)
    assert collect_sorted_rows(sample_df, "id", "running_total", "hits") == [
        (2, 1, 1),
        (4, 200, 199),
    ]


def test_duplicate_charge_refunds_assigns_each_action(report):
    orders = [
        order(order_id, created_at=timestamp_at(60 * order_id))
        for order_id in range(1, 6)
    ]
    orders.append(order(6, channel_ref="CH_5", created_at=timestamp_at(360.000001)))
    lines = [
        make_statement_line(2, "CH_2"),
        make_statement_line(3, "CH_3"),
        make_statement_line(4, "CH_3", "-10"),
        make_statement_line(5, "CH_5"),
    ]
    assert collect_sorted_rows(
        report(order_audits.duplicate_charge_refunds, orders, lines),
        "id",
        "repeats_id",
        "action",
    ) == [
        (2, 1, "REFUND"),
        (3, 2, "ALREADY_REVERSED"),
        (4, 3, "NOT_SETTLED"),
        (5, 4, "INVESTIGATE"),
    ]


def test_status_as_of_includes_events_at_lookup_timestamp(report):
    events = [
        make_status_event(2, "PO_1", "PROCESSING", 5),
        make_status_event(1, "PO_1", "SUCCESS", 5),
        make_status_event(3, "PO_1", "FAILED", 9),
    ]
    lookups = [
        {"lookup_id": seconds, "order_no": "PO_1", "asked_at": timestamp_at(seconds)}
        for seconds in (-1, 0, 5, 9)
    ]
    statuses_df = report(
        lifecycle.status_as_of, [order(1)], status_event=events, order_lookup=lookups
    )
    assert collect_sorted_rows(statuses_df, "lookup_id", "status", "status_since") == [
        (-1, None, None),
        (0, "INIT", timestamp_at(0)),
        (5, "PROCESSING", timestamp_at(5)),
        (9, "FAILED", timestamp_at(9)),
    ]
