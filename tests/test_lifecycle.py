"""Test order status transitions against a reference state machine, and merging status events into the order table."""

import itertools
import shutil

import pytest

from tallyhouse.plans import lifecycle
from tallyhouse.plans.order_table import create_order_table
from tests.support import (
    TIME_ZONE,
    timestamp_at,
    counted_shuffles,
    date_at,
    make_status_event,
    order,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

VALID_TRANSITIONS = {
    "INIT": ("PROCESSING", "FAILED"),
    "PROCESSING": ("SUCCESS", "FAILED"),
}


def test_all_four_event_sequences_match_reference_state_machine(spark, tmp_path):
    orders = []
    events = []
    expected_applied = []
    expected_rejected = []
    sequences = itertools.product(
        ["INIT", "PROCESSING", "SUCCESS", "FAILED", None], repeat=4
    )
    for order_id, sequence in enumerate(sequences):
        orders.append(order(order_id))
        status = "INIT"
        for position, to_status in enumerate(sequence):
            event_id = len(events)
            events.append(
                make_status_event(
                    event_id, f"PO_{order_id}", to_status, seconds=position // 2
                )
            )
            if to_status in VALID_TRANSITIONS.get(status, ()):
                expected_applied.append((event_id, to_status))
                status = to_status
            elif to_status != status:
                expected_rejected.append((event_id, status))
    data_dir = write_tables(tmp_path, payment_order=orders, status_event=events[::-1])

    history_df = lifecycle.status_history(spark, data_dir)
    assert (
        collect_sorted_rows(
            history_df.where(history_df.step_no > 0), "event_id", "status"
        )
        == expected_applied
    )
    assert (
        collect_sorted_rows(
            lifecycle.illegal_transitions(spark, data_dir), "event_id", "met_status"
        )
        == expected_rejected
    )


def test_interrupted_status_event_merge_recovers_on_retry(
    spark, tmp_path, stop_at_write
):
    orders = [
        order(1, status="INIT", channel_ref=None),
        order(2, status="PROCESSING", updated_at=timestamp_at(5)),
        order(3),
    ]
    events = [
        make_status_event(1, "PO_1", "SUCCESS", 1),
        make_status_event(2, "PO_1", "PROCESSING", 2, "CH_new"),
        make_status_event(3, "PO_1", "SUCCESS", 3, "CH_other"),
        make_status_event(4, "PO_2", "FAILED", 5),
        make_status_event(5, "PO_unknown", "FAILED", 1),
    ]
    table = f"{tmp_path}/orders"
    events_path = write_rows(tmp_path / "events", "status_event", events)
    create_order_table(
        spark,
        write_rows(tmp_path / "export", "payment_order", orders),
        table,
        TIME_ZONE,
    )
    stop_at_write(
        "/orders", damage=lambda: shutil.rmtree(f"{table}/business_date={date_at()}")
    )
    with pytest.raises(InterruptedError):
        lifecycle.merge_status_events(spark, events_path, table, str(tmp_path))

    lifecycle.merge_status_events(spark, events_path, table, str(tmp_path))

    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "event_id", "reason"
    )
    assert rejected_rows == [(1, "ILLEGAL_MOVE"), (5, "UNKNOWN_ORDER")]
    assert collect_sorted_rows(
        spark.read.parquet(table), "id", "status", "channel_ref", "updated_at"
    ) == [
        (1, "SUCCESS", "CH_new", timestamp_at(3)),
        (2, "PROCESSING", "CH_2", timestamp_at(5)),
        (3, "SUCCESS", "CH_3", timestamp_at()),
    ]


def test_unchanged_orders_are_rewritten_without_shuffle(spark, tmp_path, as_if_large):
    orders = [
        order(
            order_id, status="PROCESSING", created_at=timestamp_at(days=-(order_id % 2))
        )
        for order_id in range(5000)
    ]
    events = [
        make_status_event(1, "PO_1", "SUCCESS", 1),
        make_status_event(2, "PO_2", "FAILED", 1),
        make_status_event(3, None, "FAILED", 1),
    ] * 2
    events += [make_status_event(4, "PO_unknown", "FAILED", 1)] * 50
    table = f"{tmp_path}/orders"
    events_path = write_rows(tmp_path / "events", "status_event", events)
    create_order_table(
        spark,
        write_rows(tmp_path / "export", "payment_order", orders),
        table,
        TIME_ZONE,
    )

    with counted_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        lifecycle.merge_status_events(spark, events_path, table, str(tmp_path))

    expected_statuses = dict.fromkeys(range(5000), "PROCESSING") | {
        1: "SUCCESS",
        2: "FAILED",
    }
    assert collect_sorted_rows(spark.read.parquet(table), "id", "status") == list(
        expected_statuses.items()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "event_id"
    ) == [(3,), (4,)]
    assert 0 < shuffle_metrics["rows"] < 500
