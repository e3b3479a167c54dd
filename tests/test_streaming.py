"""Tests that compare streaming jobs with their batch equivalents and with hard-coded expected rows.

Each test feeds its job several micro-batches, restarting the query after each one. The last batch's commit is then
deleted to simulate a crash, so that batch is replayed.
"""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import idempotency, intake, lifecycle, reconciliation, validation
from tallyhouse.sources.schemas import ITEM_SCHEMA
from tallyhouse.streaming import requests, settlement, totals
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    timestamp_at,
    body,
    make_log_entry,
    date_at,
    order,
    make_request,
    collect_sorted_rows,
    write_rows,
)


def run_stream_with_batches(start_query, base_dir, **batches_by_table):
    """Write each table's batches to ``base_dir/<table>`` in order, running the query after each batch.

    Then delete the last checkpoint commit and assert that a restart replays that batch.
    """
    for batch_index, table_batches in enumerate(zip(*batches_by_table.values())):
        for table, rows in zip(batches_by_table, table_batches):
            write_rows(base_dir / table / f"{batch_index}.parquet", table, rows)
        start_query().awaitTermination()

    last_batch_id = max(
        int(commit_file.name)
        for commit_file in base_dir.glob("checkpoint/commits/[0-9]")
    )
    for commit_file in base_dir.glob(f"checkpoint/commits/*{last_batch_id}*"):
        commit_file.unlink()
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == last_batch_id


def split_into_shuffled_batches(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(2).shuffle(rows)
    return [rows[::2], rows[1::2]]


def split_requests_by_time(data_dir):
    """Split requests into two time-ordered batches, with the boundary between duplicates of one request."""
    rows = pq.read_table(f"{data_dir}/payment_request.parquet").to_pylist()
    rows.sort(key=lambda row: (row["received_at"], row["request_id"]))
    split_index = next(
        index
        for index in range(len(rows) // 3, len(rows))
        if rows[index] == rows[index - 1]
    )
    return [rows[:split_index], rows[split_index:]]


def test_each_valid_request_creates_exactly_one_order(spark, awkward_dir, tmp_path):
    def start_query():
        input_path = f"{tmp_path}/payment_request"
        orders_path = f"{tmp_path}/orders"
        return requests.stream_orders(
            spark, input_path, orders_path, str(tmp_path), TIME_ZONE, secret=TEST_SECRET
        )

    batches = split_into_shuffled_batches(awkward_dir, "payment_request")
    run_stream_with_batches(start_query, tmp_path, payment_request=batches)

    orders_df = spark.read.parquet(f"{tmp_path}/orders")
    validated_df = validation.validate_requests(spark, awkward_dir)
    compared_cols = ["request_id", "merchant_id", "amount", "currency"]
    assert collect_sorted_rows(orders_df, *compared_cols) == collect_sorted_rows(
        validated_df.where(validated_df.accepted), *compared_cols
    )
    rejected_rows = set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rejected"), "request_id", "errors"
        )
    )
    assert rejected_rows == set(
        collect_sorted_rows(
            validated_df.where(~validated_df.accepted), "request_id", "errors"
        )
    )

    order_ids, request_ids = zip(*collect_sorted_rows(orders_df, "id", "request_id"))
    assert order_ids == tuple(range(1, len(order_ids) + 1))
    first_batch_request_ids = {row["request_id"] for row in batches[0]}
    assert list(request_ids) == sorted(
        request_ids, key=lambda request_id: request_id not in first_batch_request_ids
    )


def test_each_key_creates_one_order_and_ledger_record_despite_crash_between_writes(
    spark, tmp_path, stop_at_write
):
    input_path = f"{tmp_path}/payment_request"
    orders_path = f"{tmp_path}/orders"
    ledger_path = f"{tmp_path}/ledger"

    def start_query():
        return requests.stream_orders(
            spark,
            input_path,
            orders_path,
            str(tmp_path),
            TIME_ZONE,
            ledger_path,
            secret=TEST_SECRET,
        )

    first_batch = [
        make_request(1, "a", body="{"),
        make_request(2, "a", 1),
        make_request(3, "a", 2),
        make_request(4, None, 3),
        make_request(5, "", 4),
    ]
    second_batch = [
        make_request(5, "", 4),
        make_request(6, None, 5),
        make_request(7, "b", 6),
        make_request(8, "a", 99_999_999),
    ]
    write_rows(
        tmp_path / "payment_request" / "0.parquet", "payment_request", first_batch
    )
    stop_at_write("/ledger", after=1)
    with pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    assert spark.read.parquet(orders_path).count() == 3

    run_stream_with_batches(
        start_query, tmp_path, payment_request=[first_batch, second_batch]
    )

    orders = collect_sorted_rows(
        spark.read.parquet(orders_path),
        "request_id",
        "idempotency_key",
        "order_no",
        "response_body",
    )
    assert [row[:2] for row in orders] == [
        (2, "a"),
        (4, None),
        (5, ""),
        (6, None),
        (7, "b"),
    ]
    ledger_records = collect_sorted_rows(
        spark.read.parquet(ledger_path),
        "request_id",
        "idempotency_key",
        "order_no",
        "response_body",
    )
    assert ledger_records == [row for row in orders if row[1] is not None]


def test_restarted_stream_skips_key_recorded_by_another_job(
    spark, tmp_path, stop_at_write
):
    input_path = f"{tmp_path}/inbox"
    orders_path = f"{tmp_path}/orders"
    ledger_path = f"{tmp_path}/ledger"
    write_rows(
        tmp_path / "inbox" / "0.parquet", "payment_request", [make_request(1, "a")]
    )
    stop_at_write("/rejected/batch_id=0")
    with pytest.raises(StreamingQueryException):
        requests.stream_orders(
            spark,
            input_path,
            orders_path,
            str(tmp_path),
            TIME_ZONE,
            ledger_path,
            secret=TEST_SECRET,
        ).awaitTermination()

    retry_path = write_rows(
        tmp_path / "retry", "payment_request", [make_request(2, "a", 999_999)]
    )
    intake.take_in_requests(
        spark,
        retry_path,
        orders_path,
        f"{tmp_path}/by_hand",
        TIME_ZONE,
        ledger_path,
        secret=TEST_SECRET,
    )
    requests.stream_orders(
        spark,
        input_path,
        orders_path,
        str(tmp_path),
        TIME_ZONE,
        ledger_path,
        secret=TEST_SECRET,
    ).awaitTermination()

    assert collect_sorted_rows(spark.read.parquet(orders_path), "request_id") == [(2,)]


def test_streaming_outcomes_match_batch_classification(spark, awkward_dir, tmp_path):
    def start_query():
        ledger_path = f"{awkward_dir}/idempotency_record.parquet"
        return requests.stream_request_outcomes(
            spark, f"{tmp_path}/payment_request", ledger_path, str(tmp_path)
        )

    run_stream_with_batches(
        start_query, tmp_path, payment_request=split_requests_by_time(awkward_dir)
    )

    outcomes_df = spark.read.parquet(f"{tmp_path}/outcomes")
    expected_df = idempotency.classify_requests(spark, awkward_dir)
    assert collect_sorted_rows(
        outcomes_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    expected_hourly_counts = Counter(
        (received_at.replace(minute=0, second=0, microsecond=0), outcome)
        for received_at, outcome in collect_sorted_rows(
            outcomes_df, "received_at", "outcome"
        )
    )
    hourly_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hourly"), "hour_start", "outcome", "requests"
    )
    assert hourly_rows == sorted(
        (*group_key, count) for group_key, count in expected_hourly_counts.items()
    )


def test_late_requests_extend_and_merge_retry_storms(spark, tmp_path):
    def make_burst(key, first_id, offsets):
        return [
            make_request(first_id + i, key, seconds)
            for i, seconds in enumerate(offsets)
        ]

    four_day_offsets = range(0, 4 * 86_400, 60)
    first_batch = (
        make_burst("joined", 0, range(10))
        + make_burst("joined", 20, range(129, 139))
        + make_burst("grown", 40, range(9))
    )
    first_batch += (
        make_burst("apart", 60, range(10))
        + make_burst(None, 80, range(10))
        + make_burst("endless", 1000, four_day_offsets)
    )
    second_batch = [
        make_request(100, "joined", 69, body=body("M-2")),
        make_request(101, "grown", -60, body=None),
        first_batch[0],
    ]
    second_batch += [
        make_request(102, "apart", 69.000001),
        make_request(103, "endless", four_day_offsets.stop),
    ]

    def start_query():
        return requests.stream_retry_storms(
            spark, f"{tmp_path}/payment_request", str(tmp_path)
        )

    run_stream_with_batches(
        start_query, tmp_path, payment_request=[first_batch, second_batch]
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/alerts").drop("utc_date")
    ) == [
        ("apart", timestamp_at(0), timestamp_at(9), 10, 1),
        (
            "endless",
            timestamp_at(0),
            timestamp_at(four_day_offsets.stop),
            len(four_day_offsets) + 1,
            1,
        ),
        ("grown", timestamp_at(-60), timestamp_at(8), 10, 1),
        ("joined", timestamp_at(0), timestamp_at(138), 21, 2),
    ]


def test_statuses_are_independent_of_event_arrival_order(
    spark, awkward_dir, tmp_path, as_if_large
):
    def start_query():
        orders_path = f"{awkward_dir}/payment_order.parquet"
        return settlement.stream_order_status(
            spark, f"{tmp_path}/status_event", orders_path, str(tmp_path), TIME_ZONE
        )

    batches = split_into_shuffled_batches(awkward_dir, "status_event")
    run_stream_with_batches(start_query, tmp_path, status_event=batches)

    order_nos_with_events = {row["order_no"] for rows in batches for row in rows}
    rejected_events = collect_sorted_rows(
        lifecycle.illegal_transitions(spark, awkward_dir),
        "event_id",
        "order_no",
        "reason",
    )
    rejection_counts = Counter(order_no for _, order_no, _ in rejected_events)
    history_df = lifecycle.status_history(spark, awkward_dir)
    current_rows = collect_sorted_rows(
        history_df.where(history_df.is_current),
        "order_no",
        "status",
        "valid_from",
        "step_no",
    )

    statuses_df = spark.read.parquet(f"{tmp_path}/current_status")
    assert collect_sorted_rows(
        statuses_df,
        "order_no",
        "status",
        "updated_at",
        "applied_events",
        "refused_events",
    ) == [
        (*row, rejection_counts[row[0]])
        for row in current_rows
        if row[0] in order_nos_with_events
    ]
    unknown_order_events = set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/unknown_orders"), "event_id"
        )
    )
    assert unknown_order_events == {
        (event_id,)
        for event_id, _, reason in rejected_events
        if reason == "UNKNOWN_ORDER"
    }


def test_streaming_open_items_match_batch_discrepancies(
    spark, awkward_dir, tmp_path, as_if_large
):
    def start_query():
        input_paths = f"{tmp_path}/payment_order", f"{tmp_path}/channel_statement"
        return settlement.stream_reconciliation(
            spark, *input_paths, str(tmp_path), TIME_ZONE
        )

    order_batches = split_into_shuffled_batches(awkward_dir, "payment_order")
    line_batches = split_into_shuffled_batches(awkward_dir, "channel_statement")
    run_stream_with_batches(
        start_query,
        tmp_path,
        payment_order=[[], *order_batches],
        channel_statement=[*line_batches, []],
    )

    items_df = reconciliation.reconcile(spark, awkward_dir)
    open_items_df = spark.read.schema(ITEM_SCHEMA).parquet(f"{tmp_path}/open_items")
    assert collect_sorted_rows(
        open_items_df, *ITEM_SCHEMA.names
    ) == collect_sorted_rows(
        items_df.where(~items_df.result.isin("MATCHED", "NOT_EXPECTED"))
    )


def test_late_order_is_counted_once_in_its_business_date(spark, tmp_path):
    def start_query():
        return totals.stream_charge_totals(
            spark, f"{tmp_path}/payment_order", str(tmp_path), TIME_ZONE
        )

    first_batch = [
        order(1),
        order(2, merchant_id="m-1"),
        order(3, created_at=timestamp_at(days=30)),
    ]
    run_stream_with_batches(
        start_query,
        tmp_path,
        payment_order=[first_batch, [order(4, "5", created_at=timestamp_at(-1))]],
    )

    metric_cols = ["rows_written", "total_charged", "first_insert", "last_insert"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/totals"),
        "merchant_id",
        "business_date",
        *metric_cols,
    ) == [
        ("M-1", date_at(), 2, 15, timestamp_at(-1), timestamp_at()),
        ("M-1", date_at(30), 1, 10, timestamp_at(days=30), timestamp_at(days=30)),
        ("m-1", date_at(), 1, 10, timestamp_at(), timestamp_at()),
    ]


def test_late_request_is_counted_once_in_each_sliding_window(spark, tmp_path):
    def start_query():
        return totals.stream_service_levels(
            spark, f"{tmp_path}/request_log", str(tmp_path)
        )

    first_batch = [
        make_log_entry(1, ms=10.0, phase=None),
        make_log_entry(2, ms=None, seconds=86_400),
    ]
    run_stream_with_batches(
        start_query,
        tmp_path,
        request_log=[
            first_batch,
            [first_batch[0], make_log_entry(3, 409, 30.0, 300, phase=None)],
        ],
    )

    metric_cols = ["requests", "failures", "avg_ms", "breached"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/periods"), "period_start", "phase", *metric_cols
    ) == [
        (timestamp_at(-300), None, 1, 0, 10.0, False),
        (timestamp_at(0), None, 2, 1, 20.0, True),
        (timestamp_at(300), None, 1, 1, 30.0, True),
        (timestamp_at(-300, days=1), "live", 1, 0, None, False),
        (timestamp_at(days=1), "live", 1, 0, None, False),
    ]
