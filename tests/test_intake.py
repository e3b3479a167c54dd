"""Test order intake, the idempotency ledger and response exports, including reruns and restarts."""

import json
import re
import shutil
import uuid

import pytest

from tallyhouse.plans.idempotency import (
    classify_requests,
    deduplicate_requests,
    extend_ledger,
)
from tallyhouse.plans.intake import (
    assign_order_numbers,
    export_responses,
    take_in_requests,
)
from tallyhouse.plans.load_tests import load_test_audit
from tallyhouse.plans.order_table import (
    ConstraintError,
    create_order_table,
    delete_merchant_orders,
)
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    timestamp_at,
    body,
    counted_shuffles,
    date_at,
    order,
    make_request,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def test_retry_storm_is_charged_200_times_without_idempotency_and_once_with_it(
    spark, tmp_path
):
    warmup_requests = [
        make_request(i, f"warmup-{i}", body=body("M-WARMUP")) for i in range(10)
    ]
    retry_requests = [
        make_request(100 + i, "herd", 15, body=body("M-LOADTEST")) for i in range(200)
    ]
    existing_orders = [order(1), order(2, merchant_id="M-LOADTEST")]
    audit_df = load_test_audit(
        spark,
        write_tables(
            tmp_path,
            payment_request=warmup_requests + retry_requests,
            payment_order=existing_orders,
        ),
    )

    metric_columns = [
        "requests",
        "rows_written",
        "total_charged",
        "duplicate_charges",
        "verdict",
        "other_orders",
    ]
    assert collect_sorted_rows(
        audit_df, "intake_mode", "merchant_id", *metric_columns
    ) == [
        ("IDEMPOTENT", "M-LOADTEST", 200, 1, 10, 0, "IDEMPOTENT", 1),
        ("IDEMPOTENT", "M-WARMUP", 10, 0, 0, 0, "NO_ROWS", 1),
        ("KEY_IGNORED", "M-LOADTEST", 200, 200, 2000, 199, "DUPLICATED", 1),
        ("KEY_IGNORED", "M-WARMUP", 10, 0, 0, 0, "NO_ROWS", 1),
    ]


def test_classifies_and_deduplicates_retries(spark, tmp_path):
    requests = [
        make_request(1, "key", -5, body="{"),
        make_request(2, "key", 0),
        make_request(3, "key", 0.01),
        make_request(4, "key", 0.02, body=body(amount="1e1")),
        make_request(5, "key", 9, body=body("M-2")),
        make_request(6, "KEY", 9),
        make_request(7, None, 9),
    ]
    data_dir = write_tables(tmp_path, payment_request=requests)

    assert collect_sorted_rows(
        classify_requests(spark, data_dir),
        "request_id",
        "outcome",
        "http_status",
        "winner_request_id",
    ) == [
        (1, "REJECTED", 400, None),
        (2, "CREATED", 201, 2),
        (3, "IN_PROGRESS", 409, 2),
        (4, "REPLAYED", 200, 2),
        (5, "KEY_REUSED", 422, 2),
        (6, "CREATED", 201, 6),
        (7, "CREATED", 201, None),
    ]
    deduplicated_df = deduplicate_requests(spark, data_dir, per_merchant=True)
    assert collect_sorted_rows(deduplicated_df, "request_id", "attempts") == [
        (2, 3),
        (5, 1),
        (6, 1),
        (7, 1),
    ]


def test_rerun_is_idempotent_and_next_batch_continues_id_sequence(spark, tmp_path):
    table = f"{tmp_path}/orders"
    create_order_table(
        spark,
        write_rows(tmp_path / "export", "payment_order", [order(40)]),
        table,
        TIME_ZONE,
    )
    batch = [
        make_request(1, "key", 9),
        make_request(2, "key", 0),
        make_request(3, body=""),
    ]
    first_path = write_rows(tmp_path / "first", "payment_request", batch)
    take_in_requests(
        spark, first_path, table, str(tmp_path), TIME_ZONE, secret=TEST_SECRET
    )
    second_path = write_rows(
        tmp_path / "second", "payment_request", [batch[0], make_request(4, "key", -9)]
    )
    take_in_requests(
        spark, second_path, table, str(tmp_path), TIME_ZONE, secret=TEST_SECRET
    )
    rows_before = collect_sorted_rows(spark.read.parquet(table))

    take_in_requests(
        spark, first_path, table, str(tmp_path), TIME_ZONE, secret=TEST_SECRET
    )

    orders_df = spark.read.parquet(table)
    assert collect_sorted_rows(orders_df) == rows_before
    assert collect_sorted_rows(orders_df, "id", "request_id") == [
        (40, None),
        (41, 2),
        (42, 1),
        (43, 4),
    ]
    expected_order_numbers = collect_sorted_rows(
        orders_df.where(orders_df.id.isin(41, 42)), "order_no"
    )
    assert (
        collect_sorted_rows(spark.read.json(f"{tmp_path}/responses"), "orderNo")
        == expected_order_numbers
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "request_id", "errors"
    ) == [(3, "MALFORMED")]


def test_interruption_between_order_and_ledger_writes_preserves_key_and_record(
    spark, tmp_path, stop_at_write
):
    table = f"{tmp_path}/orders"
    ledger = f"{tmp_path}/ledger"
    first_path = write_rows(
        tmp_path / "first", "payment_request", [make_request(1, "key"), make_request(2)]
    )
    retry_path = write_rows(
        tmp_path / "retry", "payment_request", [make_request(3, "key", 999_999)]
    )

    stop_at_write("/ledger", after=1)
    with pytest.raises(InterruptedError):
        take_in_requests(
            spark,
            first_path,
            table,
            str(tmp_path),
            TIME_ZONE,
            ledger,
            secret=TEST_SECRET,
        )
    assert (spark.read.parquet(table).count(), spark.read.parquet(ledger).count()) == (
        2,
        0,
    )

    take_in_requests(
        spark, retry_path, table, str(tmp_path), TIME_ZONE, ledger, secret=TEST_SECRET
    )
    take_in_requests(
        spark, first_path, table, str(tmp_path), TIME_ZONE, ledger, secret=TEST_SECRET
    )

    orders_df = spark.read.parquet(table)
    assert collect_sorted_rows(orders_df, "request_id") == [(1,), (2,)]
    [record] = spark.read.parquet(ledger).collect()
    assert (record.request_id, record.order_no) == collect_sorted_rows(
        orders_df, "request_id", "order_no"
    )[0]
    assert json.loads(record.response_body)["orderNo"] == record.order_no


def test_retry_after_partial_commit_assigns_same_ids_as_clean_run(
    spark, tmp_path, stop_at_write
):
    batch = [make_request(1, "a"), make_request(2, "b", 86_400)]
    requests_path = write_rows(tmp_path / "requests", "payment_request", batch)

    def run_intake(table_name):
        table = f"{tmp_path}/{table_name}"
        ledger = f"{tmp_path}/{table_name}-ledger"
        take_in_requests(
            spark,
            requests_path,
            table,
            str(tmp_path),
            TIME_ZONE,
            ledger,
            secret=TEST_SECRET,
        )
        return collect_sorted_rows(spark.read.parquet(table)), collect_sorted_rows(
            spark.read.parquet(ledger)
        )

    def commit_only_latest_partition():
        shutil.copytree(
            tmp_path / f"clean/business_date={date_at(1)}",
            tmp_path / f"orders/business_date={date_at(1)}",
        )

    expected = run_intake("clean")
    stop_at_write("/orders", after=1, damage=commit_only_latest_partition)
    with pytest.raises(InterruptedError):
        run_intake("orders")
    assert run_intake("orders") == expected


def test_deleted_order_ids_are_not_reused(spark, tmp_path):
    for number in (1, 2):
        requests_path = write_rows(
            tmp_path / f"batch-{number}", "payment_request", [make_request(number)]
        )
        take_in_requests(
            spark,
            requests_path,
            f"{tmp_path}/orders",
            str(tmp_path),
            TIME_ZONE,
            secret=TEST_SECRET,
        )
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/orders"), "id") == [
            (number,)
        ]
        delete_merchant_orders(spark, f"{tmp_path}/orders", ["M-1"])


def test_rejects_empty_secret(spark, empty_dir):
    with pytest.raises(ValueError, match="need a secret"):
        assign_order_numbers(spark, empty_dir, secret="")


def test_uncommitted_files_from_killed_append_are_not_published(spark, tmp_path):
    requests_path = write_rows(
        tmp_path / "requests", "payment_request", [make_request(1)]
    )
    take_in_requests(
        spark,
        requests_path,
        f"{tmp_path}/elsewhere",
        str(tmp_path),
        TIME_ZONE,
        secret=TEST_SECRET,
    )
    shutil.copytree(
        tmp_path / "elsewhere",
        tmp_path / "orders/_temporary/0/task_202403011200_0001_m_000000",
    )

    take_in_requests(
        spark,
        requests_path,
        f"{tmp_path}/orders",
        str(tmp_path),
        TIME_ZONE,
        secret=TEST_SECRET,
    )

    assert spark.read.parquet(f"{tmp_path}/orders").count() == 1


def test_order_number_collision_fails_entire_batch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, payment_request=[make_request(1), make_request(2)]
    )
    [(order_no,), _] = collect_sorted_rows(
        assign_order_numbers(spark, data_dir, TEST_SECRET), "order_no"
    )
    assert re.fullmatch("PO_[0-9a-f]{32}", order_no)
    assert (order_no,) not in collect_sorted_rows(
        assign_order_numbers(spark, data_dir), "order_no"
    )
    table = f"{tmp_path}/orders"
    export_path = write_rows(
        tmp_path / "export", "payment_order", [order(1, order_no=order_no)]
    )
    create_order_table(spark, export_path, table, TIME_ZONE)

    with pytest.raises(ConstraintError, match="order_no:ALREADY_STORED"):
        take_in_requests(
            spark,
            f"{data_dir}/payment_request.parquet",
            table,
            str(tmp_path),
            TIME_ZONE,
            secret=TEST_SECRET,
        )
    assert spark.read.parquet(table).count() == 1
    assert not list(tmp_path.glob("orders/_staging/*"))


def test_extending_the_ledger_twice_keeps_one_record_per_key(spark, tmp_path):
    write_rows(tmp_path / "ledger" / "empty.parquet", "idempotency_record", [])
    requests_path = write_rows(
        tmp_path / "requests",
        "payment_request",
        [make_request(2, ""), make_request(1, ""), make_request(3)],
    )
    for _ in range(2):
        extend_ledger(spark, requests_path, f"{tmp_path}/ledger", TEST_SECRET)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/ledger"), "idempotency_key", "request_id"
    ) == [("", 1)]


def test_response_serializes_exactly_and_rerun_overwrites_export(spark, tmp_path):
    edge_case_order = order(
        1,
        "999999999999999.9",
        merchant_id='"\\/é\n\x1f',
        created_at=timestamp_at(0.000001),
    )
    data_dir = write_tables(tmp_path, payment_order=[edge_case_order])
    export_responses(spark, data_dir, str(tmp_path))

    assert collect_sorted_rows(export_responses(spark, data_dir, str(tmp_path))) == [
        (
            "PO_1",
            r'{"orderNo":"PO_1","merchantId":"\"\\/é\n\u001F","amount":999999999999999.9000,"currency":"CAD",'
            r'"status":"SUCCESS","createdAt":"2024-03-01T17:00:00.000001Z"}',
        )
    ]


def test_deduplicates_requests_with_bounded_shuffle_and_output_size(spark, tmp_path):
    keyed_requests = [
        make_request(i, str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))), i)
        for i in range(10_000)
    ]
    batch = [*keyed_requests, make_request(10_000), make_request(10_001, body="{")] * 2
    paths = [
        write_rows(tmp_path / "requests", "payment_request", batch),
        f"{tmp_path}/out/orders",
        f"{tmp_path}/out",
    ]

    with counted_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        take_in_requests(
            spark, *paths, TIME_ZONE, f"{tmp_path}/out/ledger", secret=TEST_SECRET
        )

    assert collect_sorted_rows(spark.read.parquet(paths[1]), "request_id") == [
        (request_id,) for request_id in range(10_001)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected"), "request_id"
    ) == [(10_001,)]
    assert spark.read.json(f"{tmp_path}/out/responses").count() == 10_001
    assert 0 < shuffle_metrics["bytes"] < 200 * len(keyed_requests)
    assert sum(
        file.stat().st_size for file in tmp_path.glob("out/**/part-*")
    ) < 350 * len(keyed_requests)
