"""Test that jobs and streams fail on schema drift before writing, and that backlogs run in bounded micro-batches."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import idempotency, intake, lifecycle, order_table, statements
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import ORDER
from tallyhouse.sources.storage import SchemaDriftError
from tallyhouse.streaming import requests, settlement, totals
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    make_log_entry,
    date_at,
    make_status_event,
    make_feed_line,
    list_data_files,
    make_statement_line,
    order,
    rename_column,
    make_request,
    collect_sorted_rows,
    write_rows,
)

ROWS_BY_TABLE = {
    "payment_request": [make_request(number, "key", number) for number in range(5)],
    "staged_order": [order(1, status="FAILED")],
    "payment_order": [order(1)],
    "status_event": [make_status_event(1, "PO_1", "PROCESSING", 5, "CH_1")],
    "channel_statement": [make_statement_line(1, "CH_1")],
    "statement_feed": [make_feed_line(1, f"2,CH_2,7,CAD,SUCCESS,{date_at()}")],
    "request_log": [make_log_entry(1)],
    "idempotency_record": [{"idempotency_key": "key"}],
}


def write_input_files(base_dir, table_name, drifted_column=None):
    file_path = write_rows(
        base_dir / table_name / "0.parquet", table_name, ROWS_BY_TABLE[table_name]
    )
    if drifted_column:
        rename_column(file_path, drifted_column, "renamed")
    return str(base_dir / table_name)


def test_batch_jobs_fail_on_schema_drift_before_modifying_tables(spark, tmp_path):
    table, statement, ledger, output_dir = (
        f"{tmp_path}/tables/{name}" for name in ("orders", "statement", "ledger", "out")
    )
    order_table.create_order_table(
        spark, write_input_files(tmp_path, "payment_order"), table, TIME_ZONE
    )
    statements.create_statement_table(
        spark, write_input_files(tmp_path, "channel_statement"), statement
    )
    files_before = list_data_files(tmp_path / "tables")

    jobs = [
        (
            "payment_request",
            "idempotency_key",
            intake.take_in_requests,
            [table, output_dir, TIME_ZONE, ledger],
            {"secret": TEST_SECRET},
        ),
        (
            "payment_request",
            "body",
            idempotency.extend_ledger,
            [ledger, TEST_SECRET],
            {},
        ),
        (
            "staged_order",
            "channel_ref",
            order_table.append_staged_orders,
            [table, output_dir, TIME_ZONE],
            {},
        ),
        (
            "staged_order",
            "channel_ref",
            order_table.merge_staged_orders,
            [table, output_dir, TIME_ZONE],
            {},
        ),
        (
            "status_event",
            "channel_ref",
            lifecycle.merge_status_events,
            [table, output_dir],
            {},
        ),
        (
            "statement_feed",
            "delivered_at",
            statements.merge_statement_feed,
            [statement, output_dir],
            {},
        ),
    ]
    for input_table, column, job, args, kwargs in jobs:
        with pytest.raises(SchemaDriftError, match=f"column {column} is missing"):
            job(
                spark, write_input_files(tmp_path, input_table, column), *args, **kwargs
            )
    assert list_data_files(tmp_path / "tables") == files_before


@pytest.mark.parametrize("drifted", ["payment_request", "idempotency_record"])
def test_stream_fails_on_schema_drift_and_resumes_after_file_is_replaced(
    spark, tmp_path, drifted
):
    requests_path = write_input_files(tmp_path, "payment_request")
    ledger = write_input_files(tmp_path, "idempotency_record")
    write_rows(
        tmp_path / "payment_request/1.parquet",
        "payment_request",
        [make_request(9, "other"), make_request(10, "other")],
    )
    write_input_files(tmp_path, drifted, "idempotency_key")

    def run_stream():
        table = f"{tmp_path}/orders"
        requests.stream_orders(
            spark,
            requests_path,
            table,
            str(tmp_path),
            TIME_ZONE,
            ledger,
            secret=TEST_SECRET,
        ).awaitTermination()
        return collect_sorted_rows(spark.read.parquet(table), "request_id")

    with pytest.raises(
        StreamingQueryException, match="0.parquet: column idempotency_key is missing"
    ):
        run_stream()
    assert not list_data_files(
        tmp_path / "orders", tmp_path / "idempotency_record", tmp_path / "rejected"
    )

    write_input_files(tmp_path, drifted)
    assert run_stream() == [(9,)]


@pytest.mark.parametrize(
    "stream, inboxes, column, result",
    [
        (
            requests.stream_request_outcomes,
            ["payment_request", "idempotency_record"],
            "idempotency_key",
            "outcomes",
        ),
        (
            requests.stream_retry_storms,
            ["payment_request"],
            "idempotency_key",
            "sightings",
        ),
        (
            settlement.stream_order_status,
            ["status_event", "payment_order"],
            "to_status",
            "history",
        ),
        (
            settlement.stream_reconciliation,
            ["payment_order", "channel_statement"],
            "channel_ref",
            "history",
        ),
        (totals.stream_charge_totals, ["payment_order"], "amount", "totals"),
        (totals.stream_service_levels, ["request_log"], "phase", "calls"),
    ],
)
def test_streams_fail_on_schema_drift_regardless_of_filters(
    spark, tmp_path, stream, inboxes, column, result
):
    input_paths = [
        write_input_files(tmp_path, inboxes[0], column),
        *[write_input_files(tmp_path, table_name) for table_name in inboxes[1:]],
    ]
    zone_kwargs = {"zone": TIME_ZONE} if "zone" in stream.__annotations__ else {}
    with pytest.raises(StreamingQueryException, match=f"column {column} is missing"):
        stream(spark, *input_paths, str(tmp_path), **zone_kwargs).awaitTermination()
    assert not list_data_files(tmp_path / result)


def test_backlog_runs_in_micro_batches_deduplicated_against_full_ledger(
    spark, tmp_path
):
    backlog = [
        [make_request(1, "a", 1), make_request(2, "old 2", 2)],
        [make_request(3, "a", 3), make_request(4, None, 4)],
    ]
    backlog += [[make_request(5, "b", 5), make_request(4, None, 4)]]
    for batch_id, rows in enumerate(backlog):
        os.utime(
            write_rows(
                tmp_path / f"inbox/{9 - batch_id}.parquet", "payment_request", rows
            ),
            (1e9 + batch_id,) * 2,
        )
        record = {"idempotency_key": f"old {batch_id}", "request_id": -1}
        os.utime(
            write_rows(
                tmp_path / f"ledger/{batch_id}.parquet", "idempotency_record", [record]
            ),
            (1e9 + batch_id,) * 2,
        )

    stream_args = (
        f"{tmp_path}/inbox",
        f"{tmp_path}/orders",
        str(tmp_path),
        TIME_ZONE,
        f"{tmp_path}/ledger",
    )
    query = requests.stream_orders(
        spark, *stream_args, batch_megabytes=0.001, secret=TEST_SECRET
    )
    query.awaitTermination()

    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/orders"), "id", "request_id"
    ) == [(1, 1), (2, 4), (3, 5)]


def test_early_status_event_is_applied_when_order_arrives(spark, tmp_path):
    events_path = write_input_files(tmp_path, "status_event")
    for order_id in (2, 1):
        write_rows(
            tmp_path / f"orders/{order_id}.parquet", "payment_order", [order(order_id)]
        )
        settlement.stream_order_status(
            spark, events_path, f"{tmp_path}/orders", str(tmp_path), TIME_ZONE
        ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/current_status"), "order_no", "status"
    ) == [("PO_1", "PROCESSING")]


def test_recreating_statement_table_cannot_drop_merged_lines(spark, tmp_path):
    export_path = write_input_files(tmp_path, "channel_statement")
    statement = f"{tmp_path}/statement"
    for _ in range(2):
        statements.create_statement_table(spark, export_path, statement)
    statements.merge_statement_feed(
        spark, write_input_files(tmp_path, "statement_feed"), statement, str(tmp_path)
    )

    with pytest.raises(order_table.ConstraintError, match="its line 2 is not among"):
        statements.create_statement_table(spark, export_path, statement)
    assert collect_sorted_rows(spark.read.parquet(statement), "line_id") == [(1,), (2,)]


@pytest.mark.parametrize("footers_on_driver", [0, 500])
def test_schema_validation_on_viewfs_uses_at_most_one_job(
    spark, tmp_path, monkeypatch, footers_on_driver
):
    monkeypatch.setattr(storage, "FOOTERS_ON_DRIVER", footers_on_driver)
    files = [
        write_rows(
            tmp_path / f"{order_id} %.parquet", "payment_order", [order(order_id)]
        )
        for order_id in range(40)
    ]
    mount = f"mount{footers_on_driver}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./orders", tmp_path.as_uri()
    )

    spark.sparkContext.setJobGroup(mount, "check the schema")
    storage.validate_schema(spark, f"viewfs://{mount}/orders", ORDER)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(mount)) <= 1

    rename_column(files[17], "status", "state")
    with pytest.raises(SchemaDriftError, match="17.*column status is missing"):
        storage.validate_schema(spark, f"viewfs://{mount}/orders", ORDER)
