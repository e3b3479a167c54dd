"""Tests for the nightly job: interruptions at each stage, reruns and subsequent incremental runs."""

import random
import shutil
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans import nightly, order_table, statements
from tallyhouse.sources.storage import SchemaDriftError
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    timestamp_at,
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
    write_tables,
)

FIRST_NIGHT_INPUTS = {
    "payment_request": [
        make_request(1, "key"),
        make_request(2, "key", 5),
        make_request(3, body="{"),
    ],
    "status_event": [
        make_status_event(1, "PO_1", "PROCESSING", 1, "CH_1"),
        make_status_event(2, "PO_1", "SUCCESS", 2),
        make_status_event(3, "", None, 3),
    ],
    "statement_feed": [
        make_feed_line(1, f"2,CH_2,20,CAD,SUCCESS,{date_at(1)}"),
        make_feed_line(2, "junk"),
    ],
}
FIRST_NIGHT_REPORT = [
    (date_at(), None, "CAD", "MISSING_IN_LOCAL", 1, 0, 0, None, 5),
    (date_at(), "CAD", None, "NO_REF", 1, 1, 0, 10, None),
    (date_at(), "CAD", "CAD", "MATCHED", 1, 0, 1, 10, 10),
    (date_at(), "CAD", "CAD", "TIMING_DIFFERENCE", 1, 0, 0, 20, 20),
]


@pytest.fixture
def settle(spark, tmp_path):
    """Create the tables and return a function that runs the nightly job on an input directory."""
    orders = [order(1, status="INIT", channel_ref=None), order(2, "20")]
    lines = [make_statement_line(1, "CH_1"), make_statement_line(3, None, "5")]
    table_paths = [
        f"{tmp_path}/tables/{name}" for name in ("orders", "ledger", "statement")
    ]
    order_table.create_order_table(
        spark,
        write_rows(tmp_path / "orders", "payment_order", orders),
        table_paths[0],
        TIME_ZONE,
    )
    statements.create_statement_table(
        spark,
        write_rows(tmp_path / "lines", "channel_statement", lines),
        table_paths[2],
    )

    def run_nightly_job(input_dir):
        input_paths = [f"{input_dir}/{name}.parquet" for name in FIRST_NIGHT_INPUTS]
        nightly.settle_night(
            spark,
            *input_paths,
            *table_paths,
            f"{tmp_path}/out",
            TIME_ZONE,
            secret=TEST_SECRET,
        )
        return collect_sorted_rows(nightly.published_report(spark, f"{tmp_path}/out"))

    return run_nightly_job


def test_run_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, tmp_path, settle, stop_at_write, monkeypatch
):
    input_dir = write_tables(tmp_path / "first", **FIRST_NIGHT_INPUTS)
    for path_suffix, allowed_writes in [
        ("/tables/ledger", 2),
        ("/callbacks/changes", 0),
        ("/tables/statement", 0),
        ("/report", 0),
    ]:
        stop_at_write(path_suffix, allowed_writes)
        with pytest.raises(InterruptedError):
            settle(input_dir)
        if path_suffix == "/tables/statement":
            monkeypatch.setattr(nightly, "take_in_requests", None)
            monkeypatch.setattr(nightly, "merge_status_events", None)
    with pytest.raises(FileNotFoundError):
        nightly.published_report(spark, f"{tmp_path}/out")

    assert settle(input_dir) == FIRST_NIGHT_REPORT
    [run_dir] = tmp_path.glob("out/nights/*")
    assert collect_sorted_rows(
        spark.read.parquet(f"{run_dir}/intake/rejected"), "request_id", "errors"
    ) == [(3, "MALFORMED")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run_dir}/callbacks/refused"), "event_id", "reason"
    ) == [(3, "UNKNOWN_ORDER")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run_dir}/feed/bad_lines"), "feed_id", "problem"
    ) == [(2, "MALFORMED")]
    assert collect_sorted_rows(
        nightly.published_items(spark, f"{tmp_path}/out"), "order_id"
    ) == [(None,), (1,), (2,), (3,)]

    files_before = list_data_files(tmp_path)
    assert (
        settle(input_dir) == FIRST_NIGHT_REPORT
        and list_data_files(tmp_path) == files_before
    )


def test_unbalanced_run_keeps_previous_report_published(
    spark, tmp_path, settle, monkeypatch
):
    assert (
        settle(write_tables(tmp_path / "first", **FIRST_NIGHT_INPUTS))
        == FIRST_NIGHT_REPORT
    )
    second_input_dir = write_tables(
        tmp_path / "second",
        payment_request=[make_request(4, "key", 9), make_request(5), make_request(6)],
    )

    with monkeypatch.context() as patch, pytest.raises(
        nightly.UnbalancedReportError, match="CAD"
    ):
        pair_across_midnight = nightly.pair_across_midnight
        patch.setattr(
            nightly,
            "pair_across_midnight",
            lambda items_df: pair_across_midnight(items_df).where(
                "result != 'MATCHED'"
            ),
        )
        settle(second_input_dir)
    assert (
        collect_sorted_rows(nightly.published_report(spark, f"{tmp_path}/out"))
        == FIRST_NIGHT_REPORT
    )

    assert settle(second_input_dir)[1:3] == [
        (date_at(), "CAD", None, "NO_REF", 3, 2, 0, Decimal(30), None),
        (date_at(), "CAD", "CAD", "MATCHED", 1, 0, 0, 10, 10),
    ]


def test_incremental_run_restates_only_dates_near_changes_and_matches_full_refresh(
    spark, tmp_path
):
    # Reusing a few refs across many dates creates long chains of orders and lines competing for cross-midnight matches.
    rng, orders, lines = random.Random(1), [], []
    for number in range(1, 24 * 20 + 1):
        days = (number - 1) // 20
        ref = f"CH_{number % 20}"
        if (draw := rng.random()) < 0.4:
            orders.append(
                order(
                    number,
                    channel_ref=ref,
                    created_at=timestamp_at(days=days),
                    merchant_id=f"M-{days}",
                )
            )
        elif draw < 0.8:
            lines.append(make_statement_line(number, ref, days=days))
    lines.append(make_statement_line(901, "CH_1", statement_date=date.max))
    table_paths = [
        f"{tmp_path}/tables/{name}" for name in ("orders", "ledger", "statement")
    ]
    order_table.create_order_table(
        spark,
        write_rows(tmp_path / "orders", "payment_order", orders),
        table_paths[0],
        TIME_ZONE,
    )
    statements.create_statement_table(
        spark,
        write_rows(tmp_path / "lines", "channel_statement", lines),
        table_paths[2],
    )
    output_dir = f"{tmp_path}/out"

    def run_nightly_job(name, restate_all=False, **input_tables):
        input_dir = write_tables(tmp_path / name, **input_tables)
        input_paths = [f"{input_dir}/{table}.parquet" for table in FIRST_NIGHT_INPUTS]
        nightly.settle_night(
            spark,
            *input_paths,
            *table_paths,
            output_dir,
            TIME_ZONE,
            restate_all,
            secret=TEST_SECRET,
        )
        return collect_sorted_rows(
            nightly.published_report(spark, output_dir)
        ), collect_sorted_rows(nightly.published_items(spark, output_dir))

    run_nightly_job("first", payment_request=[make_request(1)])
    [first_run_dir] = tmp_path.glob("out/nights/*")
    order_table.delete_merchant_orders(spark, table_paths[0], ["M-8"])
    shutil.rmtree(f"{first_run_dir}/items/business_date={date_at(15)}")
    incremental_result = run_nightly_job(
        "second",
        statement_feed=[
            make_feed_line(1, f"900,CH_99,1,CAD,SUCCESS,{date_at(23)}", days=30)
        ],
    )

    date_counts_by_run = dict(
        collect_sorted_rows(nightly.nights_in_use(spark, output_dir))
    )
    assert date_counts_by_run.pop(first_run_dir.name) == 16 and list(
        date_counts_by_run.values()
    ) == [9]
    assert run_nightly_job("third", restate_all=True) == incremental_result
    assert collect_sorted_rows(nightly.nights_in_use(spark, output_dir), "dates") == [
        (25,)
    ]


def test_schema_drift_in_last_input_fails_before_first_stage(tmp_path, settle):
    input_dir = write_tables(tmp_path / "first", **FIRST_NIGHT_INPUTS)
    rename_column(f"{input_dir}/statement_feed.parquet", "raw_line", "line")
    files_before = list_data_files(tmp_path)
    with pytest.raises(SchemaDriftError, match="raw_line is missing"):
        settle(input_dir)
    assert list_data_files(tmp_path) == files_before
