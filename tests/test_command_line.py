"""Tests for running jobs from the command line."""

import pytest

from tallyhouse.__main__ import build_parser, run_job
from tests.support import (
    TIME_ZONE,
    timestamp_at,
    date_at,
    make_statement_line,
    order,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def run_cli(spark, command: str) -> None:
    run_job(spark, build_parser().parse_args(command.split()))


def test_job_accepts_path_time_zone_and_date_arguments(spark, tmp_path):
    orders_path = write_rows(
        tmp_path / "orders",
        "payment_order",
        [order(1), order(2, created_at=timestamp_at(days=1))],
    )
    statement_path = write_rows(
        tmp_path / "lines",
        "channel_statement",
        [make_statement_line(1, "CH_1", days=1)],
    )
    path_args = f"--orders-path {orders_path} --statement-path {statement_path} --output-dir {tmp_path}"

    run_cli(
        spark, f"reconcile_days {path_args} --zone Asia/Tokyo --last-date {date_at(1)}"
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "business_date", "result"
    ) == [(date_at(1), "MATCHED")]


def test_report_is_printed_or_saved(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, payment_order=[order(1), order(2, merchant_id="M-2")]
    )

    run_cli(spark, f"merchant_orders --data-dir {data_dir} --merchants M-2 M-3")
    assert "PO_2" in capsys.readouterr().out

    run_cli(
        spark, f"charge_audit --data-dir {data_dir} --by --save-to {tmp_path}/audit"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit"), "rows_written", "total_charged"
    ) == [(2, 20)]


def test_streaming_job_processes_available_input_and_stops(spark, tmp_path):
    write_rows(tmp_path / "inbox" / "0.parquet", "payment_order", [order(1)])
    run_cli(
        spark,
        f"stream_charge_totals --inbox {tmp_path}/inbox --output-dir {tmp_path} --zone {TIME_ZONE}",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/totals"), "rows_written"
    ) == [(1,)]


def test_write_job_requires_time_zone(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["create_order_table", "--export-path", "a", "--table-path", "b"]
        )
    assert "--zone" in capsys.readouterr().err
