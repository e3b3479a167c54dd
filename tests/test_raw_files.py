"""Tests for ingesting statement files and load-test output. All lines, including malformed ones, are synthetic."""

import gzip
import json
from decimal import Decimal

import pytest

from tallyhouse.plans import statements
from tallyhouse.plans.load_tests import import_load_results, load_test_summary
from tallyhouse.plans.reconciliation import reconcile_days
from tallyhouse.sources.schemas import DAILY_REPORT_SCHEMA, STATEMENT_LINE_SCHEMA
from tests.support import (
    TIME_ZONE,
    date_at,
    make_feed_line,
    make_statement_line,
    order,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

VALID_FIELDS = {
    "line_id": 1,
    "amount": "1",
    "currency": "CAD",
    "status": "FAILED",
    "statement_date": "2024-02-29",
}

# Maps each raw line to its expected (problem, channel_ref).
CSV_LINE_CASES = {
    "1,A,-0.5,CAD,SUCCESS,2024-03-01\r": (None, "A"),
    '"1","a,""b"" \\","1","CAD","FAILED","2024-03-01"': (None, 'a,"b" \\'),
    "1, A\\ ,1,CAD,SUCCESS,2024-03-01": (None, " A\\ "),
    "1, ,1,CAD,SUCCESS,2024-03-01": (None, " "),
    '1,"""",1,CAD,SUCCESS,2024-03-01': (None, '"'),
    '1,"",1,CAD,SUCCESS,2024-03-01': (None, None),
    "1,A,1,CAD,SUCCESS": ("MALFORMED", None),
    "1,A,1,CAD,SUCCESS,2024-03-01,": ("MALFORMED", None),
    '1,"A,1,CAD,SUCCESS,2024-03-01': ("MALFORMED", None),
    ",,,,,": ("LINE_ID", None),
    "#1,A,1,CAD,SUCCESS,2024-03-01": ("LINE_ID", None),
    f"{'1' * 19},A,1,CAD,SUCCESS,2024-03-01": ("LINE_ID", None),
    "1,A,1.00005,CAD,SUCCESS,2024-03-01": ("AMOUNT", None),
    "1,A,1,CAD ,SUCCESS,2024-03-01": ("CURRENCY", None),
    "1,A,1,CAD,INIT,2024-03-01": ("STATUS", None),
    "1,A,1,CAD,SUCCESS,2023-02-29": ("DATE", None),
    "1,A,1,CAD,SUCCESS,2024-3-1": ("DATE", None),
    "1,A,1,CAD,SUCCESS,2024-03-01\r\r": ("DATE", None),
}
JSON_LINE_CASES = {
    json.dumps({**VALID_FIELDS, "extra": [1]}): (None, None),
    json.dumps({**VALID_FIELDS, "channel_ref": 12.5, "amount": 0.25}): (None, "12.5"),
    json.dumps({**VALID_FIELDS, "line_id": 1.0}): ("LINE_ID", None),
    json.dumps({**VALID_FIELDS, "amount": None}): ("AMOUNT", None),
    json.dumps([VALID_FIELDS]): ("MALFORMED", None),
    json.dumps(VALID_FIELDS)[:-1]: ("MALFORMED", None),
    json.dumps(VALID_FIELDS) * 2: ("MALFORMED", None),
}


@pytest.mark.parametrize(
    "file_name, expected", [("a.csv", CSV_LINE_CASES), ("a.jsonl", JSON_LINE_CASES)]
)
def test_parse_statement_lines_returns_expected_error_code_and_ref(
    spark, tmp_path, file_name, expected
):
    feed = [
        make_feed_line(number, raw_line, file_name)
        for number, raw_line in enumerate(expected)
    ]
    parsed_df = statements.parse_statement_lines(
        spark.read.parquet(write_rows(tmp_path / "feed", "statement_feed", feed))
    )
    assert {
        row.raw_line: (row.problem, row.channel_ref) for row in parsed_df.collect()
    } == expected


def test_statement_import_preserves_order_and_merge_keeps_latest_version(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    versions = [f"7,A,{amount},CAD,SUCCESS,2024-03-01" for amount in range(500, 0, -1)]
    (input_dir / "a.csv").write_text(
        "\r\n".join([",".join(statements.STATEMENT_FIELDS), *versions, "junk"])
    )
    (input_dir / "b.jsonl.gz").write_bytes(
        gzip.compress(json.dumps(VALID_FIELDS).encode())
    )
    statement_path = f"{tmp_path}/statement"
    statements.create_statement_table(
        spark, write_rows(tmp_path / "export", "channel_statement", []), statement_path
    )

    statements.import_statement_files(spark, str(input_dir), f"{tmp_path}/feed")
    statements.merge_statement_feed(
        spark, f"{tmp_path}/feed", statement_path, str(tmp_path)
    )

    assert collect_sorted_rows(
        spark.read.parquet(statement_path), "line_id", "amount"
    ) == [(1, 1), (7, 1)]
    bad_lines_df = spark.read.parquet(f"{tmp_path}/bad_lines")
    assert collect_sorted_rows(bad_lines_df, "file_name", "raw_line", "problem") == [
        ("a.csv", "junk", "MALFORMED")
    ]


def test_line_date_change_restates_both_dates_after_interruption_between_merge_and_report(
    spark, tmp_path, stop_at_write
):
    data_dir = write_tables(
        tmp_path,
        payment_order=[order(1)],
        channel_statement=[
            make_statement_line(1, "CH_1", days=2),
            make_statement_line(2, "stray", days=3),
        ],
        statement_feed=[make_feed_line(1, f"1,CH_1,10,CAD,SUCCESS,{date_at()}")],
    )
    orders_path = f"{data_dir}/payment_order.parquet"
    feed_path = f"{data_dir}/statement_feed.parquet"
    statement_path = f"{tmp_path}/statement"
    statements.create_statement_table(
        spark, f"{data_dir}/channel_statement.parquet", statement_path
    )
    reconcile_days(spark, orders_path, statement_path, str(tmp_path), TIME_ZONE)
    unaffected_files = set(tmp_path.glob(f"report/business_date={date_at(3)}/*"))

    stop_at_write("/items")
    with pytest.raises(InterruptedError):
        statements.merge_feed_and_restate(
            spark, feed_path, statement_path, orders_path, str(tmp_path), TIME_ZONE
        )
    statements.merge_feed_and_restate(
        spark, feed_path, statement_path, orders_path, str(tmp_path), TIME_ZONE
    )

    lines_df = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(statement_path)
    assert collect_sorted_rows(lines_df, "line_id", "statement_date") == [
        (1, date_at()),
        (2, date_at(3)),
    ]
    report_df = spark.read.schema(DAILY_REPORT_SCHEMA).parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "business_date", "result", "difference") == [
        (date_at(), "MATCHED", Decimal(0)),
        (date_at(3), "MISSING_IN_LOCAL", Decimal(-10)),
    ]
    assert (
        set(tmp_path.glob(f"report/business_date={date_at(3)}/*")) == unaffected_files
    )


def test_second_feed_restates_only_affected_dates(spark, tmp_path):
    orders_path = write_rows(tmp_path / "orders", "payment_order", [])
    statement_path = f"{tmp_path}/statement"
    statements.create_statement_table(
        spark, write_rows(tmp_path / "export", "channel_statement", []), statement_path
    )

    first_partition_files = []
    for days in (0, 1):
        feed_path = write_rows(
            tmp_path / "new",
            "statement_feed",
            [make_feed_line(1, f"{days},A,10,CAD,SUCCESS,{date_at(days)}")],
        )
        statements.merge_feed_and_restate(
            spark, feed_path, statement_path, orders_path, str(tmp_path), TIME_ZONE
        )
        first_partition_files.append(
            set(tmp_path.glob(f"report/business_date={date_at()}/*"))
        )

    assert first_partition_files[0] == first_partition_files[1]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "business_date"
    ) == [(date_at(),), (date_at(1),)]


def test_malformed_lines_of_non_duration_metrics_are_quarantined(spark, tmp_path):
    vus_line = '{"metric":"vus","type":"Point","data":{"value":1,"tags":{}}}'
    duration_line = '{"metric":"http_req_duration","type":"Point","data":{"value":1,"tags":{"status":"201"}}}'
    raw_lines = [
        vus_line,
        duration_line,
        '{"metric":"vus",garbage}}}',
        vus_line[:30] + duration_line,
        vus_line[:-1],
    ]
    metrics = [
        {"sample_id": number, "run_id": "run", "raw_line": raw_line}
        for number, raw_line in enumerate(raw_lines)
    ]

    summary_df = load_test_summary(
        spark, write_tables(tmp_path, load_metric=metrics), str(tmp_path)
    )

    assert collect_sorted_rows(summary_df, "requests") == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside"), "sample_id"
    ) == [(2,), (3,), (4,)]


def test_load_results_are_summarised_from_raw_files(spark, tmp_path):
    def make_point(value, status="201", metric="http_req_duration"):
        data = {"value": value, "tags": {"phase": "herd", "status": status}}
        return json.dumps({"metric": metric, "type": "Point", "data": data})

    results_dir = tmp_path / "results"
    results_dir.mkdir()
    (results_dir / "raw-before.json").write_text(
        "\n".join([make_point(10), make_point(20.5), make_point(1, metric="http_reqs")])
    )
    (results_dir / "raw-after.json").write_text(
        "\n".join(
            [
                make_point(10),
                make_point(30, "409"),
                make_point(None),
                make_point(5)[:30],
            ]
        )
    )
    (results_dir / "summary-after.txt").write_text("not a metric file")

    import_load_results(spark, str(results_dir), f"{tmp_path}/load_metric.parquet")
    summary_df = load_test_summary(spark, str(tmp_path), str(tmp_path))

    run_stats = collect_sorted_rows(
        summary_df, "run_id", "created", "in_progress", "median_ms", "passed"
    )
    assert run_stats == [("after", 1, 1, 20.0, False), ("before", 2, 0, 15.25, True)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside"), "problem"
    ) == [("BROKEN_LINE",), ("INCOMPLETE_POINT",)]
