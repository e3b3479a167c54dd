"""Tests for service-level and latency reports at their threshold values."""

import pytest

from tallyhouse.plans import service_health
from tests.support import (
    timestamp_at,
    make_log_entry,
    make_request,
    collect_sorted_rows,
    write_tables,
)


def test_one_percent_failure_rate_breaches_slo_unless_status_is_tolerated(
    spark, tmp_path
):
    log_entries = [make_log_entry(i, ms=float(i)) for i in range(99)] + [
        make_log_entry(99, 409, ms=None)
    ] * 2
    data_dir = write_tables(tmp_path, request_log=log_entries)
    metric_cols = ["requests", "failure_rate", "failure_ok", "p99_ms"]

    strict_df = service_health.service_level_report(spark, data_dir)
    assert collect_sorted_rows(strict_df, *metric_cols) == [
        (100, 0.01, False, pytest.approx(97.02))
    ]
    lenient_df = service_health.service_level_report(
        spark, data_dir, tolerated_statuses=[409]
    )
    assert collect_sorted_rows(lenient_df, *metric_cols) == [
        (100, 0.0, True, pytest.approx(97.02))
    ]


def test_peak_concurrency_excludes_request_at_its_completion_time(spark, tmp_path):
    requests = [
        make_request(1, seconds=-7200, completed_at=timestamp_at(100)),
        make_request(2, seconds=0, completed_at=timestamp_at(10)),
        make_request(3, seconds=10, completed_at=timestamp_at(20)),
        make_request(4, seconds=10, completed_at=None),
    ]
    hourly_df = service_health.peak_concurrency(
        spark, write_tables(tmp_path, payment_request=requests), pool_size=1
    )
    assert collect_sorted_rows(hourly_df) == [
        (timestamp_at(-7200), 1, 1, timestamp_at(-7200), 0),
        (timestamp_at(), 2, 2, timestamp_at(), 2),
    ]


def test_outage_spans_adjacent_unhealthy_windows_and_ends_at_empty_window(
    spark, tmp_path
):
    log_entries = [make_log_entry(i) for i in range(4)] + [
        make_log_entry(4, 503),
        make_log_entry(5, 0, seconds=600),
        make_log_entry(6, 500, seconds=1800),
    ]
    outages_df = service_health.outage_periods(
        spark, write_tables(tmp_path, request_log=log_entries)
    )
    assert collect_sorted_rows(outages_df, "started_at", "ended_at", "errors") == [
        (timestamp_at(), timestamp_at(1200), 2),
        (timestamp_at(1800), timestamp_at(2400), 1),
    ]
