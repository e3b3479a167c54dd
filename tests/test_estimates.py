"""Tests that check sketches against exact counts and models against held-out outcomes."""

import itertools
import math
from datetime import UTC, datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import predictions, predictions_sql, sketches, sketches_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    TIME_ZONE,
    assert_equals_sql,
    timestamp_at,
    order,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    estimates = collect_sorted_rows(
        sketches.approx_latency_percentiles(spark, data_dir)
    )
    groups = collect_sorted_rows(run_sql(sketches_sql.SORTED_DURATIONS_SQL, data_dir))

    for row, (phase, log_date, durations) in zip(estimates, groups, strict=True):
        count = len(durations)
        assert row[:3] == (phase, log_date, count)
        for quantile, estimate in zip([0.5, 0.95, 0.99], row[3:]):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count + 1)
            assert (
                durations[max(min_rank, 1) - 1]
                <= estimate
                <= durations[min(max_rank, count) - 1]
            )


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(sketches.approx_distinct_payments(spark, data_dir))
    for estimate, exact in zip(
        estimates,
        collect_sorted_rows(run_sql(sketches_sql.DISTINCT_KEYS_SQL, data_dir)),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_saved_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    ledger_path = f"{data_dir}/idempotency_record.parquet"
    sketches.build_ledger_bloom_filter(spark, ledger_path, str(tmp_path))
    estimates = collect_sorted_rows(
        sketches.approx_ledger_screen(spark, data_dir, str(tmp_path))
    )
    exact = collect_sorted_rows(run_sql(sketches_sql.KEYS_IN_LEDGER_SQL, data_dir))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    positive_keys, ledger_keys = (
        {key for key, _, seen in rows if seen} for rows in (estimates, exact)
    )
    assert ledger_keys <= positive_keys
    assert len(positive_keys - ledger_keys) <= 0.02 * (len(exact) - len(ledger_keys))
    saved_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert saved_bytes <= 4 * pq.read_metadata(ledger_path).num_rows + 64_000


@pytest.mark.parametrize(
    "model, least_area",
    [
        (predictions.payment_failure_model, 0.65),
        (predictions.discrepancy_risk_model, 0.62),
    ],
)
def test_risk_model_meets_min_auc_on_held_out_orders_and_reports_metrics(
    spark, large_sample_dir, tmp_path, model, least_area
):
    scores = pd.DataFrame(
        collect_sorted_rows(model(spark, large_sample_dir, str(tmp_path))),
        columns=["id", "risk", "bad"],
    )
    assert scores.id.is_unique and scores.risk.between(0, 1).all()

    labelled = scores.dropna().astype({"bad": bool})
    num_positive = labelled.bad.sum()
    num_negative = (~labelled.bad).sum()
    auc = (
        labelled.risk.rank()[labelled.bad].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc >= least_area
    assert labelled.risk.mean() == pytest.approx(labelled.bad.mean(), abs=0.03)

    metrics = spark.read.json(f"{tmp_path}/quality").first()
    assert (metrics.orders, metrics.area_under_roc) == (
        len(labelled),
        pytest.approx(auc, abs=0.001),
    )

    rescored_df = predictions.score_new_orders(
        spark,
        f"{large_sample_dir}/payment_order.parquet",
        f"{tmp_path}/model",
        TIME_ZONE,
    )
    assert scores.id.map(
        dict(collect_sorted_rows(rescored_df, "id", "probability"))
    ).equals(scores.risk)


@pytest.mark.parametrize(
    "model, estimate, outcomes_sql",
    [
        (
            predictions.payment_failure_model,
            "failure_probability",
            predictions_sql.LATER_FAILURES_SQL,
        ),
        (
            predictions.discrepancy_risk_model,
            "risk",
            predictions_sql.LATER_UNCONFIRMED_ORDERS_SQL,
        ),
        (
            predictions.order_volume_forecast,
            "forecast_orders",
            predictions_sql.FORECAST_WEEK_ORDERS_SQL,
        ),
    ],
    ids=["failures", "discrepancies", "volume"],
)
def test_every_held_out_outcome_has_prediction(
    spark, tmp_path, as_if_large, model, estimate, outcomes_sql
):
    tables = generate_edge_case_tables(seed=2)
    for row in tables["payment_order"][::2]:
        row["created_at"] += timedelta(days=14)
    data_dir = write_tables(tmp_path, **tables)

    result_df = model(spark, data_dir).dropna(subset=estimate)
    assert_equals_sql(
        result_df.where(result_df[estimate] >= 0).drop(estimate), outcomes_sql, data_dir
    )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, sample_dir, tmp_path):
    cutoff = datetime(2024, 3, 22, 4, tzinfo=UTC)
    orders = pq.read_table(f"{sample_dir}/payment_order.parquet").to_pylist()
    relabelled_orders = [
        {**row, "status": "FAILED"} if row["created_at"] >= cutoff else row
        for row in reversed(orders)
    ]

    risks = dict(
        collect_sorted_rows(
            predictions.payment_failure_model(spark, sample_dir),
            "id",
            "failure_probability",
        )
    )
    rescored_df = predictions.payment_failure_model(
        spark, write_tables(tmp_path, payment_order=relabelled_orders)
    )
    assert dict(
        collect_sorted_rows(rescored_df, "id", "failure_probability")
    ) == pytest.approx(risks, abs=1e-9)


@pytest.mark.parametrize(
    "history", [[], [order(1), order(2)]], ids=["no history", "no failure"]
)
def test_scores_unseen_merchants_and_currencies(spark, tmp_path, history):
    unseen_order = order(
        9,
        "999999999999999.9999",
        merchant_id="M-9",
        currency="ZZZ",
        status="INIT",
        created_at=timestamp_at(days=25),
    )
    data_dir = write_tables(tmp_path, payment_order=[*history, unseen_order])

    [(order_id, risk, failed)] = collect_sorted_rows(
        predictions.payment_failure_model(spark, data_dir)
    )
    assert (order_id, failed) == (9, None) and 0 <= risk <= 1


def test_learns_separate_effect_for_each_rare_currency(spark, tmp_path):
    codes = ["".join(letters) for letters in itertools.product("ABCDEFGHIJK", repeat=3)]
    statuses = ["FAILED", "SUCCESS"]
    training_orders = [
        order(i, currency=code, status=statuses[i % 2]) for i, code in enumerate(codes)
    ]
    held_out_orders = [
        order(2000 + i, currency=code, created_at=timestamp_at(days=25))
        for i, code in enumerate(codes)
    ]

    scores_df = predictions.payment_failure_model(
        spark, write_tables(tmp_path, payment_order=training_orders + held_out_orders)
    )

    risks = [
        risk for _, risk in collect_sorted_rows(scores_df, "id", "failure_probability")
    ]
    assert len(risks) == 1331 and min(risks[::2]) > max(risks[1::2])


def test_forecast_error_on_held_out_week_is_within_tolerance(
    spark, large_sample_dir, tmp_path
):
    forecast = predictions.order_volume_forecast(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    relative_error = (
        forecast.forecast_orders - forecast.actual_orders
    ).abs().sum() / forecast.actual_orders.sum()

    assert len(forecast) == 7 * forecast.currency.nunique()
    assert relative_error <= 0.15
    assert spark.read.json(f"{tmp_path}/error").first().relative == pytest.approx(
        relative_error
    )


def test_forecast_follows_weekly_seasonality_and_ignores_held_out_orders(
    spark, tmp_path
):
    monday_orders = [
        order(days * 10 + n, created_at=timestamp_at(days=days))
        for days in (3, 10, 17)
        for n in range(4)
    ]
    held_out_orders = [
        order(900, created_at=timestamp_at(days=25)),
        order(901, currency="USD", created_at=timestamp_at(days=25)),
    ]
    forecast_df = predictions.order_volume_forecast(
        spark, write_tables(tmp_path, payment_order=monday_orders + held_out_orders)
    )

    daily_rows = collect_sorted_rows(
        forecast_df, "business_date", "forecast_orders", "actual_orders"
    )
    assert [row[1] for row in daily_rows] == pytest.approx([4, 0, 0, 0, 0, 0, 0])
    assert [row[2] for row in daily_rows] == [0, 1, 0, 0, 0, 0, 0]
