"""Compare every job that has a deterministic result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyhouse.plans import (
    discrepancies,
    discrepancies_sql,
    idempotency,
    idempotency_sql,
    intake,
    intake_sql,
    lifecycle,
    lifecycle_sql,
    load_tests,
    load_tests_sql,
    matching,
    matching_sql,
    nightly,
    nightly_sql,
    order_audits,
    order_audits_sql,
    order_table,
    order_table_sql,
    reconciliation,
    reconciliation_sql,
    ref_index,
    ref_index_sql,
    service_health,
    service_health_sql,
    sketches,
    sketches_sql,
    statements,
    statements_sql,
    validation,
    validation_sql,
)
from tests.support import assert_equals_sql, treated_as_large

JOBS_WITH_SQL = [
    (validation.ingest_requests, validation_sql.INGEST_REQUESTS_SQL),
    (validation.validate_requests, validation_sql.VALIDATE_REQUESTS_SQL),
    (validation.invalid_merchants, validation_sql.INVALID_MERCHANTS_SQL),
    (validation.non_positive_amounts, validation_sql.NON_POSITIVE_AMOUNTS_SQL),
    (validation.imprecise_amounts, validation_sql.IMPRECISE_AMOUNTS_SQL),
    (validation.invalid_currencies, validation_sql.INVALID_CURRENCIES_SQL),
    (validation.rejection_report, validation_sql.REJECTION_REPORT_SQL),
    (intake.order_intake, intake_sql.ORDER_INTAKE_SQL),
    (intake.idempotent_order_intake, intake_sql.IDEMPOTENT_ORDER_INTAKE_SQL),
    (intake.create_orders, intake_sql.CREATE_ORDERS_SQL),
    (intake.assign_ids, intake_sql.ASSIGN_IDS_SQL),
    (intake.assign_order_numbers, intake_sql.ASSIGN_ORDER_NUMBERS_SQL),
    (intake.order_responses, intake_sql.ORDER_RESPONSES_SQL),
    (intake.export_responses, intake_sql.EXPORT_RESPONSES_SQL),
    (idempotency.deduplicate_requests, idempotency_sql.DEDUPLICATE_REQUESTS_SQL),
    (idempotency.new_idempotency_records, idempotency_sql.NEW_IDEMPOTENCY_RECORDS_SQL),
    (idempotency.ledger_key_index, idempotency_sql.LEDGER_KEY_INDEX_SQL),
    (idempotency.replay_responses, idempotency_sql.REPLAY_RESPONSES_SQL),
    (idempotency.classify_requests, idempotency_sql.CLASSIFY_REQUESTS_SQL),
    (idempotency.duplicate_charges, idempotency_sql.DUPLICATE_CHARGES_SQL),
    (idempotency.key_scope_collisions, idempotency_sql.KEY_SCOPE_COLLISIONS_SQL),
    (idempotency.retry_profile, idempotency_sql.RETRY_PROFILE_SQL),
    (idempotency.key_expiry_comparison, idempotency_sql.KEY_EXPIRY_COMPARISON_SQL),
    (idempotency.ledger_integrity_audit, idempotency_sql.LEDGER_INTEGRITY_AUDIT_SQL),
    (idempotency.payment_trace, idempotency_sql.PAYMENT_TRACE_SQL),
    (order_table.scan_orders, order_table_sql.SCAN_ORDERS_SQL),
    (order_table.checked_first_load, order_table_sql.CHECKED_FIRST_LOAD_SQL),
    (order_table.lookup_order, order_table_sql.LOOKUP_ORDER_SQL),
    (order_table.orders_for_day, order_table_sql.ORDERS_FOR_DAY_SQL),
    (order_table.merchant_orders, order_table_sql.MERCHANT_ORDERS_SQL),
    (order_table.find_by_order_no, order_table_sql.FIND_BY_ORDER_NO_SQL),
    (order_table.constraint_violations, order_table_sql.CONSTRAINT_VIOLATIONS_SQL),
    (order_table.duplicate_keys, order_table_sql.DUPLICATE_KEYS_SQL),
    (order_table.immutable_changes, order_table_sql.IMMUTABLE_CHANGES_SQL),
    (order_table.append_orders, order_table_sql.APPEND_ORDERS_SQL),
    (order_table.upsert_orders, order_table_sql.UPSERT_ORDERS_SQL),
    (order_table.delete_merchants, order_table_sql.DELETE_MERCHANTS_SQL),
    (order_table.order_number_index, order_table_sql.ORDER_NUMBER_INDEX_SQL),
    (order_audits.charge_audit, order_audits_sql.CHARGE_AUDIT_SQL),
    (order_audits.order_count, order_audits_sql.ORDER_COUNT_SQL),
    (order_audits.total_charged, order_audits_sql.TOTAL_CHARGED_SQL),
    (order_audits.with_business_date, order_audits_sql.WITH_BUSINESS_DATE_SQL),
    (order_audits.business_day_totals, order_audits_sql.BUSINESS_DAY_TOTALS_SQL),
    (order_audits.merchant_volume_rollup, order_audits_sql.MERCHANT_VOLUME_ROLLUP_SQL),
    (order_audits.audit_sample, order_audits_sql.AUDIT_SAMPLE_SQL),
    (
        order_audits.suspected_duplicate_orders,
        order_audits_sql.SUSPECTED_DUPLICATE_ORDERS_SQL,
    ),
    (
        order_audits.duplicate_charge_refunds,
        order_audits_sql.DUPLICATE_CHARGE_REFUNDS_SQL,
    ),
    (order_audits.id_sequence_audit, order_audits_sql.ID_SEQUENCE_AUDIT_SQL),
    (lifecycle.apply_status_events, lifecycle_sql.APPLY_STATUS_EVENTS_SQL),
    (lifecycle.illegal_transitions, lifecycle_sql.ILLEGAL_TRANSITIONS_SQL),
    (lifecycle.status_history, lifecycle_sql.STATUS_HISTORY_SQL),
    (lifecycle.status_as_of, lifecycle_sql.STATUS_AS_OF_SQL),
    (lifecycle.status_drift, lifecycle_sql.STATUS_DRIFT_SQL),
    (lifecycle.stuck_orders, lifecycle_sql.STUCK_ORDERS_SQL),
    (lifecycle.open_order_backlog, lifecycle_sql.OPEN_ORDER_BACKLOG_SQL),
    (lifecycle.time_to_final_status, lifecycle_sql.TIME_TO_FINAL_STATUS_SQL),
    (statements.read_statements, statements_sql.READ_STATEMENTS_SQL),
    (statements.merge_statement_lines, statements_sql.MERGE_STATEMENT_LINES_SQL),
    (
        statements.reconcile_statement_files,
        statements_sql.RECONCILE_STATEMENT_FILES_SQL,
    ),
    (reconciliation.reconcile, reconciliation_sql.RECONCILE_SQL),
    (reconciliation.resolve_day_boundary, reconciliation_sql.RESOLVE_DAY_BOUNDARY_SQL),
    (
        reconciliation.duplicate_channel_refs,
        reconciliation_sql.DUPLICATE_CHANNEL_REFS_SQL,
    ),
    (reconciliation.daily_reconciliation, reconciliation_sql.DAILY_RECONCILIATION_SQL),
    (reconciliation.scheduled_day_close, reconciliation_sql.SCHEDULED_DAY_CLOSE_SQL),
    (
        reconciliation.reconcile_after_status_events,
        reconciliation_sql.RECONCILE_AFTER_STATUS_EVENTS_SQL,
    ),
    (ref_index.channel_ref_index, ref_index_sql.CHANNEL_REF_INDEX_SQL),
    (ref_index.indexed_reconciliation, reconciliation_sql.RECONCILE_SQL),
    (nightly.nightly_settlement, nightly_sql.NIGHTLY_SETTLEMENT_SQL),
    (
        discrepancies.merchant_reconciliation,
        discrepancies_sql.MERCHANT_RECONCILIATION_SQL,
    ),
    (discrepancies.discrepancy_aging, discrepancies_sql.DISCREPANCY_AGING_SQL),
    (discrepancies.top_discrepancies, discrepancies_sql.TOP_DISCREPANCIES_SQL),
    (
        discrepancies.amount_mismatch_causes,
        discrepancies_sql.AMOUNT_MISMATCH_CAUSES_SQL,
    ),
    (
        discrepancies.running_channel_balance,
        discrepancies_sql.RUNNING_CHANNEL_BALANCE_SQL,
    ),
    (discrepancies.open_item_register, discrepancies_sql.OPEN_ITEM_REGISTER_SQL),
    (discrepancies.split_settlements, discrepancies_sql.SPLIT_SETTLEMENTS_SQL),
    (discrepancies.day_cutoff_comparison, discrepancies_sql.DAY_CUTOFF_COMPARISON_SQL),
    (
        discrepancies.closing_time_comparison,
        discrepancies_sql.CLOSING_TIME_COMPARISON_SQL,
    ),
    (matching.mistyped_ref_matches, matching_sql.MISTYPED_REF_MATCHES_SQL),
    (matching.amount_based_matching, matching_sql.AMOUNT_BASED_MATCHING_SQL),
    (matching.linked_payment_cases, matching_sql.LINKED_PAYMENT_CASES_SQL),
    (load_tests.load_test_audit, load_tests_sql.LOAD_TEST_AUDIT_SQL),
    (load_tests.load_test_summary, load_tests_sql.LOAD_TEST_SUMMARY_SQL),
    (load_tests.load_run_verdicts, load_tests_sql.LOAD_RUN_VERDICTS_SQL),
    (load_tests.load_run_comparison, load_tests_sql.LOAD_RUN_COMPARISON_SQL),
    (service_health.outcome_counts, service_health_sql.OUTCOME_COUNTS_SQL),
    (service_health.latency_summary, service_health_sql.LATENCY_SUMMARY_SQL),
    (service_health.service_level_report, service_health_sql.SERVICE_LEVEL_REPORT_SQL),
    (service_health.peak_concurrency, service_health_sql.PEAK_CONCURRENCY_SQL),
    (service_health.outage_periods, service_health_sql.OUTAGE_PERIODS_SQL),
    (sketches.approx_hot_keys, sketches_sql.APPROX_HOT_KEYS_SQL),
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a future for each job's comparison with its reference SQL on one dataset.

    Jobs this small spend most of their time waiting, so they run concurrently. The edge-case dataset
    (``awkward_dir``) is treated as large so that its many duplicate keys exercise the salting code paths.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(job, sql):
        assert_equals_sql(job(spark, data_dir), sql, data_dir)

    with (
        treated_as_large(spark) if request.param == "awkward_dir" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare_with_sql, job, sql) for job, sql in JOBS_WITH_SQL
        }


@pytest.mark.parametrize("job", [job for job, _ in JOBS_WITH_SQL])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
