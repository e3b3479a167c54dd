"""DuckDB SQL reference queries for ``load_tests``."""

from tallyhouse.plans.validation_sql import ACCEPTED_REQUESTS_SQL

LOAD_TEST_AUDIT_SQL = f"""
WITH sent AS (
    SELECT *, idempotency_key IS NULL
        OR row_number() OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id) = 1 AS is_first
    FROM ({ACCEPTED_REQUESTS_SQL})
    WHERE merchant_id IN ('M-LOADTEST', 'M-WARMUP')
), trials AS (
    SELECT *, merchant_id = 'M-LOADTEST' AND (is_first OR intake_mode = 'KEY_IGNORED') AS remains
    FROM (
        VALUES ('KEY_IGNORED', 'M-LOADTEST'), ('KEY_IGNORED', 'M-WARMUP'),
            ('IDEMPOTENT', 'M-LOADTEST'), ('IDEMPOTENT', 'M-WARMUP')
    ) modes(intake_mode, merchant_id) LEFT JOIN sent USING (merchant_id)
)
SELECT intake_mode, merchant_id, count(request_id) AS requests, count(request_id) FILTER (remains) AS rows_written,
    rows_written AS distinct_orders, coalesce(sum(amount) FILTER (remains), 0) AS total_charged,
    min(received_at) FILTER (remains) AS first_insert, max(received_at) FILTER (remains) AS last_insert,
    greatest(rows_written - 1, 0) AS duplicate_charges,
    CASE rows_written WHEN 0 THEN 'NO_ROWS' WHEN 1 THEN 'IDEMPOTENT' ELSE 'DUPLICATED' END AS verdict,
    (SELECT count(*) FROM payment_order WHERE merchant_id NOT IN ('M-LOADTEST', 'M-WARMUP')) AS other_orders
FROM trials
GROUP BY intake_mode, merchant_id
"""

LOAD_TEST_SUMMARY_SQL = """
WITH documents AS MATERIALIZED (
    SELECT run_id, raw_line::JSON AS line FROM load_metric WHERE json_valid(raw_line)
), points AS (
    SELECT run_id, line ->> '$.data.tags.phase' AS phase, try_cast(line ->> '$.data.tags.status' AS INT) AS status,
        try_cast(line ->> '$.data.value' AS DOUBLE) AS ms
    FROM documents
    WHERE (line ->> '$.type') = 'Point' AND (line ->> '$.metric') = 'http_req_duration'
        AND json_type(line, '$.data.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(line, '$.data.tags.status') = 'VARCHAR'
        AND regexp_full_match(line ->> '$.data.tags.status', '[0-9]{1,3}')
)
SELECT run_id, phase, count(*) AS requests, count(*) FILTER (status = 201) AS created,
    count(*) FILTER (status = 200) AS replayed, count(*) FILTER (status = 409) AS in_progress,
    count(*) FILTER (status = 422) AS key_reused,
    requests - created - replayed - in_progress - key_reused AS unexpected,
    avg(ms) AS avg_ms, min(ms) AS min_ms, quantile_cont(ms, 0.5) AS median_ms, quantile_cont(ms, 0.95) AS p95_ms,
    quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms,
    count(*) FILTER (status NOT BETWEEN 200 AND 399) / count(*) AS failure_rate,
    if(phase = 'herd', failure_rate < 0.01 AND p99_ms < 60000, NULL) AS passed
FROM points
GROUP BY run_id, phase
"""

HERD_RUNS_SQL = """
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS requests,
    count(*) FILTER (http_status = 201) AS created_responses,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 399) / count(*) AS failure_rate,
    quantile_cont(duration_ms, 0.5) AS median_ms, quantile_cont(duration_ms, 0.99) AS p99_ms
FROM (SELECT DISTINCT * FROM request_log)
WHERE phase = 'herd' AND run_id IS NOT NULL
GROUP BY run_id
"""

LOAD_RUN_VERDICTS_SQL = f"""
SELECT run_id, requests, created_responses, count(id) AS rows_written, coalesce(sum(amount), 0) AS total_charged,
    greatest(rows_written - 1, 0) AS duplicate_charges, rows_written - created_responses AS unacknowledged,
    CASE rows_written WHEN 0 THEN 'NO_ROWS' WHEN 1 THEN 'IDEMPOTENT' ELSE 'DUPLICATED' END AS verdict
FROM ({HERD_RUNS_SQL}) LEFT JOIN (FROM payment_order WHERE merchant_id = 'M-LOADTEST')
    ON created_at BETWEEN started_at - INTERVAL 2 MINUTE AND ended_at
GROUP BY run_id, requests, created_responses
"""

LOAD_RUN_COMPARISON_SQL = f"""
SELECT run_id, lag(run_id) OVER runs AS previous_run_id, requests, failure_rate, median_ms, p99_ms,
    p99_ms / nullif(first(p99_ms) OVER runs, 0) AS p99_vs_baseline,
    p99_ms / nullif(lag(p99_ms) OVER runs, 0) AS p99_vs_previous,
    failure_rate - lag(failure_rate) OVER runs AS failure_rate_change
FROM ({HERD_RUNS_SQL})
WINDOW runs AS (ORDER BY started_at, run_id)
"""
