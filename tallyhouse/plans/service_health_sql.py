"""DuckDB reference queries for the ``service_health`` jobs, using the default parameters."""

OUTCOME_COUNTS_SQL = """
SELECT run_id, phase,
    CASE http_status WHEN 201 THEN 'CREATED' WHEN 200 THEN 'REPLAYED' WHEN 409 THEN 'IN_PROGRESS'
        WHEN 422 THEN 'KEY_REUSED' ELSE 'UNEXPECTED' END AS outcome,
    count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY run_id, phase) AS outcome_share
FROM (SELECT DISTINCT * FROM request_log)
GROUP BY run_id, phase, outcome
"""

LATENCY_SUMMARY_SQL = """
SELECT phase, count(*) AS requests, count(duration_ms) AS timed_requests, avg(duration_ms) AS avg_ms,
    min(duration_ms) AS min_ms, quantile_cont(duration_ms, 0.5) AS median_ms,
    quantile_cont(duration_ms, 0.95) AS p95_ms, quantile_cont(duration_ms, 0.99) AS p99_ms, max(duration_ms) AS max_ms
FROM (SELECT DISTINCT * FROM request_log)
GROUP BY phase
"""

SERVICE_LEVEL_REPORT_SQL = """
SELECT run_id, phase, count(*) AS requests, count(*) FILTER (http_status <> 0) / requests AS answered_rate,
    count(*) FILTER (http_status < 500) / requests AS not_5xx_rate,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 399) / requests AS failure_rate,
    quantile_cont(duration_ms, 0.99) AS p99_ms, failure_rate < 0.01 AS failure_ok, p99_ms < 60000 AS latency_ok
FROM (SELECT DISTINCT * FROM request_log)
GROUP BY run_id, phase
"""

PEAK_CONCURRENCY_SQL = """
WITH flights AS (
    SELECT DISTINCT request_id, received_at, completed_at FROM payment_request WHERE completed_at > received_at
), landings AS (
    SELECT DISTINCT completed_at AS landed_at, count(*) OVER (ORDER BY completed_at) AS landed FROM flights
), loads AS (
    SELECT received_at, count(*) OVER (ORDER BY received_at) - coalesce(landed, 0) AS in_flight
    FROM flights ASOF LEFT JOIN landings ON received_at >= landed_at
)
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS requests,
    max(in_flight) AS peak_in_flight, first(received_at ORDER BY in_flight DESC, received_at) AS peak_at,
    count(*) FILTER (in_flight > 10) AS over_pool
FROM loads
GROUP BY hour_start
"""

OUTAGE_PERIODS_SQL = """
WITH bad_slots AS (
    SELECT epoch_us(logged_at) // 600000000 AS slot, count(*) AS calls,
        count(*) FILTER (http_status = 0 OR http_status >= 500) AS faults, count(*) FILTER (http_status = 0) AS silent
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE phase = 'live'
    GROUP BY slot
    HAVING 5 * faults >= calls
)
SELECT to_timestamp(min(slot) * 600) AS started_at, to_timestamp(max(slot) * 600 + 600) AS ended_at,
    sum(calls)::BIGINT AS requests, sum(faults)::BIGINT AS errors, sum(silent)::BIGINT AS unanswered,
    errors / requests AS error_rate
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS stretch FROM bad_slots)
GROUP BY stretch
"""
