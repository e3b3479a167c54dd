"""DuckDB reference queries for the exact values that ``sketches`` approximates, using the default parameters."""

SORTED_DURATIONS_SQL = """
SELECT phase, log_date, list(duration_ms ORDER BY duration_ms) AS durations
FROM (SELECT DISTINCT *, (logged_at AT TIME ZONE 'UTC')::DATE AS log_date FROM request_log)
WHERE duration_ms IS NOT NULL
GROUP BY phase, ROLLUP (log_date)
"""

DISTINCT_KEYS_SQL = """
WITH keyed AS (
    SELECT idempotency_key, (received_at AT TIME ZONE 'America/Toronto')::DATE AS day
    FROM payment_request
    WHERE idempotency_key IS NOT NULL
)
SELECT business_date, count(*) FILTER (day = business_date) AS keyed_rows,
    count(DISTINCT idempotency_key) FILTER (day = business_date) AS day_keys,
    count(DISTINCT idempotency_key) FILTER (day > business_date - 7) AS week_keys,
    count(DISTINCT idempotency_key) AS total_keys
FROM (SELECT DISTINCT day AS business_date FROM keyed) JOIN keyed ON day <= business_date
GROUP BY business_date
"""

APPROX_HOT_KEYS_SQL = """
SELECT idempotency_key, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS keyed_rows
FROM payment_request
WHERE idempotency_key IS NOT NULL
GROUP BY idempotency_key
QUALIFY 1000 * estimated_rows >= keyed_rows
"""

KEYS_IN_LEDGER_SQL = """
SELECT idempotency_key, count(DISTINCT request_id) AS requests,
    idempotency_key IN (SELECT idempotency_key FROM idempotency_record) AS seen
FROM payment_request
WHERE idempotency_key IS NOT NULL
GROUP BY idempotency_key
"""
