"""DuckDB SQL equivalents of the ``idempotency`` queries."""

from tallyhouse.plans.intake_sql import NEW_PAYMENTS_SQL, RESPONSE_JSON_SQL
from tallyhouse.plans.validation_sql import ACCEPTED_REQUESTS_SQL

DEDUPLICATE_REQUESTS_SQL = f"""
SELECT request_id, idempotency_key, merchant_id, amount, currency, received_at, count(*) OVER payment AS attempts,
    max(received_at) OVER payment AS last_attempt_at
FROM ({ACCEPTED_REQUESTS_SQL})
WINDOW payment AS (PARTITION BY idempotency_key, if(idempotency_key IS NULL, request_id, NULL))
QUALIFY row_number() OVER (payment ORDER BY received_at, request_id) = 1
"""

NEW_IDEMPOTENCY_RECORDS_SQL = f"""
SELECT idempotency_key, request_hash, request_id, order_no, {RESPONSE_JSON_SQL} AS response_body, received_at,
    completed_at
FROM (SELECT *, 'INIT' AS status, received_at AS created_at FROM ({NEW_PAYMENTS_SQL}))
WHERE idempotency_key IS NOT NULL
"""

LEDGER_KEY_INDEX_SQL = f"""
SELECT idempotency_key FROM idempotency_record
UNION
SELECT idempotency_key FROM ({ACCEPTED_REQUESTS_SQL}) WHERE idempotency_key IS NOT NULL
"""

REPLAY_RESPONSES_SQL = f"""
SELECT a.request_id, idempotency_key, r.order_no, r.response_body
FROM ({ACCEPTED_REQUESTS_SQL}) a JOIN idempotency_record r USING (idempotency_key, request_hash)
WHERE a.request_id <> r.request_id AND r.completed_at <= a.received_at
"""

CLASSIFY_REQUESTS_SQL = f"""
WITH accepted AS ({ACCEPTED_REQUESTS_SQL}), winners AS (
    FROM (SELECT *, 0 AS priority FROM idempotency_record UNION ALL BY NAME SELECT *, 1 AS priority FROM accepted)
    QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY priority, received_at, request_id) = 1
)
SELECT r.request_id, r.idempotency_key,
    CASE WHEN a.request_id IS NULL THEN 'REJECTED'
        WHEN a.idempotency_key IS NULL OR a.request_id = w.request_id THEN 'CREATED'
        WHEN a.request_hash <> w.request_hash THEN 'KEY_REUSED'
        WHEN w.completed_at IS NULL OR w.completed_at > a.received_at THEN 'IN_PROGRESS'
        ELSE 'REPLAYED' END AS outcome,
    CASE outcome WHEN 'REJECTED' THEN 400 WHEN 'CREATED' THEN 201 WHEN 'KEY_REUSED' THEN 422
        WHEN 'IN_PROGRESS' THEN 409 ELSE 200 END AS http_status,
    w.request_id AS winner_request_id
FROM (SELECT DISTINCT request_id, idempotency_key FROM payment_request) r
    LEFT JOIN accepted a ON r.request_id = a.request_id
    LEFT JOIN winners w ON a.idempotency_key = w.idempotency_key
"""

DUPLICATE_CHARGES_SQL = f"""
SELECT idempotency_key, currency, count(*) AS rows_written, sum(amount) AS total_charged,
    count(*) - 1 AS duplicate_charges, sum(amount) - first(amount ORDER BY received_at, request_id) AS overcharged,
    if(count(*) = 1, 'IDEMPOTENT', 'DUPLICATED') AS verdict
FROM ({ACCEPTED_REQUESTS_SQL})
WHERE idempotency_key IS NOT NULL
GROUP BY idempotency_key, currency
"""

KEY_SCOPE_COLLISIONS_SQL = f"""
WITH uses AS (
    SELECT *, first(merchant_id) OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id) AS owned_by
    FROM ({ACCEPTED_REQUESTS_SQL})
    WHERE idempotency_key IS NOT NULL
)
SELECT idempotency_key, count(DISTINCT merchant_id) AS merchants, count(*) AS requests, owned_by AS owner_merchant_id,
    count(*) FILTER (merchant_id <> owned_by) AS blocked_requests,
    min(received_at) FILTER (merchant_id <> owned_by) AS first_blocked_at
FROM uses
GROUP BY idempotency_key, owned_by
HAVING merchants > 1
"""

RETRY_PROFILE_SQL = f"""
WITH attempts AS (
    SELECT merchant_id, idempotency_key IS NOT NULL AS keyed, row_number() OVER payment AS attempt,
        (epoch_us(received_at) - lag(epoch_us(received_at)) OVER payment) / 1000 AS gap_ms,
        (epoch_us(received_at) - first(epoch_us(received_at)) OVER payment) / 1000 AS span_ms
    FROM ({ACCEPTED_REQUESTS_SQL})
    WINDOW payment AS (PARTITION BY merchant_id, idempotency_key ORDER BY received_at, request_id)
)
SELECT merchant_id, count(*) FILTER (NOT keyed) AS keyless_requests,
    count(*) FILTER (keyed AND attempt = 1) AS payments,
    count(*) FILTER (keyed AND attempt = 2) AS retried_payments, count(*) FILTER (keyed AND attempt > 1) AS retries,
    max(attempt) FILTER (keyed) AS max_attempts, max(span_ms) FILTER (keyed) AS max_span_ms,
    quantile_cont(gap_ms, 0.5) FILTER (keyed) AS median_gap_ms, quantile_cont(gap_ms, 0.95) FILTER (keyed) AS p95_gap_ms
FROM attempts
GROUP BY merchant_id
"""

KEY_EXPIRY_COMPARISON_SQL = f"""
WITH uses AS (
    SELECT amount, currency, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id) AS idle_us
    FROM ({ACCEPTED_REQUESTS_SQL})
    WHERE idempotency_key IS NOT NULL
)
SELECT lifetime_seconds, currency, count(*) FILTER (idle_us / 1000000 > lifetime_seconds) AS duplicate_charges,
    coalesce(sum(amount) FILTER (idle_us / 1000000 > lifetime_seconds), 0) AS overcharged
FROM (SELECT *, unnest([60, 3600, 86400, 604800]) AS lifetime_seconds FROM uses)
GROUP BY lifetime_seconds, currency
"""

LEDGER_INTEGRITY_AUDIT_SQL = """
SELECT * FROM (
    SELECT idempotency_key, unnest([
        if(o.id IS NULL, 'NO_ORDER', NULL),
        if((SELECT count(*) FROM idempotency_record other WHERE other.order_no = r.order_no) > 1, 'SHARED_ORDER', NULL),
        if(request_hash <> sha256(merchant_id || '|' || amount || '|' || currency), 'HASH_MISMATCH', NULL),
        if(try(json_extract(response_body, '$.orderNo'))::VARCHAR = to_json(r.order_no)::VARCHAR, NULL, 'BAD_RESPONSE')
    ]) AS finding, r.order_no
    FROM idempotency_record r LEFT JOIN payment_order o ON r.order_no = o.order_no
)
WHERE finding IS NOT NULL
"""

PAYMENT_TRACE_SQL = """
SELECT r.idempotency_key, r.order_no,
    (SELECT count(DISTINCT q.request_id) FROM payment_request q
        WHERE q.idempotency_key = r.idempotency_key AND q.request_id <> r.request_id) AS retry_count,
    (SELECT count(DISTINCT event_id) FROM status_event e WHERE e.order_no = r.order_no) AS event_count,
    (SELECT max(event_at) FROM status_event e WHERE e.order_no = r.order_no) AS last_event_at,
    o.status, o.amount, o.currency, o.channel_ref,
    (SELECT count(*) FROM channel_statement l WHERE l.channel_ref = o.channel_ref) AS line_count,
    (SELECT coalesce(sum(l.amount), 0) FROM channel_statement l
        WHERE l.channel_ref = o.channel_ref AND l.currency = o.currency AND l.status = 'SUCCESS') AS settled_amount
FROM idempotency_record r LEFT JOIN payment_order o ON r.order_no = o.order_no
"""
