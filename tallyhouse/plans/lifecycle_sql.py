"""DuckDB SQL reference queries for ``lifecycle``, using the default parameters."""

LEGAL_EVENTS_SQL = """
SELECT DISTINCT * FROM status_event JOIN (
    VALUES ('INIT', 'PROCESSING'), ('INIT', 'FAILED'), ('PROCESSING', 'SUCCESS'), ('PROCESSING', 'FAILED')
) moves(from_status, to_status) USING (to_status)
"""

# Replay each order's events from INIT, one row per status entered. Each step applies the next legal transition.
REPLAYED_STEPS_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT order_no, 0 AS step_no, 'INIT' AS status, NULL::BIGINT AS event_id, created_at AS valid_from,
        NULL::VARCHAR AS channel_ref
    FROM payment_order
    UNION ALL
    SELECT s.order_no, s.step_no + 1, e.to_status, e.event_id, e.event_at, coalesce(s.channel_ref, e.channel_ref)
    FROM steps s JOIN ({LEGAL_EVENTS_SQL}) e ON s.order_no = e.order_no AND s.status = e.from_status
    WHERE s.step_no = 0 OR (e.event_at, e.event_id) > (s.valid_from, s.event_id)
    QUALIFY row_number() OVER (PARTITION BY s.order_no ORDER BY e.event_at, e.event_id) = 1
)
SELECT *, lead(valid_from) OVER history AS valid_to, lead(step_no) OVER history IS NULL AS is_current
FROM steps
WINDOW history AS (PARTITION BY order_no ORDER BY step_no)
"""

STATUS_HISTORY_SQL = f"SELECT * EXCLUDE (channel_ref) FROM ({REPLAYED_STEPS_SQL})"

APPLY_STATUS_EVENTS_SQL = f"""
WITH RECURSIVE versions AS (
    SELECT *, 0 AS applied_events, NULL::BIGINT AS event_id FROM payment_order
    UNION ALL
    SELECT v.id, v.order_no, v.merchant_id, v.amount, v.currency, e.to_status, coalesce(v.channel_ref, e.channel_ref),
        v.created_at, e.event_at, v.applied_events + 1, e.event_id
    FROM versions v JOIN ({LEGAL_EVENTS_SQL}) e ON v.order_no = e.order_no AND v.status = e.from_status
    WHERE e.event_at > v.updated_at OR (e.event_at = v.updated_at AND e.event_id > v.event_id)
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY e.event_at, e.event_id) = 1
)
SELECT * EXCLUDE (event_id) FROM versions QUALIFY applied_events = max(applied_events) OVER (PARTITION BY id)
"""

ILLEGAL_TRANSITIONS_SQL = f"""
WITH steps AS ({REPLAYED_STEPS_SQL}), met AS (
    SELECT e.event_id, e.order_no, arg_max(s.status, s.step_no) AS met_status, e.to_status, e.event_at
    FROM status_event e LEFT JOIN steps s
        ON e.order_no = s.order_no AND (s.step_no = 0 OR (s.valid_from, s.event_id) < (e.event_at, e.event_id))
    GROUP BY ALL
)
SELECT *, CASE WHEN met_status IS NULL THEN 'UNKNOWN_ORDER'
    WHEN to_status IN ('INIT', 'PROCESSING', 'SUCCESS', 'FAILED') THEN 'ILLEGAL_MOVE'
    ELSE 'UNKNOWN_STATUS' END AS reason
FROM met ANTI JOIN steps USING (event_id)
WHERE met_status IS NULL OR to_status IS DISTINCT FROM met_status
"""

STATUS_AS_OF_SQL = f"""
SELECT lookup_id, l.order_no, asked_at, arg_max(s.status, step_no) AS status,
    arg_max(valid_from, step_no) AS status_since
FROM order_lookup l
    LEFT JOIN payment_order o ON l.order_no = o.order_no AND created_at <= asked_at
    LEFT JOIN ({REPLAYED_STEPS_SQL}) s ON o.order_no = s.order_no AND valid_from <= asked_at
GROUP BY lookup_id, l.order_no, asked_at
"""

STATUS_DRIFT_SQL = f"""
WITH ranks(status, stage) AS (VALUES ('INIT', 0), ('PROCESSING', 1), ('SUCCESS', 2), ('FAILED', 2))
SELECT o.order_no, o.status AS stored_status, s.status AS replayed_status, o.channel_ref AS stored_ref,
    s.channel_ref AS replayed_ref,
    CASE WHEN o.status = s.status THEN 'REF_ONLY' WHEN kept.stage < replayed.stage THEN 'BEHIND'
        WHEN kept.stage > replayed.stage THEN 'AHEAD' ELSE 'CONFLICT' END AS drift
FROM payment_order o
    JOIN ({REPLAYED_STEPS_SQL}) s ON o.order_no = s.order_no AND is_current
    JOIN ranks kept ON kept.status = o.status
    JOIN ranks replayed ON replayed.status = s.status
WHERE o.status <> s.status OR o.channel_ref IS DISTINCT FROM s.channel_ref
"""

STUCK_ORDERS_SQL = """
WITH idle AS (SELECT *, epoch_us(max(created_at) OVER ()) - epoch_us(updated_at) AS idle_us FROM payment_order)
SELECT order_no, merchant_id, o.status, o.amount, o.currency, idle_us // 3600000000 AS idle_hours,
    count(l.line_id) AS line_count, last(l.line_id ORDER BY statement_date, l.line_id) AS line_id,
    last(l.status ORDER BY statement_date, l.line_id) AS channel_status
FROM idle o LEFT JOIN channel_statement l USING (channel_ref)
WHERE o.status IN ('INIT', 'PROCESSING') AND idle_us > 24 * 3600000000
GROUP BY ALL
"""

FINISHED_ORDERS_SQL = f"""
SELECT currency, amount, created_at, s.status AS final_status,
    if(s.status IS NULL, NULL, greatest(valid_from, created_at)) AS closed_at,
    (created_at AT TIME ZONE 'America/Toronto')::DATE AS opened_on,
    (closed_at AT TIME ZONE 'America/Toronto')::DATE AS closed_on
FROM payment_order o LEFT JOIN ({REPLAYED_STEPS_SQL}) s ON o.order_no = s.order_no AND s.status IN ('SUCCESS', 'FAILED')
"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH spans AS ({FINISHED_ORDERS_SQL}),
    dates AS (SELECT DISTINCT currency, unnest([opened_on, closed_on]) AS business_date FROM spans)
SELECT currency, business_date, count(*) FILTER (opened_on = business_date) AS opened,
    count(*) FILTER (closed_on = business_date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > business_date) AS open_count,
    coalesce(sum(amount) FILTER (closed_on IS NULL OR closed_on > business_date), 0) AS open_amount
FROM dates JOIN spans USING (currency)
WHERE opened_on <= business_date
GROUP BY currency, business_date
"""

TIME_TO_FINAL_STATUS_SQL = f"""
SELECT opened_on AS business_date, final_status, count(*) AS order_count, avg(took) AS avg_seconds,
    quantile_cont(took, 0.5) AS median_seconds, quantile_cont(took, 0.95) AS p95_seconds,
    quantile_cont(took, 0.99) AS p99_seconds, max(took) AS max_seconds
FROM (SELECT *, (epoch_us(closed_at) - epoch_us(created_at)) / 1000000 AS took FROM ({FINISHED_ORDERS_SQL}))
WHERE final_status IS NOT NULL
GROUP BY opened_on, final_status
"""
