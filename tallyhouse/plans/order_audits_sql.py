"""DuckDB reference SQL for ``order_audits``, assuming the default parameters."""

from tallyhouse.plans.order_table_sql import SCAN_ORDERS_SQL

CHARGE_AUDIT_SQL = """
SELECT merchant_id, currency, count(*) AS rows_written, count(DISTINCT order_no) AS distinct_orders,
    sum(amount) AS total_charged, min(created_at) AS first_insert, max(created_at) AS last_insert
FROM payment_order
GROUP BY merchant_id, currency
"""

ORDER_COUNT_SQL = """
SELECT merchant_id, count(id) AS order_count
FROM payment_order FULL JOIN (VALUES ('M-LOADTEST'), ('M-WARMUP')) expected(merchant_id) USING (merchant_id)
GROUP BY ALL
"""

TOTAL_CHARGED_SQL = """
SELECT merchant_id, currency, coalesce(sum(amount), 0) AS total_charged
FROM payment_order FULL JOIN (VALUES ('M-LOADTEST'), ('M-WARMUP')) expected(merchant_id) USING (merchant_id)
GROUP BY ALL
"""

WITH_BUSINESS_DATE_SQL = f"""
SELECT *, business_date <> (created_at AT TIME ZONE 'UTC')::DATE AS differs_from_utc FROM ({SCAN_ORDERS_SQL})
"""

BUSINESS_DAY_TOTALS_SQL = f"""
SELECT business_date, currency, business_date::TIMESTAMP AT TIME ZONE 'America/Toronto' AS day_start,
    (business_date + 1)::TIMESTAMP AT TIME ZONE 'America/Toronto' AS day_end, count(*) AS order_count,
    sum(amount) AS total_amount, count(*) FILTER (status = 'SUCCESS') AS success_count,
    coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0) AS success_amount
FROM ({SCAN_ORDERS_SQL})
GROUP BY business_date, currency
"""

MERCHANT_VOLUME_ROLLUP_SQL = f"""
SELECT ['MERCHANT_WEEK', 'MERCHANT', 'WEEK', 'CURRENCY'][grouping(merchant_id, week_start) + 1] AS grain, currency,
    merchant_id, week_start, count(*) AS order_count, count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count, order_count - success_count - failed_count AS open_count,
    coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0) AS success_amount,
    success_count / nullif(success_count + failed_count, 0) AS success_rate
FROM (SELECT *, business_date - (isodow(business_date) - 1)::INT AS week_start FROM ({SCAN_ORDERS_SQL}))
WHERE merchant_id NOT IN ('M-LOADTEST', 'M-WARMUP')
GROUP BY currency, CUBE (merchant_id, week_start)
"""

AUDIT_SAMPLE_SQL = """
WITH laid_out AS (
    SELECT *, sum(amount) OVER (PARTITION BY currency ORDER BY id) AS running_total,
        sum(amount) OVER (PARTITION BY currency) AS total
    FROM payment_order
    WHERE status = 'SUCCESS'
)
SELECT id, order_no, merchant_id, currency, amount, running_total, count(*)::INT AS hits
FROM laid_out JOIN range(1, 201) points(k)
    ON k * total > 200 * (running_total - amount) AND k * total <= 200 * running_total
GROUP BY ALL
"""

SUSPECTED_DUPLICATE_ORDERS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY merchant_id, amount, currency ORDER BY created_at, id) AS pause
    FROM payment_order
    WHERE status <> 'FAILED'
), bursts AS (
    SELECT *, count(*) FILTER (pause > 60000000)
        OVER (PARTITION BY merchant_id, amount, currency ORDER BY created_at, id) AS burst
    FROM paused
)
SELECT first(id ORDER BY created_at, id) AS first_order_id, merchant_id, amount, currency, min(created_at) AS first_at,
    max(created_at) AS last_at, count(*) AS order_count, sum(amount) - amount AS overcharged
FROM bursts
GROUP BY merchant_id, amount, currency, burst
HAVING count(*) > 1
"""

DUPLICATE_CHARGE_REFUNDS_SQL = """
WITH repeats AS (
    SELECT *, lag(id) OVER payment AS repeats_id
    FROM payment_order
    WHERE status <> 'FAILED'
    WINDOW payment AS (PARTITION BY merchant_id, amount, currency ORDER BY created_at, id)
    QUALIFY epoch_us(created_at) - lag(epoch_us(created_at)) OVER payment <= 60000000
), traced AS (
    SELECT *,
        (SELECT sum(l.amount) FROM channel_statement l
            WHERE l.status = 'SUCCESS' AND l.channel_ref = r.channel_ref AND l.currency = r.currency) AS settled,
        (SELECT count(*) FROM payment_order o
            WHERE o.channel_ref = r.channel_ref AND o.currency = r.currency) AS holders
    FROM repeats r
)
SELECT id, order_no, merchant_id, amount, currency, repeats_id, coalesce(settled, 0) AS settled_amount,
    CASE WHEN settled IS NULL THEN 'NOT_SETTLED' WHEN holders > 1 THEN 'INVESTIGATE' WHEN settled > 0 THEN 'REFUND'
        ELSE 'ALREADY_REVERSED' END AS action
FROM traced
"""

ID_SEQUENCE_AUDIT_SQL = f"""
SELECT id, lag(id) OVER by_id AS previous_id, id - lag(id) OVER by_id - 1 AS missing_ids,
    greatest(lag(epoch_us(created_at)) OVER by_id - epoch_us(created_at), 0) AS backwards_us,
    business_date < lag(business_date) OVER by_id AS earlier_day
FROM ({SCAN_ORDERS_SQL})
WINDOW by_id AS (ORDER BY id)
QUALIFY missing_ids > 0 OR backwards_us > 1000000 OR earlier_day
"""
