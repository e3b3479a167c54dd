"""DuckDB SQL reference queries for the ``discrepancies`` reports, using their default parameters."""

from tallyhouse.plans.order_table_sql import SCAN_ORDERS_SQL
from tallyhouse.plans.reconciliation_sql import RECONCILE_SQL, RESOLVE_DAY_BOUNDARY_SQL

MERCHANT_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT o.*, CASE WHEN result IN ('MATCHED', 'TIMING_DIFFERENCE') THEN 'agreed'
        WHEN result = 'NOT_EXPECTED' THEN 'not expected' ELSE 'disputed' END AS standing
    FROM ({RESOLVE_DAY_BOUNDARY_SQL}) JOIN payment_order o ON order_id = id
)
SELECT merchant_id, currency, count(*) AS order_count, count(*) FILTER (standing = 'agreed') AS agreed_count,
    count(*) FILTER (standing = 'not expected') AS not_expected_count,
    count(*) FILTER (standing = 'disputed') AS disputed_count,
    coalesce(sum(amount) FILTER (standing = 'agreed' AND status = 'SUCCESS'), 0) AS agreed_amount,
    coalesce(sum(amount) FILTER (standing = 'disputed'), 0) AS disputed_amount,
    disputed_count / order_count AS dispute_rate
FROM judged
GROUP BY merchant_id, currency
"""

DISCREPANCY_AGING_SQL = f"""
WITH aged AS (
    SELECT *, coalesce((SELECT max(statement_date) FROM channel_statement) - business_date, 0) AS age
    FROM ({RESOLVE_DAY_BOUNDARY_SQL})
    WHERE result NOT IN ('MATCHED', 'TIMING_DIFFERENCE', 'NOT_EXPECTED')
)
SELECT coalesce(local_currency, channel_currency) AS currency, result,
    CASE WHEN age <= 1 THEN 'UP_TO_1' WHEN age <= 7 THEN '2_TO_7' WHEN age <= 30 THEN '8_TO_30'
        ELSE 'OVER_30' END AS age_band,
    count(*) AS item_count, sum(abs(coalesce(local_amount, channel_amount))) AS open_amount,
    min(business_date) AS oldest_date
FROM aged
GROUP BY ALL
"""

TOP_DISCREPANCIES_SQL = f"""
SELECT business_date, coalesce(local_currency, channel_currency) AS currency,
    row_number() OVER (
        PARTITION BY business_date, coalesce(local_currency, channel_currency)
        ORDER BY abs(difference) DESC, order_id NULLS LAST, line_id NULLS LAST
    )::INT AS place,
    order_id, line_id, order_no, merchant_id, items.channel_ref, result, difference
FROM ({RECONCILE_SQL}) items LEFT JOIN payment_order ON order_id = id
WHERE result NOT IN ('MATCHED', 'NOT_EXPECTED', 'CURRENCY_MISMATCH', 'STATUS_MISMATCH')
QUALIFY place <= 10
"""

AMOUNT_MISMATCH_CAUSES_SQL = f"""
SELECT currency,
    CASE WHEN channel_amount < 0 THEN 'SIGN'
        WHEN channel_amount = 100 * amount OR amount = 100 * channel_amount THEN 'MINOR_UNITS'
        WHEN abs(amount - channel_amount) < 0.01 THEN 'ROUNDING'
        WHEN channel_amount > amount THEN 'EXCESS'
        WHEN channel_amount >= 0.95 * amount THEN 'FEE'
        ELSE 'PART_PAYMENT' END AS cause,
    count(*) AS item_count, count(DISTINCT merchant_id) AS merchants, sum(amount) AS local_total,
    sum(amount - channel_amount) AS difference
FROM ({RECONCILE_SQL}) JOIN payment_order ON order_id = id
WHERE result = 'AMOUNT_MISMATCH'
GROUP BY ALL
"""

RUNNING_CHANNEL_BALANCE_SQL = f"""
WITH booked AS (
    SELECT currency, business_date, sum(amount) AS total FROM ({SCAN_ORDERS_SQL}) WHERE status = 'SUCCESS' GROUP BY ALL
), reported AS (
    SELECT currency, statement_date AS business_date, sum(amount) AS total
    FROM channel_statement WHERE status = 'SUCCESS' GROUP BY ALL
), compared AS (
    SELECT currency, business_date, coalesce(booked.total, 0) AS local_total,
        coalesce(reported.total, 0) AS channel_total, local_total - channel_total AS difference
    FROM booked FULL JOIN reported USING (currency, business_date)
)
SELECT *,
    coalesce(sum(difference) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
    sum(difference) OVER by_date AS closing_balance
FROM compared
WINDOW by_date AS (PARTITION BY currency ORDER BY business_date)
"""

OPEN_ITEM_REGISTER_SQL = f"""
WITH deliveries AS (
    SELECT *, (delivered_at AT TIME ZONE 'America/Toronto')::DATE AS arrival,
        (delivered_at AT TIME ZONE 'America/Toronto')::TIME <= TIME '12:00:00' AS by_noon
    FROM channel_statement
), postings AS (
    SELECT channel_ref, currency, status, amount, business_date AS day FROM ({SCAN_ORDERS_SQL})
    UNION ALL
    SELECT channel_ref, currency, status, -amount, greatest(statement_date, if(by_noon, arrival - 1, arrival))
    FROM deliveries
), balances AS (
    SELECT DISTINCT channel_ref, currency, day,
        sum(amount) OVER (PARTITION BY channel_ref, currency ORDER BY day) AS balance
    FROM postings
    WHERE status = 'SUCCESS' AND channel_ref IS NOT NULL
), items AS (
    SELECT channel_ref, currency, day AS opened_on,
        min(if(balance = 0, day, NULL)) OVER (account ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_on,
        balance AS opening_balance
    FROM balances
    WINDOW account AS (PARTITION BY channel_ref, currency ORDER BY day)
    QUALIFY balance <> 0 AND coalesce(lag(balance) OVER account, 0) = 0
)
SELECT items.*, arg_max(balance, day) AS last_balance
FROM items JOIN balances USING (channel_ref, currency)
WHERE cleared_on IS NULL OR day < cleared_on
GROUP BY ALL
"""

SPLIT_SETTLEMENTS_SQL = """
SELECT id AS order_id, channel_ref, o.amount, o.currency, count(*) AS line_count, min(statement_date) AS first_date,
    max(statement_date) AS last_date, coalesce(sum(l.amount) FILTER (l.currency = o.currency), 0) AS channel_total,
    CASE WHEN bool_or(l.currency <> o.currency) THEN 'MIXED_CURRENCY' WHEN channel_total = o.amount THEN 'SPLIT'
        WHEN bool_and(l.amount = o.amount) THEN 'REPEATED' WHEN channel_total = 0 THEN 'REVERSED'
        ELSE 'UNEXPLAINED' END AS verdict
FROM (FROM payment_order QUALIFY count(*) OVER (PARTITION BY channel_ref) = 1) o
    JOIN channel_statement l USING (channel_ref)
GROUP BY id, channel_ref, o.amount, o.currency
HAVING count(*) > 1
"""

DAY_CUTOFF_COMPARISON_SQL = """
WITH pairs AS (
    SELECT created_at, statement_date,
        unnest(['UTC', 'America/Toronto', 'America/Vancouver', 'Europe/London']) AS zone_name
    FROM (FROM payment_order QUALIFY count(*) OVER (PARTITION BY channel_ref) = 1)
        JOIN (FROM channel_statement QUALIFY count(*) OVER (PARTITION BY channel_ref) = 1) USING (channel_ref)
)
SELECT zone_name, statement_date, count(*) AS pair_count, count(*) FILTER (order_date = statement_date) AS same_day,
    count(*) FILTER (order_date < statement_date) AS order_earlier,
    count(*) FILTER (order_date > statement_date) AS order_later, (pair_count - same_day) / pair_count AS off_day_rate
FROM (SELECT *, timezone(zone_name, created_at)::DATE AS order_date FROM pairs)
GROUP BY zone_name, statement_date
"""

CLOSING_TIME_COMPARISON_SQL = """
WITH judged AS (
    SELECT statement_date, wait_hours,
        delivered_at > timezone('America/Toronto', (statement_date + 1)::TIMESTAMP) + to_hours(wait_hours) AS is_late
    FROM (SELECT *, unnest([6, 12, 24, 72, 168]) AS wait_hours FROM channel_statement)
)
SELECT wait_hours, count(DISTINCT statement_date) AS days,
    count(DISTINCT statement_date) FILTER (is_late) AS restated_days, count(*) FILTER (is_late) AS late_lines,
    late_lines / count(*) AS late_rate
FROM judged
GROUP BY wait_hours
"""
