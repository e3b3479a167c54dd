"""DuckDB reference SQL for ``reconciliation``, using the default time zone."""

from tallyhouse.plans.lifecycle_sql import APPLY_STATUS_EVENTS_SQL
from tallyhouse.plans.order_table_sql import SCAN_ORDERS_SQL

# Matches and classifies items. The enclosing query must define the local_side and channel_side CTEs.
MATCH_ITEMS_SQL = """
SELECT business_date, channel_ref, o.id AS order_id, line_id, o.amount AS local_amount, o.currency AS local_currency,
    o.status AS local_status, l.amount AS channel_amount, l.currency AS channel_currency, l.status AS channel_status,
    CASE WHEN o.turn > 0 THEN 'DUPLICATE_IN_LOCAL'
        WHEN l.turn < 0 AND channel_ref IS NOT NULL THEN 'DUPLICATE_IN_CHANNEL'
        WHEN o.id IS NULL THEN 'MISSING_IN_LOCAL'
        WHEN line_id IS NULL THEN if(o.status = 'SUCCESS', 'MISSING_IN_CHANNEL', 'NOT_EXPECTED')
        WHEN o.currency <> l.currency THEN 'CURRENCY_MISMATCH'
        WHEN o.amount <> l.amount THEN 'AMOUNT_MISMATCH'
        WHEN o.status <> l.status THEN 'STATUS_MISMATCH'
        ELSE 'MATCHED' END AS result,
    if(result = 'CURRENCY_MISMATCH', NULL, coalesce(o.amount, 0) - coalesce(l.amount, 0))::DECIMAL(38, 4) AS difference
FROM (
    SELECT *, (created_at AT TIME ZONE 'America/Toronto')::DATE AS business_date,
        row_number() OVER (PARTITION BY business_date, channel_ref ORDER BY created_at, id) - 1 AS turn
    FROM local_side
    WHERE channel_ref IS NOT NULL
) o FULL JOIN (
    SELECT *, statement_date AS business_date,
        1 - row_number() OVER (PARTITION BY statement_date, channel_ref ORDER BY line_id) AS turn
    FROM channel_side
) l USING (business_date, channel_ref, turn)
"""

RECONCILE_SQL = f"WITH local_side AS (FROM payment_order), channel_side AS (FROM channel_statement) {MATCH_ITEMS_SQL}"

# Aggregates items into the daily report. The enclosing query must define the items CTE.
REPORT_ITEMS_SQL = """
SELECT business_date, local_currency, channel_currency, result, count(*) AS item_count,
    sum(local_amount) AS local_total, sum(channel_amount) AS channel_total,
    if(result = 'CURRENCY_MISMATCH', NULL, coalesce(local_total, 0) - coalesce(channel_total, 0)) AS difference
FROM items
GROUP BY business_date, local_currency, channel_currency, result
"""

DAILY_RECONCILIATION_SQL = f"WITH items AS ({RECONCILE_SQL}) {REPORT_ITEMS_SQL}"

# Pairs unmatched items across midnight. The enclosing query must define the items CTE.
PAIR_ITEMS_SQL = """
WITH neighbours AS (
    SELECT o.business_date, l.business_date AS statement_date, channel_ref, o.order_id, l.line_id, o.local_amount,
        o.local_currency, l.channel_amount, l.channel_currency,
        CASE WHEN o.local_currency <> l.channel_currency THEN 'CURRENCY_MISMATCH'
            WHEN o.local_amount <> l.channel_amount THEN 'AMOUNT_MISMATCH'
            WHEN o.local_status <> l.channel_status THEN 'STATUS_MISMATCH'
            ELSE 'TIMING_DIFFERENCE' END AS result,
        if(o.local_currency = l.channel_currency, o.difference + l.difference, NULL) AS difference
    FROM items o JOIN items l USING (channel_ref)
    WHERE o.result IN ('MISSING_IN_CHANNEL', 'NOT_EXPECTED') AND l.result = 'MISSING_IN_LOCAL'
), day_later AS (
    FROM neighbours WHERE statement_date = business_date + 1
), pairs AS (
    FROM day_later
    UNION ALL
    FROM neighbours
    WHERE statement_date = business_date - 1
        AND order_id NOT IN (SELECT order_id FROM day_later) AND line_id NOT IN (SELECT line_id FROM day_later)
)
FROM pairs
UNION ALL BY NAME
SELECT * EXCLUDE (local_status, channel_status), if(line_id IS NULL, NULL, business_date) AS statement_date
FROM items
WHERE NOT EXISTS (FROM pairs WHERE pairs.order_id = items.order_id)
    AND NOT EXISTS (FROM pairs WHERE pairs.line_id = items.line_id)
"""

RESOLVE_DAY_BOUNDARY_SQL = f"WITH items AS ({RECONCILE_SQL}) FROM ({PAIR_ITEMS_SQL})"

DUPLICATE_CHANNEL_REFS_SQL = f"""
SELECT side, row_id, business_date, channel_ref, row_number() OVER same_ref AS occurrence,
    first(row_id) OVER same_ref AS kept_id, amount, currency,
    amount = first(amount) OVER same_ref AND currency = first(currency) OVER same_ref AS same_money
FROM (
    SELECT *, 'LOCAL' AS side, id AS row_id FROM ({SCAN_ORDERS_SQL})
    UNION ALL BY NAME
    SELECT *, 'CHANNEL' AS side, line_id AS row_id, statement_date AS business_date FROM channel_statement
)
WHERE channel_ref IS NOT NULL
WINDOW same_ref AS (PARTITION BY side, business_date, channel_ref ORDER BY created_at, row_id)
QUALIFY occurrence > 1
"""

SCHEDULED_DAY_CLOSE_SQL = f"""
WITH late AS (
    FROM channel_statement WHERE delivered_at > (statement_date + 1 + TIME '12:00:00') AT TIME ZONE 'America/Toronto'
), at_close AS (
    WITH local_side AS (FROM payment_order), channel_side AS (FROM channel_statement ANTI JOIN late USING (line_id))
    {MATCH_ITEMS_SQL}
)
SELECT business_date, result, count(*) FILTER (NOT is_final) AS count_at_close,
    count(*) FILTER (is_final) AS count_final,
    (SELECT count(*) FROM late WHERE statement_date = business_date) AS late_lines
FROM (SELECT *, false AS is_final FROM at_close UNION ALL SELECT *, true FROM ({RECONCILE_SQL}))
GROUP BY business_date, result
"""

RECONCILE_AFTER_STATUS_EVENTS_SQL = f"""
WITH later AS (
    WITH local_side AS ({APPLY_STATUS_EVENTS_SQL}), channel_side AS (FROM channel_statement) {MATCH_ITEMS_SQL}
)
SELECT o.business_date, currency, coalesce(earlier.result, 'NO_REF') AS result_before,
    coalesce(later.result, 'NO_REF') AS result_after, count(*) AS order_count, sum(amount) AS total_amount
FROM ({SCAN_ORDERS_SQL}) o
    LEFT JOIN ({RECONCILE_SQL}) earlier ON o.id = earlier.order_id
    LEFT JOIN later ON o.id = later.order_id
GROUP BY ALL
"""
