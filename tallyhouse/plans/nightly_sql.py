"""DuckDB reference SQL for ``nightly``, assuming the default time zone and no callbacks for newly created orders."""

from tallyhouse.plans.intake_sql import IDEMPOTENT_ORDER_INTAKE_SQL
from tallyhouse.plans.lifecycle_sql import APPLY_STATUS_EVENTS_SQL
from tallyhouse.plans.reconciliation_sql import MATCH_ITEMS_SQL, PAIR_ITEMS_SQL
from tallyhouse.plans.statements_sql import MERGE_STATEMENT_LINES_SQL

NIGHTLY_SETTLEMENT_SQL = f"""
WITH local_side AS MATERIALIZED (
    FROM ({APPLY_STATUS_EVENTS_SQL})
    UNION ALL BY NAME
    SELECT id, amount, currency, status, created_at FROM ({IDEMPOTENT_ORDER_INTAKE_SQL})
), channel_side AS ({MERGE_STATEMENT_LINES_SQL}), items AS MATERIALIZED ({MATCH_ITEMS_SQL}), all_items AS (
    FROM ({PAIR_ITEMS_SQL})
    UNION ALL BY NAME
    SELECT (created_at AT TIME ZONE 'America/Toronto')::DATE AS business_date, id AS order_id, amount AS local_amount,
        currency AS local_currency, 'NO_REF' AS result
    FROM local_side
    WHERE channel_ref IS NULL
)
SELECT business_date, local_currency, channel_currency, result, count(*) AS item_count,
    count(order_id) - count(earlier.id) AS new_orders,
    count(*) FILTER (earlier.status <> later.status) AS advanced_orders, sum(local_amount) AS local_total,
    sum(channel_amount) AS channel_total
FROM all_items
    LEFT JOIN payment_order earlier ON earlier.id = order_id
    LEFT JOIN local_side later ON later.id = order_id
GROUP BY ALL
"""
