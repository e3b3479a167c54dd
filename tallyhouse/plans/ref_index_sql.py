"""DuckDB reference SQL for ``ref_index``, using the default time zone."""

from tallyhouse.plans.lifecycle_sql import APPLY_STATUS_EVENTS_SQL
from tallyhouse.plans.statements_sql import MERGE_STATEMENT_LINES_SQL

CHANNEL_REF_INDEX_SQL = f"""
SELECT channel_ref, coalesce(order_count, 0) AS order_count, coalesce(line_count, 0) AS line_count, o.id AS order_id,
    o.status AS order_status, (created_at AT TIME ZONE 'America/Toronto')::DATE AS business_date, line_id,
    l.amount AS line_amount, statement_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY channel_ref) AS order_count
    FROM ({APPLY_STATUS_EVENTS_SQL})
    WHERE channel_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel_ref ORDER BY created_at, id) = 1
) o FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY channel_ref) AS line_count
    FROM ({MERGE_STATEMENT_LINES_SQL})
    WHERE channel_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel_ref ORDER BY line_id) = 1
) l USING (channel_ref)
"""
