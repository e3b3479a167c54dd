"""DuckDB reference queries for the ``matching`` jobs whose results are fully specified, using default parameters."""

from tallyhouse.plans.order_table_sql import SCAN_ORDERS_SQL

# DuckDB's edit distance counts bytes, so a single edit is detected by comparing the prefix and suffix at each position.
MISTYPED_REF_MATCHES_SQL = f"""
WITH same_money AS (
    SELECT line_id, id AS order_id, l.channel_ref AS line_ref, o.channel_ref AS order_ref,
        translate(trim(line_ref, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a,
        translate(trim(order_ref, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b,
        (statement_date - business_date)::INT AS day_gap
    FROM (FROM channel_statement ANTI JOIN payment_order USING (channel_ref)) l
        JOIN (FROM ({SCAN_ORDERS_SQL}) ANTI JOIN channel_statement USING (channel_ref)) o USING (amount, currency)
    WHERE abs(statement_date - business_date) <= 1
)
SELECT line_id, order_id, line_ref, order_ref, (a <> b)::INT AS edit_distance, day_gap
FROM same_money
WHERE list_bool_or([
    left(a, n) = left(b, n)
        AND (substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2)) OR substr(a, n + 1) = substr(b, n + 2))
    FOR n IN range(length(a) + 1)
])
"""

AMOUNT_BASED_MATCHING_SQL = f"""
WITH RECURSIVE rounds AS (
    SELECT -1 AS day_gap, true AS is_order, id AS row_id, created_at, business_date AS day, amount, currency,
        NULL::BIGINT AS partner_id
    FROM ({SCAN_ORDERS_SQL}) ANTI JOIN channel_statement USING (channel_ref)
    WHERE status = 'SUCCESS'
    UNION ALL
    SELECT -1, false, line_id, NULL, statement_date, amount, currency, NULL
    FROM channel_statement ANTI JOIN payment_order USING (channel_ref)
    WHERE status = 'SUCCESS'
    UNION ALL
    SELECT day_gap + 1, is_order, row_id, created_at, day, amount, currency,
        coalesce(lag(row_id) OVER couple, lead(row_id) OVER couple)
    FROM (
        SELECT *, if(is_order, day, day - (day_gap + 1)) AS order_day,
            row_number() OVER (PARTITION BY is_order, amount, currency, day ORDER BY created_at, row_id) AS turn
        FROM rounds
        WHERE partner_id IS NULL AND day_gap < 3
    )
    WINDOW couple AS (PARTITION BY amount, currency, order_day, turn ORDER BY is_order)
)
SELECT partner_id AS line_id, row_id AS order_id, day AS business_date, amount, currency, day_gap
FROM rounds
WHERE is_order AND partner_id IS NOT NULL
"""

LINKED_PAYMENT_CASES_SQL = """
WITH RECURSIVE links AS (
    FROM (SELECT order_no, channel_ref FROM payment_order UNION SELECT order_no, channel_ref FROM status_event)
    WHERE order_no IS NOT NULL AND channel_ref IS NOT NULL
), anchored AS (
    SELECT order_no, min(order_no) OVER (PARTITION BY channel_ref) AS anchor FROM links
), neighbours AS (
    SELECT order_no AS here, anchor AS there FROM anchored UNION SELECT anchor, order_no FROM anchored
), reached AS (
    SELECT here AS origin, here AS order_no FROM neighbours GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN neighbours ON order_no = here WHERE there > origin
), members AS (
    SELECT order_no, min(origin) AS case_id FROM reached GROUP BY order_no
), cases AS (
    SELECT case_id, count(DISTINCT order_no) AS order_count, count(DISTINCT channel_ref) AS ref_count
    FROM members JOIN links USING (order_no)
    GROUP BY case_id
)
SELECT order_no, case_id, order_count, ref_count FROM members JOIN cases USING (case_id) WHERE order_count > 1
"""
