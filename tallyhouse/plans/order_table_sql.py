"""DuckDB SQL reference queries for the ``order_table`` jobs, using their default parameters."""

SCAN_ORDERS_SQL = "SELECT *, (created_at AT TIME ZONE 'America/Toronto')::DATE AS business_date FROM payment_order"

ORDERS_FOR_DAY_SQL = f"""
{SCAN_ORDERS_SQL}
WHERE created_at >= TIMESTAMPTZ '2024-03-10 05:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-11 04:00:00+00'
"""

MERCHANT_ORDERS_SQL = (
    "SELECT * FROM payment_order WHERE merchant_id IN ('M-LOADTEST', 'M-WARMUP')"
)

DELETE_MERCHANTS_SQL = (
    f"{SCAN_ORDERS_SQL} WHERE merchant_id NOT IN ('M-LOADTEST', 'M-WARMUP')"
)

LOOKUP_ORDER_SQL = f"""
{SCAN_ORDERS_SQL}
WHERE order_no IN (
    SELECT unnest([arg_min(order_no, id), arg_max(order_no, id), arg_min(order_no, id) || ' ', 'PO_unknown'])
    FROM payment_order
)
"""

FIND_BY_ORDER_NO_SQL = """
SELECT o.*, count(*) AS lookups FROM payment_order o JOIN order_lookup l ON o.order_no = l.order_no GROUP BY ALL
"""

CHECKED_STAGED_ORDERS_SQL = """
SELECT *, list_distinct([
    if(id IS NULL, ['id', 'NOT_NULL'], NULL),
    if(order_no IS NULL, ['order_no', 'NOT_NULL'], NULL),
    if(merchant_id IS NULL, ['merchant_id', 'NOT_NULL'], NULL),
    if(amount IS NULL, ['amount', 'NOT_NULL'], NULL),
    if(currency IS NULL, ['currency', 'NOT_NULL'], NULL),
    if(status IS NULL, ['status', 'NOT_NULL'], NULL),
    if(created_at IS NULL, ['created_at', 'NOT_NULL'], NULL),
    if(updated_at IS NULL, ['updated_at', 'NOT_NULL'], NULL),
    if(length(order_no) > 64, ['order_no', 'TOO_LONG'], NULL),
    if(length(merchant_id) > 64, ['merchant_id', 'TOO_LONG'], NULL),
    if(length(currency) > 3, ['currency', 'TOO_LONG'], NULL),
    if(length(status) > 16, ['status', 'TOO_LONG'], NULL),
    if(length(channel_ref) > 64, ['channel_ref', 'TOO_LONG'], NULL),
    if(amount <= 0, ['amount', 'CHECK'], NULL),
    if(NOT regexp_full_match(currency, '[A-Z]{3}'), ['currency', 'CHECK'], NULL),
    if(status NOT IN ('INIT', 'PROCESSING', 'SUCCESS', 'FAILED'), ['status', 'CHECK'], NULL)
]) AS broken
FROM staged_order
"""

VALID_STAGED_ORDERS_SQL = f"SELECT DISTINCT * EXCLUDE (broken) FROM ({CHECKED_STAGED_ORDERS_SQL}) WHERE len(broken) = 0"

CHECKED_FIRST_LOAD_SQL = f"""
SELECT *, if(outcome = 'LOADED', (created_at AT TIME ZONE 'America/Toronto')::DATE, NULL) AS business_date
FROM (
    SELECT * EXCLUDE (valid),
        CASE WHEN NOT valid THEN 'INVALID'
            WHEN count(*) OVER (PARTITION BY valid, id) > 1 THEN 'DUPLICATE_ID'
            WHEN count(*) OVER (PARTITION BY valid, order_no) > 1 THEN 'DUPLICATE_ORDER_NO'
            ELSE 'LOADED' END AS outcome
    FROM (
        SELECT * EXCLUDE (broken), len(broken) = 0 AS valid, count(*) AS copies
        FROM ({CHECKED_STAGED_ORDERS_SQL})
        GROUP BY ALL
    )
)
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT id, order_no, violation[1] AS column_name, violation[2] AS rule_name, count(*) AS row_count
FROM (SELECT id, order_no, unnest(broken) AS violation FROM ({CHECKED_STAGED_ORDERS_SQL}))
GROUP BY ALL
"""

DUPLICATE_KEYS_SQL = """
SELECT * FROM (
    SELECT 'id' AS key_name, id::VARCHAR AS key_value, count(*) AS staged_rows, count(DISTINCT s) AS distinct_rows,
        id IN (SELECT id FROM payment_order) AS already_stored
    FROM staged_order s GROUP BY id
    UNION ALL
    SELECT 'order_no', order_no, count(*), count(DISTINCT s), order_no IN (SELECT order_no FROM payment_order)
    FROM staged_order s GROUP BY order_no
)
WHERE key_value IS NOT NULL AND (staged_rows > 1 OR already_stored)
"""

IMMUTABLE_CHANGES_SQL = """
WITH cells AS (
    SELECT is_staged, id, unnest(['order_no', 'merchant_id', 'amount', 'currency', 'created_at']) AS column_name,
        unnest([order_no, merchant_id, amount::VARCHAR, currency,
            strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')]) AS cell
    FROM (SELECT *, false AS is_staged FROM payment_order UNION ALL SELECT *, true FROM staged_order)
)
SELECT DISTINCT id, column_name, kept.cell AS before_value, staged.cell AS after_value
FROM cells kept JOIN cells staged USING (id, column_name)
WHERE staged.is_staged AND NOT kept.is_staged AND kept.cell IS DISTINCT FROM staged.cell
"""

APPEND_ORDERS_SQL = f"""
WITH appended AS (
    SELECT * FROM ({VALID_STAGED_ORDERS_SQL})
    WHERE id NOT IN (SELECT id FROM payment_order) AND order_no NOT IN (SELECT order_no FROM payment_order)
    QUALIFY count(*) OVER (PARTITION BY id) = 1 AND count(*) OVER (PARTITION BY order_no) = 1
)
SELECT * EXCLUDE (is_new), (created_at AT TIME ZONE 'America/Toronto')::DATE AS business_date, is_new
FROM (SELECT *, false AS is_new FROM payment_order UNION ALL SELECT *, true FROM appended)
"""

ORDER_NUMBER_INDEX_SQL = f"""
SELECT order_no, id, business_date FROM ({APPEND_ORDERS_SQL}) WHERE merchant_id NOT IN ('M-LOADTEST', 'M-WARMUP')
"""

UPSERT_ORDERS_SQL = f"""
WITH candidates AS (
    SELECT * FROM ({VALID_STAGED_ORDERS_SQL})
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id) AND count(*) OVER (PARTITION BY id, updated_at) = 1
), updated AS (
    SELECT c.* FROM candidates c JOIN payment_order o USING (id, order_no, merchant_id, amount, currency, created_at)
    WHERE c.updated_at > o.updated_at
), inserted AS (
    SELECT * FROM candidates
    WHERE id NOT IN (SELECT id FROM payment_order) AND order_no NOT IN (SELECT order_no FROM payment_order)
    QUALIFY count(*) OVER (PARTITION BY order_no) = 1
)
SELECT *, 'KEPT' AS merge_action FROM payment_order ANTI JOIN updated USING (id)
UNION ALL SELECT *, 'UPDATED' FROM updated
UNION ALL SELECT *, 'INSERTED' FROM inserted
"""
