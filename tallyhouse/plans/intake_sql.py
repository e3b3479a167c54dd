"""DuckDB SQL equivalents of the ``intake`` queries, assuming the default time zone and an empty secret."""

from tallyhouse.plans.validation_sql import ACCEPTED_REQUESTS_SQL

RESPONSE_JSON_SQL = """
'{"orderNo":' || to_json(order_no) || ',"merchantId":' || to_json(merchant_id) || ',"amount":' || amount
    || ',"currency":' || to_json(currency) || ',"status":' || to_json(status)
    || ',"createdAt":"' || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"}'
"""

CREATE_ORDERS_SQL = f"""
SELECT request_id, idempotency_key,
    (SELECT coalesce(max(id), 0) FROM payment_order) + row_number() OVER (ORDER BY received_at, request_id) AS id,
    order_no, merchant_id, amount, currency, 'INIT' AS status, NULL::VARCHAR AS channel_ref, received_at AS created_at,
    received_at AS updated_at, (received_at AT TIME ZONE 'America/Toronto')::DATE AS business_date
FROM ({ACCEPTED_REQUESTS_SQL})
"""

ORDER_INTAKE_SQL = f"SELECT * EXCLUDE (idempotency_key) FROM ({CREATE_ORDERS_SQL})"

ASSIGN_IDS_SQL = (
    f"SELECT request_id, created_at AS received_at, id FROM ({CREATE_ORDERS_SQL})"
)

ASSIGN_ORDER_NUMBERS_SQL = f"SELECT request_id, order_no FROM ({ACCEPTED_REQUESTS_SQL})"

NEW_PAYMENTS_SQL = f"""
SELECT * FROM ({ACCEPTED_REQUESTS_SQL}) ANTI JOIN idempotency_record USING (idempotency_key)
QUALIFY idempotency_key IS NULL OR row_number() OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id) = 1
"""

IDEMPOTENT_ORDER_INTAKE_SQL = f"""
SELECT request_id, idempotency_key, if(idempotency_key IS NULL, NULL, request_hash) AS request_hash,
    (SELECT coalesce(max(id), 0) FROM payment_order) + row_number() OVER (ORDER BY received_at, request_id) AS id,
    order_no, merchant_id, amount, currency, 'INIT' AS status, received_at AS created_at,
    (received_at AT TIME ZONE 'America/Toronto')::DATE AS business_date
FROM ({NEW_PAYMENTS_SQL})
"""

ORDER_RESPONSES_SQL = """
SELECT order_no AS orderNo, merchant_id AS merchantId, amount, currency, status, created_at AS createdAt
FROM payment_order
"""

EXPORT_RESPONSES_SQL = (
    f"SELECT order_no, {RESPONSE_JSON_SQL} AS response_json FROM payment_order"
)
