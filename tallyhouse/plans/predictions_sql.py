"""DuckDB reference SQL for the actual outcomes that ``predictions`` predicts, using the default cutoff dates."""

from tallyhouse.plans.order_table_sql import DELETE_MERCHANTS_SQL

LATER_FAILURES_SQL = f"""
SELECT id, CASE status WHEN 'FAILED' THEN true WHEN 'SUCCESS' THEN false END AS failed
FROM ({DELETE_MERCHANTS_SQL})
WHERE business_date >= DATE '2024-03-22'
"""

LATER_UNCONFIRMED_ORDERS_SQL = f"""
SELECT id, NOT EXISTS (
    FROM channel_statement l
    WHERE l.status = 'SUCCESS' AND l.channel_ref = o.channel_ref AND l.amount = o.amount AND l.currency = o.currency
) AS unconfirmed
FROM ({DELETE_MERCHANTS_SQL}) o
WHERE business_date >= DATE '2024-03-22' AND status = 'SUCCESS' AND channel_ref IS NOT NULL
"""

FORECAST_WEEK_ORDERS_SQL = f"""
WITH orders AS ({DELETE_MERCHANTS_SQL}), week AS (
    SELECT DISTINCT currency, DATE '2024-03-25' + unnest([0, 1, 2, 3, 4, 5, 6]) AS business_date
    FROM orders
    WHERE orders.business_date < DATE '2024-03-25'
)
SELECT currency, business_date, count(id) AS actual_orders
FROM week LEFT JOIN orders USING (currency, business_date)
GROUP BY currency, business_date
"""
