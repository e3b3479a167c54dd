"""DuckDB reference queries for the ``statements`` jobs, using the default time zone."""

from tallyhouse.plans.reconciliation_sql import (
    DAILY_RECONCILIATION_SQL,
    MATCH_ITEMS_SQL,
    REPORT_ITEMS_SQL,
)

READ_STATEMENTS_SQL = r"""
WITH lines AS (
    SELECT feed_id, file_name LIKE '%.jsonl' AS is_json, regexp_replace(raw_line, '\r$', '') AS line
    FROM statement_feed
    WHERE line NOT IN ('', 'line_id,channel_ref,amount,currency,status,statement_date')
), cut AS (
    SELECT feed_id, CASE
        WHEN is_json AND json_valid(line) AND regexp_matches(line, '^\s*\{') THEN json_extract_string(
            regexp_replace(line, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g'),
            ['$.line_id', '$.channel_ref', '$.amount', '$.currency', '$.status', '$.statement_date'])
        WHEN NOT is_json AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM lines
), judged AS (
    SELECT feed_id, [coalesce(field, '') FOR field IN fields] AS f, CASE
        WHEN fields IS NULL THEN 'MALFORMED'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'LINE_ID'
        WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,15}(\.[0-9]{1,4})?') THEN 'AMOUNT'
        WHEN NOT regexp_full_match(f[4], '[A-Z]{3}') THEN 'CURRENCY'
        WHEN f[5] NOT IN ('SUCCESS', 'FAILED') THEN 'STATUS'
        WHEN length(f[6]) <> 10 OR try_cast(f[6] AS DATE)::VARCHAR IS DISTINCT FROM f[6] THEN 'DATE'
        END AS problem, if(problem IS NULL, f, NULL) AS good
    FROM cut
)
SELECT feed_id, good[1]::BIGINT AS line_id, nullif(good[2], '') AS channel_ref, good[3]::DECIMAL(19, 4) AS amount,
    good[4] AS currency, good[5] AS status, good[6]::DATE AS statement_date, problem
FROM judged
"""

MERGE_STATEMENT_LINES_SQL = f"""
SELECT line_id, channel_ref, amount, currency, status, statement_date, delivered_at,
    CASE WHEN feed_id IS NULL THEN 'KEPT'
        WHEN line_id IN (SELECT line_id FROM channel_statement) THEN 'REPLACED' ELSE 'INSERTED' END AS merge_action
FROM (
    FROM channel_statement
    UNION ALL BY NAME
    FROM ({READ_STATEMENTS_SQL}) JOIN statement_feed USING (feed_id) WHERE problem IS NULL
)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY delivered_at DESC, feed_id DESC NULLS FIRST) = 1
"""

RECONCILE_STATEMENT_FILES_SQL = f"""
WITH items AS (WITH local_side AS (FROM payment_order), channel_side AS ({MERGE_STATEMENT_LINES_SQL}) {MATCH_ITEMS_SQL})
SELECT coalesce(a.business_date, b.business_date) AS business_date,
    coalesce(a.local_currency, b.local_currency) AS local_currency,
    coalesce(a.channel_currency, b.channel_currency) AS channel_currency, coalesce(a.result, b.result) AS result,
    coalesce(a.item_count, 0) AS previous_count, coalesce(b.item_count, 0) AS item_count, b.local_total,
    b.channel_total, b.difference
FROM ({DAILY_RECONCILIATION_SQL}) a FULL JOIN ({REPORT_ITEMS_SQL}) b
    ON a.business_date = b.business_date AND a.result = b.result
    AND a.local_currency IS NOT DISTINCT FROM b.local_currency
    AND a.channel_currency IS NOT DISTINCT FROM b.channel_currency
"""
