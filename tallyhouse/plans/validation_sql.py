"""DuckDB reference queries for the ``validation`` jobs."""

PARSED_REQUESTS_SQL = r"""
WITH objects AS (
    SELECT DISTINCT request_id, body AS document
    FROM payment_request
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
        -- DuckDB alone would forgive trailing commas, NaN and Infinity.
        AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
), repeating AS (
    SELECT request_id FROM objects, json_tree(document) GROUP BY request_id HAVING count(*) > count(DISTINCT fullkey)
), members AS (
    SELECT request_id,
        document ->> '$.merchantId' AS merchant_id,
        document ->> '$.currency' AS currency,
        regexp_replace(document, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g') ->> '$.amount' AS written,
        coalesce(json_type(document, '$.merchantId'), 'NULL') AS merchant_type,
        coalesce(json_type(document, '$.currency'), 'NULL') AS currency_type,
        coalesce(json_type(document, '$.amount'), 'NULL') AS amount_type
    FROM objects ANTI JOIN repeating USING (request_id)
), well_formed AS (
    SELECT request_id, merchant_id, currency,
        if(amount_type <> 'VARCHAR' AND written LIKE '%.%', rtrim(rtrim(written, '0'), '.'), written) AS amount_text
    FROM members
    WHERE merchant_type IN ('VARCHAR', 'NULL') AND currency_type IN ('VARCHAR', 'NULL')
        AND CASE amount_type
            WHEN 'NULL' THEN true
            WHEN 'VARCHAR' THEN regexp_full_match(written, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            ELSE regexp_full_match(written, '-?[0-9.]+') END
)
SELECT r.request_id, idempotency_key, merchant_id, amount_text, currency, w.request_id IS NULL AS malformed,
    received_at, completed_at
FROM (SELECT DISTINCT * FROM payment_request) r LEFT JOIN well_formed w ON r.request_id = w.request_id
"""

CHECKED_REQUESTS_SQL = rf"""
WITH numerals AS (
    SELECT *, regexp_extract(amount_text, '^([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)', ['sign', 'whole', 'part', 'exp']) AS n
    FROM ({PARSED_REQUESTS_SQL})
), measured AS (
    SELECT *, length(ltrim(n.whole || n.part, '0')) AS digits,
        length(n.part) - coalesce(try_cast(n.exp AS DOUBLE), 0) AS scale
    FROM numerals
), judged AS (
    SELECT * EXCLUDE (n, digits, scale), if(malformed, 'MALFORMED', concat_ws(',',
        if(scale > 4 OR (digits > 0 AND digits - scale > 15), 'AMOUNT_DIGITS', NULL),
        if(n.sign = '-' OR digits = 0, 'AMOUNT_NOT_POSITIVE', NULL),
        if(amount_text IS NULL, 'AMOUNT_NULL', NULL),
        if(regexp_matches(currency, '[^\x00-\x20]'), NULL, 'CURRENCY_BLANK'),
        if(NOT regexp_full_match(currency, '[A-Z][A-Z][A-Z]'), 'CURRENCY_FORMAT', NULL),
        if(regexp_matches(merchant_id, '[^\x00-\x20]'), NULL, 'MERCHANT_BLANK'),
        if(length(regexp_replace(merchant_id, '[^\x00-\x{{FFFF}}]', '..', 'g')) > 64, 'MERCHANT_TOO_LONG', NULL)
    )) AS errors
    FROM measured
)
SELECT *, errors = '' AS accepted, try_cast(amount_text AS DECIMAL(19, 4)) AS amount FROM judged
"""

ACCEPTED_REQUESTS_SQL = f"""
SELECT request_id, idempotency_key, merchant_id, amount, currency, received_at, completed_at,
    sha256(merchant_id || '|' || amount || '|' || currency) AS request_hash,
    'PO_' || left(sha256('trial|' || request_id || '|' || epoch_us(received_at)), 32) AS order_no
FROM ({CHECKED_REQUESTS_SQL})
WHERE accepted
"""

REQUEST_ERRORS_SQL = f"""
SELECT *, unnest(string_split(errors, ',')) AS error_code FROM ({CHECKED_REQUESTS_SQL}) WHERE NOT accepted
"""

INGEST_REQUESTS_SQL = f"SELECT * EXCLUDE (completed_at) FROM ({PARSED_REQUESTS_SQL})"

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, accepted, errors, if(accepted, merchant_id, NULL) AS merchant_id,
    if(accepted, amount, NULL) AS amount, if(accepted, currency, NULL) AS currency
FROM ({CHECKED_REQUESTS_SQL})
"""

INVALID_MERCHANTS_SQL = f"""
SELECT request_id, merchant_id, error_code FROM ({REQUEST_ERRORS_SQL}) WHERE error_code LIKE 'MERCHANT%'
"""

NON_POSITIVE_AMOUNTS_SQL = f"""
SELECT request_id, merchant_id, amount_text, error_code
FROM ({REQUEST_ERRORS_SQL})
WHERE error_code IN ('AMOUNT_NULL', 'AMOUNT_NOT_POSITIVE')
"""

IMPRECISE_AMOUNTS_SQL = f"""
SELECT request_id, merchant_id, amount_text, error_code FROM ({REQUEST_ERRORS_SQL}) WHERE error_code = 'AMOUNT_DIGITS'
"""

INVALID_CURRENCIES_SQL = f"""
SELECT request_id, merchant_id, currency, error_code FROM ({REQUEST_ERRORS_SQL}) WHERE error_code LIKE 'CURRENCY%'
"""

REJECTION_REPORT_SQL = f"""
WITH requests AS (
    SELECT if(errors LIKE '%MERCHANT%', NULL, merchant_id) AS merchant, errors, received_at,
        count(*) OVER (PARTITION BY merchant) AS merchant_requests
    FROM ({CHECKED_REQUESTS_SQL})
)
SELECT merchant AS merchant_id, error_code, count(*) AS rejected, merchant_requests,
    count(*) / merchant_requests AS rejection_rate, min(received_at) AS first_at, max(received_at) AS last_at
FROM (SELECT *, unnest(string_split(errors, ',')) AS error_code FROM requests WHERE errors <> '')
GROUP BY merchant, error_code, merchant_requests
"""
