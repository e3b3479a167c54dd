"""Explicit schemas for all tables. Schema inference is not used."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Monetary amounts are decimals, never floats. Totals use the maximum precision to avoid overflow.
MONEY_TYPE = DecimalType(19, 4)
MONEY_TOTAL_TYPE = DecimalType(38, 4)

REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("idempotency_key", StringType()),
        StructField("body", StringType()),
        StructField("received_at", TimestampType()),
        StructField("completed_at", TimestampType()),
    ]
)

ORDER = StructType(
    [
        StructField("id", LongType()),
        StructField("order_no", StringType()),
        StructField("merchant_id", StringType()),
        StructField("amount", MONEY_TYPE),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("channel_ref", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Lineage from the request that created the order; all null for imported orders. Parquet has no multi-table
# transactions, so an order created with an idempotency key embeds its ledger record in the same row.
LINEAGE_FIELDS = [
    StructField("request_id", LongType()),
    StructField("idempotency_key", StringType()),
    StructField("request_hash", StringType()),
    StructField("response_body", StringType()),
    StructField("completed_at", TimestampType()),
]

STORED_ORDER_SCHEMA = StructType(
    [*ORDER.fields, *LINEAGE_FIELDS, StructField("business_date", DateType())]
)

LEDGER_RECORD_SCHEMA = StructType(
    [
        StructField("idempotency_key", StringType()),
        StructField("request_hash", StringType()),
        StructField("request_id", LongType()),
        StructField("order_no", StringType()),
        StructField("response_body", StringType()),
        StructField("received_at", TimestampType()),
        StructField("completed_at", TimestampType()),
    ]
)

STATUS_EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("order_no", StringType()),
        StructField("to_status", StringType()),
        StructField("channel_ref", StringType()),
        StructField("event_at", TimestampType()),
    ]
)

STATEMENT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("channel_ref", StringType()),
        StructField("amount", MONEY_TYPE),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("statement_date", DateType()),
        StructField("delivered_at", TimestampType()),
    ]
)

FEED_LINE_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("file_name", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("raw_line", StringType()),
    ]
)

ORDER_LOOKUP_SCHEMA = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("order_no", StringType()),
        StructField("asked_at", TimestampType()),
    ]
)

LOG_ENTRY_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("phase", StringType()),
        StructField("http_status", IntegerType()),
        StructField("duration_ms", DoubleType()),
        StructField("logged_at", TimestampType()),
        StructField("run_id", StringType()),
    ]
)

METRIC_LINE_SCHEMA = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("run_id", StringType()),
        StructField("raw_line", StringType()),
    ]
)

# A reconciliation item: an order, a statement line or a matched pair, with its classification.
ITEM_SCHEMA = StructType(
    [
        StructField("business_date", DateType()),
        StructField("channel_ref", StringType()),
        StructField("order_id", LongType()),
        StructField("line_id", LongType()),
        StructField("local_amount", MONEY_TYPE),
        StructField("local_currency", StringType()),
        StructField("local_status", StringType()),
        StructField("channel_amount", MONEY_TYPE),
        StructField("channel_currency", StringType()),
        StructField("channel_status", StringType()),
        StructField("result", StringType()),
        StructField("difference", MONEY_TOTAL_TYPE),
    ]
)

# A nightly report item, with the line's statement date and flags for how that run changed the order.
NIGHTLY_ITEM_SCHEMA = StructType(
    [
        *ITEM_SCHEMA.fields,
        StructField("statement_date", DateType()),
        StructField("is_new", BooleanType()),
        StructField("has_advanced", BooleanType()),
    ]
)

DAILY_REPORT_SCHEMA = StructType(
    [
        StructField("business_date", DateType()),
        StructField("local_currency", StringType()),
        StructField("channel_currency", StringType()),
        StructField("result", StringType()),
        StructField("item_count", LongType()),
        StructField("local_total", MONEY_TOTAL_TYPE),
        StructField("channel_total", MONEY_TOTAL_TYPE),
        StructField("difference", MONEY_TOTAL_TYPE),
    ]
)
