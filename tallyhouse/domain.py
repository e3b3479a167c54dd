"""Domain constants and limits for the payment service."""

# Default time zone for business dates. Jobs can override it.
BUSINESS_ZONE = "America/Toronto"

# Order statuses.
OPEN_STATUSES = ["INIT", "PROCESSING"]
FINAL_STATUSES = ["SUCCESS", "FAILED"]
ORDER_STATUSES = OPEN_STATUSES + FINAL_STATUSES

# Currency code regex. Unlike $, the \z anchor rejects a trailing newline.
CURRENCY_FORMAT = r"\A[A-Z]{3}\z"

# Maximum string length for each column of the order table.
MAX_LENGTHS = {
    "order_no": 64,
    "merchant_id": 64,
    "currency": 3,
    "status": 16,
    "channel_ref": 64,
}

# Merchant ids that load tests use for retry-storm and warm-up traffic.
LOAD_TEST_MERCHANT = "M-LOADTEST"
WARMUP_MERCHANT = "M-WARMUP"
TEST_MERCHANTS = (LOAD_TEST_MERCHANT, WARMUP_MERCHANT)

# HTTP status codes for each outcome of a valid request, and for an invalid request.
OUTCOME_STATUSES = {
    "CREATED": 201,
    "REPLAYED": 200,
    "IN_PROGRESS": 409,
    "KEY_REUSED": 422,
}
REJECTED_STATUS = 400

# SLOs: the HTTP status range that counts as success, and exclusive upper limits on failure rate and p99 latency.
SUCCESS_STATUS_RANGE = (200, 399)
FAILURE_RATE_LIMIT = 0.01
P99_LIMIT_MS = 60_000
