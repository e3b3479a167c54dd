"""Definitions shared by all jobs: business dates, order numbers, payload hashes and the response body."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60

# Writer options for timestamps like 2024-03-01T09:05:00.000000Z. Spark's default format truncates microseconds.
UTC_TEXT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# Secret for order numbers in previews and dry runs. These order numbers are never returned to clients.
DEFAULT_SECRET = "trial"

# Maps public response fields to order columns. No other columns are exposed.
RESPONSE_FIELDS = {
    "orderNo": "order_no",
    "merchantId": "merchant_id",
    "amount": "amount",
    "currency": "currency",
    "status": "status",
    "createdAt": "created_at",
}


def business_date(timestamp: Column | str, timezone: Column | str) -> Column:
    """Return the calendar date of a timestamp in the given time zone. Local midnight belongs to the new day.

    Days are counted from the epoch because ``to_date`` would apply the session time zone on top of the given one.
    """
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, timezone))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def start_of_day(day: date, timezone: str, days_later: int = 0) -> Column:
    """Return the start timestamp of a business date as a constant, so filters on it push down to the Parquet scan."""
    epoch_days = (day - date(1970, 1, 1)).days + days_later
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.lit(epoch_days * SECONDS_PER_DAY)), timezone
    )


def is_within_dates(ts_col: str, dates: Collection[date], timezone: str) -> Column:
    """Check whether a timestamp falls on one of the business dates, using one range per run of consecutive dates."""
    days = sorted(set(dates))
    if not days:
        return F.lit(False)
    gaps = [
        index
        for index in range(1, len(days))
        if (days[index] - days[index - 1]).days > 1
    ]
    if gaps:
        middle = gaps[len(gaps) // 2]
        return is_within_dates(ts_col, days[:middle], timezone) | is_within_dates(
            ts_col, days[middle:], timezone
        )
    return (F.col(ts_col) >= start_of_day(days[0], timezone)) & (
        F.col(ts_col) < start_of_day(days[-1], timezone, 1)
    )


def order_number(secret: str) -> Column:
    """Generate a deterministic order number for each request: ``PO_`` followed by 32 hex digits.

    Unlike a random number, it is stable across task retries. It reveals nothing about the table size and cannot be
    predicted without the secret.
    """
    if not secret:
        raise ValueError("order numbers need a secret")
    digest = F.sha2(
        F.concat_ws("|", F.lit(secret), "request_id", F.unix_micros("received_at")), 256
    )
    return F.concat(F.lit("PO_"), F.substring(digest, 1, 32))


def payload_hash() -> Column:
    """Return the SHA-256 of ``merchant|amount|currency``. The amount is typed, so 12.5 and 12.50 hash the same."""
    return F.sha2(F.concat_ws("|", "merchant_id", "amount", "currency"), 256)


def response_json() -> Column:
    """Serialize each order's public response as single-line JSON."""
    fields = [F.col(column).alias(field) for field, column in RESPONSE_FIELDS.items()]
    return F.to_json(F.struct(*fields), UTC_TEXT_OPTIONS)
