"""Tests for request body parsing and validation. All bodies, including the malformed ones, are synthetic."""

import json
import random
import re
from decimal import Decimal

from tallyhouse.plans.validation import (
    check_requests,
    parse_request_bodies,
    split_requests,
)
from tests.support import body, make_request, collect_sorted_rows, write_rows

UNQUOTED_BODY_TEMPLATE = '{"merchantId":"M-1","amount":%s,"currency":"CAD"}'

ERRORS_BY_BODY = {
    body(): "",
    body(amount="0.0001"): "",
    body(amount="1E+2"): "",
    body(amount="+.5"): "",
    body(amount="5."): "",
    body(amount="0.000001e2"): "",
    body(amount="999999999999999.9999"): "",
    body(amount="0" * 50 + "1"): "",
    UNQUOTED_BODY_TEMPLATE % "10.00000": "",
    body("M" * 64): "",
    body("🛒" * 32): "",
    body("\N{NO-BREAK SPACE}"): "",
    body(currency="ZZZ"): "",
    f" {body()}\n": "",
    body(amount="10.00005"): "AMOUNT_DIGITS",
    body(amount="10.00000"): "AMOUNT_DIGITS",
    body(amount="0.00004"): "AMOUNT_DIGITS",
    body(amount="1000000000000000.0"): "AMOUNT_DIGITS",
    body(amount="1e15"): "AMOUNT_DIGITS",
    body(amount="1e99999999999999"): "AMOUNT_DIGITS",
    body(amount="1e2147483647"): "AMOUNT_DIGITS",
    body(amount="1e-99999999"): "AMOUNT_DIGITS",
    UNQUOTED_BODY_TEMPLATE % ("9" * 50): "AMOUNT_DIGITS",
    body(amount="0.00"): "AMOUNT_NOT_POSITIVE",
    body(amount="0e99"): "AMOUNT_NOT_POSITIVE",
    body(amount="-1"): "AMOUNT_NOT_POSITIVE",
    body(amount="-1e15"): "AMOUNT_DIGITS,AMOUNT_NOT_POSITIVE",
    UNQUOTED_BODY_TEMPLATE % "null": "AMOUNT_NULL",
    body(""): "MERCHANT_BLANK",
    body(" \\t"): "MERCHANT_BLANK",
    body("M" * 65): "MERCHANT_TOO_LONG",
    body("🛒" * 33): "MERCHANT_TOO_LONG",
    body(" " * 65): "MERCHANT_BLANK,MERCHANT_TOO_LONG",
    body(currency="cad"): "CURRENCY_FORMAT",
    body(currency="CAD "): "CURRENCY_FORMAT",
    body(currency="CAD\\n"): "CURRENCY_FORMAT",
    body(currency=""): "CURRENCY_BLANK,CURRENCY_FORMAT",
    '{"MerchantID":"M-1","tip":{"amount":"1"}}': "AMOUNT_NULL,CURRENCY_BLANK,MERCHANT_BLANK",
    None: "MALFORMED",
    "": "MALFORMED",
    "null": "MALFORMED",
    body()[:-1]: "MALFORMED",
    body() + "x": "MALFORMED",
    body() + "]": "MALFORMED",
    f"{body()},{body()}": "MALFORMED",
    f"[{body()}]": "MALFORMED",
    body().replace('"', "'"): "MALFORMED",
    body(amount="abc"): "MALFORMED",
    body(amount=" 1"): "MALFORMED",
    body(amount="١"): "MALFORMED",
    body(amount="."): "MALFORMED",
    UNQUOTED_BODY_TEMPLATE % "1e2": "MALFORMED",
    UNQUOTED_BODY_TEMPLATE % "true": "MALFORMED",
    UNQUOTED_BODY_TEMPLATE % '{"a":1}': "MALFORMED",
    UNQUOTED_BODY_TEMPLATE % '1,"amount":1': "MALFORMED",
    UNQUOTED_BODY_TEMPLATE % '1,"tip":{"a":1,"a":2}': "MALFORMED",
    '{"merchantId":1,"amount":"1","currency":"CAD"}': "MALFORMED",
}


def test_returns_expected_error_codes_for_each_body(spark):
    bodies_df = spark.createDataFrame(
        [(text,) for text in ERRORS_BY_BODY], "sent string"
    )
    checked_df = check_requests(bodies_df.withColumn("body", bodies_df.sent))
    assert dict(collect_sorted_rows(checked_df, "sent", "errors")) == ERRORS_BY_BODY


def test_preserves_unquoted_amount_precision(spark):
    bodies_df = spark.createDataFrame(
        [(UNQUOTED_BODY_TEMPLATE % "999999999999999.9999",)], "body string"
    )
    assert check_requests(bodies_df).first().amount == Decimal("999999999999999.9999")


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def reference_parse_body(text: str) -> tuple | None:
    """Return (merchant ID, amount text, currency) using Python's strict JSON parser, or None if malformed."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    try:
        document = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
        )
        merchant_id, amount, currency = (
            document.get(key) for key in ("merchantId", "amount", "currency")
        )
    except (ValueError, AttributeError):
        return None
    if isinstance(amount, RawJsonNumber) and "e" not in amount.lower():
        amount = amount.rstrip("0").rstrip(".") if "." in amount else str(amount)
    if any(
        type(value) not in (str, type(None))
        for value in (merchant_id, amount, currency)
    ):
        return None
    if amount is not None and not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", amount
    ):
        return None
    return merchant_id, amount, currency


def test_matches_reference_parser_on_fuzzed_bodies(spark):
    rng = random.Random(3)
    nested_body = (
        '{"x": [1, {"amount": 2}], "amount": -0.10 , "merchantId": "\\"1, 2\\\\"}'
    )
    seed_bodies = [body(), UNQUOTED_BODY_TEMPLATE % "120.500", nested_body]
    fuzzed_bodies = set()
    while len(fuzzed_bodies) < 5000:
        text = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\.-+e01 \né'])
                + text[offset + rng.randint(0, 1) :]
            )
        fuzzed_bodies.add(text)

    for row in parse_request_bodies(
        spark.createDataFrame([(text,) for text in fuzzed_bodies], "body string")
    ).collect():
        actual = (
            None if row.malformed else (row.merchant_id, row.amount_text, row.currency)
        )
        assert actual == reference_parse_body(row.body), row.body


def test_split_deduplicates_rejected_requests_and_preserves_body(spark, tmp_path):
    invalid_request = make_request(2, body=body(currency="cad"))
    split_requests(
        spark,
        write_rows(
            tmp_path / "requests",
            "payment_request",
            [make_request(1), invalid_request, invalid_request],
        ),
        str(tmp_path),
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/accepted"), "request_id", "amount"
    ) == [(1, 10)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "body", "errors"
    ) == [(invalid_request["body"], "CURRENCY_FORMAT")]
