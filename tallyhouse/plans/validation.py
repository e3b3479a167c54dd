"""Parse and validate captured create-order requests.

An invalid body never fails a job: it is flagged and quarantined. Values are never trimmed, case-folded or rounded,
because the payer must be charged exactly the requested amount or not at all.

The captured data contains duplicate rows. Jobs deduplicate after parsing, so that valid bodies are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import CURRENCY_FORMAT, MAX_LENGTHS
from tallyhouse.functions.json_text import quote_numbers, with_parsed_json
from tallyhouse.sources.schemas import MONEY_TYPE, REQUEST
from tallyhouse.sources.storage import new_work_dir, read_validated

# Allowed amount formats: any decimal literal in a string, or an unquoted JSON number without an exponent.
QUOTED_AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
UNQUOTED_AMOUNT_PATTERN = r"\A-?[0-9.]++\z"
TRAILING_ZEROS_PATTERN = r"(\.[0-9]*[1-9])0+\z|\.0+\z"

# The variant types of a JSON string and of JSON null.
STRING_OR_NULL_TYPES = ["STRING", "VOID"]

# A string is blank unless it contains a character above U+0020 (space).
NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Fast path for the most common body format. A match is always valid, so it skips costly JSON parsing and validation.
SIMPLE_BODY_PATTERN = r'\A\{"merchantId":"[\w-]{1,64}+","amount":"(?=[0.]*+[1-9])[0-9]{1,15}+\.[0-9]{1,4}+","currency":"[A-Z]{3}"\}\z'


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Add ``merchant_id``, ``amount_text``, ``currency``, ``malformed`` and the fast-path flag ``plain``.

    A malformed body yields null values. Missing or null fields are left to validation and do not count as malformed.
    """
    is_simple = F.col("plain")
    bodies = requests.withColumn("plain", F.col("body").rlike(SIMPLE_BODY_PATTERN))
    bodies = bodies.withColumn(
        "between_quotes", F.when(is_simple, F.split("body", '"'))
    )
    simple_values = F.array(
        F.get("between_quotes", 3),
        F.get("between_quotes", 7),
        F.get("between_quotes", 11),
    )

    body_schema = "merchantId variant, amount variant, currency variant"
    bodies = with_parsed_json(bodies, F.when(~is_simple, F.col("body")), body_schema)
    merchant = F.col("json.merchantId")
    amount = F.col("json.amount")
    currency = F.col("json.currency")

    # Parsing a number loses its formatting and possibly precision, so re-read unquoted amounts as strings.
    is_unquoted = F.col("unquoted")
    raw_amount = F.col("written")
    number_literal = F.get_json_object(quote_numbers("body"), "$.amount")
    bodies = bodies.withColumn(
        "unquoted", ~F.schema_of_variant(amount).isin(STRING_OR_NULL_TYPES)
    )
    bodies = bodies.withColumn(
        "written", F.when(is_unquoted, number_literal).otherwise(amount.cast("string"))
    )
    amount_text = F.when(
        is_unquoted, F.regexp_replace(raw_amount, TRAILING_ZEROS_PATTERN, "$1")
    ).otherwise(raw_amount)
    parsed_values = F.array(
        merchant.cast("string"), amount_text, currency.cast("string")
    )

    is_malformed = (
        F.col("json").isNull()
        | ~F.schema_of_variant(merchant).isin(STRING_OR_NULL_TYPES)
        | ~F.schema_of_variant(currency).isin(STRING_OR_NULL_TYPES)
        | ~F.when(is_unquoted, raw_amount.rlike(UNQUOTED_AMOUNT_PATTERN)).otherwise(
            raw_amount.rlike(QUOTED_AMOUNT_PATTERN)
        )
    )
    values = (
        F.when(is_simple, simple_values)
        .when(is_malformed, None)
        .otherwise(parsed_values)
    )

    # Exploding a single-element array stops the optimizer from inlining the whole parse into every downstream filter.
    return bodies.withColumn("values", F.explode(F.array(values))).select(
        *requests.columns,
        F.get("values", 0).alias("merchant_id"),
        F.get("values", 1).alias("amount_text"),
        F.get("values", 2).alias("currency"),
        F.isnull("values").alias("malformed"),
        "plain",
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate requests, adding ``accepted`` and ``errors`` (comma-separated codes in alphabetical order).

    Only accepted requests get a typed ``amount``, and only rejected ones keep their raw ``body``.
    """
    merchant = F.col("merchant_id")
    amount_text = F.col("amount_text")
    currency = F.col("currency")

    # JVM and JavaScript clients measure length in UTF-16 code units, so an emoji counts as two.
    merchant_length = F.octet_length(F.encode(merchant, "UTF-16BE")) / 2

    # Check precision and scale on the string. A cast would silently round an amount like 10.00005, and even
    # try_cast fails the whole job on an exponent like 1e2147483647.
    exponent = F.zeroifnull(
        F.regexp_substr(amount_text, F.lit("(?<=[eE]).+")).cast("double")
    )
    scale = F.length(F.regexp_extract(amount_text, r"\.([0-9]*)", 1)) - exponent
    significant_digits = F.length(
        F.regexp_replace(amount_text, r"\A[-+0.]+|\.|[eE].*", "")
    )
    is_too_large = (significant_digits > 0) & (
        significant_digits - scale > MONEY_TYPE.precision - MONEY_TYPE.scale
    )

    rules = {
        "AMOUNT_DIGITS": (scale > MONEY_TYPE.scale) | is_too_large,
        "AMOUNT_NOT_POSITIVE": ~amount_text.rlike(r"\A\+?[0.]*+[1-9]"),
        "AMOUNT_NULL": amount_text.isNull(),
        "CURRENCY_BLANK": currency.isNull() | ~currency.rlike(NON_BLANK_PATTERN),
        "CURRENCY_FORMAT": ~currency.rlike(CURRENCY_FORMAT),
        "MERCHANT_BLANK": merchant.isNull() | ~merchant.rlike(NON_BLANK_PATTERN),
        "MERCHANT_TOO_LONG": merchant_length > MAX_LENGTHS["merchant_id"],
    }
    violations = F.concat_ws(
        ",", *[F.when(is_violated, code) for code, is_violated in rules.items()]
    )
    errors = (
        F.when(F.col("plain"), "")
        .when(F.col("malformed"), "MALFORMED")
        .otherwise(violations)
    )
    return (
        parse_request_bodies(requests)
        # As in parse_request_bodies, the explode stops downstream filters from re-evaluating the rules.
        .withColumn("errors", F.explode(F.array(errors)))
        .withColumn("accepted", F.col("errors") == "")
        .withColumn("amount", F.when(F.col("accepted"), amount_text.cast(MONEY_TYPE)))
        .withColumn("body", F.when(~F.col("accepted"), F.col("body")))
        .drop("malformed", "plain")
    )


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant, amount string and currency from each raw request body, and flag malformed bodies."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    return (
        parse_request_bodies(requests)
        .select(
            "request_id",
            "idempotency_key",
            "merchant_id",
            "amount_text",
            "currency",
            "malformed",
            "received_at",
        )
        .distinct()
    )


def split_requests(spark: SparkSession, requests_path: str, output_dir: str) -> None:
    """Write valid requests to ``accepted`` with typed amounts, and the rest to ``rejected`` with body and errors."""
    requests = read_validated(spark, requests_path, REQUEST)
    validated = check_requests(requests).drop("amount_text").distinct().persist()

    accepted = validated.where(F.col("accepted")).drop("body", "errors", "accepted")
    accepted.write.mode("overwrite").parquet(f"{output_dir}/accepted")

    rejected = validated.where(~F.col("accepted")).select(*REQUEST.names, "errors")
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/rejected")
    validated.unpersist()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result: its typed values if accepted, or all its error codes if rejected."""
    work_dir = new_work_dir(spark)
    split_requests(spark, f"{data_dir}/payment_request.parquet", work_dir)

    accepted = spark.read.parquet(f"{work_dir}/accepted").withColumns(
        {"accepted": F.lit(True), "errors": F.lit("")}
    )
    rejected = spark.read.parquet(f"{work_dir}/rejected").withColumn(
        "accepted", F.lit(False)
    )
    results = accepted.unionByName(rejected, allowMissingColumns=True)
    return results.select(
        "request_id", "accepted", "errors", "merchant_id", "amount", "currency"
    )


def invalid_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose merchant ID is blank or too long, with the submitted value."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    return (
        check_requests(requests)
        .select(
            "request_id",
            "merchant_id",
            F.explode(F.split("errors", ",")).alias("error_code"),
        )
        .where(F.col("error_code").isin("MERCHANT_BLANK", "MERCHANT_TOO_LONG"))
        .distinct()
    )


def non_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests whose amount is missing, zero or negative, with the value that was sent."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    return (
        check_requests(requests)
        .select(
            "request_id",
            "merchant_id",
            "amount_text",
            F.explode(F.split("errors", ",")).alias("error_code"),
        )
        .where(F.col("error_code").isin("AMOUNT_NULL", "AMOUNT_NOT_POSITIVE"))
        .distinct()
    )


def imprecise_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose amount is too large or has too many decimal places, with the submitted value."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    return (
        check_requests(requests)
        .select(
            "request_id",
            "merchant_id",
            "amount_text",
            F.explode(F.split("errors", ",")).alias("error_code"),
        )
        .where(F.col("error_code") == "AMOUNT_DIGITS")
        .distinct()
    )


def invalid_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose currency is blank or not three uppercase letters, with the submitted value."""
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    return (
        check_requests(requests)
        .select(
            "request_id",
            "merchant_id",
            "currency",
            F.explode(F.split("errors", ",")).alias("error_code"),
        )
        .where(F.col("error_code").isin("CURRENCY_BLANK", "CURRENCY_FORMAT"))
        .distinct()
    )


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection count, rate and first and last occurrence per merchant and error code.

    Requests without a valid merchant are grouped under a null ``merchant_id``.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    valid_merchant_id = F.when(
        ~F.col("errors").contains("MERCHANT_"), F.col("merchant_id")
    )

    # Aggregating to one row per merchant and error combination keeps window partitions small, even for large merchants.
    error_counts = (
        check_requests(requests)
        .select(
            "request_id",
            valid_merchant_id.alias("merchant_id"),
            "errors",
            "received_at",
        )
        .distinct()
        .groupBy("merchant_id", "errors")
        .agg(
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn(
            "merchant_requests",
            F.sum("requests").over(Window.partitionBy("merchant_id")),
        )
    )
    return (
        error_counts.where(F.col("errors") != "")
        .withColumn("error_code", F.explode(F.split("errors", ",")))
        .groupBy("merchant_id", "error_code")
        .agg(
            F.sum("requests").alias("rejected"),
            F.max("merchant_requests").alias("merchant_requests"),
            (F.sum("requests") / F.max("merchant_requests")).alias("rejection_rate"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
