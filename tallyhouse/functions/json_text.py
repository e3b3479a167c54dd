"""Strict JSON parsing that preserves numeric precision.

``from_json`` converts numbers through a double and accepts single quotes, duplicate keys and trailing text. That is
unsafe for payment data, so documents are parsed as variants instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regexes for JSON tokens: a string (capturing its content) and a number in value position.
STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
NUMBER_TOKEN = r"(?<=[:\[,\s])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"


def quote_numbers(text: Column | str) -> Column:
    """Quote every number in the JSON text so that it can be parsed as a string, exactly as written."""
    return F.regexp_replace(text, f"{STRING_TOKEN}|{NUMBER_TOKEN}", '"$1$2"')


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into a ``json`` struct column, using a DDL schema such as ``"id string, tags variant"``.

    The struct is null unless the text is exactly one valid JSON object with no duplicate keys at any depth.

    Spark's parser stops after the first value and ignores trailing text. To detect that, the text is wrapped in an
    array with its own hash as a sentinel second element, which the parser reaches only if the text ends cleanly.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed_df = df.withColumn(
        "sealed",
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
        ),
    )
    is_fully_parsed = F.try_variant_get("sealed", "$[1]", "string") == sentinel
    document = F.try_variant_get("sealed", "$[0]", f"struct<{schema}>")
    return parsed_df.withColumn("json", F.when(is_fully_parsed, document)).drop(
        "sealed"
    )
