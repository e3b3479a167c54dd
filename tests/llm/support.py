"""Helpers for building small edge-case corpora and comparing results against DuckDB."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """block row doc document identity digest handle key root lines kept blank number position size spans
    label draw gram leaks lang_pred lang_score quality_score token_ids n_tokens n_lines n_words n_shingles side place
    part shard vector score rank""".split()

# Null text, empty text, whitespace-only text, a single word, and a null ID.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "é 🛒\x00"),
    (None, "no id"),
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    """Generate a text of random words. Only the shortest words are likely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, lang])`` tuples, adding extra columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table))


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        actual = result.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
