"""Bloom filters that exclude unmatched rows from a join's shuffle.

A filter is a table of 64-bit words, where each key sets a few bits in a single word. Its row count is bounded
regardless of the number of keys, so it is always safe to broadcast. There are no false negatives. A more saturated
filter only passes more false positives, which the join then resolves, so filtering never affects results.

The key columns must have the same types on both sides, because they are matched by hash.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCREEN_WORDS = 1 << 20
BITS_PER_KEY = 4


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus a few false positives, without shuffling ``rows``."""
    return (
        _with_may_match(rows, lookup, keys).where(F.col("may_match")).drop("may_match")
    )


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a left or left anti join in which few rows match. Rows rejected by the Bloom filter skip the shuffle.

    Both sides are read twice, so they should be cheap to compute.
    """
    candidates, unmatched = split_by_prefilter(rows, lookup, keys)
    return candidates.join(lookup, keys, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def split_by_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into the candidates that pass ``prefilter_by_keys`` and the rest, which cannot have a match."""
    flagged = _with_may_match(rows, lookup, keys)
    may_match = F.col("may_match")
    return flagged.where(may_match).drop("may_match"), flagged.where(~may_match).drop(
        "may_match"
    )


def _with_may_match(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 32) % SCREEN_WORDS
    bit_positions = [
        F.shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )

    bloom_filter = lookup.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(mask).alias("screen_bits")
    )
    may_match = F.col("screen_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("screen_word"), "left"
    )
    return joined.select(*rows.columns, may_match.alias("may_match"))
