"""Salted joins that distribute hot keys across many tasks.

Key skew is normal in payment data: a retry storm shares one idempotency key, many orders use a placeholder such as
``PENDING`` as their channel ref, and a flapping order generates a large number of callbacks. Adaptive query execution
does not split a skewed join when the other side is an aggregate on the same key, which is the usual case here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sampling fraction for hot key detection, and the minimum row count at which a key is worth salting.
SAMPLE_FRACTION = 0.002
HOT_KEY_ROWS = 5_000

MIN_SALT_BUCKETS = 64


def find_hot_keys(rows: DataFrame, keys: list[str]) -> list[int]:
    """Return the ``xxhash64`` of each key, including null, that has more rows than an average shuffle partition.

    The number of hot keys cannot exceed the number of partitions. Callers use the list only to partition rows, so
    sampling error never affects results.
    """
    n_buckets = _num_salt_buckets(rows)
    sample = rows.select(F.xxhash64(*keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )

    # The rollup adds a grand total row, with a null hash, that gives the sample size.
    counts = (
        sample.rollup("key_hash")
        .count()
        .where(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(n_buckets + 1))
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * n_buckets >= sample_size
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join distinct, possibly skewed ``rows`` to a lookup table of any size with few rows per key.

    Rows with a hot key are salted by a hash of their content, which is deterministic across task retries, and the key's
    lookup rows are replicated to every salt bucket. If ``rows`` is expensive to compute, pass its source table as
    ``sample_from`` to detect hot keys there instead.
    """
    hot_keys = find_hot_keys(rows if sample_from is None else sample_from, keys)
    if not hot_keys:
        return rows.join(lookup, keys, how)

    n_buckets = F.when(
        F.xxhash64(*keys).isin(hot_keys), _num_salt_buckets(rows)
    ).otherwise(1)
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), n_buckets))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key across all shuffle partitions."""
    return max(
        MIN_SALT_BUCKETS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
