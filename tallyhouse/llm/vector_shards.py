"""Embedding quantisation, exact integer inner products, and sharded indexes that are built once and reused.

Each shard's index is serialised into one checkpointed row. At search time, that row is sorted ahead of the shard's
requests, which are then streamed in batches. A task therefore holds only one shard and one request batch in memory,
regardless of the total number of either.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import is_run_start
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Scores that overflow a long are clamped to this magnitude, keeping their sign.
SCORE_LIMIT = 2**63 - 1

# Doubles represent every integer up to this limit exactly. From half the limit upwards, every double is an integer.
EXACT_DOUBLE_LIMIT = 2**53


def quantise(
    embeddings: DataFrame, scale: int = 256, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Quantise each component x of ``embedding`` to floor(scale * x).

    Returns ``vec_id``, ``vector`` and the pass-through columns in ``carry``; other columns are ignored. The integers
    are stored as doubles so that large finite components remain representable. Rows with a null id, a null vector, or a
    null or non-finite component are dropped. Rows are deduplicated by id, keeping the smallest vector and breaking ties
    by the smallest ``carry`` values.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return (
        embeddings.where(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(
                F.struct(
                    F.transform("embedding", quantise_component).alias("vector"), *carry
                )
            ).alias("least")
        )
        .select("vec_id", "least.*")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert the vectors to a matrix of doubles with one row each, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def exact_integer_matmul(
    left: np.ndarray, right: np.ndarray, magnitude_bound: float
) -> np.ndarray:
    """Compute ``left @ right`` exactly for integer-valued inputs, returning longs clamped to +/- ``SCORE_LIMIT``.

    ``magnitude_bound`` must be an upper bound on the absolute value of every partial sum.
    """
    if magnitude_bound < EXACT_DOUBLE_LIMIT:
        return (left @ right).astype(np.int64)
    to_integers = np.frompyfunc(int, 1, 1)
    return (
        (to_integers(left) @ to_integers(right))
        .clip(-SCORE_LIMIT, SCORE_LIMIT)
        .astype(np.int64)
    )


def require_no_score_overflow(hits: DataFrame) -> DataFrame:
    """Return ``hits`` unchanged, or raise ``OverflowError`` if any ``score`` overflowed a long."""
    if hit := hits.where(F.abs("score") == SCORE_LIMIT).first():
        raise OverflowError(
            f"the score of vector {hit.vec_id} does not fit into 64 bits; use a smaller scale"
        )
    return hits


def index_shards(
    vectors: DataFrame, build_index: Callable[[pa.Table], object]
) -> DataFrame:
    """Return one checkpointed row per ``shard``, with the pickled result of ``build_index`` in ``contents``."""
    ensure_checkpoint_dir(vectors.sparkSession)

    def build_index_row(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "contents": [cloudpickle.dumps(build_index(shard))],
            }
        )

    return (
        vectors.groupBy("shard")
        .applyInArrow(build_index_row, "shard long, contents binary")
        .checkpoint()
    )


def search_shards(
    shards: DataFrame,
    requests: DataFrame,
    search: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``search`` on each request against the index of its ``shard``. Requests for a missing shard yield no rows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        pickled_index = None
        index = None
        for batch in batches:
            run_starts = np.flatnonzero(
                is_run_start(batch["shard"].to_numpy())
            ).tolist()
            for start, end in pairwise([*run_starts, len(batch)]):
                shard = batch["shard"][start].as_py()
                if batch["contents"][start].is_valid:
                    current_shard = shard
                    pickled_index = batch["contents"][start].as_py()
                    index = None
                    start = start + 1
                if shard == current_shard and start < end:
                    index = cloudpickle.loads(pickled_index) if index is None else index
                    yield search(index, batch[start:end])

    return (
        requests.unionByName(shards, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("contents").isNull())
        .mapInArrow(search_partition, schema)
    )


def shard_batches(n_shards: int, growth_factor: int) -> Iterator[range]:
    """Yield consecutive ranges covering all shards, each ``growth_factor`` times as long as all previous ones combined.

    If the k-th best score is propagated after each batch, a search collects only a logarithmic number of hits.
    """
    start = 0
    while start < n_shards:
        shard_range = range(start, min(start + max(start * growth_factor, 1), n_shards))
        yield shard_range
        start = shard_range.stop
