"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

A negative that scores too close to the positive is probably mislabelled, and one far below it gives no training signal.
Each positive therefore defines a score window, and its negatives are the top-scoring rows within that window.

Both positives and negatives are retrieved with the threshold algorithm (Fagin, Lotem and Naor, "Optimal Aggregation
Algorithms for Middleware", 2001). Each shard keeps one sorted list of rows per dimension. An anchor scans the lists in
descending order for its positive components and ascending order for its negative ones, scoring every row it sees. The
values at the current scan depth give an upper bound on the score of any unseen row, so the scan stops once that bound
is below the k-th score of every window.

Anchors are searched in groups that share a scan depth, so each row is fetched once and scored for all active anchors.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.vector_shards import (
    SCORE_LIMIT,
    index_shards,
    exact_integer_matmul,
    quantise,
    require_no_score_overflow,
    search_shards,
    to_matrix,
    shard_batches,
)
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Target number of vector components (rows x dimensions) per shard. A task holds one shard.
SHARD_COMPONENTS = 1 << 20

# Shards are searched in waves, each this many times the size of all previous waves combined.
WAVE_GROWTH = 7

# Scan depth into the sorted lists on the first iteration. Each later iteration doubles it.
INITIAL_SEARCH_DEPTH = 1

# Target size of an anchor group, measured as its total window count times the shard's row count.
GROUP_CELLS = 1 << 22

HIT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("anchor_id", "window_id", "vec_id", "score")}
)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets for embeddings whose id is a multiple of ``anchor_every``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_every == 0)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Find each anchor's top positives (same ``label``) and the top negatives in each positive's score window.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. Scores are exact inner products of the vectors produced by
    ``quantise``, ranked in descending order with ties broken by the smaller id. The window spans ``min_percent`` to
    ``max_percent`` of the positive's score, inclusive, so a positive that scores below zero has no negatives.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. If there are fewer positives or negatives than requested, all are returned. Empty input produces
    empty output.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Duplicate ids are
    deduplicated, keeping the smallest vector and label. Shorter vectors are zero-padded, and other columns are ignored.
    Raises ``OverflowError`` if a positive's score does not fit in a long.
    """
    if not 0 <= min_percent <= max_percent <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the percentages must rise from 0 to 100 at most, and the counts must be positive"
        )
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = quantise(
        embeddings.where(F.col("label").isNotNull()), scale, carry=("label",)
    ).checkpoint()
    n_rows, n_dims = rows.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    rows_per_shard = max(SHARD_COMPONENTS // n_dims, 1)
    label = F.col("label").cast("string")

    # Shard by label so the search for positives only reads shards with the anchor's label.
    n_shards = F.ceil(F.count("*") / rows_per_shard)
    label_stats = rows.groupBy("label").agg(
        n_shards.alias("pieces"), F.bool_or(is_anchor).alias("used")
    )
    positive_pool = salted_join(
        rows, label_stats.where(F.col("used")), ["label"]
    ).withColumn("pool", label)
    positive_pool = positive_pool.withColumn("kin", F.col("vec_id").cast("string"))
    full_range = F.array(
        _score_window(F.lit(0), F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT))
    )
    anchors = positive_pool.where(is_anchor).withColumn("windows", full_range)
    positives = _top_k_in_windows(positive_pool, anchors, n_positives, n_dims)
    positives = require_no_score_overflow(positives).select(
        "anchor_id", "vec_id", "score"
    )
    positives = positives.toDF("anchor_id", "window_id", "positive_score")

    one_percent = F.col("positive_score").cast("decimal(21,0)") / 100
    window = _score_window(
        F.col("window_id"),
        F.ceil(one_percent * min_percent),
        F.floor(one_percent * max_percent),
    )
    windows = (
        positives.where(window["low"] <= window["high"])
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(window).alias("windows"))
    )
    all_rows = rows.withColumns(
        {
            "pool": F.lit(""),
            "pieces": F.lit(math.ceil(n_rows / rows_per_shard)),
            "kin": label,
        }
    )
    negatives = _top_k_in_windows(
        all_rows, all_rows.join(windows, "vec_id"), n_negatives, n_dims
    )
    return negatives.join(positives, ["anchor_id", "window_id"]).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(
        window_id.cast("long").alias("id"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _top_k_in_windows(
    rows: DataFrame, anchors: DataFrame, k: int, n_dims: int
) -> DataFrame:
    """Return ``anchor_id``, ``window_id``, ``vec_id``, ``score`` and ``rank`` for the top k rows in each score window.

    Each anchor searches the rows in its ``pool``, which is hash-partitioned into ``pieces`` shards, and skips rows that
    share its exclusion key, ``kin``. After each wave of shards, the lower bound of each of its ``windows`` is raised to
    the k-th score found so far.
    """

    def build_index(shard: pa.Table) -> SortedLists:
        vectors = to_matrix(shard["vector"], n_dims)
        return SortedLists.of(
            vectors, shard["vec_id"].to_numpy(), shard["kin"].to_pylist()
        )

    def search_index(index: SortedLists, queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(queries["vector"], n_dims)
        kin = np.array(queries["kin"].to_pylist(), object)
        window_ids, lows, highs = _window_matrices(queries["windows"])
        anchor_ids = queries["anchor_id"].to_numpy()
        hits = []
        n_groups = min(
            math.ceil(lows.size * len(index.ids) / GROUP_CELLS), len(queries)
        )
        for group in np.array_split(np.arange(len(queries)), n_groups):
            (anchor, window, ids, scores), _ = index.search(
                vectors[group], kin[group], lows[group], highs[group], k
            )
            hits.append(
                [
                    anchor_ids[group[anchor]],
                    window_ids[group[anchor], window],
                    ids,
                    scores,
                ]
            )
        return pa.record_batch(list(np.hstack(hits)), HIT_SCHEMA)

    shard_key = F.xxhash64("pool", F.col("piece").cast("long")).alias("shard")
    sharded_rows = rows.withColumn(
        "piece", F.pmod(F.xxhash64("vec_id"), F.col("pieces"))
    )
    shards = index_shards(
        sharded_rows.select(shard_key, "vec_id", "vector", "kin"), build_index
    )
    anchors = anchors.select(
        F.col("vec_id").alias("anchor_id"), "vector", "kin", "pool", "pieces", "windows"
    )
    anchors = anchors.checkpoint()

    def tighten_lower_bound(window: Column) -> Column:
        return window.withField(
            "low", F.greatest(window["low"], F.col("floors")[window["id"]])
        )

    hit_schema = ", ".join(f"{name} long" for name in HIT_SCHEMA.names)
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = rows.sparkSession.createDataFrame([], f"{hit_schema}, rank int").limit(0)
    for wave in shard_batches(
        anchors.agg(F.max("pieces")).first()[0] or 0, WAVE_GROWTH
    ):
        cutoffs = top_k.where(F.col("rank") == k).groupBy("anchor_id")
        cutoffs = cutoffs.agg(
            F.map_from_entries(F.collect_list(F.struct("window_id", "score"))).alias(
                "floors"
            )
        )
        queries = (
            anchors.where(F.col("pieces") > wave.start)
            .join(cutoffs, "anchor_id", "left")
            .withColumn("windows", F.transform("windows", tighten_lower_bound))
            .withColumn(
                "piece",
                F.explode(
                    F.sequence(
                        F.lit(wave.start), F.least(F.lit(wave.stop), "pieces") - 1
                    )
                ),
            )
            .select(shard_key, "anchor_id", "vector", "kin", "windows")
        )
        hits = search_shards(shards, queries, search_index, hit_schema).unionByName(
            top_k.drop("rank")
        )
        top_k = hits.withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
    return top_k


def _window_matrices(windows: pa.ListArray) -> np.ndarray:
    """Return matrices of window ids, lower bounds and upper bounds, one row per anchor, padded with empty windows."""
    counts = pc.list_value_length(windows).to_numpy()
    is_present = np.arange(counts.max()) < counts[:, None]
    matrices = np.stack(
        [
            np.full(is_present.shape, padding, np.int64)
            for padding in (0, SCORE_LIMIT, -SCORE_LIMIT)
        ]
    )
    matrices[:, is_present] = [
        field.to_numpy() for field in windows.flatten().flatten()
    ]
    return matrices


@dataclass(frozen=True)
class SortedLists:
    """Threshold algorithm index over vectors, their ids and their exclusion keys (``kin``).

    Row j of ``order`` holds the vector indices sorted by component j, ascending.
    """

    vectors: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    kin_numbers: dict[str, int]
    kin: np.ndarray
    largest: float

    @classmethod
    def of(cls, vectors: np.ndarray, ids: np.ndarray, kin: list[str]) -> "SortedLists":
        key_codes = {key: code for code, key in enumerate(dict.fromkeys(kin))}
        order = np.argsort(vectors.T).astype(np.int32)
        return cls(
            vectors,
            ids,
            order,
            key_codes,
            np.array([key_codes[key] for key in kin]),
            np.abs(vectors).max(),
        )

    def search(
        self,
        anchors: np.ndarray,
        kin: Iterable[str],
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k hits per anchor and window, and the number of rows scored for each anchor.

        Rows that share the anchor's ``kin`` are excluded. ``lows`` and ``highs`` hold the window bounds, one row per
        anchor. Each hit is a column of (anchor index, window index, id, score), ordered best first within its window.
        The scan only stops when the threshold is strictly below the k-th score, because a row with an equal score could
        still win the tie-break on id.
        """
        excluded_codes = np.array([self.kin_numbers.get(key, -1) for key in kin])
        score_bound = np.abs(anchors).sum(axis=1).max() * self.largest
        n_rows = len(self.ids)
        cutoffs = lows.copy()
        top_k = np.zeros((3, 0), np.int64)
        active = np.arange(len(anchors))
        unseen = np.ones(n_rows, bool)
        n_scored = np.zeros(len(anchors), np.int64)

        depth = 0
        while len(active) and unseen.any():
            weights = anchors[active]
            next_depth = min(max(2 * depth, INITIAL_SEARCH_DEPTH), n_rows)
            new_rows = np.flatnonzero(
                self._met_between(weights, depth, next_depth) & unseen
            )
            unseen[new_rows], depth = False, next_depth
            n_scored[active] += len(new_rows)

            scores = exact_integer_matmul(
                weights, self.vectors[new_rows].T, score_bound
            )
            is_hit = (scores[:, None] >= cutoffs[active, :, None]) & (
                scores[:, None] <= highs[active, :, None]
            )
            is_hit &= (self.kin[new_rows] != excluded_codes[active, None])[:, None]
            anchor, window, row = np.unravel_index(np.flatnonzero(is_hit), is_hit.shape)
            new_hits = [
                active[anchor] * lows.shape[1] + window,
                self.ids[new_rows[row]],
                scores[anchor, row],
            ]

            candidates = np.hstack([top_k, new_hits])
            candidates = candidates[
                :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
            ]
            ranks = (
                np.arange(candidates.shape[1])
                - candidates[0].searchsorted(candidates[0])
                + 1
            )
            top_k = candidates[:, ranks <= k]
            cutoffs.flat[candidates[0, ranks == k]] = candidates[2, ranks == k]
            active = active[
                self._thresholds(weights, depth, score_bound)
                >= cutoffs[active].min(axis=1)
            ]
        return np.vstack([*np.divmod(top_k[0], lows.shape[1]), top_k[1:]]), n_scored

    def _met_between(
        self, anchors: np.ndarray, depth: int, next_depth: int
    ) -> np.ndarray:
        """Return a mask of the rows that any anchor visits when scanning its lists from ``depth`` to ``next_depth``."""
        ascending = (anchors < 0).any(axis=0)
        descending = (anchors > 0).any(axis=0)

        # An all-zero anchor gives every row the same score, so it scans the first list just to enumerate the rows.
        ascending[0] |= not anchors.any(axis=1).all()
        is_visited = np.zeros(len(self.ids), bool)
        is_visited[self.order[ascending, depth:next_depth]] = True
        is_visited[self.order[:, ::-1][descending, depth:next_depth]] = True
        return is_visited

    def _thresholds(
        self, anchors: np.ndarray, depth: int, score_bound: float
    ) -> np.ndarray:
        """Return each anchor's upper bound on the score of unseen rows, computed from the list values at ``depth``."""
        frontier = self.vectors[
            self.order[:, [depth - 1, -depth]].T, np.arange(len(self.order))
        ]
        return exact_integer_matmul(
            np.hstack([anchors.clip(max=0), anchors.clip(min=0)]),
            frontier.ravel(),
            score_bound,
        )
