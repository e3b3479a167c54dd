"""Exact top-k maximum inner product search over embeddings.

Vectors are partitioned into clusters, and each cluster into shards indexed by one ball tree each. A query searches the
shards in rounds of increasing size, starting with its most promising clusters. Its current k-th best score is the
pruning threshold for the next round: clusters and tree nodes whose upper bound is below the threshold are skipped.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.vector_shards import (
    index_shards,
    exact_integer_matmul,
    quantise,
    require_no_score_overflow,
    search_shards,
    to_matrix,
    shard_batches,
)
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Target shard size in vector components. A task holds one shard in memory at a time.
SHARD_COMPONENTS = 1 << 19
LEAF_VECTORS = 128

# Cap on the total components across all centroids, which are sent to every task, and the number of vectors sampled per
# cluster to fit them. Neither setting affects results.
MAX_CENTROID_COMPONENTS = 1 << 16
SAMPLES_PER_CLUSTER = 16

# Each round searches this many times as many shards as all previous rounds combined.
WAVE_GROWTH = 7

# Relative padding on ball radii, so that rounding error never pushes an upper bound below an actual score.
BOUND_TOLERANCE = 1e-9
NO_SCORE = np.iinfo(np.int64).min


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k vectors, or all if fewer exist.

    Both inputs must be in the format returned by ``quantise``. A query never matches the vector with its own id, and
    ties are broken by the smaller id. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    Vectors of any magnitude are searched, and ``OverflowError`` is raised if a returned score does not fit in a long.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector").checkpoint()
    queries = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    ).checkpoint()
    n_vectors, vector_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = max(vector_dim or 1, queries.agg(F.max(F.size("query"))).first()[0] or 1)
    top_k = vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long"
    ).limit(0)
    if not n_vectors:
        return top_k

    def search_shard(tree: _Ball, requests: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = requests["query_id"].to_numpy()
        floors, floor_ids = (
            requests[name].fill_null(NO_SCORE).to_numpy()
            for name in ("floor", "floor_id")
        )
        ids, scores = _search_ball_tree(
            tree, to_matrix(requests["query"], dim), query_ids, floors, k
        )

        # Break ties with the k-th hit by id, otherwise every shard would return its duplicates of a common vector.
        is_hit = (scores > floors[:, None]) | (
            (scores == floors[:, None]) & (ids < floor_ids[:, None])
        )
        hits = {
            "query_id": query_ids.repeat(is_hit.sum(axis=1)),
            "vec_id": ids[is_hit],
            "score": scores[is_hit],
        }
        return pa.record_batch(hits)

    def build_index(shard: pa.Table) -> _Ball:
        return _build_ball_tree(
            to_matrix(shard["vector"], dim), shard["vec_id"].to_numpy()
        )

    clusters, sharded_vectors = _partition_into_clusters(vectors, n_vectors, dim)
    trees = index_shards(sharded_vectors, build_index)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    for shard_range in shard_batches(int(clusters.n_shards.sum()), WAVE_GROWTH):
        kth_hits = top_k.where(F.col("rank") == k).select("query_id", "score", "vec_id")
        requests = clusters.route(
            queries.join(
                kth_hits.toDF("query_id", "floor", "floor_id"), "query_id", "left"
            ),
            shard_range,
        )
        top_k = (
            search_shards(
                trees, requests, search_shard, "query_id long, vec_id long, score long"
            )
            .unionByName(top_k.drop("rank"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k)
            .checkpoint()
        )
    return require_no_score_overflow(top_k)


@dataclass(frozen=True)
class _Clusters:
    """The bounding ball and shard count of each cluster. Shard ids are consecutive across all clusters."""

    centres: np.ndarray
    radii: np.ndarray
    n_shards: np.ndarray

    def route(self, queries: DataFrame, shard_range: range) -> DataFrame:
        """Return one row per ``query`` and ``shard`` to search this round, pruning by the ``floor`` score threshold."""
        max_centroid_norm = np.linalg.norm(self.centres, axis=1).max()

        def select_shards(query: np.ndarray, min_score: int) -> np.ndarray:
            query_norm = np.linalg.norm(query)
            order = np.argsort(
                -exact_integer_matmul(
                    self.centres, query, query_norm * max_centroid_norm
                ),
                kind="stable",
            )
            is_candidate = (
                np.maximum(self.centres @ query + query_norm * self.radii, NO_SCORE)
                >= min_score
            )
            shards = concat_ranges(
                lengths_to_offsets(self.n_shards)[order], self.n_shards[order]
            )[shard_range.start : shard_range.stop]
            return shards[
                is_candidate[order].repeat(self.n_shards[order])[
                    shard_range.start : shard_range.stop
                ]
            ]

        @F.arrow_udf("array<long>")
        def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for vectors, floors in batches:
                requests = zip(
                    to_matrix(vectors, self.centres.shape[1]),
                    floors.fill_null(NO_SCORE).to_pylist(),
                )
                yield pa.array(
                    [select_shards(*request) for request in requests],
                    pa.list_(pa.int64()),
                )

        return queries.withColumn("shard", F.explode(route("query", "floor")))


def _partition_into_clusters(
    vectors: DataFrame, n_vectors: int, dim: int
) -> tuple[_Clusters, DataFrame]:
    """Return the clusters and the vectors with their ``shard``.

    A large cluster, such as one with many duplicate vectors, is hash-partitioned into shards by id.
    """
    rows_per_shard = max(SHARD_COMPONENTS // dim, 1)
    n_clusters = min(
        math.ceil(n_vectors / rows_per_shard), MAX_CENTROID_COMPONENTS // dim + 1
    )
    n_samples = n_clusters * SAMPLES_PER_CLUSTER
    id_hash = F.xxhash64("vec_id")
    sample = (
        vectors.where(F.pmod(id_hash, F.lit(n_vectors)) < 2 * n_samples + 100)
        .orderBy(id_hash)
        .limit(n_samples)
    )
    centroids = _fit_centroids(to_matrix(sample.toArrow()["vector"], dim), n_clusters)

    @F.arrow_udf("region int, distance double")
    def assign_cluster(vector_batch: pa.Array) -> pa.Array:
        matrix = to_matrix(vector_batch, dim)
        cluster_ids = _nearest_centroids(matrix, centroids).astype(np.int32)
        distances = np.linalg.norm(matrix - centroids[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["region", "distance"]
        )

    clustered = (
        vectors.withColumn("place", assign_cluster("vector"))
        .select("vec_id", "vector", "place.*")
        .checkpoint()
    )
    radii = np.zeros(n_clusters)
    n_shards = np.zeros(n_clusters, np.int64)
    for cluster_id, size, radius in (
        clustered.groupBy("region").agg(F.count("*"), F.max("distance")).collect()
    ):
        radii[cluster_id], n_shards[cluster_id] = radius, math.ceil(
            size / rows_per_shard
        )
    radii = (
        radii * (1 + BOUND_TOLERANCE)
        + np.linalg.norm(centroids, axis=1) * BOUND_TOLERANCE
    )
    if not np.isfinite(radii).all():
        raise OverflowError(
            "the length of a vector does not fit into a double; use a smaller scale"
        )

    cluster_id = F.col("region")
    shard = F.lit(lengths_to_offsets(n_shards))[cluster_id] + F.pmod(
        F.xxhash64("vec_id", "region"), F.lit(n_shards)[cluster_id]
    )
    return _Clusters(centroids, radii, n_shards), clustered.select(
        shard.alias("shard"), "vec_id", "vector"
    )


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations, using farthest-first initialisation.

    Centroids are rounded to integers so that a query ranks them identically in every round and on every machine.
    """
    seed_indices = []
    distances = np.full(len(sample), np.inf)
    for _ in range(n_clusters):
        seed_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(sample - sample[seed_indices[-1]], axis=1)
        )
    centroids = sample[seed_indices]
    for _ in range(3):
        cluster_ids = _nearest_centroids(sample, centroids)
        for cluster_id in np.unique(cluster_ids):
            centroids[cluster_id] = (
                sample[cluster_ids == cluster_id].mean(axis=0).round()
            )
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // SHARD_COMPONENTS + 1
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


@dataclass
class _Ball:
    """A ball tree node. Only leaves store vectors."""

    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...] = ()
    vectors: np.ndarray | None = None
    ids: np.ndarray | None = None


def _build_ball_tree(vectors: np.ndarray, ids: np.ndarray) -> _Ball:
    """Build a ball tree by recursively splitting at the median along the axis between two distant pivots."""
    centre = vectors.sum(axis=0) / max(len(vectors), 1)
    distances = np.linalg.norm(vectors - centre, axis=1)
    radius = (
        distances.max(initial=0) * (1 + BOUND_TOLERANCE)
        + np.linalg.norm(centre) * BOUND_TOLERANCE
    )
    if len(vectors) <= LEAF_VECTORS:
        return _Ball(centre, radius, vectors=vectors, ids=ids)

    pivot_a = vectors[distances.argmax()]
    pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
    halves = np.array_split(np.argsort(vectors @ (pivot_a - pivot_b)), 2)
    return _Ball(
        centre,
        radius,
        tuple(_build_ball_tree(vectors[half], ids[half]) for half in halves),
    )


def _search_ball_tree(
    root: _Ball, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top k vectors that meet its score threshold in ``floors``.

    Unused slots hold ``NO_SCORE``. Scores within a ball are bounded above by q . centre + |q| radius (Ram and Gray,
    "Maximum Inner-Product Search Using Cone Trees", 2012). Nodes are visited best-first by that bound, and are pruned
    for queries whose current k-th score exceeds it.
    """
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NO_SCORE)
    floors = floors.copy()
    norms = np.linalg.norm(queries, axis=1)
    tiebreaker = count()
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    while frontier:
        *_, node, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= floors[active]]
        if len(active) == 0:
            continue
        for child in node.children:
            bounds = np.maximum(
                queries[active] @ child.centre + norms[active] * child.radius, NO_SCORE
            )
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if node.children:
            continue

        magnitude_bound = norms[active].max() * (
            np.linalg.norm(node.centre) + node.radius
        )
        scores = exact_integer_matmul(queries[active], node.vectors.T, magnitude_bound)
        scores[
            (scores < floors[active, None]) | (node.ids == query_ids[active, None])
        ] = NO_SCORE

        has_candidates = (scores > NO_SCORE).any(axis=1)
        active = active[has_candidates]
        scores = scores[has_candidates]
        ids = np.hstack([best_ids[active], np.broadcast_to(node.ids, scores.shape)])
        scores = np.hstack([best_scores[active], scores])
        top_k = np.lexsort((ids, ~scores))[:, :k]
        best_ids[active], best_scores[active] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        floors[active] = np.maximum(floors[active], best_scores[active, -1])
    return best_ids, best_scores
