"""Tests for maximum inner product search, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tallyhouse.llm import results_sql, vector_search
from tests.llm.support import assert_equals_sql, add_conflicting_columns
from tests.support import collect_sorted_rows


def search(spark, rows, k=5):
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    vectors_df = vector_search.quantise(embeddings_df)
    return collect_sorted_rows(
        vector_search.top_inner_products(
            vectors_df.where(vectors_df.vec_id % 2 == 0), vectors_df, k
        )
    )


def test_nearest_embeddings_match_sql_on_sample(spark, large_sample_dir):
    result_df = vector_search.nearest_embeddings(spark, large_sample_dir)
    assert_equals_sql(result_df, results_sql.NEAREST_EMBEDDINGS_SQL, large_sample_dir)


@pytest.mark.parametrize(
    "largest", [2, 10**9], ids=["many ties", "beyond the precision of doubles"]
)
def test_sharded_search_matches_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 200)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 3)
    monkeypatch.setattr(vector_search, "WAVE_GROWTH", 2)
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (300, 3))
    vectors[::3] = vectors[0]

    expected = []
    for query_id in range(0, 300, 2):
        ranking = sorted(
            (-int(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking[:5], start=1)
        ]
    assert search(spark, list(enumerate((vectors / 256).tolist()))) == expected


def test_shared_score_threshold_prunes_all_leaves_of_shard():
    vectors = np.random.default_rng(1).integers(0, 10, (200, 2)).astype(float)
    root = vector_search._build_ball_tree(vectors, np.arange(200))
    for leaf in root.children:
        leaf.vectors = None
    _, scores = vector_search._search_ball_tree(
        root, np.ones((1, 2)), np.array([-1]), floors=np.array([50]), k=5
    )
    assert (scores == vector_search.NO_SCORE).all()


def test_builds_trees_once_and_prunes_shards_of_other_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 400)
    build_count = spark.sparkContext.accumulator(0)
    request_count = spark.sparkContext.accumulator(0)
    index_shards = vector_search.index_shards
    search_shards = vector_search.search_shards

    def count_trees(vectors, build):
        return index_shards(vectors, lambda shard: build_count.add(1) or build(shard))

    def count_requests(trees, requests, search, schema):
        return search_shards(
            trees,
            requests,
            lambda tree, batch: request_count.add(len(batch)) or search(tree, batch),
            schema,
        )

    monkeypatch.setattr(vector_search, "index_shards", count_trees)
    monkeypatch.setattr(vector_search, "search_shards", count_requests)
    centroids = 200 * np.vstack([np.eye(8), -np.eye(8)]).repeat(40, axis=0)
    vectors = centroids + np.random.default_rng(1).integers(-9, 10, (640, 8))

    actual = search(spark, list(enumerate((vectors / 256).tolist())), k=1)

    scores = vectors @ vectors.T - 10**9 * np.eye(640)
    assert actual == [
        (query_id, 1, scores[query_id].argmax(), scores[query_id].max())
        for query_id in range(0, 640, 2)
    ]
    assert build_count.value <= 20 and request_count.value <= 3 * 320


def test_large_vectors_raise_only_when_required_score_overflows(spark):
    rows = [(0, [1 / 256, 0.0]), (1, [1.2e7, 0.0]), (3, [1.0, 1e30]), (5, [-1e30])]
    assert search(spark, rows, k=2) == [(0, 1, 1, 3_072_000_000), (0, 2, 3, 256)]
    with pytest.raises(OverflowError, match="vector 5 "):
        search(spark, rows, k=3)


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (4, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.75]),
        (3, []),
        (5, [0.0, 0.5, 9.0]),
        *invalid_rows,
    ]
    assert search(spark, rows) == [(0, 1, 1, 256 * 128), (0, 2, 3, 0), (0, 3, 5, -128)]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []
