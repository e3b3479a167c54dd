"""Tests for hard negative mining, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import negative_mining, results_sql
from tests.llm.support import assert_equals_sql, add_conflicting_columns
from tests.support import collect_sorted_rows


def mine_negatives(spark, rows, **options):
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, class string"
    )
    embeddings = add_conflicting_columns(embeddings).withColumn("label", F.col("class"))
    embeddings = embeddings.withColumns(
        dict.fromkeys(["pool", "pieces", "kin", "windows", "used"], F.lit("extra"))
    )
    return collect_sorted_rows(
        negative_mining.mine_hard_negatives(
            embeddings, F.col("vec_id") % 10 == 0, **options
        )
    )


def reference_triplets(vectors, labels):
    triplets = []
    for anchor in range(0, len(vectors), 10):
        scores = [
            sum(x * y for x, y in zip(vectors[anchor], vector)) for vector in vectors
        ]
        ranking = sorted(range(len(vectors)), key=lambda vec_id: -scores[vec_id])
        for positive in [
            vec_id
            for vec_id in ranking
            if labels[vec_id] == labels[anchor] and vec_id != anchor
        ][:5]:
            negatives = [
                vec_id for vec_id in ranking if labels[vec_id] != labels[anchor]
            ]
            in_window = [
                vec_id
                for vec_id in negatives
                if 30 * scores[positive]
                <= 100 * scores[vec_id]
                <= 90 * scores[positive]
            ]
            for rank, vec_id in enumerate(in_window[:10], start=1):
                triplets.append(
                    (anchor, positive, rank, vec_id, scores[positive], scores[vec_id])
                )
    return sorted(triplets)


def search_single_anchor(index, anchor, lows, highs, k):
    hits, [n_scored] = index.search(
        anchor[None], ["own"], np.array([lows]), np.array([highs]), k
    )
    return [
        list(zip(*hits[2:, hits[1] == window].tolist())) for window in range(len(lows))
    ], n_scored


def test_sample_hard_negatives_match_reference_sql(spark, large_sample_dir):
    actual = negative_mining.hard_negatives(spark, large_sample_dir)
    assert_equals_sql(actual, results_sql.HARD_NEGATIVES_SQL, large_sample_dir)


@pytest.mark.parametrize(
    "largest", [3, 10**9], ids=["many ties", "beyond the precision of doubles"]
)
def test_sharded_search_matches_brute_force(spark, monkeypatch, as_if_large, largest):
    monkeypatch.setattr(negative_mining, "SHARD_COMPONENTS", 150)
    monkeypatch.setattr(negative_mining, "WAVE_GROWTH", 2)
    monkeypatch.setattr(negative_mining, "GROUP_CELLS", 700)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-largest, largest + 1, (400, 3))
    vectors[::3], vectors[20] = vectors[1], 0
    labels = [
        "hot" if vec_id % 2 else f"rare {rng.integers(30)}" for vec_id in range(400)
    ]
    labels[::20] = ["hot"] * 20

    rows = list(zip(range(400), (vectors / 256).tolist(), labels))
    assert mine_negatives(spark, rows) == reference_triplets(vectors.tolist(), labels)


def test_threshold_prunes_most_rows_and_respects_anchor_signs():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).round()
    index = negative_mining.SortedLists.of(
        vectors, np.arange(20_000), ["other"] * 20_000
    )
    anchor = np.array([5.0, -3.0, 0.0])
    scores = (vectors @ anchor).astype(int)

    actual, n_scored = search_single_anchor(
        index, anchor, lows=(0, 0), highs=(10**9, 15_000), k=10
    )

    ranking = [
        (vec_id, scores[vec_id]) for vec_id in np.argsort(-scores, kind="stable")
    ]
    assert actual == [ranking[:10], [hit for hit in ranking if hit[1] <= 15_000][:10]]
    assert n_scored < 3_000


def test_search_continues_when_threshold_equals_kth_score():
    index = negative_mining.SortedLists.of(
        np.ones((100, 1)), np.arange(100), ["other"] * 100
    )
    for sign in (1, -1):
        assert search_single_anchor(
            index, np.array([sign], float), (-5,), (5,), k=2
        ) == ([[(0, sign), (1, sign)]], 100)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(1, 4), st.integers(1, 4))
def test_batched_search_returns_top_k_per_anchor_and_window(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    vectors, anchors = (rng.integers(-3, 4, (count, n_dims)) for count in (n_rows, 6))
    ids = rng.permutation(n_rows)
    labels = rng.choice(["a", "b"], n_rows)
    anchor_labels = rng.choice(["a", "b", "c"], 6)
    lows, highs = rng.integers(-12, 13, (2, 6, 3))

    index = negative_mining.SortedLists.of(vectors.astype(float), ids, labels.tolist())
    hits, _ = index.search(anchors.astype(float), anchor_labels, lows, highs, k)

    expected = []
    for anchor, window in np.ndindex(lows.shape):
        scores = vectors @ anchors[anchor]
        is_candidate = (
            (labels != anchor_labels[anchor])
            & (lows[anchor, window] <= scores)
            & (scores <= highs[anchor, window])
        )
        expected += [
            [anchor, window, vec_id, -score]
            for score, vec_id in sorted(zip(-scores[is_candidate], ids[is_candidate]))[
                :k
            ]
        ]
    assert hits.T.tolist() == expected


def test_batched_search_stops_each_anchor_at_its_own_threshold():
    index = negative_mining.SortedLists.of(
        np.arange(1000.0)[:, None], np.arange(1000), ["other"] * 1000
    )
    hits, n_scored = index.search(
        np.ones((2, 1)), ["own"] * 2, np.array([[0], [0]]), np.array([[999], [5]]), k=1
    )
    assert hits[2].tolist() == [999, 5] and n_scored.tolist() == [2, 1000]


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (11, None, "b"),
        (12, [None], "b"),
        (13, [math.nan], "b"),
        (14, [math.inf], "b"),
        (15, [5.0], None),
    ]
    invalid_rows += [(None, [5.0], "b"), (20, [1.0], None)]
    rows = [
        (0, [1.0], "a"),
        (0, [1.0], "a"),
        (1, [10.0, 7.0], "a"),
        (2, [-1.0], "a"),
        (3, [], "a"),
    ]
    rows += [
        (4, [3.0], "b"),
        (5, [9.0], ""),
        (5, [9.5], "a"),
        (6, [2.9], "b"),
        (7, [1e30], "b"),
        (8, [0.5], "b"),
    ]
    rows += [(30, [1.0], "alone")]

    # Window bounds are inclusive. The positive with an empty embedding scores 0, matched only by row 8 after flooring.
    assert mine_negatives(spark, rows + invalid_rows, scale=1) == [
        (0, 1, 1, 5, 10, 9),
        (0, 1, 2, 4, 10, 3),
        (0, 3, 1, 8, 0, 0),
    ]


def test_raises_when_positive_score_overflows(spark):
    with pytest.raises(OverflowError, match="vector 1 "):
        mine_negatives(spark, [(0, [1.0], "a"), (1, [1e30], "a")])


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "a")]], ids=str
)
def test_returns_no_rows_when_no_triplets_exist(spark, rows):
    assert mine_negatives(spark, rows) == []
