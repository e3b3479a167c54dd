"""Tests for spelling variant grouping, checked against a brute-force comparison of all word pairs."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import results_sql, spelling
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_equals_sql,
    make_corpus,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def are_spelling_neighbours(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variant_groups(counts):
    neighbours = {
        word: [other for other in counts if are_spelling_neighbours(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if form and counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word in sorted(counts)
    ]


def group_variants(spark, counts, **kwargs):
    occurrences_df = spark.createDataFrame(
        pa.table({"word": [word for word, n in counts.items() for _ in range(n)]})
    )
    return collect_sorted_rows(
        spelling.group_spelling_variants(
            add_conflicting_columns(occurrences_df), **kwargs
        )
    )


@settings(max_examples=200, deadline=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 1), st.text("ab🛒", max_size=5)),
        min_size=1,
        max_size=40,
    )
)
def test_scan_matches_brute_force_within_each_block(entries):
    blocks, words = zip(*sorted(entries))
    indices = np.arange(len(words))
    scans = spelling.scan_sorted_list(
        pa.array(words), np.array(blocks), indices, np.full(len(words), 99)
    )

    actual = sorted(pair for scan in scans for pair in zip(*scan))
    candidate_pairs = [
        (i, j) for i, j in product(indices, indices) if blocks[i] == blocks[j]
    ]
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if are_spelling_neighbours(words[i], words[j])
    ]


def test_spelling_variants_match_sql_on_sample(spark, sample_dir):
    assert_equals_sql(
        spelling.spelling_variants(spark, sample_dir),
        results_sql.SPELLING_VARIANTS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    "block_words", [20_000, 12], ids=["whole blocks", "halved blocks"]
)
def test_grouping_matches_brute_force_on_dense_vocabulary_with_hot_prefix(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "WORDS_PER_SCAN", 50)
    rng = random.Random(1)
    words = ["".join(rng.choices("ab|é", k=rng.randint(1, 6))) for _ in range(700)]
    counts = {
        word: 2 ** rng.randrange(7)
        for word in words + [f"commonprefix{word}" for word in words[:300]]
    }
    assert group_variants(
        spark, counts, min_length=1, min_count=1
    ) == reference_variant_groups(counts)


def test_variant_chain_resolves_to_single_root(spark):
    counts = {"x" * (5 + step): 3 * 2**step for step in range(9)}
    assert {root for _, _, root, *_ in group_variants(spark, counts)} == {"x" * 13}


def test_groups_variants_in_edge_case_documents(spark):
    # The misspellings are synthetic test data.
    long_word = "z" * 300
    texts = [
        "Colour colour-COLOUR " * 2,
        "colors colors,colors9 color_color color",
        "cat cat cat twice twice",
    ]
    texts += [
        "ÉCOLE École école " * 3,
        f"{long_word}a {long_word}a {long_word} " * 3,
        ("y" * 100_000 + " ") * 3,
    ]
    documents_df = make_corpus(
        spark,
        [
            *enumerate(texts),
            (1, "dolor"),
            (1, "dolor"),
            (None, "dolor"),
            *EDGE_CASE_DOCUMENTS,
        ],
    )

    assert collect_sorted_rows(
        spelling.group_spelling_variants(spelling.word_occurrences(documents_df))
    ) == [
        ("color", "colour", "colour", 3, 3, 6),
        ("colors", None, "colors", 3, 1, None),
        ("colour", None, "colour", 6, 1, None),
        ("dolor", None, "dolor", 3, 1, None),
        ("y" * 100_000, None, "y" * 100_000, 3, 0, None),
        (long_word, f"{long_word}a", f"{long_word}a", 3, 1, 6),
        (f"{long_word}a", None, f"{long_word}a", 6, 1, None),
        ("École", None, "École", 6, 1, None),
        ("école", "École", "École", 3, 1, 6),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            spelling.group_spelling_variants(
                spelling.word_occurrences(make_corpus(spark, []))
            )
        )
        == []
    )
