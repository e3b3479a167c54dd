"""Tests for the language and quality classifiers, using held-out sample documents and synthetic languages."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import classifiers
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, generate_random_text
from tests.support import collect_sorted_rows

# Ten synthetic languages, so that the language bitmask needs more than one byte.
ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx", "αβγ", "一二三"]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predicted = (
        classifiers.language_id(spark, sample_dir).join(documents, "doc_id").toPandas()
    )
    held_out = predicted[predicted.held_out]

    assert len(predicted) == documents.count() and predicted.score.between(0, 1).all()
    assert 0.2 < len(held_out) / len(predicted) < 0.3
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.99


def test_language_id_handles_edge_case_rows(spark):
    rng = random.Random(1)
    train_rows = [
        (doc_id, generate_random_text(rng, 300, alphabet), alphabet)
        for doc_id, alphabet in enumerate(ALPHABETS)
    ]
    train_rows += [
        (20, generate_random_text(rng, 900, "def"), "def"),
        (21, generate_random_text(rng, 300, "yz"), None),
        (22, None, "none"),
    ]
    filters = classifiers.train_language_filters(make_corpus(spark, train_rows))

    mixed_language_text = generate_random_text(
        rng, 20_000, "abc"
    ) + generate_random_text(rng, 40_000, "ghi")
    test_rows = [
        (doc_id, generate_random_text(rng, 20, alphabet).upper())
        for doc_id, alphabet in enumerate(ALPHABETS)
    ]
    test_rows += [
        (10, "zyzzy"),
        (11, "12 + 3!"),
        (12, "a"),
        (12, "a"),
        (13, mixed_language_text),
        *EDGE_CASE_DOCUMENTS[:3],
    ]
    actual = collect_sorted_rows(
        classifiers.identify_languages(make_corpus(spark, test_rows), filters),
        "doc_id",
        "lang_pred",
        "lang_score",
    )

    assert [language for _, language, _ in actual] == [
        *ALPHABETS,
        "def",
        "und",
        "abc",
        "abc",
        "ghi",
        *["und"] * 3,
    ]
    assert all(score > 0.9 for _, _, score in actual[:10])
    assert [score for _, _, score in actual[10:12] + actual[-3:]] == [0] * 5


def extract_char_ngrams(text):
    padded = f" {' '.join(text.split())} "
    return [
        padded[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(padded) - size + 1)
    ]


@pytest.mark.parametrize(
    "part_bytes, tolerance",
    [(32 << 20, 0.002), (1 << 13, 0.03)],
    ids=["whole", "in parts"],
)
def test_language_scores_match_exact_ngram_sets(
    spark, monkeypatch, part_bytes, tolerance
):
    monkeypatch.setattr(classifiers, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    train_texts = {
        "one": generate_random_text(rng, 900, "abcdefgh"),
        "two": generate_random_text(rng, 500, "efghijkl"),
    }
    filters = classifiers.train_language_filters(
        make_corpus(spark, [(1, text, lang) for lang, text in train_texts.items()])
    )
    texts = [
        generate_random_text(rng, 300, alphabet)
        for alphabet in ("abcdefgh", "efghijkl", "abcdefghi", "ghijklmn")
    ]
    documents = make_corpus(spark, [*enumerate(texts), (4, texts[0]), (5, None)])
    actual = collect_sorted_rows(
        classifiers.identify_languages(documents, filters),
        "doc_id",
        "lang_pred",
        "lang_score",
        "row",
    )

    ngram_counts = {
        lang: Counter(extract_char_ngrams(text)) for lang, text in train_texts.items()
    }
    ngram_freqs = {
        lang: Counter({ngram: n / counts.total() for ngram, n in counts.items()})
        for lang, counts in ngram_counts.items()
    }
    max_freqs = ngram_freqs["one"] | ngram_freqs["two"]
    ngram_sets = {
        lang: {ngram for ngram in freqs if freqs[ngram] >= 0.25 * max_freqs[ngram]}
        for lang, freqs in ngram_freqs.items()
    }
    expected = []
    for text in [*texts, texts[0]]:
        hit_rate, lang = max(
            (np.mean([ngram in ngrams for ngram in extract_char_ngrams(text)]), lang)
            for lang, ngrams in ngram_sets.items()
        )
        expected.append(
            (len(expected), lang, pytest.approx(hit_rate, abs=tolerance), "extra")
        )
    assert actual == [*expected, (5, "und", 0, "extra")]
    assert filters.masks.nbytes <= part_bytes and (filters.n_parts > 1) == (
        part_bytes == 1 << 13
    )


def test_learns_300_languages_and_breaks_ties_by_size_then_order(spark):
    rows = [
        (doc_id, f"{chr(0x4E00 + doc_id) * 5} " * 3, f"language {doc_id}")
        for doc_id in range(300)
    ]
    rows += [
        (300, "same", "b"),
        (300, "same", "c"),
        (301, "twin", "d"),
        (301, "twin twin", "e"),
    ]
    documents = make_corpus(spark, rows)
    predicted = classifiers.identify_languages(
        documents, classifiers.train_language_filters(documents)
    )
    assert [
        lang for _, lang in collect_sorted_rows(predicted, "doc_id", "lang_pred")
    ] == [row[2] for row in rows[:300]] + [*"bbee"]


def test_confirmed_ngrams_prevent_documents_from_inflating_their_own_fit(spark):
    # A synthetic language with a 3,500-character alphabet, so most n-grams in any text are unseen.
    rng = random.Random(1)
    alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 3500)))
    rows = [(i, generate_random_text(rng, 200, alphabet), "large") for i in range(100)]
    rows += [
        (100 + i, generate_random_text(rng, 200, "abcd"), "small") for i in range(20)
    ]
    rows += [
        (120, generate_random_text(rng, 200, alphabet), None),
        (121, generate_random_text(rng, 200, "abcd"), None),
    ]
    rows += [(122, generate_random_text(rng, 200, "абвгдежз"), "small")] * 5 + [
        (123, generate_random_text(rng, 200, "αβγδ"), "alone")
    ]
    documents = make_corpus(spark, rows)
    filters = classifiers.train_language_filters(documents, confirmed=True)

    fit_scores = dict(
        collect_sorted_rows(
            classifiers.identify_languages(documents, filters), "doc_id", "lang_fit"
        )
    )
    assert filters.languages == ["large", "small"] and filters.coverage[0] < 0.2
    assert (
        min(fit_scores[doc_id] for doc_id in range(122)) > 0.7
        and max(fit_scores[122], fit_scores[123]) < 0.3
    )


def test_language_scores_correct_for_bloom_filter_false_positives(spark):
    rng = random.Random(1)
    filters = classifiers.train_language_filters(
        make_corpus(spark, [(1, generate_random_text(rng, 2000, "abcdef"), "sparse")])
    )
    noise = np.random.default_rng(1).random(filters.masks.shape) < 0.9
    masks = filters.masks | noise.astype(np.uint8) << 1
    combined_filters = classifiers.LanguageBloomFilters(
        ["sparse", "full"], masks, np.append(filters.false_positive_rates, 0.81)
    )

    half_known = make_corpus(
        spark,
        [
            (
                1,
                f"{generate_random_text(rng, 500, 'abcdef')} {generate_random_text(rng, 500, 'ghijklmnop')}",
            )
        ],
    )
    actual = collect_sorted_rows(
        classifiers.identify_languages(half_known, combined_filters),
        "lang_pred",
        "lang_score",
    )
    assert actual == [("sparse", pytest.approx(0.5, abs=0.05))]


@pytest.mark.parametrize("n_documents", [100, 800])
def test_learns_large_alphabet_below_and_above_one_million_ngrams(spark, n_documents):
    # A synthetic language with a 3,500-character alphabet and about 3,600 n-grams per document.
    rng = random.Random(1)
    alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 3500)))
    rows = [
        (doc_id, generate_random_text(rng, 200, alphabet), "large")
        for doc_id in range(n_documents)
    ]
    rows += [
        (n_documents, generate_random_text(rng, 200, "abc"), "small"),
        (n_documents + 1, generate_random_text(rng, 2000, "αβγδεζηθικλμ"), None),
    ]
    documents = make_corpus(spark, rows)
    filters = classifiers.train_language_filters(documents)
    *known, unknown = collect_sorted_rows(
        classifiers.identify_languages(documents, filters),
        "doc_id",
        "lang_pred",
        "lang_score",
    )

    assert min(score for _, _, score in known) == pytest.approx(1)
    assert [language for _, language, _ in known] == ["large"] * n_documents + ["small"]
    assert unknown[2] < 0.1 and filters.false_positive_rates.max() < 0.16


def test_predicts_quality_of_held_out_documents(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    scores = classifiers.quality_scores(spark, large_sample_dir)
    held_out = scores.where(F.col("held_out")).join(labels, "doc_id").toPandas()

    assert held_out.predicted.equals((held_out.score >= 0.3).astype("int32"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_quality_model_handles_edge_case_rows_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, 40).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(200)
    ]
    documents = make_corpus(
        spark, [*enumerate(texts), (1, texts[1]), *EDGE_CASE_DOCUMENTS]
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (None, 0),
        (9001, 1),
        (-5, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")

    weights = classifiers.train_quality_model(documents, labels, shards=2, epochs=2)
    repartitioned_weights = classifiers.train_quality_model(
        documents.repartition(3), labels.repartition(5), shards=2, epochs=2
    )
    assert np.allclose(weights, repartitioned_weights)

    text_with_trailing_junk = generate_random_text(rng, 30_000) + generate_random_text(
        rng, 30_000
    ).replace(" ", "$$$ ")
    unseen = make_corpus(
        spark,
        [
            (1, generate_random_text(rng, 50)),
            (2, text_with_trailing_junk),
            *EDGE_CASE_DOCUMENTS[:3],
        ],
    )
    scores = collect_sorted_rows(
        classifiers.score_quality(unseen, weights), "doc_id", "quality_score"
    )
    clean_score, junk_score, *empty_scores = [score for _, score in scores]
    assert junk_score < 0.2 and clean_score > 0.8
    assert empty_scores == pytest.approx([1 / (1 + np.exp(-weights[-1]))] * 3)


def test_quality_scores_match_reference_training_on_exact_ngrams(spark):
    rng = random.Random(1)
    optimiser = classifiers.FtrlConfig()
    words = [["good", "fine", "text"], ["buy", "$$$", "text"]]
    texts = [
        " ".join(rng.choices(words[doc_id % 2], k=rng.randrange(9)))
        for doc_id in range(40)
    ]
    documents = make_corpus(spark, list(enumerate(texts)))
    labels = documents.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    weights = classifiers.train_quality_model(documents, labels, shards=2, epochs=2)

    feature_ids = {}

    def extract_features(text):
        tokens = [
            "ditto" if word == prev_word else word
            for prev_word, word in pairwise([None, *text.split()])
        ]
        counts = Counter([*tokens, *pairwise(tokens)])
        norm = np.sqrt(1 + sum(n**2 for n in counts.values()))
        features = [
            feature_ids.setdefault(ngram, len(feature_ids))
            for ngram in ["intercept", *counts]
        ]
        return np.array(features), np.array([1, *(n / norm for n in counts.values())])

    state, hashed_ids = np.zeros((2, 100)), collect_sorted_rows(
        documents.select(F.xxhash64("doc_id"), "doc_id")
    )
    for _ in range(2):
        shards = np.array([state, state])
        for id_hash, doc_id in hashed_ids:
            optimiser.update(
                *shards[id_hash % 2], *extract_features(texts[doc_id]), 1 - doc_id % 2
            )
        changed = shards[:, 1] != state[1]
        average = (shards * changed[:, None]).sum(axis=0) / changed.sum(axis=0).clip(1)
        state = np.where(changed.any(axis=0), average, state)

    margins = [
        optimiser.weights(*state)[features] @ values
        for features, values in map(extract_features, texts)
    ]
    scores = collect_sorted_rows(
        classifiers.score_quality(documents, weights), "doc_id", "quality_score"
    )
    assert [score for _, score in scores] == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_unregularised_ftrl_matches_adagrad():
    rng = np.random.default_rng(1)
    optimiser = classifiers.FtrlConfig(alpha=0.5, beta=1, l1=0, l2=0)
    z, n, weights, squared_gradient_sum = np.zeros((4, 3))
    for values, label in zip(rng.random((30, 3)), rng.integers(2, size=30)):
        optimiser.update(z, n, np.arange(3), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient

    assert optimiser.weights(z, n) == pytest.approx(weights)
    assert not classifiers.FtrlConfig(l1=np.abs(z).max()).weights(z, n).any()


def test_empty_training_data_yields_default_predictions(spark):
    empty_df = make_corpus(spark, [])
    single_doc_df = make_corpus(spark, [(1, "some text")])
    filters = classifiers.train_language_filters(empty_df)
    weights = classifiers.train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int"), epochs=1
    )

    assert collect_sorted_rows(
        classifiers.identify_languages(single_doc_df, filters),
        "lang_pred",
        "lang_score",
    ) == [("und", 0)]
    assert collect_sorted_rows(
        classifiers.score_quality(single_doc_df, weights), "quality_score"
    ) == [(0.5,)]
    assert (
        collect_sorted_rows(
            classifiers.score_quality(
                classifiers.identify_languages(empty_df, filters), weights
            )
        )
        == []
    )
