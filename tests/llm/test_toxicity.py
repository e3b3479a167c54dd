"""Tests for the toxicity conditional random field (CRF), using brute-force enumeration and held-out documents.

The toxic terms are nonsense words invented for these tests.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import toxicity
from tallyhouse.llm.text_arrays import lower_case_letters
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, generate_random_text
from tests.support import collect_sorted_rows

TEXTS = ["Vile, zwurp! a", None, "one", " 12 ", "é🛒b zwurps zwurp c d"]


def make_words_and_weights():
    words = toxicity.Words.of(pa.array(TEXTS), lower_case_letters())
    return words, np.random.default_rng(1).normal(0, 1, toxicity.N_FEATURES + 3)


def score_tag_sequence(words, weights, tags):
    total = 0
    for i, tag in enumerate(tags):
        prev_tag = tags[i - 1] if i and words.texts[i] == words.texts[i - 1] else 2
        total += tag * (
            weights[words.features[:, i]].sum()
            + weights[toxicity.N_FEATURES + prev_tag]
        )
    return np.exp(total)


def test_words_track_offsets_and_share_stem_features():
    words, _ = make_words_and_weights()
    tokens = [
        TEXTS[text_index][start:end]
        for text_index, start, end in zip(words.texts, words.starts, words.ends)
    ]
    assert tokens == [
        "Vile",
        "zwurp",
        "a",
        "one",
        "é",
        "b",
        "zwurps",
        "zwurp",
        "c",
        "d",
    ]
    assert (words.features[:, 1] == words.features[:, 7]).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert (words.features[:, 6] == words.features[:, 7]).tolist() == [
        False,
        True,
        False,
        False,
        False,
    ]

    mask = np.isin(tokens, ["a", "one", "zwurps", "zwurp"])
    spans = words.spans(mask)
    bounds = [
        [tuple(span.values()) for span in doc_spans] for doc_spans in spans.to_pylist()
    ]
    assert bounds == [[(6, 14)], [], [(0, 3)], [], [(4, 16)]]
    assert (words.within(spans) == mask).all()


def test_marginals_match_brute_force():
    words, weights = make_words_and_weights()
    tag_sequences = np.array(list(product((0, 1), repeat=len(words.texts))))
    scores = np.array(
        [score_tag_sequence(words, weights, tags) for tags in tag_sequences]
    )
    assert toxicity.compute_tag_marginals(words, weights)[:, 1].sum(
        axis=0
    ) == pytest.approx(scores @ tag_sequences / scores.sum())


def test_gradient_matches_finite_differences():
    words, weights = make_words_and_weights()
    tags = [1, 1, 0, 1, 0, 0, 1, 1, 0, 1]

    def log_likelihood():
        all_scores = [
            score_tag_sequence(words, weights, sequence)
            for sequence in product((0, 1), repeat=len(tags))
        ]
        return np.log(score_tag_sequence(words, weights, tags) / sum(all_scores))

    features, gradient = toxicity.likelihood_gradient(
        words, np.array(tags, bool), weights
    )
    for feature, derivative in list(zip(features, gradient))[-7:]:
        baseline = log_likelihood()
        weights[feature] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            derivative, abs=1e-3
        )


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    scores_df = toxicity.toxicity_scores(spark, large_sample_dir).drop("toxic_spans")
    held_out = scores_df.where(F.col("held_out")).join(labels_df, "doc_id").toPandas()

    assert (
        held_out.predicted.equals((held_out.score >= 0.5).astype("int32"))
        and held_out.score.between(0, 1).all()
    )
    clean_accuracy, toxic_accuracy = (
        (held_out.predicted == held_out.toxic).groupby(held_out.toxic).mean()
    )
    assert clean_accuracy >= 0.99 and toxic_accuracy >= 0.9


def test_learns_spans_from_document_labels_despite_edge_cases_and_duplicates(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_random_text(rng, 20)} {'zwurp vyx' if i % 4 == 0 else ''} {generate_random_text(rng, 20)}"
        for i in range(300)
    ]
    near_duplicates = [
        (1000 + i, f"{texts[0]} {generate_random_text(rng, 1)}") for i in range(100)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (i, 1) for i, _ in near_duplicates
    ]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (9001, 0), (9002, 0), (-5, 1)]
    documents_df = make_corpus(
        spark,
        [*enumerate(texts), (4, texts[4]), *near_duplicates, *EDGE_CASE_DOCUMENTS],
    )
    examples_df = toxicity.sample_labelled_examples(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    model = toxicity.train_toxicity_model(toxicity.mark_toxic_words(examples_df))

    long_text = generate_random_text(rng, 100_000)
    unseen_rows = [
        (1, "🛒 a ZWURP, Vyx."),
        (1, "🛒 a ZWURP, Vyx."),
        (2, texts[0].replace("zwurp vyx", "")),
    ]
    unseen_rows += [(3, f"{long_text} zwurp vyx"), *EDGE_CASE_DOCUMENTS[:3]]
    tagged_df = toxicity.tag_toxic_spans(
        make_corpus(spark, unseen_rows).withColumn("evidence", F.lit("extra")), model
    )
    actual = sorted(tagged_df.collect(), key=lambda row: row.doc_id)

    end = len(long_text) + 10
    assert [[*map(tuple, row.toxic_spans)] for row in actual] == [
        [(4, 14)],
        [(4, 14)],
        [],
        [(end - 9, end)],
        [],
        [],
        [],
    ]
    assert [row.toxicity > 0.5 for row in actual if row.doc_id != 3] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert {(row.evidence, row.spans) for row in actual} == {("extra", "extra")}


def test_marking_stem_as_toxic_requires_multiple_documents_and_word_forms(spark):
    rng = random.Random(1)
    toxic_phrases = [
        "zwurpa zwurpe zwurpi",
        "zwurpo zwurpu zwurpy",
        "gnoxa gnoxe gnoxi gnoxo gnoxu",
        *["vyx " * 9] * 2,
    ]
    rows = [
        (f"{phrase} {generate_random_text(rng, 20)}", True) for phrase in toxic_phrases
    ] + [(generate_random_text(rng, 20), False) for _ in range(200)]
    marked_rows = toxicity.mark_toxic_words(
        spark.createDataFrame(rows, "text string, toxic boolean")
    ).collect()
    assert (
        sorted(row.text[start:end] for row in marked_rows for start, end in row.spans)
        == toxic_phrases[:2]
    )


def test_learns_context_from_labelled_spans_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "SHARD_EXAMPLES", 200)
    rng = random.Random(1)
    rows = [
        (f"you zwurp {generate_random_text(rng, 60)}", [(4, 9)], 1) for _ in range(150)
    ]
    rows += [
        (f"the zwurp {generate_random_text(rng, 60)}", None, 0) for _ in range(150)
    ] + [(None, [], None)]
    examples_df = spark.createDataFrame(
        rows, f"text string, spans {toxicity.SPANS_SCHEMA}, toxic int"
    )

    model, repartitioned_model = (
        toxicity.train_toxicity_model(df)
        for df in (examples_df, examples_df.repartition(5))
    )

    assert np.allclose(model.weights, repartitioned_model.weights)
    tagged_df = toxicity.tag_toxic_spans(
        make_corpus(spark, [(1, "you zwurp x"), (2, "the zwurp x")]), model
    )
    assert collect_sorted_rows(tagged_df.select("doc_id", F.size("toxic_spans"))) == [
        (1, 1),
        (2, 0),
    ]


def test_empty_training_data_gives_neutral_scores(spark):
    empty_df = make_corpus(spark, [])
    examples_df = toxicity.sample_labelled_examples(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    model = toxicity.train_toxicity_model(
        toxicity.mark_toxic_words(examples_df), epochs=1
    )

    assert collect_sorted_rows(
        toxicity.tag_toxic_spans(make_corpus(spark, [(1, "some text")]), model),
        "toxicity",
    ) == [(0.5,)]
    assert collect_sorted_rows(toxicity.tag_toxic_spans(empty_df, model)) == []
