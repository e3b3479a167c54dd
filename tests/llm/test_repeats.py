"""Tests for repeated passage removal, checked against a brute-force count of every window."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import count_min, repeats, results_sql
from tallyhouse.llm.text_arrays import to_bytes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_equals_sql,
    make_corpus,
    generate_random_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows


def reference_keep_flags(sequences, window):
    """Yield a keep mask for each sequence, with False for symbols inside a repeated window."""
    counts = Counter(
        hash(seq[start : start + window])
        for seq in sequences
        for start in range(len(seq) - window + 1)
    )
    for seq in sequences:
        flags, covered_until = [], 0
        for start in range(len(seq)):
            if (
                start + window <= len(seq)
                and counts[hash(seq[start : start + window])] > 1
            ):
                covered_until = start + window
            flags.append(start >= covered_until)
        yield flags


def flags_to_spans(flags):
    runs = [
        list(indices)
        for keep, indices in groupby(range(len(flags)), flags.__getitem__)
        if not keep
    ]
    return tuple((indices[0], indices[-1] + 1) for indices in runs)


@pytest.fixture(scope="module")
def documents():
    """Boilerplate in a third of the rows, near duplicates, periodic text, repeats at and just below the threshold, and edge cases."""
    rng = random.Random(1)
    boilerplate = generate_random_text(rng, 60)
    original = generate_random_text(rng, 300)
    long_text = generate_random_text(rng, 40_000)
    texts = [generate_random_text(rng, rng.randrange(120)) for _ in range(80)]
    texts += [
        f"{generate_random_text(rng, rng.randrange(50))} {boilerplate}\n{generate_random_text(rng, rng.randrange(50))}"
        for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, original, num_changes) for num_changes in range(8)
    ]
    texts += [
        long_text,
        long_text[-700:],
        boilerplate.replace(" ", "\t\n"),
        "ab " * 35,
        "cd " * 36,
        "é" * 3000,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        *[f"{n} {' '.join(long_text.split()[n * 99 : n * 100])} {n}" for n in (34, 35)],
    ]
    texts += [text[:90] for text in texts[:20]] + [text[90:180] for text in texts[:20]]
    duplicate_row = (9000, generate_random_text(rng, 50))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, original),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize(
    "window, cells_per_key", [(35, 16), (2, 1)], ids=["default", "overfull sketch"]
)
def test_word_removal_matches_brute_force(
    spark, documents, monkeypatch, window, cells_per_key
):
    monkeypatch.setattr(count_min, "CELLS_PER_KEY", cells_per_key)
    monkeypatch.setattr(count_min, "STRIPE_CELLS", 1 << 14)
    word_lists = [tuple((text or "").encode().split()) for _, text in documents]
    expected = Counter(
        (doc_id, len(words), flags_to_spans(flags), tuple(compress(words, flags)))
        for (doc_id, _), words, flags in zip(
            documents, word_lists, reference_keep_flags(word_lists, window)
        )
    )

    cleaned = repeats.remove_repeated_words(
        make_corpus(spark, documents), window
    ).collect()

    actual = [
        (
            *row[:2],
            tuple(map(tuple, row.spans)),
            tuple((row.text or "").encode().split()),
        )
        for row in cleaned
    ]
    assert Counter(actual) == expected
    assert {(row.doc_id, row.text) for row in cleaned if not row.spans} <= set(
        documents
    )


@pytest.mark.parametrize(
    "window, crowded_bytes", [(200, 1 << 20), (200, 1500), (7, 1 << 20)]
)
def test_byte_removal_matches_brute_force(
    spark, documents, monkeypatch, window, crowded_bytes
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", crowded_bytes)
    monkeypatch.setattr(repeats, "CROWDED_SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "CORPUS_BYTES_PER_BUCKET", 50_000)
    texts = [text if text is None else text.encode() for _, text in documents]
    expected = Counter(
        (
            doc_id,
            len(flags),
            flags_to_spans(flags),
            text and bytes(compress(text, flags)),
        )
        for (doc_id, _), text, flags in zip(
            documents,
            texts,
            reference_keep_flags([text or b"" for text in texts], window),
        )
    )

    cleaned = repeats.remove_repeated_bytes(
        make_corpus(spark, documents), window
    ).collect()

    assert (
        Counter((*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in cleaned)
        == expected
    )


def test_boilerplate_passages_are_distributed_across_anchors(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 1500)
    monkeypatch.setattr(repeats, "CROWDED_SAMPLE", 1.0)
    hot_anchors = repeats._find_hot_anchors(
        make_corpus(spark, documents), repeats._Prefilter(200, 34, 1, to_bytes)
    )

    def get_max_anchor_bytes(splits):
        data, offsets = to_bytes(pa.array([text for _, text in documents]))
        runs, passages = repeats._extract_passages(
            data, repeats._anchor_runs(data, offsets, 200, 34), 200, splits
        )
        bytes_by_anchor = Counter()
        for anchor, passage in set(zip(runs.anchors, passages.to_pylist())):
            bytes_by_anchor[anchor] += len(passage)
        return max(bytes_by_anchor.values())

    assert get_max_anchor_bytes(hot_anchors) < 1500 < get_max_anchor_bytes({}) / 5


def test_duplicate_rows_are_distributed_across_blocks(spark, as_if_large):
    rows = [(None, "the same words again")] * 600 + [(1, "other words")]
    blocks_df, _ = count_min.assign_blocks(make_corpus(spark, rows))
    assert (
        blocks_df.select("block").distinct().count()
        == spark.sparkContext.defaultParallelism
    )

    cleaned_df = repeats.remove_repeated_words(make_corpus(spark, rows), window=2)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [(None, "")] * 600 + [
        (1, "other words")
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=6, max_size=30), min_size=1), min_size=1
    ),
    st.integers(1, 6),
)
def test_merged_bwt_assigns_one_interval_per_distinct_window(shards, window):
    strings = [string for shard in shards for string in shard]
    transforms = [
        repeats.burrows_wheeler_transform(*to_bytes(pa.array(shard)))
        for shard in shards
    ]
    intervals = repeats.window_intervals(
        transforms, np.array([len(string) for string in strings]), window
    )

    windows = [
        string[start : start + window]
        for string in strings
        for start in range(len(string) - window + 1)
    ]
    assert [
        text for _, text in sorted(set(zip(intervals, windows, strict=True)))
    ] == sorted(set(windows))
    assert len(set(intervals)) == len(set(windows))


def test_bwt_of_banana():
    last_bytes, sentinel_positions = repeats.burrows_wheeler_transform(
        *to_bytes(pa.array(["banana"]))
    )
    assert (last_bytes, sentinel_positions.tolist()) == (b"annb\0aa", [4])


def test_word_removal_matches_sql_on_sample(spark, sample_dir):
    result_df = repeats.repeated_word_removal(spark, sample_dir)
    assert_equals_sql(result_df, results_sql.REPEATED_WORD_REMOVAL_SQL, sample_dir)


def test_digests_of_edge_case_documents(spark, tmp_path):
    rows = [(1, f"é{'x' * 201}\t\x0b{'y' * 201} z\n"), *EDGE_CASE_DOCUMENTS[:2]]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    empty_digest = hashlib.sha256().hexdigest()

    assert collect_sorted_rows(repeats.repeated_byte_removal(spark, str(tmp_path))) == [
        (1, 409, 402, 2, hashlib.sha256("é\t\x0b z\n".encode()).hexdigest()),
        (9001, 0, 0, 0, empty_digest),
        (9002, 0, 0, 0, empty_digest),
    ]
    assert collect_sorted_rows(repeats.repeated_word_removal(spark, str(tmp_path))) == [
        (1, 3, 0, hashlib.sha256(f"é{'x' * 201} {'y' * 201} z".encode()).hexdigest()),
        (9001, 0, 0, empty_digest),
        (9002, 0, 0, empty_digest),
    ]


@pytest.mark.parametrize(
    "remove", [repeats.remove_repeated_words, repeats.remove_repeated_bytes]
)
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(make_corpus(spark, [])).collect() == []
