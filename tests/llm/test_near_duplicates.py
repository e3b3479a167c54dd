"""Tests for near-duplicate document and line detection, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import near_duplicates, results_sql
from tallyhouse.operators import components
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_equals_sql,
    make_corpus,
    generate_random_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows, treated_as_large


def reference_similar_pairs(sets, min_percent):
    overlaps = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and sets[b]
    ]
    unions = [
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    ]
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in unions
        if 100 * overlap >= min_percent * union
    ]


def reference_connected_components(n_nodes, edges):
    """Return the lowest node ID in each node's connected component."""
    component_ids = list(range(n_nodes))
    for a, b, _ in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def shingles(symbols):
    return {
        symbols[start : start + 5]
        for start in range(max(len(symbols) - 4, 1))
        if symbols
    }


def word_shingles(text):
    return shingles(tuple((text or "").encode().lower().split()))


@pytest.fixture(params=["small", "large"])
def either_size(request, spark, monkeypatch):
    """Run on both code paths; "large" forces cell splitting, shuffle joins and multi-round union-find on a small corpus."""
    if request.param == "small":
        yield
        return
    for name, value in {
        "CHUNK_TEXTS": 8,
        "BROADCAST_HANDLES": 0,
        "BAND_KEYS_AT_ONCE": 500,
        "STEP_WORDS": 40,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 200)
    with treated_as_large(spark):
        yield


@pytest.fixture(scope="module")
def texts():
    """Return a near-duplicate cluster with outliers, a chain of edits, boilerplate, and pairs at and below the threshold."""
    rng = random.Random(1)
    original = generate_random_text(rng, 150)
    boilerplate = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 40_000)
    texts = [replace_random_words(rng, original, rng.randrange(7)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randrange(5, 40))}"
        for _ in range(30)
    ] + [generate_random_text(rng, 100)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        "a b c d e f g h",
        "A b c\td e f\ng",
        "i j k l m n o",
        "i j k l m n",
        "Short é",
        "short é",
        "short É",
    ]
    texts += [
        long_text,
        long_text[20_000:],
        long_text[:150_000] + generate_random_text(rng, 20_000),
        None,
        None,
        "",
        " ",
        " ",
    ]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.integers(1, 100),
)
def test_signature_tree_join_finds_all_similar_pairs(sets, min_percent):
    left, right, similarity = near_duplicates.signature_tree_join(
        [np.array([*elements]) for elements in sets], min_percent
    )
    actual = zip(np.minimum(left, right), np.maximum(left, right), similarity)
    assert sorted(actual) == reference_similar_pairs(sets, min_percent)


def test_document_groups_match_brute_force(spark, texts, either_size):
    shingle_sets = [word_shingles(text) for text in texts]
    component_ids = reference_connected_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, 75)
    )

    grouped = near_duplicates.group_near_duplicates(
        make_corpus(spark, list(enumerate(texts)))
    )

    assert collect_sorted_rows(grouped.drop("digest")) == [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            root,
            component_ids.count(root),
            doc_id == root,
        )
        for doc_id, root in enumerate(component_ids)
    ]


@pytest.fixture
def unsettled_counts(monkeypatch):
    """Use small chunks and record the number of split-cell members before and after candidate pruning."""
    counts = []
    original_split = near_duplicates._split_crowded_cells

    def split_and_count(members, *args):
        candidates = original_split(members, *args)
        counts.extend([members.count(), candidates.count()])
        return candidates

    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "CROWDED_CHUNKS", 0)
    monkeypatch.setattr(near_duplicates, "_split_crowded_cells", split_and_count)
    return counts


def test_separates_two_near_duplicate_clusters_without_pairwise_comparison(
    spark, unsettled_counts
):
    rng = random.Random(1)
    prefix = generate_random_text(rng, 164)
    suffixes = [generate_random_text(rng, 38), generate_random_text(rng, 38)]
    rows = [
        (doc_id, f"{prefix} {suffixes[doc_id % 2]} {doc_id}") for doc_id in range(400)
    ]

    # The suffixes are boilerplate, so the rarest shingles come from the shared prefix and put both clusters in one cell.
    rows += [(doc_id, suffixes[doc_id % 2]) for doc_id in range(400, 900)]
    grouped = near_duplicates.group_near_duplicates(make_corpus(spark, rows))

    expected = [
        (doc_id, doc_id % 2 + (400 if doc_id >= 400 else 0)) for doc_id in range(900)
    ]
    assert collect_sorted_rows(grouped, "doc_id", "component_id") == expected
    assert unsettled_counts[0] - unsettled_counts[1] >= 400


@pytest.mark.parametrize("shared_characters, n_unsettled", [(91, 0), (92, 2)])
def test_pruning_keeps_the_only_pair_that_could_connect_two_clusters(
    spark, shared_characters, n_unsettled
):
    characters = map(chr, range(0x4E00, 0x9FFF))

    def take_unique_chars(length):
        return "".join(islice(characters, length))

    # Lines of 103 characters have 99 shingles, and reach 80% Jaccard similarity when they share 88 of them.
    prefix = take_unique_chars(80)
    bridge = take_unique_chars(shared_characters - 80)
    cluster_prefixes = [prefix + take_unique_chars(22), prefix + take_unique_chars(22)]
    lines = [
        prefix + bridge + take_unique_chars(23 - len(bridge)) for _ in cluster_prefixes
    ] + [base + take_unique_chars(1) for base in cluster_prefixes * 50]
    rows = [
        (0, i, bytes([i]), 0.125, bytes([i % 2]), i % 2 == 1, line)
        for i, line in enumerate(lines)
    ]
    schema = "cell long, handle long, digest binary, weight double, root binary, is_open boolean, text string"
    cell = spark.createDataFrame(rows, schema)

    build_shingle_sets = partial(near_duplicates._line_shingle_sets, shingle_chars=5)
    candidates = near_duplicates._split_crowded_cells(
        cell.drop("text"), cell.select("digest", "text"), build_shingle_sets, 80
    )

    assert collect_sorted_rows(candidates, "handle") == [
        (handle,) for handle in range(n_unsettled)
    ]


@pytest.fixture
def work(monkeypatch):
    """Use small chunks and return a function that reports the number of texts and pairs in tiles since its last call."""
    tile_sizes = []
    original_compare = near_duplicates._compare_in_tiles

    def count_and_compare(tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_compare(tiles, *args)

    def get_and_reset_counts():
        counts = np.array(
            [sum(tile_sizes), sum(size * (size - 1) // 2 for size in tile_sizes)]
        )
        tile_sizes.clear()
        return counts

    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", count_and_compare)
    return get_and_reset_counts


def test_comparisons_scale_roughly_linearly_for_templated_lines(spark, work):
    # The lines are synthetic. They share LSH bands, but only the last five are near-duplicates of another line.
    rng, work_counts = random.Random(1), []
    template = "Thank you for your order {}, which will leave our warehouse within two working days, as promised."
    order_ids = [
        generate_random_text(rng, 9, "abcdefghijklmnopqrstuvwxyz")[:13]
        for _ in range(2000)
    ]
    for n_lines in (1000, 2000):
        lines = [
            *map(template.format, order_ids[:n_lines]),
            *[f"{template.format(order_id)}!" for order_id in order_ids[:5]],
        ]
        cleaned = near_duplicates.remove_similar_lines(
            make_corpus(spark, list(enumerate(lines)))
        )
        work_counts.append(work())

        component_ids = reference_connected_components(
            len(lines), reference_similar_pairs([*map(shingles, lines)], 80)
        )
        assert collect_sorted_rows(cleaned.where("n_lines_removed = 0"), "doc_id") == [
            (root,) for root in sorted(set(component_ids))
        ]
    assert (work_counts[1] < 2.5 * work_counts[0]).all()


def test_cell_splitting_reduces_comparisons_for_boilerplate_pages_without_losing_edges(
    spark, work, monkeypatch
):
    rng, n_pairs = random.Random(1), []
    paragraphs = [generate_random_text(rng, 40) for _ in range(40)]
    pages = [" ".join(rng.sample(paragraphs, 5)) for _ in range(2000)]
    pages += [f"{page} end" for page in pages[:5]]
    shingle_ids = {}
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in word_shingles(page)
        }
        for page in pages
    ]
    component_ids = reference_connected_components(
        len(pages), reference_similar_pairs(shingle_sets, 75)
    )

    for split_threshold in (near_duplicates.CROWDED_CHUNKS, 10**9):
        monkeypatch.setattr(near_duplicates, "CROWDED_CHUNKS", split_threshold)
        grouped = near_duplicates.group_near_duplicates(
            make_corpus(spark, list(enumerate(pages)))
        )
        n_pairs.append(work()[1])
        assert collect_sorted_rows(grouped, "doc_id", "component_id") == list(
            enumerate(component_ids)
        )
    assert n_pairs[0] < n_pairs[1] / 2


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 8)
    shingle_sets = [
        word_shingles(text) if texts.index(text) == doc_id else set()
        for doc_id, text in enumerate(texts)
    ]
    pairs = near_duplicates.similar_document_pairs(
        make_corpus(spark, list(enumerate(texts)))
    )
    assert collect_sorted_rows(pairs) == reference_similar_pairs(shingle_sets, 75)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "twin"),
        (1, "twin"),
        (None, "twin"),
        (1, "other"),
        (3, "Tie"),
        (3, "tie"),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents = make_corpus(spark, rows)
    deduplicated = near_duplicates.drop_near_duplicates(documents)

    assert deduplicated.columns == documents.columns
    actual = [
        (doc_id, text and text.lower())
        for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(
        [(1, "twin"), (1, "other"), (3, "tie"), *EDGE_CASE_DOCUMENTS]
    )


def test_sample_groups_match_reference_sql(spark, sample_dir):
    groups = near_duplicates.jaccard_components(spark, sample_dir)
    assert_equals_sql(groups, results_sql.JACCARD_COMPONENTS_SQL, sample_dir)


@pytest.mark.parametrize("n_words", [5, 60])
def test_lsh_bands_have_high_recall_just_above_threshold_and_no_unrelated_collisions(
    n_words,
):
    rng = random.Random(1)
    lines = [generate_random_text(rng, n_words) for _ in range(2000)]
    truncated = [line[: 5 + (len(line) - 4) * 4 // 5] for line in lines]
    keys, truncated_line_keys = (
        near_duplicates.compute_band_keys(pa.array(batch), 5, 16, 6)
        for batch in (lines, truncated)
    )

    assert (keys == truncated_line_keys).any(axis=1).mean() >= 0.98
    assert len(np.unique(keys)) == keys.size


def test_line_deduplication_uses_exactly_the_similar_pairs_sharing_a_band(
    spark, either_size
):
    rng = random.Random(1)
    base_line = generate_random_text(rng, 40)
    long_line = generate_random_text(rng, 30_000)
    lines = [
        replace_random_words(rng, base_line, rng.randrange(6)) for _ in range(90)
    ] + [generate_random_text(rng, 9) for _ in range(90)]
    lines += [long_line, long_line[999:], "abc", " abc\r", "abd"]
    lines += ["abcdefghi", "abcdefgh", "12345678", "1234567", "", " "]
    rng.shuffle(lines)
    edges = reference_similar_pairs([shingles(line.strip()) for line in lines], 80)
    keys = near_duplicates.compute_band_keys(
        pa.array([line.strip() for line in lines]), 5, 16, 6
    )
    lsh_edges = [edge for edge in edges if (keys[edge[0]] == keys[edge[1]]).any()]
    assert len(lsh_edges) >= 0.99 * len(edges)

    keep_mask = [
        root == i
        for i, root in enumerate(reference_connected_components(len(lines), lsh_edges))
    ]
    doc_spans = [
        range(start, min(start + 4, len(lines))) for start in range(0, len(lines), 4)
    ]
    rows = [(span.start, "\n".join(lines[i] for i in span)) for span in doc_spans]
    expected = [
        (
            span.start,
            "\n".join(lines[i] for i in span if keep_mask[i]),
            sum(not keep_mask[i] for i in span),
        )
        for span in doc_spans
    ]

    cleaned = near_duplicates.remove_similar_lines(
        make_corpus(spark, [*rows, rows[0], *EDGE_CASE_DOCUMENTS])
    )

    unchanged_rows = [(doc_id, text, 0) for doc_id, text in EDGE_CASE_DOCUMENTS]
    actual = collect_sorted_rows(cleaned, "doc_id", "text", "n_lines_removed", "kept")
    assert Counter(actual) == Counter(
        (*row, "extra") for row in [*expected, expected[0], *unchanged_rows]
    )


@pytest.mark.parametrize(
    "operator",
    [near_duplicates.drop_near_duplicates, near_duplicates.remove_similar_lines],
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []
