"""Tests for benchmark contamination detection, checked against a dynamic-programming edit distance."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, generate_random_text
from tests.support import collect_sorted_rows


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (pattern_char != text_char),
                )
            )
    return min(row)


def collect_leaks(spark, documents, items, **options):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontamination.find_benchmark_items(
        make_corpus(spark, documents), benchmark, **options
    )
    return [
        [tuple(leak)[:2] for leak in row.leaks]
        for row in result_df.orderBy("doc_id").collect()
    ]


@settings(database=None, deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=100))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert decontamination.substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_multi_pass_search_finds_exactly_the_items_within_edit_budget(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", 150)
    rng = random.Random(1)
    items = ["".join(rng.choices("abé", k=rng.randint(14, 60))) for _ in range(8)]

    # The edits to the benchmark items are synthetic.
    def apply_random_edits(text):
        for _ in range(rng.randrange(14)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", "a", "x"]) + text[pos + rng.randrange(2) :]
            )
        return (
            "".join(rng.choices("abé", k=rng.choice([0, 30])))
            + text
            + "b" * rng.randrange(2)
        )

    texts = [apply_random_edits(rng.choice(items)) for _ in range(150)]
    expected = [
        [
            (item_id, distance)
            for item_id, item in enumerate(items)
            if (distance := reference_edit_distance(item, text)) <= len(item) // 10
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 120
    assert (
        collect_leaks(spark, list(enumerate(texts)), list(enumerate(items))) == expected
    )


@pytest.mark.parametrize(
    "bytes_per_pass", [4 << 20, 100], ids=["one pass", "several passes"]
)
def test_handles_edge_case_documents_and_items(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(1)
    item = "Which straße leads to the made-up town hall?"
    null_id_item = generate_random_text(rng, 10)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "no id"),
        (None, null_id_item),
    ]
    long_text = generate_random_text(rng, 300_000, "abcdefghijklmé") + item
    documents = [
        (1, item.upper().replace(" ", " \n")),
        (2, long_text),
        (3, null_id_item),
        (3, null_id_item),
    ]

    both_item_leaks = [(1, 0), (2, 0)]
    expected = [
        [(5, 0)],
        both_item_leaks,
        both_item_leaks,
        [(None, 0)],
        [(None, 0)],
        *[[]] * 4,
    ]
    assert collect_leaks(spark, documents + EDGE_CASE_DOCUMENTS, items) == expected


def test_applies_same_edit_budget_rule_to_all_lengths_and_reports_item_length(spark):
    # The benchmark items are synthetic.
    items = [
        (1, "name the red planet"),
        (2, "red cat"),
        (3, "七加五是多少"),
        (4, " \n"),
    ]
    cases = {
        "Quiz:NAME the\nred plant?": [(1, 1, 19)],
        "name a red planet": [],
        "a bored cat": [(2, 0, 7)],
        "a red car": [],
        "请问七加五是多少呢": [(3, 0, 6)],
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontamination.find_benchmark_items(
        make_corpus(spark, list(enumerate(cases))), benchmark
    )
    assert [
        [*map(tuple, row.leaks)] for row in result_df.orderBy("doc_id").collect()
    ] == list(cases.values())


def test_multi_pass_search_checkpoints_only_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", 100)
    rng = random.Random(1)
    dataframe_cls = type(spark.range(1))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    items = [generate_random_text(rng, 12) for _ in range(4)]

    actual = collect_leaks(
        spark,
        [
            (0, items[3]),
            *[(doc_id, generate_random_text(rng, 50)) for doc_id in range(1, 50)],
        ],
        list(enumerate(items)),
    )

    assert actual == [[(3, 0)], *[[]] * 49]
    assert len(checkpoints) > 2 and sum(df.count() for df in checkpoints) == 1


def test_empty_tables_yield_no_leaks(spark):
    assert collect_leaks(spark, [], [(1, "an item that is long enough")]) == []
    assert collect_leaks(spark, [(1, "some text")], []) == [[]]


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    items = [
        text.lower()
        for (text,) in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text"
        )
    ]
    expected = [
        (doc_id, any(item in text.lower() for item in items))
        for doc_id, text in documents
    ]
    assert (
        collect_sorted_rows(
            decontamination.benchmark_contamination(spark, sample_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )
