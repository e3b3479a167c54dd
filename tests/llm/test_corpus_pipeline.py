"""Tests for the corpus pipeline, using a synthetic corpus in which every stage has something to remove."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.tokenization import PieceModel, decode_documents
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, generate_random_text
from tests.support import collect_sorted_rows


def write_tables(spark, data_dir, documents, items):
    documents_df = make_corpus(spark, documents).withColumns(
        {"source": F.lit("web"), "n_chars": F.length("text").cast("long")}
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_applies_every_stage_despite_executor_loss(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_text, header, body, item, null_id_text, long_text = (
        generate_random_text(rng, size, "abcd") for size in (40, 12, 40, 20, 30, 50_000)
    )
    rewrapped = "\n".join(
        " ".join(clean_text.split()[start : start + 10]) for start in range(0, 40, 10)
    )
    texts = {
        1: clean_text,
        2: header,
        3: f"{header}\n{body}",
        4: f"{header}!",
        5: rewrapped,
        6: f"ab {item}",
        7: long_text,
    }
    documents = [
        (doc_id, text, "made-up")
        for doc_id, text in [*texts.items(), (1, clean_text), (None, null_id_text)]
    ]
    documents += [
        (8, generate_random_text(rng, 40, "wxyz"), None),
        *EDGE_CASE_DOCUMENTS[:4],
    ]
    input_df = write_tables(spark, tmp_path, documents, [(1, item)])

    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(writer, path):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    results = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes == input_df.dtypes for result in results)
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in results
    ] == [
        [None, 1, 1, 2, 3, 4, 5, 6, 7],
        [None, 1, 1, 2, 3, 5, 6, 7],
        [None, 1, 2, 3, 6, 7],
        [None, 1, 2, 3, 7],
    ]
    expected = [
        (None, null_id_text),
        (1, clean_text),
        (2, header),
        (3, body),
        (7, long_text),
    ]
    decoded = decode_documents(tokens, PieceModel())
    assert collect_sorted_rows(decoded, "doc_id", "text", "n_chars", "leaks") == [
        (*row, len(row[1]), "extra") for row in expected
    ]


def test_language_filter_drops_junk_and_keeps_clean_text_regardless_of_label(
    spark, sample_dir
):
    # The junk documents are synthetic.
    rng = random.Random(1)
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    junk_rows = [
        (-1, generate_random_text(rng, 200, "abcdefghijklmnopqrstuvwxyz"), "fr"),
        (-2, generate_random_text(rng, 200, "абвгдежз"), "fr"),
    ]
    partly_labelled = sample.withColumn(
        "lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang"))
    )
    documents = partly_labelled.unionByName(
        make_corpus(spark, junk_rows * 3).select(*sample.columns)
    )

    retained_ids = collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, documents, sample_dir), "doc_id"
    )
    assert min(retained_ids) >= (0,) and len(retained_ids) >= 0.98 * sample.count()


def test_unlabelled_corpus_raises_instead_of_returning_empty_result(spark):
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.keep_known_languages(
            spark, make_corpus(spark, [(1, "some text"), (2, "some more")]), ""
        )
    assert corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, EDGE_CASE_DOCUMENTS[:3]), ""
    ).isEmpty()


@pytest.mark.parametrize(
    "line_words, ids", [(15, (1, 2, 3)), (5, (1, 2, 3)), (5, (None, None, None))]
)
def test_drops_leak_after_deduplication_removes_its_inner_lines(
    spark, tmp_path, line_words, ids
):
    # The benchmark item is synthetic. The last document shares only a boilerplate phrase with it.
    rng = random.Random(1)
    item = "\n".join(
        [
            *(generate_random_text(rng, line_words) for _ in range(4)),
            "Explain your answer briefly.",
        ]
    )
    texts = [
        f"{generate_random_text(rng, 30)} {item} {generate_random_text(rng, 30)}"
        for _ in range(2)
    ]
    texts.append(f"{generate_random_text(rng, 30)} Explain your answer briefly.")
    documents = write_tables(spark, tmp_path, list(zip(ids, texts)), [(1, item)])

    deduplicated = corpus_pipeline.drop_repeated_lines(
        spark, documents, str(tmp_path)
    ).checkpoint()
    assert sorted(
        text.count("\n") for (text,) in collect_sorted_rows(deduplicated, "text")
    ) == [0, 1, 4]
    assert collect_sorted_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, deduplicated, str(tmp_path)), "text"
    ) == [(texts[2],)]


def test_single_long_line_of_benchmark_item_counts_as_leak(spark, tmp_path):
    rng = random.Random(1)
    lines = [generate_random_text(rng, n_words) for n_words in (13, 30, 4)]
    texts = [
        f"{generate_random_text(rng, 30)} {line} {generate_random_text(rng, 30)}"
        for line in (lines[0], lines[1][5:], lines[2])
    ]
    documents = write_tables(
        spark, tmp_path, list(enumerate(texts)), [(1, "\n".join(lines))]
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path)), "doc_id"
    ) == [(2,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_edge_case_documents(spark, tmp_path, name, stage):
    documents = write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS, [(1, None)])
    assert collect_sorted_rows(
        stage(spark, documents, str(tmp_path)), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
