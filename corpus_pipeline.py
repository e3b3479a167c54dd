"""Preprocess raw documents into token ids for pre-training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage handles nulls in any column, texts of any length, duplicate rows, empty input
and extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.classifiers import identify_languages, train_language_filters
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.near_duplicates import drop_near_duplicates, remove_similar_lines
from tallyhouse.llm.tokenization import PieceModel, encode_documents
from tallyhouse.sources.storage import ensure_checkpoint_dir, new_work_dir

# Minimum score for a document to count as a known language, relative to that language's training documents.
MIN_LANGUAGE_FIT_SCORE = 0.5

# A benchmark line with at least this many words is contamination even if the document never had the rest of the item.
CONTAMINATION_LINE_WORDS = 13


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the documents' own labels and drop documents that match no learned language.

    Documents are scored only on n-grams that also occur in other texts, so a label alone cannot get junk through, and
    unlabeled documents are scored like any other. Null texts and texts without letters are dropped. If the corpus has
    letters but no language was learned (e.g. all labels are null), the stage raises instead of dropping every row.
    """
    filters = train_language_filters(docs, confirmed=True)
    if (
        not filters.languages
        and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no language was learned: each needs several different documents with its label in lang"
        )
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("doc"), "text"), filters
    )
    return scored_df.where(F.col("lang_fit") >= MIN_LANGUAGE_FIT_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, recompute ``n_chars``, and drop documents that lose every line."""
    doc_without_text = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduped_df = remove_similar_lines(
        docs.select(doc_without_text.alias("doc"), "doc_id", "text")
    )
    updated_doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    all_lines_removed = (F.col("n_lines") > 0) & (
        F.col("n_lines_removed") == F.col("n_lines")
    )
    return (
        deduped_df.where(~all_lines_removed)
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (75 percent Jaccard similarity on five-word shingles), keeping each group's lowest id."""
    return drop_near_duplicates(docs, min_percent=75, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long line of one, allowing up to 10 percent edits.

    Line deduplication can leave fragments of an item that are too short to distinguish from chance matches. A document
    is therefore also dropped if its original version in the ``documents`` table contained an item. Ids may be null or
    duplicated, so the original is identified as a row with the same id that contains all of the document's lines.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(
        "item_id", "text"
    )
    originals_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )

    item_lines_df = benchmark_df.select(
        "item_id", F.explode(F.split("text", "\n")).alias("text")
    )
    long_lines_df = item_lines_df.where(
        F.regexp_count("text", F.lit(r"(?U)\S+")) >= CONTAMINATION_LINE_WORDS
    )
    passages_df = benchmark_df.unionByName(long_lines_df).distinct()
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_df = docs.select(
        F.struct("*").alias("doc"), doc_key.alias("identity"), "text"
    )
    checked_df = find_benchmark_items(keyed_df, passages_df, error_percent=10)

    line_keys = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.octet_length(line), F.xxhash64(line)),
    )
    ensure_checkpoint_dir(spark)
    contaminated_df = (
        find_benchmark_items(originals_df, benchmark_df, error_percent=10)
        .where(F.size("leaks") > 0)
        .select(doc_key.alias("original"), line_keys.alias("original_lines"))
        .dropDuplicates(["original"])
        .checkpoint()
    )

    # Join each document to the originals on its id and longest line, so a duplicated id does not become a hot key.
    line_index_df = contaminated_df.select(
        "original", F.explode(F.array_distinct("original_lines")).alias("line")
    )
    line_index_df = line_index_df.select(
        "original", F.xxhash64("original.doc_id", "line").alias("key")
    )
    derived_docs_df = (
        docs.select(doc_key.alias("identity"), line_keys.alias("lines"))
        .withColumn("key", F.xxhash64("identity.doc_id", F.array_max("lines")))
        .join(line_index_df, "key")
        .join(contaminated_df, "original")
        .where(F.col("identity.doc_id").eqNullSafe(F.col("original.doc_id")))
        .where(F.array_size(F.array_except("lines", "original_lines")) == 0)
    )

    # Force a sort-merge join: derived_docs_df grows with the corpus, so it must not be broadcast.
    return (
        checked_df.where(F.size("leaks") == 0)
        .join(derived_docs_df.select("identity").hint("merge"), "identity", "left_anti")
        .select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids identical to SentencePiece's, and record whether they round-trip to the text."""
    return encode_documents(docs, PieceModel()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` (default: a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage, so losing an executor recomputes at most one stage.
    """
    output_dir = output_dir or new_work_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
