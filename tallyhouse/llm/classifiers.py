"""Document-level language and quality classifiers, trained on the corpus.

Both models are shipped to every task, so scoring takes a single pass with no shuffle. Language filters that are too
large for this are partitioned by n-gram hash, and each partition takes a separate pass.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import (
    is_run_start,
    hash_ngrams_per_text,
    lower_case_letters,
    lengths_to_offsets,
    slice_by_bytes,
    to_code_points,
    to_word_hashes,
)
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

UNDETERMINED_LANGUAGE = "und"
LANGUAGE_PREDICTION_SCHEMA = "language string, score double, fit double"
NGRAM_LENGTHS = (2, 3, 4)

# Minimum Bloom filter bits per n-gram, which keeps the false-positive rate under 16 percent.
BITS_PER_NGRAM = 4
MIN_FILTER_BITS = 21
NUM_FILTER_HASHES = 2

# Maximum size of the language filter data in any one task or broadcast.
PART_BYTES = 32 << 20

# Texts are hashed into this many folds to determine which n-grams also occur in other texts.
NUM_FOLDS = 16

FEATURE_BITS = 18
DITTO = 0

# A token is a run of letters and digits or a run of symbols: "cheap$$$" splits into "cheap" and "$$$".
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


@dataclass(frozen=True)
class LanguageBloomFilters:
    """One Bloom filter of character n-grams per language, bit-sliced so that a single lookup covers all languages.

    Bit ``i % 8`` of ``masks[i // 8, j]`` is bit ``j`` of the filter for ``languages[i]``. ``coverage`` is the fraction
    of each language's own n-grams that its filter contains. N-grams are partitioned by hash modulo ``n_parts``, and
    ``masks`` holds the first partition. All partitions remain on the cluster in ``words``, packed into 64-bit words.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    coverage: np.ndarray | None = None
    n_parts: int = 1
    words: DataFrame | None = None


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents and holding out the rest."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    filters = train_language_filters(docs_df.where(fold != 2))
    return identify_languages(docs_df, filters).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def train_language_filters(
    docs_df: DataFrame, min_share: float = 0.25, confirmed: bool = False
) -> LanguageBloomFilters:
    """Train one n-gram Bloom filter per language from ``text`` and ``lang``, for any number of languages.

    An n-gram, however rare, is added to a language's filter if its frequency in that language is at least
    ``min_share`` of its highest frequency in any language. Without this threshold, quoted foreign text would put every
    n-gram into every filter. Rows with a null text or language are ignored, duplicate rows count each time, and empty
    input yields no languages.

    Set ``confirmed`` when scoring the training documents themselves. Texts are then hashed into folds, and a language
    keeps only the n-grams that it has in at least two folds. This prevents a text from matching on n-grams found only
    in itself or its duplicates. Languages with no such n-grams are omitted.

    The filters are sized for the language with the most distinct n-grams: 4 to 8 bytes per n-gram for every eight
    languages, split into partitions of at most ``PART_BYTES``.
    """
    letters = lower_case_letters()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                lang_rows = batch.filter(pc.equal(batch["lang"], language))
                tables = []
                for fold in lang_rows["fold"].unique():
                    for texts in slice_by_bytes(
                        lang_rows["text"].filter(pc.equal(lang_rows["fold"], fold)),
                        1 << 19,
                    ):
                        for ngrams, _ in _hash_char_ngrams(texts, letters):
                            ngrams, counts = np.unique(
                                ngrams.view(np.int64), return_counts=True
                            )
                            tables.append(
                                pa.table(
                                    {
                                        "gram": ngrams,
                                        "uses": counts,
                                        "fold": pa.repeat(fold, len(ngrams)),
                                    }
                                )
                            )
                by_ngram = pa.concat_tables(tables).group_by("gram", use_threads=False)
                totals = by_ngram.aggregate(
                    [("uses", "sum"), ("fold", "min"), ("fold", "max")]
                )
                yield from totals.append_column(
                    "lang", pa.repeat(language, len(totals))
                ).to_batches()

    ensure_checkpoint_dir(docs_df.sparkSession)
    fold = F.pmod(F.hash("text"), F.lit(NUM_FOLDS)) if confirmed else F.lit(0)
    is_known = F.min("fold_min") != F.max("fold_max") if confirmed else F.lit(True)
    counts_df = (
        docs_df.select(
            "lang", F.make_valid_utf8("text").alias("text"), fold.alias("fold")
        )
        .where(F.col("lang").isNotNull())
        .mapInArrow(
            count_ngrams,
            "gram long, uses_sum long, fold_min int, fold_max int, lang string",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses_sum").alias("uses"), is_known.alias("is_known"))
        .checkpoint()
    )
    sizes_df = counts_df.groupBy("lang").agg(
        F.sum("uses").alias("all_uses"), F.count_if("is_known").alias("n_grams")
    )
    sorted_sizes = (
        sizes_df.where(F.col("n_grams") > 0)
        .orderBy(F.desc("all_uses"), "lang")
        .collect()
    )
    languages = [row.lang for row in sorted_sizes]

    n_planes = max(math.ceil(len(languages) / 8), 1)
    required_bits = BITS_PER_NGRAM * max(
        (row.n_grams for row in sorted_sizes), default=0
    )
    index_bits = max(
        MIN_FILTER_BITS - (n_planes - 1).bit_length(), required_bits.bit_length()
    )
    index_bits = max(min(index_bits, (PART_BYTES // n_planes).bit_length() - 1), 6)
    n_bits = 1 << index_bits

    # An odd partition count keeps an n-gram's partition independent of its bit indices.
    n_parts = math.ceil(required_bits / n_bits) | 1

    # Aggregate the bits into 64-bit words so that no task has to hold all n-grams of a language.
    indices = [
        F.shiftright("gram", index_bits * i).bitwiseAND(n_bits - 1)
        for i in range(NUM_FILTER_HASHES)
    ]
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("cell") % 64).cast("int")
    )
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    words_df = (
        counts_df.where(F.col("is_known"))
        .join(F.broadcast(sizes_df), "lang")
        .withColumn("rate", F.col("uses") / F.col("all_uses"))
        .withColumn("share", F.col("rate") / max_rate)
        .where(F.col("share") >= min_share)
        .select(
            "lang",
            "rate",
            F.pmod("gram", F.lit(n_parts)).alias("part"),
            F.explode(F.array(*indices)).alias("cell"),
        )
        .groupBy("lang", "part", F.shiftright("cell", 6).alias("position"))
        .agg(F.bit_or(bit_mask).alias("word"), F.sum("rate").alias("rate"))
        .checkpoint()
    )
    fill_ratio = F.sum(F.bit_count("word")) / (n_bits * n_parts)
    coverage = F.sum("rate") / NUM_FILTER_HASHES
    stats = {
        language: metrics
        for language, *metrics in words_df.groupBy("lang")
        .agg(fill_ratio, coverage)
        .collect()
    }
    fill_ratios, coverages = (
        np.array([stats.get(language, (0, 1)) for language in languages])
        .reshape(-1, 2)
        .T
    )
    masks = _build_partition_masks(words_df, 0, languages, n_bits)
    return LanguageBloomFilters(
        languages, masks, fill_ratios**NUM_FILTER_HASHES, coverages, n_parts, words_df
    )


def _build_partition_masks(
    words: DataFrame, partition: int, languages: list[str], n_bits: int
) -> np.ndarray:
    words = (
        words.where(F.col("part") == partition)
        .select("lang", "position", "word")
        .toArrow()
    )
    masks = np.zeros(((len(languages) + 7) // 8, n_bits), np.uint8)
    for index, language in enumerate(languages):
        lang_words = words.filter(pc.field("lang") == language)
        packed = np.zeros(n_bits // 64, "<i8")
        packed[lang_words["position"].to_numpy()] = lang_words["word"].to_numpy()
        masks[index // 8] |= np.unpackbits(
            packed.view(np.uint8), bitorder="little"
        ) << (index % 8)
    return masks


def identify_languages(docs_df: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language whose filter best matches the text's n-grams, and its hit rate as ``lang_score``.

    A filter with false-positive rate f reports a hit rate of s + (1 - s) f when the true rate is s. Scores are
    corrected for this, so a more saturated filter has no advantage. Ties are broken by the most training text, then by
    language name. ``lang_fit`` is the score divided by the score of the language's own training texts, which is far
    below 1 for languages with large alphabets.

    Null texts, texts without letters, and all texts if no language was learned get ``und`` and a score of 0. Each row
    is scored independently on its full text. Other columns are preserved, except that existing columns named like the
    three outputs are overwritten.
    """
    labels = pa.array([*filters.languages, UNDETERMINED_LANGUAGE])
    fp_rates = filters.false_positive_rates
    coverage = np.append(
        np.ones(len(fp_rates)) if filters.coverage is None else filters.coverage, 1
    )

    def predict(counts: np.ndarray) -> pa.Array:
        hits, n_ngrams = counts[:, :-1], counts[:, -1]
        hit_rates = np.clip(
            (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / (1 - fp_rates), 0, 1
        )
        best = np.column_stack([hit_rates, n_ngrams == 0]).argmax(axis=1)
        scores = hit_rates.max(axis=1, initial=0)
        predictions = [labels.take(best), scores, scores / coverage[best]]
        return pa.StructArray.from_arrays(predictions, ["language", "score", "fit"])

    @F.arrow_udf(LANGUAGE_PREDICTION_SCHEMA)
    def predict_udf(totals: pa.Array) -> pa.Array:
        return predict(
            totals.flatten().to_numpy().reshape(len(totals), len(fp_rates) + 1)
        )

    def to_list_array(counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * counts.shape[1], counts.ravel()
        )

    df = docs_df.select(F.struct("*").alias("row"))
    if filters.n_parts == 1:
        scored_df = df.withColumn(
            "verdict",
            _count_filter_hits(filters, 0, predict, LANGUAGE_PREDICTION_SCHEMA),
        )
    else:
        # Duplicate texts scale the hit and n-gram counts by the same factor, so the hit rates are unchanged.
        ensure_checkpoint_dir(docs_df.sparkSession)
        df = df.withColumn(
            "digest", F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
        )
        partial_counts = [
            df.select(
                "digest",
                _count_filter_hits(filters, part, to_list_array, "array<long>").alias(
                    "tallies"
                ),
            ).checkpoint()
            for part in range(filters.n_parts)
        ]
        totals = F.array(
            *[F.sum(F.col("tallies")[i]) for i in range(len(fp_rates) + 1)]
        )
        counts_df = (
            reduce(DataFrame.union, partial_counts)
            .groupBy("digest")
            .agg(totals.alias("tallies"))
        )
        scored_df = salted_join(df, counts_df, ["digest"]).withColumn(
            "verdict", predict_udf("tallies")
        )

    row = F.col("row")
    for name, field in [
        ("lang_pred", "language"),
        ("lang_score", "score"),
        ("lang_fit", "fit"),
    ]:
        row = row.withField(name, F.col("verdict")[field])
    return scored_df.select(row.alias("row")).select("row.*")


def _count_filter_hits(
    filters: LanguageBloomFilters,
    partition: int,
    finalize: Callable[[np.ndarray], pa.Array],
    schema: str,
) -> Column:
    """Count per-language hits and total n-grams of ``row.text`` in one filter partition, then apply ``finalize``."""
    letters = lower_case_letters()
    n_parts = filters.n_parts
    n_languages = len(filters.languages)
    n_bits = filters.masks.shape[1]
    masks = (
        _build_partition_masks(filters.words, partition, filters.languages, n_bits)
        if partition
        else filters.masks
    )
    index_bits = n_bits.bit_length() - 1

    def count_hits(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), n_languages + 1), np.int64)
        for ngrams, counts in _hash_char_ngrams(texts, letters):
            ngrams = ngrams.view(np.int64)
            if n_parts > 1:
                in_partition = ngrams % n_parts == partition
                ngrams, counts = ngrams[in_partition], np.diff(
                    lengths_to_offsets(in_partition)[lengths_to_offsets(counts)]
                )
            indices_per_hash = [
                (ngrams >> (index_bits * i)) & (n_bits - 1)
                for i in range(NUM_FILTER_HASHES)
            ]
            hit_masks = np.bitwise_and.reduce(
                [masks.take(indices, axis=1) for indices in indices_per_hash]
            )
            non_empty_rows = np.flatnonzero(counts)
            starts = lengths_to_offsets(counts)[non_empty_rows]
            for index in range(n_languages):
                is_hit = (hit_masks[index // 8] >> (index % 8)) & 1
                totals[non_empty_rows, index] += np.add.reduceat(
                    is_hit, starts, dtype=np.uint32
                )
            totals[:, -1] += counts
        return finalize(totals)

    @F.arrow_udf(schema)
    def count_hits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(count_hits, slice_by_bytes(texts))

    return count_hits_udf(F.make_valid_utf8("row.text"))


def _hash_char_ngrams(
    texts: pa.Array, letters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams and the n-gram count per text, once for each n-gram length.

    Non-letters before, between and after words collapse to one separator, so a text without letters has no n-grams.
    """
    code_points, offsets = to_code_points(texts)
    padded = np.insert(letters.take(code_points), np.repeat(offsets, 2)[1:-1], 0)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    keep_mask = padded != 0
    keep_mask[1:] |= padded[:-1] != 0
    keep_mask[starts] = True
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))

    # Encode separators as spaces: 0 adds nothing to a hash, so n-grams starting with it would collide with shorter ones.
    symbols = np.maximum(padded[keep_mask], ord(" ")).astype(np.uint64)
    for length in NGRAM_LENGTHS:
        yield hash_ngrams_per_text(symbols, offsets, length)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularized weights from each feature's adjusted gradient sum ``z`` and squared gradient sum ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[features] = new_n


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, training on the labels of four fifths of them and holding out the rest."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    weights = train_quality_model(docs_df, labels_df.where(fold != 0))
    return score_quality(docs_df, weights).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 40_000,
    shards: int = 8,
    epochs: int = 3,
    optimizer: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Fit a logistic regression for the ``quality`` label on hashed word unigrams and bigrams, and return its weights.

    Training uses at most ``max_examples`` labeled documents, sampled by id hash. In each epoch, every shard runs FTRL
    over its examples, starting from the average of the shards' previous states. The ids determine both the shard
    assignment and the order within each shard, so the weights do not depend on input partitioning.

    Null ids and labels other than 0 and 1 are ignored. For duplicate ids, the labels are averaged and the
    lexicographically smallest text is used. With no training examples, all weights are 0.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    labeled_df = (
        labels_df.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )

    # Downsample first so that each partition does not send up to max_examples rows to the global limit.
    downsampled_df = labeled_df.where(
        F.pmod("draw", F.lit(labeled_df.count() or 1)) < max_examples
    )
    sample_df = downsampled_df.orderBy("draw").limit(max_examples)
    examples_df = (
        docs_df.select(
            "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
        )
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(shards, F.pmod("draw", F.lit(shards)).cast("int"))
        .sortWithinPartitions("draw")
        .checkpoint()
    )

    state = np.zeros((2, (1 << FEATURE_BITS) + 1))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = state.copy()
        for batch in batches:
            targets = iter(batch["label"].to_pylist())
            for texts in slice_by_bytes(batch["text"]):
                features, values, offsets = _extract_word_ngram_features(texts)
                for start, end in zip(offsets, offsets[1:]):
                    optimizer.update(
                        z, n, features[start:end], values[start:end], next(targets)
                    )
        updated_features = np.flatnonzero(n != state[1])
        yield pa.record_batch(
            {
                "feature": updated_features,
                "z": z[updated_features],
                "n": n[updated_features],
            }
        )

    for _ in range(epochs):
        averaged = (
            examples_df.mapInArrow(train_shard, "feature long, z double, n double")
            .groupBy("feature")
            .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
            .toArrow()
        )
        state[:, averaged["feature"].to_numpy()] = (
            averaged["z"].to_numpy(),
            averaged["n"].to_numpy(),
        )
    return optimizer.weights(*state)


def score_quality(docs_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, from a sparse dot product of the weights and text features.

    Features cover the full text. Null or empty texts are scored on the intercept alone, and identical texts get
    identical scores. Other columns are preserved, except that an existing ``quality_score`` is overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(batch):
                features, values, offsets = _extract_word_ngram_features(texts)
                yield pa.array(
                    _sigmoid(np.add.reduceat(weights[features] * values, offsets[:-1]))
                )

    return docs_df.withColumn(
        "quality_score", score_udf(F.coalesce("text", F.lit("")).cast("binary"))
    )


def _extract_word_ngram_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize the texts into sparse CSR arrays: feature indices, values and row offsets.

    The values are L2-normalized n-gram counts, so long and short texts carry equal weight. The last feature of each row
    is the intercept. A word that repeats the previous word is replaced with the ``DITTO`` placeholder, so that what the
    model learns about keyword stuffing generalizes to all words.
    """
    intercept = 1 << FEATURE_BITS
    row_stride = 2 << FEATURE_BITS
    words, offsets = to_word_hashes(
        [TOKEN_PATTERN.findall(text) for text in texts.to_pylist()]
    )
    row_starts = np.arange(len(texts)) * row_stride
    words[
        ~(is_run_start(words) | is_run_start(row_starts.repeat(np.diff(offsets))))
    ] = DITTO
    flat_indices = [row_starts + intercept]
    for length in (1, 2):
        ngrams, counts = hash_ngrams_per_text(words, offsets, length)
        flat_indices.append(
            np.repeat(row_starts, counts) + (ngrams.view(np.int64) & (intercept - 1))
        )

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(flat_indices, row_stride)
    norms = np.sqrt(np.bincount(rows, counts**2))
    return (
        features,
        np.where(features == intercept, 1.0, counts / norms[rows]),
        lengths_to_offsets(np.bincount(rows)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
