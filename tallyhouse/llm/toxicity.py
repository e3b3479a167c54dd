"""Detect toxic spans with a linear-chain conditional random field (CRF) and use them to score documents.

The CRF tags each word as clean or toxic based on the word, its stems, its neighbours and the previous tag (Lafferty,
McCallum and Pereira, "Conditional Random Fields", 2001). Forward-backward gives each word's probability of being toxic.
Runs of likely toxic words form the spans, and the sum of the probabilities feeds the document score.

Training requires word-level labels. When only document-level labels are available, ``mark_toxic_words`` infers which
words account for the label. A word is a run of letters, compared in lowercase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.text_arrays import (
    is_run_start,
    lower_case_letters,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_code_points,
)
from tallyhouse.sources.storage import ensure_checkpoint_dir

# A word's cues are the word itself and its prefixes of these lengths. Its features are its cues and two neighbours.
STEM_LENGTHS = (4, 6)
N_WORD_FEATURES = 1 + len(STEM_LENGTHS)

# Each distinct word with a given stem adds one to that stem's support, up to this limit per text.
SUPPORT_SAMPLES_PER_TEXT = 4

# The weight vector holds the hashed feature weights, followed by three weights for transitions to the toxic tag: from
# the clean tag, from the toxic tag and from the start of a text. Transitions to the clean tag have weight 0.
N_FEATURES = 1 << 22
INITIAL_TRANSITION_WEIGHT = -6.0

# Approximate bytes of text per training step, and documents per training task.
MINIBATCH_BYTES = 1 << 13
SHARD_EXAMPLES = 2_500

# Per-epoch weight changes below this threshold are discarded to keep the model sparse.
MIN_WEIGHT_CHANGE = 0.02

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the logistic regression coefficients that calibrate the document score."""

    weights: np.ndarray
    calibration: np.ndarray


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score the toxicity of every document, training on the labels of four of five folds and holding out the other."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train_toxicity_model(
        mark_toxic_words(sample_labelled_examples(documents, labels.where(fold != 0)))
    )
    return tag_toxic_spans(documents.select("doc_id", "text"), model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "toxic_spans",
    )


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Near-duplicates are removed, since otherwise every word of a heavily duplicated toxic text would appear toxic. Null
    ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the minimum text. Null
    text is treated as empty.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    labelled = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )

    # Downsample first so that each partition does not send max_examples rows to the global limit.
    downsampled = labelled.where(
        F.pmod("draw", F.lit(labelled.count() or 1)) < max_examples
    )
    sample = downsampled.orderBy("draw").limit(max_examples)
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(F.make_valid_utf8(F.coalesce("text", F.lit("")))).alias("text"))
        .checkpoint()
    )
    return drop_near_duplicates(examples).select("text", "toxic").checkpoint()


def mark_toxic_words(examples: DataFrame, min_toxic_rate: float = 0.6) -> DataFrame:
    """Add ``spans`` to examples with ``text`` and ``toxic``, marking words in toxic texts that have a predictive cue.

    A cue (a word or stem) is predictive if at least ``min_toxic_rate`` of its support comes from toxic examples, and
    that rate is far enough above the base rate that only about one cue would pass by chance. Repeating a word adds no
    support, but a different word with the same stem does, so a family of insults can be learned from a few texts. A cue
    that occurs in only one text is never predictive. Clean texts have no spans.
    """
    lowercase_table = lower_case_letters()

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        support = np.zeros((2, N_FEATURES), np.int32)
        doc_freq = np.zeros(N_FEATURES, np.int32)
        for batch in batches:
            for is_toxic in (False, True):
                for texts in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    words = Words.of(texts, lowercase_table)
                    text_cue_keys = (
                        words.texts * N_FEATURES + words.features[:N_WORD_FEATURES]
                    )
                    _, distinct_idx = np.unique(text_cue_keys[0], return_index=True)
                    text_cue_keys, n_words = np.unique(
                        text_cue_keys[:, distinct_idx], return_counts=True
                    )
                    capped_counts = np.minimum(
                        n_words, SUPPORT_SAMPLES_PER_TEXT, dtype=np.int32
                    )
                    np.add.at(
                        support[int(is_toxic)],
                        text_cue_keys % N_FEATURES,
                        capped_counts,
                    )
                    np.add.at(doc_freq, text_cue_keys % N_FEATURES, np.int32(1))
        cues = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            [cues, *support[:, cues], doc_freq[cues]],
            ["cue", "clean", "toxic", "texts"],
        )

    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    clean = F.col("clean")
    toxic = F.col("toxic")
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(count_cues, "cue long, clean int, toxic int, texts int")
        .groupBy("cue")
        .agg(
            F.sum(clean).alias("clean"),
            F.sum(toxic).alias("toxic"),
            F.sum("texts").alias("texts"),
        )
        .where((clean + toxic >= 3) & (F.col("texts") > 1))
        .checkpoint()
    )
    rate = toxic / (clean + toxic)
    log_lr = toxic * F.log(rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - rate) / (1 - base_rate))
    )
    toxic_cues = counts.where(
        (rate >= max(min_toxic_rate, base_rate))
        & (log_lr >= math.log(counts.count() + 1))
    )
    toxic_cues = toxic_cues.select("cue").toArrow()["cue"].to_numpy()

    @F.arrow_udf(SPANS_SCHEMA)
    def mark_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(batch):
                words = Words.of(texts, lowercase_table)
                yield words.spans(
                    np.isin(words.features[:N_WORD_FEATURES], toxic_cues).any(axis=0)
                )

    return examples.withColumn("spans", mark_spans(F.when(toxic, F.col("text"))))


def train_toxicity_model(
    examples: DataFrame, epochs: int = 4, learning_rate: float = 1.0
) -> ToxicityModel:
    """Fit the CRF to ``text`` and its toxic ``spans``, and calibrate the document score against ``toxic``.

    Spans have a zero-based ``start`` and an exclusive ``end`` in code points, and a word is labelled toxic if it
    overlaps one. In each epoch, every shard maximises the conditional likelihood with AdaGrad, and the updates are
    averaged across shards. Shard assignment and ordering are derived from the texts, so the model does not depend on
    the input partitioning.

    The examples must be a bounded sample, such as one from ``sample_labelled_examples``, because three values per
    example are collected to the driver. Null text and null spans are treated as empty, and a null label as clean. With
    no examples, every score is 0.5.
    """
    spark = examples.sparkSession
    lowercase_table = lower_case_letters()
    ensure_checkpoint_dir(spark)
    n_shards = examples.count() // SHARD_EXAMPLES + 1
    examples = (
        examples.select(
            F.make_valid_utf8("text").alias("text"),
            F.col("spans").cast(SPANS_SCHEMA),
            F.col("toxic").cast("int"),
        )
        .withColumn("draw", F.xxhash64("text", "spans"))
        .repartitionById(n_shards, F.pmod("draw", F.lit(n_shards)).cast("int"))
        .sortWithinPartitions("draw")
        .checkpoint()
    )

    # The model is sent to executors as a sparse table of updated weights, each with its sum of squared gradients.
    transition_ids = np.arange(3) + N_FEATURES
    state = pa.table(
        {
            "feature": transition_ids,
            "weight": [INITIAL_TRANSITION_WEIGHT] * 3,
            "squares": [0.0] * 3,
        }
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = _to_dense(state, "weight")
        grad_squares = _to_dense(state, "squares")
        weights = initial_weights.copy()
        for batch in batches:
            offset = 0
            for texts in slice_by_bytes(batch["text"], MINIBATCH_BYTES):
                words = Words.of(texts, lowercase_table)
                is_toxic = words.within(batch["spans"].slice(offset, len(texts)))
                features, gradient = likelihood_gradient(words, is_toxic, weights)
                grad_squares[features] += gradient**2
                weights[features] += (
                    learning_rate * gradient / np.sqrt(grad_squares[features] + 0.1)
                )
                offset += len(texts)
        updated = np.flatnonzero(np.abs(weights - initial_weights) >= MIN_WEIGHT_CHANGE)
        yield pa.record_batch(
            {
                "feature": updated,
                "weight": weights[updated],
                "squares": grad_squares[updated],
            }
        )

    for _ in range(epochs):
        means = (
            examples.mapInArrow(
                train_shard, "feature long, weight float, squares float"
            )
            .groupBy("feature")
            .agg(F.avg("weight").alias("weight"), F.avg("squares").alias("squares"))
            .toArrow()
        )
        state = pa.concat_tables(
            [
                state.filter(~pc.field("feature").isin(means["feature"])),
                means.cast(state.schema),
            ]
        )

    weights = _to_dense(state, "weight")
    predictions = _with_span_predictions(examples, weights).select(
        "toxic", "evidence.words", "evidence.toxic_words"
    )
    predictions = predictions.fillna({"toxic": 0}).toArrow()
    doc_features = _document_score_features(
        predictions["toxic_words"].to_numpy(), predictions["words"].to_numpy()
    )
    return ToxicityModel(
        weights,
        _fit_logistic(np.column_stack(doc_features), predictions["toxic"].to_numpy()),
    )


def tag_toxic_spans(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the document is toxic, and the predicted ``toxic_spans``.

    A span is a run of words that each have a toxic probability above 0.5, with a zero-based ``start`` and an exclusive
    ``end`` in code points. The score increases with the expected number of toxic words, adjusted for text length. Texts
    that are null, empty or contain no letters get no spans and the baseline score.

    Each row is scored independently on its full text, so duplicate rows get the same score up to rounding. Empty input
    gives empty output. Existing columns are preserved unless they share a name with an output column.
    """
    doc_features = _document_score_features(
        F.col("evidence.toxic_words"), F.col("evidence.words"), F.log
    )
    logit = sum(
        feature * float(weight)
        for feature, weight in zip(doc_features, model.calibration)
    )
    row = F.col("row").withField("toxicity", 0.5 + 0.5 * F.tanh(logit / 2))
    row = row.withField("toxic_spans", F.col("evidence.spans"))
    predictions = _with_span_predictions(
        documents.select(F.struct("*").alias("row"), "text"), model.weights
    )
    return predictions.select(row.alias("row")).select("row.*")


def _with_span_predictions(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add an ``evidence`` struct with the count of ``words``, expected ``toxic_words`` and predicted ``spans``."""
    lowercase_table = lower_case_letters()
    nonzero_ids = np.flatnonzero(weights)
    sparse_weights = pa.table({"feature": nonzero_ids, "weight": weights[nonzero_ids]})

    @F.arrow_udf(f"words double, toxic_words double, spans {SPANS_SCHEMA}")
    def predict_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense_weights = _to_dense(sparse_weights, "weight")
        for batch in batches:
            for texts in slice_by_bytes(batch, 1 << 18):
                words = Words.of(texts, lowercase_table)
                p_toxic = compute_tag_marginals(words, dense_weights)[:, 1].sum(axis=0)
                sums = [
                    np.bincount(words.texts, values, len(texts)).astype(float)
                    for values in (None, p_toxic)
                ]
                yield pa.StructArray.from_arrays(
                    [*sums, words.spans(p_toxic > 0.5)],
                    ["words", "toxic_words", "spans"],
                )

    return documents.withColumn("evidence", predict_spans(F.make_valid_utf8("text")))


def _document_score_features(n_toxic_words, n_words, log=np.log) -> list:
    """Build the calibration features as arrays or columns. Smoothing makes toxic counts far below 1 negligible."""
    return [
        n_words * 0 + 1,
        log(n_toxic_words + 0.5),
        log(n_words + 100) - math.log(500),
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a small logistic regression by Newton's method. A ridge penalty keeps weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    ridge = np.eye(features.shape[1])
    for _ in range(30):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        weights += np.linalg.solve(hessian, features.T @ (labels - predicted) - weights)
    return weights


def _to_dense(sparse: pa.Table, column: str) -> np.ndarray:
    dense = np.zeros(N_FEATURES + 3, np.float32)
    dense[sparse["feature"].to_numpy()] = sparse[column].to_numpy()
    return dense


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, each with its text index, its offsets and a column of feature ids."""

    n_texts: int
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lowercase_table: np.ndarray) -> "Words":
        code_points, offsets = to_code_points(texts)
        symbols = np.insert(lowercase_table.take(code_points), offsets, 0)
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        starts, ends = (np.flatnonzero(np.diff(symbols != 0)) + 1).reshape(-1, 2).T
        lengths = ends - starts
        text_ids = text_starts.searchsorted(starts, "right") - 1

        # Each position in a word has its own multiplier, so any stem's hash is a difference of cumulative sums.
        factors = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
        sums = np.append(
            np.uint64(0),
            np.cumsum(
                symbols[symbols != 0] * factors[concat_ranges(0 * lengths, lengths)]
            ),
        )
        bases = lengths_to_offsets(lengths)[:-1]
        cues = [
            sums[bases + width] - sums[bases]
            for width in (lengths, *(lengths.clip(0, n) for n in STEM_LENGTHS))
        ]

        is_first = is_run_start(text_ids)
        neighbours = [np.roll(cues[0], 1) * ~is_first, np.roll(cues[0] * ~is_first, -1)]
        features = [
            mix64(hashes + np.uint64(salt)) & (N_FEATURES - 1)
            for salt, hashes in enumerate(cues + neighbours)
        ]
        text_offset = text_starts[text_ids]
        return cls(
            len(texts),
            text_ids,
            starts - text_offset,
            ends - text_offset,
            np.array(features).view(np.int64),
        )

    def spans(self, is_toxic: np.ndarray) -> pa.ListArray:
        """Merge consecutive toxic words into spans and return one list of spans per text."""
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_run_start(self.texts)
        is_start = is_toxic & ~continues_span
        is_end = is_toxic & ~np.roll(continues_span, -1)
        bounds = [
            pa.array(positions, pa.int32())
            for positions in (self.starts[is_start], self.ends[is_end])
        ]
        offsets = lengths_to_offsets(
            np.bincount(self.texts[is_start], minlength=self.n_texts)
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that overlap a span in their text."""
        text_ids = spans.value_parent_indices().to_numpy()
        flat = spans.flatten()
        starts, ends = (
            (text_ids << 32) + flat.field(key).fill_null(0).to_numpy().clip(0)
            for key in ("start", "end")
        )
        starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
        n_started = starts.searchsorted((self.texts << 32) + self.ends)
        return n_started > ends.searchsorted((self.texts << 32) + self.starts, "right")


def compute_tag_marginals(words: Words, weights: np.ndarray) -> np.ndarray:
    """Compute the pairwise tag marginals by forward-backward, indexed as ``[previous_tag, tag, word]``.

    The transition into the first word of a text ignores the previous tag, which keeps the texts independent.
    """
    is_first = is_run_start(words.texts)
    unary = weights[words.features].sum(axis=0, dtype=np.float64)
    potentials = np.ones((2, 2, len(unary)))
    for prev in (0, 1):
        potentials[prev, 1] = np.exp(
            (unary + np.where(is_first, weights[-1], weights[N_FEATURES + prev])).clip(
                -40, 40
            )
        )

    forward = _forward_messages(potentials)
    backward = _forward_messages(potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    marginals = forward[:, None] * potentials * backward[None]
    return marginals / marginals.sum(axis=(0, 1))


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """For each matrix in a chain, return a row vector of ones times all preceding matrices, up to a scale factor.

    This is a parallel prefix scan: adjacent matrices are multiplied in pairs and the half-length chain is solved
    recursively, so the number of vectorised steps is logarithmic in the chain length.
    """
    messages = np.ones(potentials.shape[1:])
    if potentials.shape[-1] > 1:
        even = potentials[..., 0::2]
        odd = potentials[..., 1::2]
        n_pairs = odd.shape[-1]
        pairs = even.copy()
        pairs[..., :n_pairs] = (
            even[:, :1, :n_pairs] * odd[:1] + even[:, 1:, :n_pairs] * odd[1:]
        )
        messages[:, 0::2] = even_msgs = _forward_messages(
            pairs / pairs.sum(axis=(0, 1))
        )
        odd_msgs = (
            even_msgs[0, :n_pairs] * even[0, :, :n_pairs]
            + even_msgs[1, :n_pairs] * even[1, :, :n_pairs]
        )
        messages[:, 1::2] = odd_msgs / odd_msgs.sum(axis=0)
    return messages


def likelihood_gradient(
    words: Words, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the active weights and their log-likelihood gradient (observed minus expected counts)."""
    marginals = compute_tag_marginals(words, weights)
    is_first = is_run_start(words.texts)
    errors = is_toxic - marginals[:, 1].sum(axis=0)
    features, inverse = np.unique(words.features, return_inverse=True)
    unary_grad = np.bincount(
        inverse.ravel(), np.tile(errors, len(words.features)), len(features)
    )

    prev_is_toxic = np.roll(is_toxic, 1)
    trans_grad = [
        ((is_toxic & (prev_is_toxic == prev)) - marginals[prev, 1])[~is_first].sum()
        for prev in (0, 1)
    ]
    return np.append(features, np.arange(3) + N_FEATURES), np.append(
        unary_grad, [*trans_grad, errors[is_first].sum()]
    )
