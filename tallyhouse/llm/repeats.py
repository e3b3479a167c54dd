"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, at word or byte level.

Both jobs process fixed-length sliding windows in three steps. A count-min sketch rules out most windows as unique. The
remaining candidate windows are checked exactly. Candidates that are not confirmed unique are then removed from their
documents. Only unique candidates are sent back, each to its single position, so a heavily duplicated passage needs no
join.

A window's sketch key is its anchor, or minimizer: the n-gram inside it with the lowest hash. Equal windows have equal
anchors, so an anchor occurs at least as often as each of its windows and there are no false negatives. Adjacent windows
usually share an anchor, so a whole run of them costs one sketch update.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.count_min import WORD_BYTES, CountMinConfig, assign_blocks
from tallyhouse.llm.text_arrays import (
    is_run_start,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_bytes,
    to_word_hashes,
)

# A window's position packs its block id into the high bits and its word or byte offset into this many low bits.
OFFSET_BITS = 32

# Maximum number of windows per run. Periodic text has the same anchor throughout, so its runs must be split.
RUN_WINDOWS = 1024

# Corpus bytes per bucket of candidate passages, and the number of separately transformed shards in each bucket.
CORPUS_BYTES_PER_BUCKET = 1 << 19
SHARDS_PER_BUCKET = 4

# An anchor is hot if its distinct passages total at least CROWDED_BYTES, as estimated from a sample. Up to
# MAX_HOT_ANCHORS of the hottest anchors of each length are split further. These settings only mitigate skew and never
# change the result.
CROWDED_BYTES = 1 << 20
CROWDED_SAMPLE = 0.01
MAX_HOT_ANCHORS = 1_000_000

PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")


def repeated_word_removal(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its remaining words joined by spaces."""
    cleaned = remove_repeated_words(
        spark.read.parquet(f"{data_dir}/documents.parquet"), window
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(
    spark: SparkSession, data_dir: str, window: int = 200
) -> DataFrame:
    """Return each document's total and removed byte counts, removed span count, and the SHA-256 of what remains."""
    cleaned = remove_repeated_bytes(
        spark.read.parquet(f"{data_dir}/documents.parquet"), window
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def _total_span_length() -> Column:
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_repeated_words(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position, in any document.

    Words are split on ASCII whitespace. Returns one row per input row: ``doc_id``, ``n_words``, the removed ``spans``
    as end-exclusive word indices, and the remaining ``text``, in which each word keeps its trailing whitespace.
    Candidate windows are grouped by a 128-bit hash of their words.

    All occurrences of a repeat are removed, so no tie-breaking is needed, and duplicate rows count as repeats too. Text
    that is null, empty or shorter than the window is returned unchanged, null ids are passed through, and other columns
    are ignored. Long texts are never truncated, and empty input produces empty output.
    """
    blocks, n_bytes = assign_blocks(documents)
    prefilter = _Prefilter(
        window,
        window // 2 + 1,
        n_bytes // WORD_BYTES,
        lambda texts: to_word_hashes(_split_words(texts)),
    )
    counters = prefilter.sketch.merge(blocks, prefilter.anchors)

    def hash_candidate_windows(block: pa.Table, block_counters: pa.Table) -> pa.Table:
        digests, positions = [], []
        for batch in prefilter.suspects(block, block_counters):
            words = list(chain.from_iterable(_split_words(batch.texts)))
            joined, offsets = b" ".join(words), lengths_to_offsets(
                np.fromiter(map(len, words), np.int64) + 1
            )
            window_starts = concat_ranges(batch.runs.starts, batch.runs.sizes)
            bounds = zip(
                offsets[window_starts].tolist(),
                (offsets[window_starts + window] - 1).tolist(),
            )
            digests.append(
                b"".join(
                    [xxhash.xxh3_128_digest(joined[start:end]) for start, end in bounds]
                )
            )
            positions.append(batch.position + window_starts)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return pa.table(
            {"high": high, "low": low, "position": np.concatenate(positions)}
        )

    unique_runs = (
        blocks.groupBy("block")
        .cogroup(counters.groupBy("block"))
        .applyInArrow(hash_candidate_windows, "high long, low long, position long")
        .groupBy("high", "low")
        .agg(F.count("*").alias("size"), F.min("position").alias("position"))
        .where(F.col("size") == 1)
    )
    cleaned = _remove_repeats(
        blocks,
        counters,
        unique_runs,
        prefilter,
        lambda text: [*map(len, PADDED_WORD_PATTERN.findall(text))],
    )
    return cleaned.select(
        "doc_id",
        F.col("length").alias("n_words"),
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def _split_words(texts: pa.Array) -> list[list[bytes]]:
    return [(text or b"").split() for text in texts.to_pylist()]


def remove_repeated_bytes(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs at another position, in any document.

    A passage is the text covered by a run of candidate windows. Passages are bucketed by anchor, which co-locates all
    occurrences of a window. A Burrows-Wheeler transform (BWT) is built for each shard of a bucket, and merging the
    transforms identifies the suffixes that share a prefix of at least ``window`` bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` as end-exclusive byte offsets, and the
    ``kept`` bytes, which are binary because a span boundary may fall inside a multi-byte character.

    All occurrences of a repeat are removed, so no tie-breaking is needed, and duplicate rows count as repeats too. Text
    that is null, empty or shorter than the window is returned unchanged, null ids are passed through, and other columns
    are ignored. Long texts are never truncated, and empty input produces empty output.
    """
    blocks, n_bytes = assign_blocks(documents)
    prefilter = _Prefilter(window, math.ceil(window / 6), n_bytes, to_bytes)
    counters = prefilter.sketch.merge(blocks, prefilter.anchors)
    hot_anchors = _find_hot_anchors(documents, prefilter)
    n_buckets = math.ceil(n_bytes / CORPUS_BYTES_PER_BUCKET)

    def collect_candidate_passages(
        block: pa.Table, block_counters: pa.Table
    ) -> pa.Table:
        tables = []
        for batch in prefilter.suspects(block, block_counters):
            runs, passages = _extract_passages(
                batch.symbols, batch.runs, window, hot_anchors
            )
            buckets = (runs.anchors >> 1).view(np.int64) % n_buckets
            tables.append(
                pa.table(
                    {
                        "bucket": buckets,
                        "passage": passages,
                        "position": batch.position + runs.starts,
                    }
                )
            )
        grouped = pa.concat_tables(tables).group_by(
            ["bucket", "passage"], use_threads=False
        )
        return grouped.aggregate([("position", "min"), ("position", "count")])

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        data, offsets = to_bytes(shard["passage"].combine_chunks())
        bwt, sentinel_rows = burrows_wheeler_transform(data, offsets)
        columns = {
            "end_marks": sentinel_rows,
            "lengths": np.diff(offsets),
            "positions": shard["position"].to_numpy(),
            "copies": shard["copies"].to_numpy(),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"bucket": shard["bucket"][:1], "last_bytes": [bwt], **columns})

    def find_unique_runs(shards: pa.Table) -> pa.Table:
        lengths, positions, passage_counts = (
            pc.list_flatten(shards[name]).to_numpy()
            for name in ("lengths", "positions", "copies")
        )
        transforms = zip(
            shards["last_bytes"].to_pylist(), shards["end_marks"].to_pylist()
        )
        intervals = window_intervals(list(transforms), lengths, window)
        window_counts = lengths - window + 1
        occurrences = np.bincount(intervals, passage_counts.repeat(window_counts))[
            intervals
        ]
        unique_positions = concat_ranges(positions, window_counts)[occurrences == 1]
        starts = np.flatnonzero(
            is_run_start(unique_positions - np.arange(len(unique_positions)))
        )
        return pa.table(
            {
                "position": unique_positions[starts],
                "size": np.diff(starts, append=len(unique_positions)),
            }
        )

    bwt_schema = (
        "bucket long, last_bytes binary, end_marks array<long>, "
        "lengths array<long>, positions array<long>, copies array<long>"
    )
    unique_runs = (
        blocks.groupBy("block")
        .cogroup(counters.groupBy("block"))
        .applyInArrow(
            collect_candidate_passages,
            "bucket long, passage binary, position_min long, position_count long",
        )
        .withColumn("shard", F.pmod(F.hash("passage"), F.lit(SHARDS_PER_BUCKET)))
        .repartition("bucket", "shard")
        .groupBy("bucket", "shard", "passage")
        .agg(
            F.min("position_min").alias("position"),
            F.sum("position_count").alias("copies"),
        )
        .groupBy("bucket", "shard")
        .applyInArrow(build_shard_bwt, bwt_schema)
        .groupBy("bucket")
        .applyInArrow(find_unique_runs, "position long, size long")
    )
    return _remove_repeats(blocks, counters, unique_runs, prefilter).withColumnRenamed(
        "length", "n_bytes"
    )


def burrows_wheeler_transform(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Return the multi-string BWT (the byte before each suffix, in sorted order) and the rows that hold a sentinel.

    Each string ends with its own sentinel, which sorts before all bytes and after the sentinels of earlier strings.
    Suffixes are sorted by prefix doubling, and each round only processes those that are still tied.
    """
    n_strings = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    symbol_bits = (n_strings + 255).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros_like(symbols)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + len(symbols)]

    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.empty_like(symbols)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        suffix_array[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start
        )
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2

    last_column = symbols[suffix_array - 1] - n_strings
    return np.maximum(last_column, 0).astype(np.uint8).tobytes(), np.flatnonzero(
        last_column < 0
    )


def window_intervals(
    transforms: list[tuple[bytes, list[int]]], lengths: np.ndarray, window: int
) -> np.ndarray:
    """Merge BWTs and return, for each window of their strings, the id of the interval of suffixes that start with it.

    The interleave gives the merged order of the rows of all transforms. Starting from the first symbol, it is refined
    by splitting each interval according to the intervals of the symbols that follow (Holt and McMillan, "Merging of
    Multi-String BWTs with Applications", 2014). Here each round doubles the common prefix length instead of extending
    it by one. The rows of each transform are always in order, so a round merges sorted runs rather than re-sorting.
    """
    columns = [
        np.frombuffer(bwt, np.uint8).astype(np.uint16) + 1 for bwt, _ in transforms
    ]
    for column, (_, sentinel_rows) in zip(columns, transforms):
        column[sentinel_rows] = 0
    bases = lengths_to_offsets([len(column) for column in columns])

    # A row's successor holds its suffix minus the first symbol. A sentinel is its own successor and matches nothing.
    successors = np.concatenate(
        [
            base + np.argsort(column, kind="stable")
            for base, column in zip(bases, columns)
        ]
    )
    predecessors = np.empty_like(successors)
    predecessors[successors] = np.arange(len(successors))
    first_symbols = np.concatenate(columns)[successors].astype(np.int64)
    sentinels = np.flatnonzero(first_symbols == 0)
    first_symbols += len(sentinels)
    first_symbols[sentinels], successors[sentinels] = (
        np.arange(len(sentinels)),
        sentinels,
    )

    def refine(intervals: np.ndarray, continuations: np.ndarray) -> np.ndarray:
        keys = intervals << 32 | continuations
        interleave = np.argsort(keys, kind="mergesort")
        keys[interleave] = np.cumsum(is_run_start(keys[interleave]))
        return keys

    intervals, after_prefix = first_symbols, successors
    for bit in f"{window:b}"[1:]:
        intervals, after_prefix = (
            refine(intervals, intervals[after_prefix]),
            after_prefix[after_prefix],
        )
        if bit == "1":
            intervals, after_prefix = (
                refine(intervals, first_symbols[after_prefix]),
                successors[after_prefix],
            )

    # Follow the LF mapping back from each sentinel to recover the rows of that string's suffixes.
    offsets = lengths_to_offsets(lengths)
    rows_in_text_order = np.empty(offsets[-1], np.int64)
    rows = sentinels
    string_ids = np.arange(len(sentinels))
    for step in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= step
        string_ids = string_ids[is_active]
        rows = predecessors[rows[is_active]]
        rows_in_text_order[offsets[string_ids + 1] - step] = rows
    return intervals[
        rows_in_text_order[concat_ranges(offsets[:-1], lengths - window + 1)]
    ]


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor: each run's start offset, window count and anchor hash."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*[column[mask] for column in self])


class _DocumentBatch(NamedTuple):
    """A batch of a block's documents, flattened into a symbol array starting at ``position``, with candidate runs."""

    doc_ids: pa.ChunkedArray
    texts: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    position: int
    runs: _Runs


@dataclass(frozen=True)
class _Prefilter:
    """Count-min sketch filter that finds possibly repeated windows in a corpus of about ``n_symbols`` words or bytes."""

    window: int
    anchor_length: int
    n_symbols: int
    to_symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

    @property
    def sketch(self) -> CountMinConfig:
        return CountMinConfig(
            2 * self.n_symbols // (self.window - self.anchor_length + 2), depth=2
        )

    def anchors(self, texts: pa.Array) -> np.ndarray:
        """Return the hash of every n-gram occurrence that is the minimizer of a window containing it."""
        ngram_hashes, minimizers = _compute_minimizers(
            *self.to_symbols(texts), self.window, self.anchor_length
        )
        if len(minimizers) == 0:
            return minimizers
        padding = self.window - self.anchor_length
        return ngram_hashes[
            ngram_hashes
            == _sliding_extreme(np.maximum, np.pad(minimizers, padding), padding + 1)
        ]

    def suspects(self, block: pa.Table, counters: pa.Table) -> Iterator[_DocumentBatch]:
        """Yield a block's documents in batches, along with their candidate runs.

        Rows are sorted first so that window positions are the same on every pass.
        """
        estimate = self.sketch.estimator(counters)
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        row = 0
        position = block["block"][0].as_py() << OFFSET_BITS
        for texts in slice_by_bytes(block["text"].combine_chunks()):
            symbols, offsets = self.to_symbols(texts)
            runs = _anchor_runs(symbols, offsets, self.window, self.anchor_length)
            doc_ids = block["doc_id"][row : row + len(texts)]
            yield _DocumentBatch(
                doc_ids,
                texts,
                symbols,
                offsets,
                position,
                runs.where(estimate(runs.anchors) > 1),
            )
            row = row + len(texts)
            position = position + len(symbols)


def _compute_minimizers(
    symbols: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, forced odd, and each window's minimum hash (0 if it extends past the end of its text)."""
    ngram_hashes = hash_ngrams(symbols, length) | 1
    minimizers = _sliding_extreme(np.minimum, ngram_hashes, window - length + 1).copy()
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    invalid_starts = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    minimizers[invalid_starts[invalid_starts < len(minimizers)]] = 0
    return ngram_hashes, minimizers


def _sliding_extreme(reduce_op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_op(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> _Runs:
    """Group all windows of the texts into runs that share an anchor."""
    _, minimizers = _compute_minimizers(symbols, offsets, window, anchor_length)
    starts = np.flatnonzero(is_run_start(minimizers))
    n_chunks = -(-np.diff(starts, append=len(minimizers)) // RUN_WINDOWS)
    starts = starts.repeat(n_chunks) + RUN_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return _Runs(
        starts, np.diff(starts, append=len(minimizers)), minimizers[starts]
    ).where(minimizers[starts] != 0)


def _extract_passages(
    data: np.ndarray, runs: _Runs, window: int, hot_anchors: dict[int, np.ndarray]
) -> tuple[_Runs, pa.Array]:
    """Split runs that have a hot anchor, then return all runs and the bytes they cover.

    ``hot_anchors`` maps each anchor length, in increasing order, to the sorted anchors to replace at that length.
    """
    for anchor_length, anchors in hot_anchors.items():
        is_hot = (
            anchors.take(anchors.searchsorted(runs.anchors), mode="clip")
            == runs.anchors
        )
        lengths = runs.sizes[is_hot] + window - 1
        source_indices = concat_ranges(runs.starts[is_hot], lengths)
        split_runs = _anchor_runs(
            data[source_indices], lengths_to_offsets(lengths), window, anchor_length
        )
        split_runs = split_runs._replace(starts=source_indices[split_runs.starts])
        runs = _Runs(*map(np.concatenate, zip(runs.where(~is_hot), split_runs)))

    text = data.tobytes()
    bounds = zip(runs.starts.tolist(), (runs.starts + runs.sizes + window - 1).tolist())
    return runs, pa.array([text[start:end] for start, end in bounds], pa.binary())


def _find_hot_anchors(
    documents: DataFrame, prefilter: _Prefilter
) -> dict[int, np.ndarray]:
    """Find anchors with enough distinct passages to skew a bucket, such as those in boilerplate.

    Their windows are re-keyed with longer anchors, which include more context. An anchor as long as the window has only
    one distinct passage, so splitting is guaranteed to terminate.
    """
    sample = documents.select(F.col("text").cast("binary")).sample(
        CROWDED_SAMPLE, seed=0
    )
    window = prefilter.window
    anchor_length = prefilter.anchor_length
    hot_anchors = {}

    def emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chain.from_iterable(
            slice_by_bytes(batch["text"]) for batch in batches
        ):
            data, offsets = to_bytes(texts)
            runs = _anchor_runs(data, offsets, window, prefilter.anchor_length)
            runs, passages = _extract_passages(data, runs, window, hot_anchors)
            yield pa.record_batch(
                {"anchor": runs.anchors.view(np.int64), "passage": passages}
            )

    while anchor_length < window:
        top_anchors = (
            sample.mapInArrow(emit_passages, "anchor long, passage binary")
            .select("anchor", F.hash("passage"), F.length("passage").alias("bytes"))
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("bytes").alias("bytes"))
            .where(F.col("bytes") >= CROWDED_BYTES * CROWDED_SAMPLE)
            .orderBy(F.desc("bytes"))
            .limit(MAX_HOT_ANCHORS)
            .toArrow()
        )
        if len(top_anchors) == 0:
            break
        anchor_length = window - (window - anchor_length) // 4
        hot_anchors[anchor_length] = np.sort(
            top_anchors["anchor"].to_numpy().view(np.uint64)
        )
    return hot_anchors


def _remove_repeats(
    blocks: DataFrame,
    counters: DataFrame,
    unique_runs: DataFrame,
    prefilter: _Prefilter,
    symbol_widths: Callable[[bytes], list[int]] | None = None,
) -> DataFrame:
    """Remove every candidate window, except the ``size`` windows starting at each ``position`` in ``unique_runs``.

    ``symbol_widths`` returns the byte length of each symbol in a text. By default, each symbol is one byte.
    """
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        byte_offsets = (
            lengths_to_offsets(symbol_widths(text))[np.ravel(spans)]
            if symbol_widths
            else np.ravel(spans)
        )
        bounds = [0, *byte_offsets.tolist(), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def deduplicate_block(block: pa.Table, counters_and_runs: pa.Table) -> pa.Table:
        unique_positions = (
            counters_and_runs.select(["position", "size"])
            .drop_null()
            .sort_by("position")
        )
        unique_positions = concat_ranges(
            unique_positions["position"].to_numpy(), unique_positions["size"].to_numpy()
        )
        results = []
        for batch in prefilter.suspects(block, counters_and_runs):
            is_repeated = np.zeros(len(batch.symbols), bool)
            is_repeated[concat_ranges(batch.runs.starts, batch.runs.sizes)] = True
            lo, hi = unique_positions.searchsorted(
                [batch.position, batch.position + len(batch.symbols)]
            )
            is_repeated[unique_positions[lo:hi] - batch.position] = False

            window_starts = np.flatnonzero(is_repeated)
            doc_indices = batch.offsets.searchsorted(window_starts, "right") - 1
            is_span_start = is_run_start(doc_indices)
            is_span_start[1:] |= np.diff(window_starts) > prefilter.window
            window_starts -= batch.offsets[doc_indices]
            starts = window_starts[is_span_start]
            ends = window_starts[np.roll(is_span_start, -1)] + prefilter.window

            doc_spans = [[] for _ in range(len(batch.texts))]
            for doc_index, start, end in zip(
                doc_indices[is_span_start].tolist(), starts.tolist(), ends.tolist()
            ):
                doc_spans[doc_index].append((start, end))
            cleaned = [
                remove_spans(text, spans) if spans else text
                for text, spans in zip(batch.texts.to_pylist(), doc_spans)
            ]
            columns = [
                batch.doc_ids,
                np.diff(batch.offsets),
                pa.array(doc_spans, spans_type),
                pa.array(cleaned, pa.binary()),
            ]
            results.append(
                pa.table(columns, names=["doc_id", "length", "spans", "kept"])
            )
        return pa.concat_tables(results)

    runs_by_block = unique_runs.select(
        F.shiftright("position", OFFSET_BITS).alias("block"), "position", "size"
    )
    return (
        blocks.groupBy("block")
        .cogroup(
            counters.unionByName(runs_by_block, allowMissingColumns=True).groupBy(
                "block"
            )
        )
        .applyInArrow(
            deduplicate_block,
            "doc_id long, length long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
