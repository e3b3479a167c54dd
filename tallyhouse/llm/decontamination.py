"""Detect benchmark items in documents using approximate substring matching.

If an item is split into k + 1 segments, any occurrence with at most k edits contains at least one segment unchanged. An
Aho-Corasick automaton finds all exact segment matches in one pass over a document, and only the windows around those
matches are compared with the item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import slice_by_bytes
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Approximate amount of benchmark text sent to the tasks per pass. Larger benchmarks need multiple passes.
ITEM_BYTES_PER_PASS = 4 << 20


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_percent: int = 10
) -> DataFrame:
    """Report whether each document is contaminated, which benchmark items it contains, and their edit distances."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_items(
        documents.select("doc_id", "text"), benchmark, error_percent
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_min("leaks.distance").alias("min_distance"),
        "leaks",
    )


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, error_percent: int = 10
) -> DataFrame:
    """Add ``leaks``: a sorted array of the ``item_id``, edit ``distance`` and ``length`` of each item in the text.

    Texts and items are compared after case folding and collapsing whitespace. An item matches if its edit distance to
    some substring of the text is at most ``error_percent`` percent of its length. There are no false negatives, even
    for short items. Very short items can match clean text by chance, and callers can filter those out by length.

    Null and blank items never match. Duplicate items count once, and a null id is reported as null. Null or empty texts
    and an empty benchmark produce no matches, and empty input produces empty output. Each row is searched independently
    and in full. Other columns are preserved, but an existing ``leaks`` column is replaced.

    A benchmark that fits in one pass needs no shuffle. Otherwise, each pass rescans the texts and checkpoints only its
    matches, and the combined matches are joined back to the documents once.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = benchmark.where(F.col("text").isNotNull()).select(
        "item_id", F.make_valid_utf8("text").alias("text")
    )
    n_passes = math.ceil(
        items.agg(F.zeroifnull(F.sum(F.octet_length("text") + 8))).first()[0]
        / ITEM_BYTES_PER_PASS
    )

    def find_leaks(pass_index: int) -> Column:
        shard = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_passes, 1)))
                == pass_index
            )
            .distinct()
            .collect()
        )
        shard = [(item_id, _normalise(text)) for item_id, text in shard]
        return _match_benchmark_items(
            [(item_id, text) for item_id, text in shard if text], error_percent
        )

    if n_passes <= 1:
        return documents.withColumn(
            "leaks", F.sort_array(F.array_distinct(find_leaks(0)))
        )

    ensure_checkpoint_dir(documents.sparkSession)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    matches = [
        documents.select(digest, F.explode(find_leaks(n)).alias("leak")).checkpoint()
        for n in range(n_passes)
    ]
    leaks = (
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    joined = salted_join(
        documents.select(digest, F.struct("*").alias("row")), leaks, ["digest"], "left"
    )
    return joined.select(
        F.col("row").withField("leaks", F.coalesce("leaks", F.array())).alias("row")
    ).select("row.*")


def _match_benchmark_items(items: list[tuple[int, str]], error_percent: int) -> Column:
    """Return an array column listing which of the given normalised items occur in the ``text`` column."""
    leaks_type = pa.list_(
        pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "length": pa.int32()})
    )

    @F.arrow_udf("array<struct<item_id: long, distance: int, length: int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _SegmentIndex(items, error_percent)
        for batch in batches:
            for texts in slice_by_bytes(batch, 1 << 20):
                yield pa.array(
                    [
                        index.search(_normalise(text or ""))
                        for text in texts.to_pylist()
                    ],
                    leaks_type,
                )

    return search(F.make_valid_utf8("text"))


class _SegmentIndex:
    """An Aho-Corasick index of item segments. Each entry stores how far its item can extend either side of a match."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        self.items = items
        self.budgets = [len(text) * error_percent // 100 for _, text in items]
        self.half_pieces = []
        postings = defaultdict(list)
        for item_index, ((_, text), max_edits) in enumerate(zip(items, self.budgets)):
            self.half_pieces.append(
                [
                    text[start:end]
                    for start, end in _split_evenly(len(text), 2 * max_edits + 2)
                ]
            )
            for start, end in _split_evenly(len(text), max_edits + 1):
                postings[text[start:end]].append(
                    (item_index, end - 1 + max_edits, len(text) - end + 1 + max_edits)
                )

        self.automaton = ahocorasick.Automaton()
        for segment, segment_postings in postings.items():
            self.automaton.add_word(segment, segment_postings)
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Return the id, minimum edit distance and length of each item that matches the text within its edit budget."""
        candidate_spans = defaultdict(set)
        for end_index, postings in self.automaton.iter(text) if self.items else ():
            for item_index, before, after in postings:
                candidate_spans[item_index].add(
                    (max(end_index - before, 0), end_index + after)
                )

        leaks = []
        for item_index, spans in candidate_spans.items():
            (item_id, item), max_edits, half_segments = (
                self.items[item_index],
                self.budgets[item_index],
                self.half_pieces[item_index],
            )
            min_distance = max_edits + 1
            for start, end in _merge_spans(spans):
                # Each edit alters at most one half segment, so this count filter rejects most false positives
                # without dropping any true match.
                region = text[start:end]
                if (
                    min_distance
                    and sum(map(region.__contains__, half_segments))
                    >= len(half_segments) - max_edits
                ):
                    min_distance = min(min_distance, substring_distance(item, region))
            if min_distance <= max_edits:
                leaks.append((item_id, min_distance, len(item)))
        return leaks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is encoded as two bit vectors of its positive and negative vertical deltas
    (Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming", 1999).
    """
    char_masks = defaultdict(int)
    for row, character in enumerate(pattern):
        char_masks[character] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)

    vertical_pos, vertical_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & all_rows_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
    return min_distance


def _normalise(text: str) -> str:
    return " ".join(text.casefold().split())


def _split_evenly(length: int, pieces: int) -> Iterator[tuple[int, int]]:
    return pairwise(length * i // pieces for i in range(pieces + 1))


def _merge_spans(spans: set[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans so that no character is compared with an item twice."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
