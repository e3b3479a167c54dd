"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Neighbours (words at edit distance 1) are found by dynamic programming over a sorted word list. Consecutive words share
edit matrix rows up to their longest common prefix, so each row is computed once for a whole range of the list. Only a
three-cell band is stored, because all other cells exceed one edit, and a range is pruned as soon as all three do.

To distribute the work, the vocabulary is first partitioned into blocks. Two neighbours match before and after the edit
position. Each block covers a span of edit positions and contains the words that match outside that span. Every
neighbour pair belongs to exactly one block, and an oversized block can be split in half without losing any pairs.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import is_run_start, concat_ranges, to_code_points
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

# ASCII letters and the upper range of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# Blocks are split while they exceed this word count or span width. A task scans about BLOCK_WORDS words at a time.
BLOCK_WORDS = 20_000
BLOCK_SPAN = 32

# Number of query words per vectorised scan of the sorted list.
WORDS_PER_SCAN = 4_096

# Edit matrix cells are capped at this distance.
EDIT_DISTANCE_CAP = 2


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each word in the documents with its count, the form it is likely a variant of, and its group's root."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_spelling_variants(
        word_occurrences(documents, min_length), min_length, min_count
    )


def word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Texts are never truncated, null and empty texts produce no
    words, and duplicate rows are each counted. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    word = F.col("word")

    # Most words are already lowercase, and checking for that is much cheaper than calling translate.
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(F.lower(word) == word, word).otherwise(translated)
    return documents.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` is a
    word's neighbour count. ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that
    the neighbour's count ``form_n`` is at least ``min_ratio`` times its own; otherwise both are null. ``root`` is the
    end of the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, words are never truncated, and other columns are ignored. The result is empty if
    no word qualifies.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    ensure_checkpoint_dir(occurrences.sparkSession)
    vocabulary = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(
            (F.col("n") >= min_count)
            & (F.length("word") >= max(min_length, 1))
            & F.is_valid_utf8("word")
        )
        .checkpoint()
    )

    has_form = -F.col("best.minus_n") >= min_ratio * F.col("n")
    words = (
        _find_neighbours_by_block(vocabulary)
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            F.min(
                F.when(
                    F.col("n_near") > 0,
                    F.struct((-F.col("near_n")).alias("minus_n"), "near"),
                )
            ).alias("best"),
        )
        .withColumns(
            {
                "form": F.when(has_form, F.col("best.near")),
                "form_n": F.when(has_form, -F.col("best.minus_n")),
            }
        )
        .drop("best")
        .checkpoint()
    )
    roots = _resolve_root_forms(
        words.where(F.col("form").isNotNull()).select(
            "word", F.col("form").alias("root")
        )
    )
    return words.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_root_forms(pointers: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its root by pointer jumping. Counts increase along a chain, so there are no cycles."""
    while True:
        next_hops = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = salted_join(pointers, next_hops, ["root"], "left").checkpoint()
        pointers = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return pointers


def _find_neighbours_by_block(vocabulary: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and top neighbour (``near``, ``near_n``) per word and block, if any.

    A block covers the pairs whose shorter word has ``size`` code points and whose common prefix length is in
    ``[first, last)``. Words in a block differ only in their ``middle`` substring.
    """
    size = F.col("size")
    first = F.col("first")
    last = F.col("last")
    length = F.length("word")
    suffix_length = F.greatest(size - last, F.lit(0))
    block_key = F.concat_ws(
        "|", size, first, last, F.left("word", first), F.right("word", suffix_length)
    )

    def split_blocks(members: DataFrame) -> DataFrame:
        midpoint = ((first + last) / 2).cast("int")
        halves = F.array(
            F.struct(first, midpoint.alias("last")),
            F.struct(midpoint.alias("first"), last),
        )
        return members.select("word", "n", "size", F.inline(halves)).withColumn(
            "block", block_key
        )

    word_sizes = vocabulary.withColumn(
        "size", F.explode(F.array(length - 1, length))
    ).where(size > 0)
    pending = split_blocks(
        word_sizes.withColumns({"first": F.lit(0), "last": size + 1})
    )
    finished = []
    while True:
        is_oversized = (F.col("count") > BLOCK_WORDS) | (
            (F.col("count") > 1) & (last - first > BLOCK_SPAN)
        )
        oversized = (
            pending.groupBy("block", "first", "last")
            .count()
            .where(is_oversized & (last - first > 1))
        )
        oversized = oversized.select("block", "count").checkpoint()
        if oversized.isEmpty():
            break
        pending = salted_join(pending, oversized, ["block"], "left").checkpoint()
        finished.append(pending.where(F.col("count").isNull()).drop("count"))
        pending = split_blocks(pending.where(F.col("count").isNotNull()))
    for members in finished:
        pending = pending.unionByName(members)

    n_buckets = math.ceil(4 * vocabulary.count() / BLOCK_WORDS) + 1
    entries = pending.select(
        "word",
        "n",
        "block",
        F.substring("word", first + 1, length - suffix_length - first).alias("middle"),
        (last - first).alias("span"),
        (length == size).alias("is_short"),
        F.pmod(F.xxhash64("block"), F.lit(n_buckets)).alias("list"),
    )
    schema = "word string, n long, n_near long, near string, near_n long"
    return entries.groupBy("list").applyInArrow(_scan_blocks, schema)


def _scan_blocks(entries: pa.Table) -> pa.Table:
    """Sort a bucket of blocks into one list, find the neighbour pairs, and aggregate them per word."""
    entries = entries.sort_by([("block", "ascending"), ("middle", "ascending")])
    blocks = entries["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    has_candidates = np.bincount(blocks)[blocks] > 1
    entries, blocks = entries.filter(has_candidates), blocks[has_candidates]

    counts, spans, is_short = (
        entries[name].to_numpy() for name in ("n", "span", "is_short")
    )
    rank_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(rank_order)
    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries))
    for query, match in scan_sorted_list(
        entries["middle"].combine_chunks(), blocks, np.flatnonzero(is_short), spans
    ):
        # Equal-length pairs are found in both directions. Longer words are never queries, so add their reverse pairs.
        is_longer = ~is_short[match]
        words = np.append(query, match[is_longer])
        neighbours = np.append(match, query[is_longer])
        np.add.at(n_near, words, 1)
        np.minimum.at(best_rank, words, ranks[neighbours])

    matched = np.flatnonzero(n_near)
    top_neighbour = rank_order[best_rank[matched]]
    word_columns = {
        "word": entries["word"].take(matched),
        "n": counts[matched],
        "n_near": n_near[matched],
    }
    return pa.table(
        {
            **word_columns,
            "near": entries["word"].take(top_neighbour),
            "near_n": counts[top_neighbour],
        }
    )


def scan_sorted_list(
    words: pa.Array, blocks: np.ndarray, queries: np.ndarray, spans: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays that pair each query word with the words in its block at edit distance exactly 1.

    Words must be distinct and sorted within each block. Pairs whose common prefix is at least as long as the query's
    span are excluded. The scan treats the list as an implicit trie and descends one level at a time for a batch of
    queries. Each search state holds a query, a node (a range of words with a common prefix), and the band of the edit
    matrix row for that prefix.
    """
    if len(words) == 0:
        return
    code_points, offsets = to_code_points(words)
    lengths = np.diff(offsets)

    # Column d holds the d-th letter of each word (1-based), padded with -1.
    letters = np.full((len(words), lengths.max() + 3), -1, np.int32)
    letters[
        np.arange(len(words)).repeat(lengths),
        concat_ranges(np.ones_like(lengths), lengths),
    ] = code_points
    prefix_lengths = np.append(0, (letters[1:, 1:] != letters[:-1, 1:]).argmax(axis=1))
    prefix_lengths[is_run_start(blocks)] = -1

    # A node at depth d starts wherever the common prefix with the previous word is shorter than d.
    starts = [
        np.flatnonzero(prefix_lengths < depth) for depth in range(lengths.max() + 2)
    ]
    child_offsets = [
        np.append(child.searchsorted(parent), len(child))
        for parent, child in zip(starts, starts[1:])
    ]

    for query in np.array_split(queries, len(queries) // WORDS_PER_SCAN + 1):
        node = starts[0].searchsorted(query, "right") - 1
        left, diagonal, right = (
            np.full(len(query), cell, np.int8) for cell in (EDIT_DISTANCE_CAP, 0, 1)
        )
        for depth in range(lengths.max() + 1):
            # A word ending at this depth sorts first in its node. Its distance is in the column where the query ends.
            word = starts[depth][node]
            len_diff = lengths[query] - depth
            distance = np.select(
                [len_diff == -1, len_diff == 0, len_diff == 1],
                [left, diagonal, right],
                EDIT_DISTANCE_CAP,
            )
            is_neighbour = (lengths[word] == depth) & (distance == 1)
            yield query[is_neighbour], word[is_neighbour]

            n_children = np.diff(child_offsets[depth])[node]
            node = concat_ranges(child_offsets[depth][node], n_children)
            query, left, diagonal, right = (
                values.repeat(n_children) for values in (query, left, diagonal, right)
            )
            letter = letters[starts[depth + 1][node], depth + 1]
            left = np.minimum(left + (letter != letters[query, depth]), diagonal + 1)
            diagonal = np.minimum(
                diagonal + (letter != letters[query, depth + 1]),
                np.minimum(left, right) + 1,
            )
            right = np.minimum(
                right + (letter != letters[query, depth + 2]), diagonal + 1
            )

            active = (letter >= 0) & (
                np.minimum(np.minimum(left, diagonal), right) < EDIT_DISTANCE_CAP
            )
            active &= (diagonal > 0) | (spans[query] > depth + 1)
            query, node = query[active], node[active]
            left, diagonal, right = (
                np.minimum(cells[active], EDIT_DISTANCE_CAP)
                for cells in (left, diagonal, right)
            )
