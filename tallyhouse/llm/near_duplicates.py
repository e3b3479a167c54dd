"""Cluster near-duplicate documents and lines by Jaccard similarity, and keep one record per cluster.

Documents use an exact similarity join based on signature trees; lines use MinHash LSH. Both jobs first assign blocking
keys to each distinct text, such that similar texts share a key. All texts with a given key go to the bucket (``cell``)
of the one with the lowest hash, so texts that share many keys are still compared in only a few buckets. Crowded buckets
are split by their locally rare shingles, and each bucket is compared in tiles of bounded size. The resulting edges are
merged into clusters with connected components.

A text is identified by its 128-bit ``digest``. Candidate generation uses a 64-bit hash (``handle``) instead, where a
collision only adds an extra candidate.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.count_min import WORD_BYTES, CountMinConfig, assign_blocks
from tallyhouse.llm.text_arrays import (
    is_run_start,
    hash_ngrams_per_text,
    mix64,
    lengths_to_offsets,
    slice_by_bytes,
    to_code_points,
    to_word_hashes,
)
from tallyhouse.operators.components import connected_components, union_find
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Approximate limits on the bytes and texts in each chunk of a bucket. A tile holds two chunks.
CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 256

# A bucket is crowded if the members outside its largest cluster exceed this many chunks. Does not affect results.
CROWDED_CHUNKS = 4

# Maximum number of candidate hashes to broadcast when looking up their texts. Larger sets use a shuffle join.
BROADCAST_HANDLES = 2_000_000

# Children per signature tree node, and the number of bitmap words compared per traversal step.
FANOUT = 4
STEP_WORDS = 1 << 19

# Number of band keys a task buffers before flushing, and the approximate number per shard.
BAND_KEYS_AT_ONCE = 1 << 19

# Up to this many lines, comparing all pairs is cheaper than building bitmaps.
SMALL_GROUP_LINES = 4

LINE_PADDING = " \t\r\f\v"


def jaccard_components(
    spark: SparkSession, data_dir: str, min_percent: int = 75
) -> DataFrame:
    """Return each document's distinct five-word shingle count and the minimum ID and size of its cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    clustered = group_near_duplicates(documents, min_percent)
    return clustered.select("doc_id", "n_shingles", "component_id", "component_size")


def fuzzy_line_removal(
    spark: SparkSession, data_dir: str, min_percent: int = 80
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_similar_lines(documents, min_percent).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def group_near_duplicates(
    documents: DataFrame, min_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents connected by edges of at least ``min_percent`` Jaccard similarity, with no false negatives.

    Each document is represented as a set of word shingles, compared by 64-bit hash. Words are split on ASCII whitespace
    and only A to Z are lowercased. A text shorter than a shingle forms one shingle. Long texts are never truncated.

    Returns one row per input row: ``doc_id``, ``digest``, ``n_shingles``, ``component_id`` (the cluster's minimum ID),
    ``component_size``, and ``is_first``, which flags the row with the lowest ID and digest. A null text or one without
    words forms a singleton cluster. Null IDs sort last, and duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """

    def find_spanning_edges(texts: list[bytes]) -> Iterable[tuple[int, int]]:
        left, right, _ = signature_tree_join(
            _shingle_sets(texts, shingle_words), min_percent
        )
        return zip(*union_find(len(texts), left, right))

    with _early_shuffle_cleanup(documents.sparkSession):
        profiles, members, candidates = _build_document_buckets(
            documents, min_percent, shingle_words
        )
        shingle_sets = partial(_shingle_sets, shingle_words=shingle_words)
        roots = _cluster_similar_texts(
            members, candidates, find_spanning_edges, shingle_sets, min_percent
        )
        clustered = (
            salted_join(
                profiles.select("doc_id", "digest", "n_shingles"),
                roots,
                ["digest"],
                "left",
            )
            .withColumn("root", F.coalesce("root", "digest"))
            .checkpoint()
        )

    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    clusters = clustered.where(F.col("n_shingles") > 0).groupBy("root")
    clusters = clusters.agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
    representative = F.coalesce("first", sort_key)
    return salted_join(clustered, clusters, ["root"], "left").select(
        "doc_id",
        "digest",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return exactly one row, with all columns, for the first document of each ``group_near_duplicates`` cluster."""
    representatives = group_near_duplicates(
        documents, min_percent, shingle_words
    ).where(F.col("is_first"))
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
    )
    return (
        documents.select(F.struct("*").alias("row"), doc_key.alias("identity"))
        .join(
            representatives.select(F.struct("doc_id", "digest").alias("identity")),
            "identity",
            "left_semi",
        )
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def similar_document_pairs(
    documents: DataFrame, min_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for each ``group_near_duplicates`` edge between distinct texts.

    Exact duplicates of a text are represented by their minimum ID.
    """

    def find_all_edges(texts: list[bytes]) -> Iterable[tuple[int, int, float]]:
        return zip(
            *signature_tree_join(_shingle_sets(texts, shingle_words), min_percent)
        )

    with _early_shuffle_cleanup(documents.sparkSession):
        profiles, members, candidates = _build_document_buckets(
            documents, min_percent, shingle_words
        )
    tiles = _tile_unresolved_pairs(members.withColumn("is_open", F.lit(True)))
    min_ids = profiles.groupBy("digest").agg(F.min("doc_id"))
    return (
        _compare_in_tiles(tiles, candidates, find_all_edges, measures=["jaccard"])
        .distinct()
        .join(min_ids.toDF("left", "one_id"), "left")
        .join(min_ids.toDF("right", "other_id"), "right")
        .select(F.array_sort(F.array("one_id", "other_id")).alias("ids"), "jaccard")
        .select(
            F.col("ids")[0].alias("left_id"),
            F.col("ids")[1].alias("right_id"),
            "jaccard",
        )
    )


def _build_document_buckets(
    documents: DataFrame, min_percent: int, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document digests and shingle counts, plus the members and candidates from ``_collect_bucket_members``.

    Uses prefix filtering: under a global shingle order, similar sets share a shingle within a short prefix of both.
    Shingles are ordered rarest first using a count-min sketch of the corpus, so boilerplate stays out of the prefixes
    and most documents have no candidates.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    blocks, n_bytes = assign_blocks(documents)
    sketch = CountMinConfig(n_bytes // WORD_BYTES, depth=1)
    counters = sketch.merge(
        blocks,
        lambda texts: np.concatenate(_shingle_sets(texts.to_pylist(), shingle_words)),
    )

    def compute_prefixes(block: pa.Table, block_counters: pa.Table) -> pa.Table:
        estimate = sketch.estimator(block_counters)
        profiles = []
        for texts in slice_by_bytes(block["text"].combine_chunks()):
            sets = _shingle_sets(texts.to_pylist(), shingle_words)
            all_counts = np.split(
                estimate(np.concatenate(sets)),
                lengths_to_offsets([*map(len, sets)])[1:-1],
            )
            for shingles, counts in zip(sets, all_counts):
                size = len(shingles)
                n_unique = np.count_nonzero(counts == 1)
                prefix_length = size * (100 - min_percent) // 100 + 1
                rarest = (
                    np.argsort(counts, kind="stable")[n_unique:prefix_length]
                    if n_unique < prefix_length
                    else []
                )
                profiles.append(
                    (size, size - n_unique, shingles[rarest].view(np.int64))
                )
        sizes, n_shared, prefixes = zip(*profiles)
        id_columns = {name: block[name] for name in ("doc_id", "handle", "digest")}
        return pa.table(
            {
                **id_columns,
                "n_shingles": sizes,
                "n_shared": n_shared,
                "shared_prefix": prefixes,
            }
        )

    schema = "doc_id long, handle long, digest binary, n_shingles long, n_shared long, shared_prefix array<long>"
    profiles = (
        blocks.withColumns({"handle": F.xxhash64("text"), "digest": _text_digest()})
        .groupBy("block")
        .cogroup(counters.groupBy("block"))
        .applyInArrow(compute_prefixes, schema)
        .checkpoint()
    )
    postings = (
        profiles.where(F.size("shared_prefix") > 0)
        .select("handle", "n_shingles", "n_shared", "shared_prefix")
        .distinct()
        .select(
            "handle",
            "n_shingles",
            "n_shared",
            F.posexplode("shared_prefix").alias("place", "key"),
        )
    )

    # Positional filter: a pair only needs to match on its first common shingle, and its overlap is bounded by the
    # number of shingles from that position on.
    min_sizes = postings.groupBy("key").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.col("n_shared") - F.col("place")
    min_total_size = F.col("n_shingles") + F.col("smallest")
    can_match = max_overlap * (100 + min_percent) >= min_total_size * min_percent
    filtered = salted_join(postings, min_sizes, ["key"]).where(can_match)
    return profiles, *_collect_bucket_members(
        filtered.select("key", "handle"), documents.select(F.col("text").cast("binary"))
    )


def _shingle_sets(texts: list[bytes | None], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded with empty words to one shingle."""
    word_lists = [(text or b"").lower().split() for text in texts]
    word_lists = [
        words + [b""] * (shingle_words - len(words)) if words else words
        for words in word_lists
    ]
    shingles, counts = hash_ngrams_per_text(*to_word_hashes(word_lists), shingle_words)
    return [
        hashes[is_run_start(hashes)]
        for hashes in map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    ]


def signature_tree_join(
    sets: list[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices and the similarity of each pair of non-empty sets that is at least ``min_percent`` similar.

    Each tree node stores the bitwise OR of its descendants' token bitmaps and their minimum and maximum set size. The
    tree is self-joined, and a node pair is pruned when its shared bits cannot reach the overlap required by its
    smallest sets. Each token that occurs in two or more sets has its own bit, so the bound is exact at the leaves.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    _, tokens, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts[tokens] > 1
    set_ids = np.arange(len(sets)).repeat(sizes)[is_shared]
    bits = (np.cumsum(token_counts > 1) - 1)[tokens[is_shared]]
    n_words = int(bits.max(initial=0)) // 64 + 1
    bitmaps = np.zeros((len(sets), n_words), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        set_ids * n_words + (bits >> 6),
        (1 << (bits & 63)).view(np.uint64),
    )

    # Sets with the same lowest token are likely to be similar, so placing them together keeps node bitmaps sparse.
    lowest_bits = np.full(len(sets), 64 * n_words)
    np.minimum.at(lowest_bits, set_ids, bits)
    leaves = np.lexsort((sizes, lowest_bits))
    levels = [(bitmaps[leaves], sizes[leaves], sizes[leaves])]
    while len(levels[-1][0]) > 1:
        child_offsets = np.arange(0, len(levels[-1][0]), FANOUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            tuple(
                ufunc.reduceat(children, child_offsets)
                for ufunc, children in reductions
            )
        )

    matches = []
    pairs_per_step = STEP_WORDS // n_words + 1
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        bitmaps, min_size, max_size = levels[level]
        overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum.reduce([overlap, max_size[left], max_size[right]])
        total = min_size[left] + min_size[right]
        can_match = overlap * (100 + min_percent) >= total * min_percent
        if level == 0:
            is_match = can_match & (left < right)
            matches.append(
                (
                    leaves[left[is_match]],
                    leaves[right[is_match]],
                    (overlap / (total - overlap))[is_match],
                )
            )
            continue

        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (left[can_match, None] * FANOUT + left_child).ravel()
        right = (right[can_match, None] * FANOUT + right_child).ravel()
        valid_pairs = np.flatnonzero(
            (left <= right) & (right < len(levels[level - 1][0]))
        )
        for start in range(0, max(len(valid_pairs), 1), pairs_per_step):
            batch = valid_pairs[start : start + pairs_per_step]
            stack.append((level - 1, left[batch], right[batch]))
    return tuple(map(np.concatenate, zip(*matches)))


def remove_similar_lines(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_chars: int = 5,
    bands: int = 16,
    band_rows: int = 6,
) -> DataFrame:
    """Keep only the first line of each cluster of lines connected by edges of at least ``min_percent`` similarity.

    Each line is trimmed and represented as a set of character shingles. A line shorter than a shingle only matches
    exact duplicates. Lines that share a MinHash band are verified exactly, so there are no false positives. With the
    defaults, recall is about 99 percent at the threshold and 99.9 percent at 85 percent similarity, and all exact
    duplicates are found.

    The first line of a cluster is chosen by lowest ``doc_id`` (nulls first), then lowest line number. Rows that share
    an ID are ordered by text hash; rows with the same ID and hash count as one document and get the same result.
    Blank lines, null texts and empty texts are left unchanged, and long lines are never truncated.

    Returns every row with its deduplicated ``text``, ``n_lines`` (the non-blank input lines) and ``n_lines_removed``.
    Existing columns with those names are overwritten and all others are preserved. Empty input produces empty output.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )

    # Trimming decodes the whole line, so only the few lines that need it are trimmed.
    is_padded = reduce(
        or_,
        [
            F.col("text").startswith(char) | F.col("text").endswith(char)
            for char in LINE_PADDING
        ],
    )
    trimmed = F.when(is_padded, F.btrim("text", F.lit(LINE_PADDING))).otherwise(
        F.col("text")
    )
    lines = (
        documents.select(doc_key, "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "text"))
        .withColumn("text", F.make_valid_utf8(trimmed))
        .where(F.col("text") != "")
    )
    with _early_shuffle_cleanup(documents.sparkSession):
        ensure_checkpoint_dir(documents.sparkSession)
        n_newlines = F.octet_length("text") - F.octet_length(
            F.replace("text", F.lit("\n"))
        )
        total_lines = documents.agg(F.zeroifnull(F.sum(n_newlines + 1))).first()[0]
        postings = _find_shared_bands(
            lines.select("text"), total_lines, shingle_chars, bands, band_rows
        )
        members, candidates = _collect_bucket_members(postings, lines.select("text"))
        find_links = partial(
            _link_similar_lines, shingle_chars=shingle_chars, min_percent=min_percent
        )
        shingle_sets = partial(_line_shingle_sets, shingle_chars=shingle_chars)
        roots = _cluster_similar_texts(
            members, candidates, find_links, shingle_sets, min_percent
        )

    kept_line_numbers = (
        lines.groupBy(_text_digest().alias("digest"))
        .agg(F.min(F.struct("document", "number")).alias("first"))
        .join(roots, "digest", "left")
        .groupBy(F.coalesce("root", "digest"))
        .agg(F.min("first").alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.number").alias("kept"))
    )

    blank_line_numbers = F.transform(
        "lines", lambda line, i: F.when(F.ltrim(line, F.lit(LINE_PADDING)) == "", i)
    )
    kept_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda i: F.col("lines")[i]
    )
    n_lines = F.zeroifnull(F.array_size("lines") - F.array_size("blank")).cast("long")
    cleaned_row = (
        F.col("row")
        .withField("text", F.array_join(kept_lines, "\n"))
        .withField("n_lines", n_lines)
        .withField("n_lines_removed", n_lines - F.size("kept"))
    )
    return (
        documents.select(doc_key, F.struct("*").alias("row"))
        .join(kept_line_numbers, "document", "left")
        .withColumns(
            {"lines": F.split("row.text", "\n"), "kept": F.coalesce("kept", F.array())}
        )
        .withColumn("blank", F.array_compact(blank_line_numbers))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _find_shared_bands(
    lines: DataFrame, n_lines: int, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return the ``key`` and ``handle`` of each LSH band that a line shares with a different line.

    Nearly all keys are unique, so they are packed into one array per shard (``stripe``) for the shuffle. When several
    lines share a key within a task, only one is sent to the key's shard. The others are already known to be shared, so
    they are salted across all shards to avoid skew from hot keys.
    """
    n_shards = n_lines * bands // BAND_KEYS_AT_ONCE + 1

    def pack_by_shard(
        hashes: list[np.ndarray], keys: list[np.ndarray]
    ) -> pa.RecordBatch:
        hashes, unique_indices = np.unique(np.concatenate(hashes), return_index=True)
        keys = np.concatenate(keys)[unique_indices].ravel()
        key_order = np.argsort(keys)
        keys = keys[key_order]
        hashes = hashes[key_order // bands]
        is_first = is_run_start(keys)
        shards = np.where(is_first, keys, keys ^ hashes) % n_shards

        shard_order = np.argsort(shards)
        starts = np.flatnonzero(is_run_start(shards[shard_order]))
        columns = {
            "keys": keys,
            "handles": hashes,
            "shared": ~(is_first & np.roll(is_first, -1)),
        }
        offsets = np.append(starts, len(keys))
        columns = {
            name: pa.ListArray.from_arrays(offsets, values[shard_order])
            for name, values in columns.items()
        }
        return pa.record_batch({"stripe": shards[shard_order[starts]], **columns})

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys = [], []
        for batch in batches:
            hashes.append(batch["handle"].to_numpy().copy())
            keys.append(
                compute_band_keys(batch["text"], shingle_chars, bands, band_rows)
            )
            if sum(map(len, hashes)) * bands >= BAND_KEYS_AT_ONCE:
                yield pack_by_shard(hashes, keys)
                hashes, keys = [], []
        if keys:
            yield pack_by_shard(hashes, keys)

    def filter_shared_keys(shard: pa.Table) -> pa.Table:
        keys, hashes, is_shared = (
            pc.list_flatten(shard[name]).to_numpy()
            for name in ("keys", "handles", "shared")
        )
        key_order = np.argsort(keys)
        keys = keys[key_order]
        hashes = hashes[key_order]
        is_shared = is_shared[key_order]
        is_first = is_run_start(keys)
        starts = np.flatnonzero(is_first)
        is_shared = np.logical_or.reduceat(
            is_shared | (is_run_start(hashes) & ~is_first), starts
        )
        keep_mask = is_shared.repeat(np.diff(starts, append=len(keys))) & (
            is_first | is_run_start(hashes)
        )
        return pa.table({"key": keys[keep_mask], "handle": hashes[keep_mask]})

    return (
        lines.withColumn("handle", F.xxhash64("text"))
        .mapInArrow(
            emit_band_keys,
            "stripe long, keys array<long>, handles array<long>, shared array<boolean>",
        )
        .groupBy("stripe")
        .applyInArrow(filter_shared_keys, "key long, handle long")
    )


def compute_band_keys(
    lines: pa.Array, shingle_chars: int, bands: int, band_rows: int
) -> np.ndarray:
    """Compute a 64-bit key for each band of each line's MinHash signature.

    Uses one-permutation hashing: a single hash assigns the shingles to one bin per signature value, and each bin keeps
    its minimum. An empty bin copies the first non-empty bin in its fixed probe sequence, which keeps the collision
    probability equal to the similarity (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
    2017).
    """
    n_bins = bands * band_rows
    empty_sentinel = np.iinfo(np.int64).max
    probe_order = np.argsort(
        mix64(np.arange(n_bins**2, dtype=np.uint64)).reshape(n_bins, n_bins), axis=0
    )

    signatures = []
    for batch in slice_by_bytes(pc.utf8_rpad(lines, shingle_chars, "\n")):
        shingles, counts = hash_ngrams_per_text(*to_code_points(batch), shingle_chars)
        bins = ((shingles & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        minima = np.full(len(batch) * n_bins, empty_sentinel)
        np.minimum.at(
            minima,
            np.arange(0, len(minima), n_bins).repeat(counts) + bins,
            shingles.view(np.int64),
        )
        signatures.append(minima)

    minima = np.concatenate(signatures)
    signatures = np.concatenate(signatures)
    line_indices, bins = np.nonzero(minima.reshape(-1, n_bins) == empty_sentinel)
    starts = line_indices * n_bins
    for source_bins in probe_order:
        signatures[starts + bins] = copied = minima[starts + source_bins[bins]]
        still_empty = np.flatnonzero(copied == empty_sentinel)
        starts = starts[still_empty]
        bins = bins[still_empty]

    keys = mix64(np.arange(bands, dtype=np.uint64))
    for row_values in np.hsplit(
        signatures.view(np.uint64).reshape(-1, n_bins), band_rows
    ):
        keys = mix64(keys ^ row_values)
    return keys.view(np.int64)


def _line_shingle_sets(lines: list[str], shingle_chars: int) -> list[np.ndarray]:
    """Return each line's sorted, distinct shingle hashes. Short lines are padded to one shingle."""
    padded = pc.utf8_rpad(pa.array(lines), shingle_chars, "\n")
    shingles, counts = hash_ngrams_per_text(*to_code_points(padded), shingle_chars)
    return [
        hashes[is_run_start(hashes)]
        for hashes in map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    ]


def _link_similar_lines(
    lines: list[str], shingle_chars: int, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of verified edges: one from each line to every existing cluster that it matches.

    Each line is stored as the symmetric difference between its shingles and the first line's, which makes near
    duplicates cheap to compare. In large tiles, these differences are also hashed into bitmaps. The Hamming distance
    between two bitmaps is a lower bound on the number of differing shingles, which quickly prunes most dissimilar pairs.
    """
    base_shingles = None
    sizes = []
    differences = []
    bitmaps = []
    clusters = []
    bitmap_bits = 8 * sum(map(len, lines)) // len(lines)

    def are_similar(left: int, right: int) -> bool:
        max_distance = (
            (sizes[left] + sizes[right]) * (100 - min_percent) // (100 + min_percent)
        )
        if bitmaps and (bitmaps[left] ^ bitmaps[right]).bit_count() > max_distance:
            return False
        return len(differences[left] ^ differences[right]) <= max_distance

    for index, line in enumerate(lines):
        padded = line.ljust(shingle_chars, "\n")
        shingles = set(zip(*[padded[shift:] for shift in range(shingle_chars)]))
        base_shingles = base_shingles or shingles
        sizes.append(len(shingles))
        differences.append(shingles ^ base_shingles if index else set())
        if len(lines) > SMALL_GROUP_LINES:
            bits = np.zeros(bitmap_bits, bool)
            bits[np.fromiter(map(hash, differences[index]), np.int64) % bitmap_bits] = (
                True
            )
            bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))

        merged, unmatched = [], []
        for cluster in clusters:
            for other_index in cluster:
                if are_similar(index, other_index):
                    yield index, other_index
                    merged += cluster
                    break
            else:
                unmatched.append(cluster)
        clusters = [[*merged, index], *unmatched]


def _text_digest() -> Column:
    return F.unhex(
        F.substring(
            F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256), 1, 32
        )
    )


def _collect_bucket_members(
    postings: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all bucket members and their texts, given ``key``/``handle`` postings and a DataFrame of every ``text``.

    Each member has a ``cell`` (bucket ID), ``handle``, ``digest`` and ``weight`` (the fraction of a chunk it occupies).
    """
    postings = postings.checkpoint()
    key_buckets = (
        postings.groupBy("key")
        .agg(F.min("handle").alias("cell"), F.max("handle").alias("highest"))
        .where(F.col("cell") != F.col("highest"))
    )
    members = (
        salted_join(postings, key_buckets, ["key"])
        .select("cell", "handle")
        .distinct()
        .checkpoint()
    )

    candidate_hashes = members.select("handle")
    if candidate_hashes.count() <= BROADCAST_HANDLES:
        candidate_hashes = F.broadcast(candidate_hashes)
    candidates = (
        texts.withColumn("handle", F.xxhash64("text"))
        .join(candidate_hashes, "handle", "left_semi")
        .distinct()
        .withColumn("digest", _text_digest())
        .checkpoint()
    )

    # Cap the weight so that a chunk fits at least four texts, regardless of their length.
    weight = F.least(
        F.greatest(F.octet_length("text") / CHUNK_BYTES, F.lit(1 / CHUNK_TEXTS)),
        F.lit(0.25),
    )
    weights = candidates.select(
        "handle", "digest", weight.cast("decimal(7,6)").alias("weight")
    )
    return members.join(weights, "handle").checkpoint(), candidates.select(
        "digest", "text"
    )


def _cluster_similar_texts(
    members: DataFrame,
    candidates: DataFrame,
    find_links: Callable,
    shingle_sets: Callable,
    min_percent: int,
) -> DataFrame:
    """Map the ``digest`` of each text transitively linked to a lower one to its cluster's minimum digest (``root``).

    A multi-chunk bucket is first hash-partitioned into chunks with two different seeds, which connects a large set of
    near duplicates in linear time. Members left outside the bucket's largest cluster are then compared with every
    member that could still match another cluster, so no connection is missed.
    """
    buckets = members.groupBy("cell").agg(
        F.ceil(F.sum("weight")).cast("long").alias("chunks")
    )
    large_buckets = buckets.where(F.col("chunks") > 1).checkpoint()
    sized_members = salted_join(members, large_buckets, ["cell"], "left")
    chunk_ids = F.array(
        *[
            F.pmod(F.xxhash64("cell", "handle", F.lit(seed)), F.col("chunks"))
            for seed in range(2)
        ]
    )
    tiles = sized_members.select(
        "digest", "cell", F.explode(F.array_distinct(chunk_ids)).alias("chunk")
    )
    tiles = tiles.select("digest", F.xxhash64("cell", "chunk").alias("tile"))
    roots = connected_components(_compare_in_tiles(tiles, candidates, find_links)).toDF(
        "digest", "root"
    )
    if large_buckets.isEmpty():
        return roots

    clustered = (
        sized_members.where(F.col("chunks") > 1)
        .join(roots, "digest", "left")
        .select(*members.columns, F.coalesce("root", "digest").alias("root"))
        .checkpoint()
    )
    rebucketed = _split_crowded_cells(
        _flag_unresolved_members(clustered), candidates, shingle_sets, min_percent
    )
    extra_edges = _compare_in_tiles(
        _tile_unresolved_pairs(rebucketed), candidates, find_links
    )
    return connected_components(roots.union(extra_edges)).toDF("digest", "root")


def _flag_unresolved_members(members: DataFrame) -> DataFrame:
    """Add ``is_open``, which is true for members outside the largest cluster of their bucket."""
    cluster_sizes = members.groupBy("cell", "root").count()
    largest_clusters = cluster_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root")).alias("main")
    )
    joined = salted_join(members, largest_clusters, ["cell"])
    return joined.select(
        *members.columns, (F.col("root") != F.col("main.root")).alias("is_open")
    ).checkpoint()


def _split_crowded_cells(
    members: DataFrame, candidates: DataFrame, shingle_sets: Callable, min_percent: int
) -> DataFrame:
    """Split crowded buckets into smaller ones that yield the same cross-cluster edges, and return the members.

    Templated or boilerplate texts can crowd a bucket without matching each other. The shingles they were bucketed on
    are frequent within it, so a prefix filter based on bucket-local counts separates them by rarer ones. Sub-buckets
    are split again as long as doing so at least halves the load (the number of texts their tiles would hold).
    """
    unresolved_weight = F.sum(F.when(F.col("is_open"), F.col("weight")))
    n_chunks = F.ceil(F.sum("weight")).cast("long")
    load = F.ceil(unresolved_weight).cast("double") * F.sum("weight")
    columns = [name for name in members.columns if name != "is_open"]
    finalized = []
    while True:
        buckets = members.groupBy("cell").agg(
            n_chunks.alias("chunks"),
            load.alias("load"),
            unresolved_weight.alias("open"),
        )
        crowded = buckets.where(F.col("open") > CROWDED_CHUNKS).drop("open")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)

        joined = salted_join(members, crowded, ["cell"], "left").checkpoint()
        finalized.append(
            joined.where(F.col("chunks").isNull()).select(*members.columns)
        )
        splits = _split_buckets_by_prefix(
            joined.where(F.col("chunks").isNotNull()),
            candidates,
            shingle_sets,
            min_percent,
        )
        splits = _flag_unresolved_members(
            splits.select(
                *columns, "parent", F.col("load").alias("parent_load")
            ).checkpoint()
        )
        split_decisions = (
            splits.groupBy("parent", "parent_load", "cell")
            .agg(load.alias("load"))
            .groupBy("parent", "parent_load")
            .agg(F.sum("load").alias("load"))
            .select("parent", (2 * F.col("load") <= F.col("parent_load")).alias("pays"))
        )
        splits = salted_join(splits, split_decisions, ["parent"]).checkpoint()

        # If splitting does not halve the load, keep the parent bucket and drop only members that are in no sub-bucket.
        unsplit = (
            splits.where(~F.col("pays"))
            .withColumn("cell", F.col("parent"))
            .select(*columns)
            .distinct()
        )
        finalized.append(_flag_unresolved_members(unsplit))
        members = splits.where(F.col("pays")).select(*members.columns)


def _split_buckets_by_prefix(
    members: DataFrame, candidates: DataFrame, shingle_sets: Callable, min_percent: int
) -> DataFrame:
    """Return a row per member and sub-bucket (``cell``) where it may match another cluster of its ``parent`` bucket.

    Texts from different clusters can only share cross-cluster shingles: those that occur in several clusters of the
    bucket. With these ordered rarest first within the bucket, a pair matches on its first common shingle, and its
    overlap is bounded by the number of cross-cluster shingles from that position on.
    """

    def aggregate_shingles(chunk: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk["text"].to_pylist())
        exploded = chunk.select(["cell", "chunk", "class"]).take(
            np.arange(len(sets)).repeat([*map(len, sets)])
        )
        exploded = exploded.append_column(
            "shingle", pa.array(np.concatenate(sets).view(np.int64))
        )
        by_shingle = exploded.group_by(["cell", "chunk", "shingle"], use_threads=False)
        return by_shingle.aggregate(
            [("class", "min"), ("class", "max"), ("class", "count")]
        )

    def compute_prefixes(chunk: pa.Table, cross_cluster: pa.Table) -> pa.Table:
        rarest_first = cross_cluster.sort_by(
            [("holders", "ascending"), ("shingle", "ascending")]
        )["shingle"].combine_chunks()
        sets = shingle_sets(chunk["text"].to_pylist())
        sizes = np.array([*map(len, sets)])
        ranks = (
            pc.index_in(np.concatenate(sets).view(np.int64), rarest_first)
            .fill_null(-1)
            .to_numpy()
        )
        set_ids = np.arange(len(sets)).repeat(sizes)[ranks >= 0]
        ranks = ranks[ranks >= 0]
        ranks = ranks[np.lexsort((ranks, set_ids))]
        max_overlap = set_ids.searchsorted(set_ids, "right") - np.arange(len(set_ids))
        in_prefix = max_overlap * 100 >= sizes[set_ids] * min_percent

        prefix_columns = {
            "key": rarest_first.take(ranks),
            "size": sizes[set_ids],
            "most_overlap": max_overlap,
        }
        id_columns = {
            name: chunk[name].take(set_ids) for name in ("cell", "handle", "class")
        }
        return pa.table({**id_columns, **prefix_columns}).filter(in_prefix)

    chunk_id = F.pmod(F.xxhash64("cell", "handle"), "chunks")
    chunks = (
        members.join(candidates, "digest")
        .select(
            "cell",
            chunk_id.alias("chunk"),
            "handle",
            F.xxhash64("root").alias("class"),
            "text",
        )
        .groupBy("cell", "chunk")
    )
    shingle_schema = "cell long, chunk long, shingle long, class_min long, class_max long, class_count long"
    shingles = chunks.applyInArrow(aggregate_shingles, shingle_schema).checkpoint()
    shingle_stats = shingles.groupBy("cell", "shingle").agg(
        F.sum("class_count").alias("holders"),
        (F.min("class_min") != F.max("class_max")).alias("several"),
    )
    cross_cluster = salted_join(
        shingles, shingle_stats.where(F.col("several")), ["cell", "shingle"]
    )
    postings = (
        chunks.cogroup(
            cross_cluster.select("cell", "chunk", "shingle", "holders").groupBy(
                "cell", "chunk"
            )
        )
        .applyInArrow(
            compute_prefixes,
            "cell long, handle long, class long, key long, size long, most_overlap long",
        )
        .checkpoint()
    )

    join_keys = ["cell", "key"]
    min_sizes = postings.groupBy(*join_keys).agg(F.min("size").alias("smallest"))
    can_match = (
        F.col("most_overlap") * (100 + min_percent)
        >= (F.col("size") + F.col("smallest")) * min_percent
    )
    filtered = salted_join(postings, min_sizes, join_keys).where(can_match).checkpoint()
    spans_clusters = F.min("class") != F.max("class")
    key_buckets = filtered.groupBy(*join_keys).agg(
        F.min("handle").alias("leader"), spans_clusters.alias("mixed")
    )
    assignments = (
        salted_join(filtered, key_buckets.where(F.col("mixed")), join_keys)
        .select("cell", "handle", "leader")
        .distinct()
    )
    sub_bucket_columns = {"parent": F.col("cell"), "cell": F.xxhash64("cell", "leader")}
    return members.join(assignments, ["cell", "handle"]).withColumns(sub_bucket_columns)


def _tile_unresolved_pairs(members: DataFrame) -> DataFrame:
    """Assign tiles so that each unresolved (``is_open``) member is compared with every member of its bucket.

    Unresolved members occupy the first chunks.
    """
    is_unresolved = F.col("is_open")
    buckets = members.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_unresolved, F.col("weight"))))
        .cast("long")
        .alias("open_chunks"),
        F.ceil(F.sum(F.when(is_unresolved, 0).otherwise(F.col("weight"))))
        .cast("long")
        .alias("other_chunks"),
    )
    member_hash = F.xxhash64("cell", "handle")
    unresolved_chunks = F.col("open_chunks")
    chunk_id = F.when(is_unresolved, F.pmod(member_hash, unresolved_chunks)).otherwise(
        unresolved_chunks + F.pmod(member_hash, "other_chunks")
    )
    n_paired_chunks = F.when(
        is_unresolved, unresolved_chunks + F.col("other_chunks")
    ).otherwise(unresolved_chunks)
    return (
        salted_join(members, buckets.where(unresolved_chunks > 0), ["cell"])
        .withColumn("chunk", chunk_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
        .select(
            "digest",
            F.xxhash64(
                "cell", F.least("chunk", "partner"), F.greatest("chunk", "partner")
            ).alias("tile"),
        )
    )


def _compare_in_tiles(
    tiles: DataFrame,
    candidates: DataFrame,
    find_links: Callable,
    measures: Iterable[str] = (),
) -> DataFrame:
    """Run ``find_links`` on each tile and return each edge's ``left`` and ``right`` digests and its ``measures``."""
    fields = {
        "left": pa.binary(),
        "right": pa.binary(),
        **dict.fromkeys(measures, pa.float64()),
    }

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*[column.to_pylist() for column in batch.columns]) for batch in batches
        )
        edges = []
        for _, tile in groupby(rows, itemgetter(0)):
            _, digests, texts = zip(*tile)
            edges += [
                (*sorted([digests[left], digests[right]]), *scores)
                for left, right, *scores in find_links(texts)
            ]
            if len(edges) >= 10_000:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(edges, pa.struct(fields))
                )
                edges = []
        yield pa.RecordBatch.from_struct_array(pa.array(edges, pa.struct(fields)))

    return (
        tiles.join(candidates, "digest")
        .select("tile", "digest", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            compare_partition,
            ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
        )
    )


@contextmanager
def _early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each step's shuffle files as soon as its checkpoint is written.

    Otherwise, shuffle files from all steps accumulate on the executors until the driver runs garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
