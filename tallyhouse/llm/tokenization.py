"""Encode documents to SentencePiece token ids and decode them back to text.

Each text is segmented into the pieces with the highest total score. An Aho-Corasick automaton scans the text once. At
each character, its output links give the pieces ending there, each of which may improve the best score so far.

In a BPE vocabulary the scores are merge ranks, so maximising their sum alone would prefer "t" and "he" to "the". With
``follow_merges``, two pieces may only be adjacent if applying the merges would keep them separate. Exactly one path
satisfies this constraint throughout, and its ids match SentencePiece's own output (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

import math
import os
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import lengths_to_offsets, slice_by_bytes, to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Bytes of text encoded per batch, and the per-task limit on cached words and piece pairs combined.
ENCODING_BATCH_BYTES = 2 << 20
MAX_CACHE_ENTRIES = 400_000


def sentencepiece_tokens(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    follow_merges: bool = False,
) -> DataFrame:
    """Tokenize each document into its highest-scoring segmentation and check that the ids decode back to its text.

    For a BPE vocabulary, set ``follow_merges`` to reproduce SentencePiece's own ids instead. This is required for
    models that were trained on those ids.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_documents(documents, PieceModel(model_path, follow_merges))
    return encoded.select("doc_id", "n_tokens", "round_trips", "token_ids")


def encode_documents(documents: DataFrame, model: "PieceModel") -> DataFrame:
    """Add ``token_ids`` for the full text, their count ``n_tokens``, and ``round_trips`` (whether they decode to it).

    Characters without a piece fall back to byte ids. Score ties go to the segmentation with the longer last piece.
    Empty text gives an empty list and null text gives null; both have 0 tokens. Rows are encoded independently, and
    empty input gives empty output. Existing columns are preserved unless they share a name with an output column.
    """

    @F.arrow_udf("ids array<int>, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(batch, ENCODING_BATCH_BYTES):
                ids = model.encode(texts)
                round_trips = pc.equal(model.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trips"]
                )

    return documents.withColumn(
        "token_ids", encode(F.make_valid_utf8("text").cast("binary"))
    ).withColumns(
        {
            "token_ids": F.col("token_ids.ids"),
            "n_tokens": F.zeroifnull(F.array_size("token_ids.ids")).cast("long"),
            "round_trips": F.col("token_ids.round_trips"),
        }
    )


def decode_documents(encoded: DataFrame, model: "PieceModel") -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``.

    A null list decodes to null. Control ids and null ids are skipped. The unknown id, out-of-range ids and byte ids
    that form invalid UTF-8 decode to U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn(
        "text", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


class PieceModel:
    """A SentencePiece vocabulary with an Aho-Corasick automaton over its pieces.

    The model file is read on the driver and defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. It must
    use byte fallback and must not normalise text, since both are required for lossless round trips. ``follow_merges``
    defaults to true if all scores are integers, which holds for merge ranks but not for log probabilities.
    """

    def __init__(self, path: str | None = None, follow_merges: bool | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unknown_id = processor.unk_id()
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        probe = " A  ﬁ\n"
        if (
            self.unknown_id in self.byte_ids
            or processor.normalize(probe).replace(SPACE_MARKER, " ") != f" {probe}"
        ):
            raise ValueError(f"{path} lacks byte fallback or normalises text")

        piece_bytes, self.ids, self.scores = [], {}, {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_unknown(piece_id):
                piece_bytes.append("�".encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(piece.encode())
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self.spellings = pa.array(piece_bytes, pa.binary())
        has_merge_ranks = all(score.is_integer() for score in self.scores.values())
        self.follow_merges = has_merge_ranks if follow_merges is None else follow_merges

        self.automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.automaton.add_word(piece, (piece, len(piece), score))
        self.automaton.make_automaton()

        # True for byte pairs that are safe to split: the second byte starts a character and no piece contains the pair.
        self.separates = np.ones((256, 256), bool)
        self.separates[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.separates[pair] = False
        self.known_words, self.known_pairs = {}, {}

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text, after prepending a space as SentencePiece does.

        If no piece contains a given byte pair, every segmentation has a token boundary between those bytes. Texts are
        pre-tokenized into words at these boundaries, and each distinct word is segmented only once.
        """
        data, offsets = to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separates[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        distinct = words.dictionary.to_pylist()
        ids = pa.array(
            [self.known_words.get(word) or self._segment(word) for word in distinct],
            pa.list_(pa.int32()),
        )
        ids = ids.take(words.indices)
        text_offsets = ids.offsets.take(boundaries.searchsorted(offsets))
        return pa.ListArray.from_arrays(text_offsets, ids.values, mask=texts.is_null())

    def _segment(self, word: str) -> tuple[int, ...]:
        """Segment a word into token ids by Viterbi search, restarting after any character that has no piece."""
        best, initial_state = {}, (0.0, "")
        for end, (piece, length, score) in self.automaton.iter(word):
            if self.follow_merges and end in best:
                continue
            prefix_score, previous = best.get(end - length, initial_state)
            if (
                end not in best or prefix_score + score > best[end][0]
            ) and self._may_follow(previous, piece):
                best[end] = prefix_score + score, piece

        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            _, piece = best.get(end, initial_state)
            reversed_ids += (
                [self.ids[piece]]
                if piece
                else [self.byte_ids[byte] for byte in word[end].encode()[::-1]]
            )
            end -= len(piece) or 1

        if len(self.known_words) + len(self.known_pairs) > MAX_CACHE_ENTRIES:
            max(self.known_words, self.known_pairs, key=len).clear()
        self.known_words[word] = tuple(reversed_ids[::-1])
        return self.known_words[word]

    def _may_follow(self, previous: str, piece: str) -> bool:
        """Check whether BPE merges (best rank first, then leftmost) rebuild both pieces from their characters."""
        is_allowed = (
            self.known_pairs.get((previous, piece)) if self.follow_merges else True
        )
        if is_allowed is None:
            symbols = [*previous, *piece]
            while ranks := [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]:
                merge_idx = ranks.index(max(ranks))
                if ranks[merge_idx] == -math.inf:
                    break
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            is_allowed = self.known_pairs[previous, piece] = symbols[-1] == piece
        return is_allowed

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        pieces = self.spellings.take(
            pc.if_else(in_vocabulary, flat_ids, self.unknown_id)
        ).fill_null(b"")
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
