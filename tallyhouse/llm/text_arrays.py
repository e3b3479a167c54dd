"""Represent a batch of texts as one flat array of bytes, code points or word hashes for vectorised processing.

Each flat array is paired with ``offsets``: text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Null texts are treated
as empty.
"""

import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 17

# SplitMix64 constants.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array of texts into consecutive slices of about ``target_bytes``. Individual texts are never split."""
    # After a large block is freed, glibc reuses memory between slices instead of returning it to the OS.
    np.empty(24 << 20, np.uint8)

    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        yield texts[start:end]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their offsets. The texts must be valid UTF-8."""
    data, _ = to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


@cache
def lower_case_letters() -> np.ndarray:
    """Return a lookup table that maps each letter's code point to its lowercase form, and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )


def to_word_hashes(word_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets of each text."""
    offsets = lengths_to_offsets([len(words) for words in word_lists])
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_lists)),
            np.uint64,
            offsets[-1],
        ),
        offsets,
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of ``length`` symbols at each position, ignoring text boundaries.

    The polynomial hash is built by repeated doubling, so its cost is logarithmic in ``length``.
    """
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, window_size = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-window_size] * pow(GOLDEN_RATIO, window_size, 1 << 64)
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO + symbols[window_size:]
            window_size += 1
    return mix64(hashes + length)


def hash_ngrams_per_text(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams that do not cross a text boundary, and the n-gram count of each text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return hash_ngrams(symbols, length)[concat_ranges(offsets[:-1], counts)], counts
