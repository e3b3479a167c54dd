"""A distributed count-min sketch that scales with the corpus and is never materialised on a single node.

Documents are partitioned into blocks, and the sketch's cells into stripes. Each block builds a local sketch of its keys
and shuffles the non-zero cells by stripe. Each stripe sums the partial counts and returns the totals for each block's
cells. A second pass over a block can then estimate the corpus-wide frequency of each of its keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import (
    is_run_start,
    mix64,
    lengths_to_offsets,
    slice_by_bytes,
)
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.sources.storage import ensure_checkpoint_dir

BLOCK_BYTES = 4 << 20
STRIPE_CELLS = 1 << 22

# Sketch width per expected key. The collision rate in each sketch row is about 1 / CELLS_PER_KEY.
CELLS_PER_KEY = 16

# Used only to size blocks and sketches: per-row overhead excluding text, and typical word length including a separator.
ROW_BYTES = 32
WORD_BYTES = 6


def assign_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's ``doc_id``, binary ``text`` and ``block``, along with the corpus size in bytes.

    Blocks are assigned by hashing id and text together, which spreads out duplicates and is deterministic across task
    retries. If an (id, text) pair is a hot key, rows are assigned by position instead, and a checkpoint keeps that
    assignment stable. All passes over the blocks within one query reuse the same shuffle.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    n_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 1
    )
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    if find_hot_keys(texts, ["doc_id", "text"]):
        ensure_checkpoint_dir(documents.sparkSession)
        row_id = F.monotonically_increasing_id()
        blocks = texts.withColumn(
            "block", F.pmod(F.xxhash64(row_id), F.lit(n_blocks))
        ).checkpoint()
    else:
        blocks = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        )
    return blocks.repartition("block"), n_bytes


@dataclass(frozen=True)
class CountMinConfig:
    """Sketch dimensions. Exceeding ``expected_keys`` inflates the estimates but never causes an underestimate."""

    expected_keys: int
    depth: int

    def merge(
        self, blocks: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Count the 64-bit keys that ``extract_keys`` finds in the texts and return the merged counters by ``block``.

        Counters equal to 1 are omitted, since a block can infer that any of its cells without a counter has count 1.
        """
        schema = "block long, stripe long, cells array<int>, counts array<int>"

        def sketch_block(block: pa.Table) -> pa.Table:
            cells = [
                row
                for texts in slice_by_bytes(block["text"].combine_chunks())
                for row in self._cells(extract_keys(texts))
            ]
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            stripes = cells // STRIPE_CELLS
            starts = np.flatnonzero(is_run_start(stripes))
            offsets = np.append(starts, len(cells))
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "stripe": stripes[starts],
                    "cells": pa.ListArray.from_arrays(
                        offsets, (cells - stripes * STRIPE_CELLS).astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )

        def merge_stripe(partials: pa.Table) -> pa.Table:
            cells = pc.list_flatten(partials["cells"]).to_numpy()
            totals = np.bincount(cells, pc.list_flatten(partials["counts"]).to_numpy())[
                cells
            ]
            totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
            above_one = np.flatnonzero(totals > 1)
            offsets = above_one.searchsorted(
                lengths_to_offsets(pc.list_value_length(partials["cells"]).to_numpy())
            )
            return pa.table(
                {
                    "block": partials["block"],
                    "stripe": partials["stripe"],
                    "cells": pa.ListArray.from_arrays(offsets, cells[above_one]),
                    "counts": pa.ListArray.from_arrays(offsets, totals[above_one]),
                }
            ).filter(np.diff(offsets) > 0)

        sketches = blocks.groupBy("block").applyInArrow(sketch_block, schema)
        return sketches.groupBy("stripe").applyInArrow(merge_stripe, schema)

    def estimator(self, counters: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that estimates corpus-wide counts of a block's keys, given its rows from ``merge``."""
        counters = counters.filter(counters["stripe"].is_valid()).sort_by("stripe")
        stripes = (
            counters["stripe"]
            .to_numpy()
            .repeat(pc.list_value_length(counters["cells"]).to_numpy())
        )
        known_cells = (
            stripes * STRIPE_CELLS + pc.list_flatten(counters["cells"]).to_numpy()
        )
        known_cells = np.append(known_cells, np.iinfo(np.int64).max)
        totals = np.append(pc.list_flatten(counters["counts"]).to_numpy(), 1)

        def estimate(keys: np.ndarray) -> np.ndarray:
            cells = self._cells(keys)
            indices = known_cells.searchsorted(cells)
            return np.where(known_cells[indices] == cells, totals[indices], 1).min(
                axis=0
            )

        return estimate

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to one cell per sketch row, returning flat (row-major) cell indices."""
        width = CELLS_PER_KEY * max(self.expected_keys, 1)
        return np.array(
            [mix64(keys + row) % width + row * width for row in range(self.depth)]
        ).view(np.int64)
