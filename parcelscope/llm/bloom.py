"""A Bloom filter built with Spark from a column of hashes and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Three 6-bit fields of the hash select bits within one 64-bit cell; higher bits select the cell.
_BIT_INDEX_SHIFTS = (0, 6, 12)
_CELL_INDEX_SHIFT = 18
# Capped at 32 MB. An overfull filter has more false positives, but never false negatives.
_MIN_CELLS, _MAX_CELLS = 1 << 14, 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Tests whether a hash is definitely absent or possibly present."""

    cells: np.ndarray

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[(hashes >> _CELL_INDEX_SHIFT) & (len(self.cells) - 1)]
        bits = [cells >> ((hashes >> shift) & 63) for shift in _BIT_INDEX_SHIFTS]
        return (np.bitwise_and.reduce(bits) & 1).astype(bool)


def build_bloom_filter(hashes_df: DataFrame, expected_count: int) -> BloomFilter:
    """Build a filter from a single column of about `expected_count` well-mixed 64-bit hashes."""
    cells = np.zeros(
        np.clip(1 << expected_count.bit_length(), _MIN_CELLS, _MAX_CELLS), np.int64
    )
    cell_index = (
        F.shiftright("hash", _CELL_INDEX_SHIFT).bitwiseAND(len(cells) - 1).alias("cell")
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BIT_INDEX_SHIFTS
    )
    cell_masks = (
        hashes_df.toDF("hash")
        .groupBy(cell_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return BloomFilter(cells)
