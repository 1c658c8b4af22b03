"""Ragged array and hashing utilities for processing a batch of texts as one flat array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        return cls(lists.flatten().to_numpy(), list_offsets(lists))

    @classmethod
    def of_owned(
        cls, values: np.ndarray | pa.Array, row_ids: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices. `row_ids` must be sorted in ascending order."""
        return cls(
            values,
            np.searchsorted(row_ids, np.arange(num_rows + 1, dtype=row_ids.dtype)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at the given flat positions."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return the rows in `[start, stop)` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at `indices`, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert rows of bytes to an Arrow binary array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the row offsets of a list array, relative to `lists.flatten()`."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all columns, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def find_true_runs(flags: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues_run = np.zeros(len(flags.values) + 1, bool)
    continues_run[1:-1] = flags.values[:-1] & flags.values[1:]
    continues_run[flags.offsets] = False
    starts = np.flatnonzero(flags.values & ~continues_run[:-1])
    return starts, np.flatnonzero(flags.values & ~continues_run[1:]) + 1


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class SpanHasher:
    """Computes a 64-bit hash of any span of an unsigned integer sequence in constant time.

    Uses a polynomial rolling hash backed by prefix sums. It only guards against accidental
    collisions: an adversary who knows the hash can construct two long spans that collide.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = _powers(_GOLDEN_GAMMA, len(symbols) + 1)
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(pow(_GOLDEN_GAMMA, -1, 2**64), len(symbols) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        return mix64(polynomial + (ends - starts).astype(np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.multiply.accumulate(powers, out=powers)
