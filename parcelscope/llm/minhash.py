"""Word shingling, MinHash signatures and in-task Jaccard similarity checks."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from parcelscope.llm.arrays import (
    RaggedArray,
    SpanHasher,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from parcelscope.llm.texts import Words

_WHITE_SPACE = b" \t\n\v\f\r"
_MAX_HASHES = 256
# A band key is eight bytes, and each MinHash value in the band takes one of them.
_MAX_BAND_ROWS = 6
# Shared shingles per matrix multiplication, small enough for float32 counts to be exact.
_COLUMN_BATCH_SIZE = 4096

SKETCH_TYPE = "n_shingles long, digest binary, signature array<long>"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the LSH banding parameters derived from them.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text's shingle set is its
    distinct n-grams of `shingle_words` words, stored as 64-bit hashes. A shorter text produces one
    shingle, and a text without words produces none.

    Attributes:
        threshold_pct: Minimum Jaccard similarity, in percent, for two sets to be near-duplicates.
        miss: Maximum false negative probability for a pair exactly at the threshold, applied
            separately to banding and to signature comparison. It is far lower for more similar
            pairs.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    miss: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 10 <= self.threshold_pct < 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                f"{self} needs a word, 10 to 99 percent, and a risk between 0 and 1"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) that satisfies the false negative bound."""
        for rows in range(_MAX_BAND_ROWS, 0, -1):
            collision_prob = (self.threshold_pct / 100) ** rows
            bands = math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
            if bands * rows <= _MAX_HASHES:
                break
        return bands, rows

    @property
    def required_agreements(self) -> int:
        """The number of MinHash values that must match for a pair to go on to exact comparison."""
        n = math.prod(self.banding)
        p = self.threshold_pct / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= self.miss for prob in cdf)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.split(texts, _WHITE_SPACE).hashes
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = SpanHasher(words.values)(starts, starts + np.repeat(widths, counts))
        shingles = RaggedArray(hashes.view(np.int64), lengths_to_offsets(counts))
        for row in np.flatnonzero(counts > 1):
            shingles[row].sort()
        unique_indices = run_offsets(shingles.owners(), shingles.values)[:-1]
        return RaggedArray(
            shingles.values[unique_indices],
            np.searchsorted(unique_indices, shingles.offsets),
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a digest to detect identical sets, and its signature."""
        sets = self.shingle_sets(texts)
        digests = [hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))]
        return make_struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(digests, pa.binary()),
            signature=self.signatures(sets).to_lists(),
        )

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute one 64-bit key per band for each set. Empty sets get no keys.

        Each hash function is a permutation a * x + b of the 32-bit integers. A key's low bytes hold
        one byte per MinHash value in the band, and the rest is a hash of all those values. The same
        eight bytes therefore serve as the LSH bucket key and allow signatures to be compared value
        by value.
        """
        bands, rows = self.banding
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        keys = sets.values.astype(np.uint32)
        seeds = mix64(np.arange(bands * rows))
        min_hashes = np.empty((len(starts), len(seeds)), np.uint32)
        hashed = np.empty_like(keys)
        for index, (a, b) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            np.add(np.multiply(keys, a | 1, out=hashed), b, out=hashed)
            min_hashes[:, index] = np.minimum.reduceat(hashed, starts)
        fingerprints = mix64(min_hashes + seeds).reshape(-1, rows)
        band_keys = fingerprints.sum(axis=1).view(np.int64)
        band_keys.view(np.uint8).reshape(-1, 8)[:, :rows] = fingerprints.astype(
            np.uint8
        )
        return RaggedArray(band_keys, lengths_to_offsets(non_empty * bands))

    def minima_bytes(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack a matrix of band keys into a matrix with one byte per MinHash value."""
        bands, rows = self.banding
        by_band = signatures.view(np.uint8).reshape(-1, bands, 8)
        return by_band[:, :, :rows].reshape(-1, bands * rows)

    def links(self, sets: RaggedArray) -> np.ndarray:
        """Return the adjacency matrix of sets whose exact Jaccard similarity meets the threshold.

        Memory use is quadratic, so the number of sets must be bounded.
        """
        order = np.argsort(sets.values, kind="stable")
        postings = RaggedArray(sets.owners()[order], run_offsets(sets.values[order]))
        shared = np.flatnonzero(postings.lengths > 1)
        intersections = np.zeros((len(sets), len(sets)), np.int64)
        for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
            columns = postings.take(shared[start : start + _COLUMN_BATCH_SIZE])
            incidence = np.zeros((len(sets), len(columns)), np.float32)
            incidence[columns.values, columns.owners()] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return self.reaches(intersections, sets.lengths[:, None], sets.lengths)

    def reaches(
        self, intersection: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the given intersection and set sizes meet the Jaccard threshold."""
        return 100 * intersection >= self.threshold_pct * (
            size + other_size - intersection
        )
