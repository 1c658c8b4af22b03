"""Winnowing (Schleimer et al., 2003): k-gram fingerprinting that detects every long enough match.

In each sliding window of `span` words, the k-gram with the minimum hash is selected. The selection
depends only on the words in the window, so two texts that share a window select the same k-gram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelscope.llm.arrays import (
    RaggedArray,
    SpanHasher,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from parcelscope.llm.bloom import BloomFilter
from parcelscope.llm.texts import Words

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_GRAM_SENTINEL = np.iinfo(np.int64).max

WINNOWED_TYPE = """n_words long, anchors array<struct<fingerprint: long, span: long, position: long,
    before: array<string>, gram: array<string>, after: array<string>>>"""


@dataclass(frozen=True)
class Winnower:
    """Selects anchors: k-grams with enough context words to cover any window containing them.

    Attributes:
        window_words: Minimum match length, in words, that is guaranteed to be detected.
        gram_words: K-gram length in words. Shorter k-grams give fewer anchors but more false
            positives.
    """

    window_words: int = 13
    gram_words: int = 8

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError(f"{self} needs windows and k-grams of at least one word")

    def item_anchors(self, texts: pa.Array) -> pa.StructArray:
        """Return anchors for test items. An item shorter than a window uses its length as span."""
        words = Words.split(texts, _SEPARATORS)
        spans = np.minimum(words.hashes.lengths, self.window_words)
        selections = []
        for span in np.unique(spans[spans > 0]).tolist():
            positions, fingerprints = self.fingerprints(words.hashes, span)
            span_mask = spans[words.hashes.owners_at(positions)] == span
            selections.append(
                (
                    positions[span_mask],
                    fingerprints[span_mask],
                    np.full(span_mask.sum(), span),
                )
            )
        return self._anchors(words, selections)

    def document_anchors(
        self, spans: Sequence[int], bloom_filter: BloomFilter, texts: pa.Array
    ) -> pa.StructArray:
        """Return document anchors for each test item span, prefiltered by `bloom_filter`."""
        words = Words.split(texts, _SEPARATORS)
        selections = []
        for span in spans:
            positions, fingerprints = self.fingerprints(words.hashes, span)
            hit_mask = bloom_filter.might_hold(fingerprints)
            selections.append(
                (
                    positions[hit_mask],
                    fingerprints[hit_mask],
                    np.full(hit_mask.sum(), span),
                )
            )
        return self._anchors(words, selections)

    def fingerprints(
        self, word_hashes: RaggedArray, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of each window's minimum-hash k-grams, including ties."""
        gram_length = min(self.gram_words, span)
        window_size = span - gram_length + 1
        gram_counts = np.where(
            word_hashes.lengths >= span, word_hashes.lengths - gram_length + 1, 0
        )
        starts = concat_ranges(word_hashes.offsets[:-1], gram_counts)
        hashes = np.full(len(word_hashes.values) + window_size, _GRAM_SENTINEL)
        hashes[starts] = (
            SpanHasher(word_hashes.values)(starts, starts + gram_length) >> 1
        ) ^ span

        window_min = hashes[:-window_size].copy()
        for shift in range(1, window_size):
            np.minimum(window_min, hashes[shift : shift - window_size], out=window_min)
        # Mask windows that would extend past the end of their text.
        tail_lengths = np.minimum(word_hashes.lengths, span - 1)
        window_min[
            concat_ranges(word_hashes.offsets[1:] - tail_lengths, tail_lengths)
        ] = -1
        is_selected = np.zeros(len(hashes), bool)
        for shift in range(window_size):
            is_selected[shift : shift - window_size] |= (
                hashes[shift : shift - window_size] == window_min
            )
        positions = np.flatnonzero(is_selected)
        return positions, hashes[positions]

    def _anchors(
        self, words: Words, selections: list[tuple[np.ndarray, ...]]
    ) -> pa.StructArray:
        stacked = np.hstack([np.zeros((3, 0), np.int64), *selections])
        starts, fingerprints, spans = stacked[:, np.argsort(stacked[0], kind="stable")]
        word_hashes = words.hashes
        row_indices = word_hashes.owners_at(starts)
        gram_lengths = np.minimum(spans, self.gram_words)
        n_before = np.minimum(
            spans - gram_lengths, starts - word_hashes.offsets[row_indices]
        )
        n_after = np.minimum(
            spans - gram_lengths,
            word_hashes.offsets[row_indices + 1] - starts - gram_lengths,
        )
        anchors = make_struct_array(
            fingerprint=fingerprints,
            span=spans,
            position=starts - word_hashes.offsets[row_indices],
            # Order context words nearest first, so a match extends either way by taking a prefix.
            before=words.spell(
                RaggedArray(
                    -concat_ranges(1 - starts, n_before), lengths_to_offsets(n_before)
                )
            ),
            gram=words.spell(
                RaggedArray(
                    concat_ranges(starts, gram_lengths),
                    lengths_to_offsets(gram_lengths),
                )
            ),
            after=words.spell(
                RaggedArray(
                    concat_ranges(starts + gram_lengths, n_after),
                    lengths_to_offsets(n_after),
                )
            ),
        )
        anchors_by_text = RaggedArray.of_owned(
            anchors, row_indices, len(word_hashes)
        ).to_lists()
        return make_struct_array(n_words=word_hashes.lengths, anchors=anchors_by_text)
