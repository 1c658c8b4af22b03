"""Sentence segmentation and hashed word features for each sentence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.arrays import (
    RaggedArray,
    SpanHasher,
    mix64,
    run_offsets,
    find_true_runs,
)
from parcelscope.llm.texts import classify_code_points, to_code_points, in_categories

_PLAIN, _BLANK, _STOP, _BREAK = range(4)
# A terminator ends a sentence only if followed by whitespace. A hard break (newline or East Asian
# terminator) always ends one.
_SENTENCE_TERMINATORS = ".!?…"
_HARD_BREAKS = "\n。！？"
# Word prefixes of these lengths are also hashed, so that inflected forms share a feature.
_STEM_LENGTHS = range(3, 9)


def find_sentence_offsets(code_points: RaggedArray) -> np.ndarray:
    """Return sentence boundaries as offsets into the flattened code points, with no gaps."""
    char_classes = classify_code_points(code_points.values, _classify_characters)
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[code_points.offsets] = True
    is_boundary[2:] |= (
        (char_classes[:-1] == _STOP) & (char_classes[1:] == _BLANK) & ~is_boundary[1:-1]
    )
    is_boundary[1:] |= char_classes == _BREAK
    return np.flatnonzero(is_boundary)


def _classify_characters(characters: list[str]) -> np.ndarray:
    char_classes = [
        (
            _BREAK
            if c in _HARD_BREAKS
            else (
                _STOP
                if c in _SENTENCE_TERMINATORS
                else _BLANK if c.isspace() else _PLAIN
            )
        )
        for c in characters
    ]
    return np.array(char_classes, np.uint8)


@dataclass(frozen=True)
class Sentences:
    """Sentences containing at least one word, in text order, and their unordered features.

    Attributes:
        starts: One row per text, holding the start offset of each sentence in code points.
        ends: The end offset of each sentence, also relative to its text.
        features: Hashes of lowercased words, their stems and word bigrams.
        holders: The sentence index of each feature.
    """

    starts: RaggedArray
    ends: np.ndarray
    features: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        code_points = to_code_points(pc.utf8_lower(texts))
        word_starts, word_ends = find_true_runs(
            RaggedArray(in_categories(code_points.values, "LMN"), code_points.offsets)
        )
        boundaries = find_sentence_offsets(code_points)
        span_ids = RaggedArray(
            word_starts, np.searchsorted(word_starts, boundaries)
        ).owners()
        nonempty_spans = RaggedArray(span_ids, run_offsets(span_ids))
        sentence_ids, span_ids = (
            nonempty_spans.owners(),
            span_ids[nonempty_spans.offsets[:-1]],
        )

        hasher = SpanHasher(code_points.values)
        word_hashes = hasher(word_starts, word_ends)
        bigram_starts = np.flatnonzero(sentence_ids[:-1] == sentence_ids[1:])
        feature_groups = [
            (word_hashes, sentence_ids),
            (
                mix64(word_hashes[bigram_starts]) ^ word_hashes[bigram_starts + 1],
                sentence_ids[bigram_starts],
            ),
        ]
        long_words = np.arange(len(word_hashes))
        for length in _STEM_LENGTHS:
            long_words = long_words[
                word_ends[long_words] - word_starts[long_words] > length
            ]
            feature_groups.append(
                (
                    ~hasher(word_starts[long_words], word_starts[long_words] + length),
                    sentence_ids[long_words],
                )
            )
        features, feature_sentence_ids = map(np.concatenate, zip(*feature_groups))

        text_ids = code_points.owners_at(boundaries[span_ids])
        starts, ends = (
            boundaries[indices] - code_points.offsets[text_ids]
            for indices in (span_ids, span_ids + 1)
        )
        return cls(
            RaggedArray.of_owned(starts, text_ids, len(texts)),
            ends,
            features.view(np.int64),
            feature_sentence_ids,
        )
