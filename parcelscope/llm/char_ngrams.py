"""TF-IDF vectorization of texts using hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.arrays import RaggedArray, run_offsets
from parcelscope.llm.ftrl import SparseRows
from parcelscope.llm.texts import to_code_points, in_categories

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_ORDER = 4
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of 1 to `MAX_ORDER` characters in each text.

    Words are lowercased runs of letters and combining marks, padded on both sides. N-grams never
    cross word boundaries, so digits, punctuation and whitespace only act as separators.
    """
    code_points = to_code_points(pc.utf8_lower(texts))
    letters = code_points.values * in_categories(code_points.values, "LM")
    padded = np.insert(letters, np.repeat(code_points.offsets, 2)[1:-1], 0)
    is_letter = padded != 0
    key_dtype = np.min_scalar_type(max(len(texts), 1) * FEATURES)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << FEATURE_BITS, code_points.lengths + 2
    )

    keys = []
    hashes = np.ones(len(padded) + 1, np.uint32)
    for order in range(1, MAX_ORDER + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + padded[order - 1 :]
        ) * _HASH_MULTIPLIER
        candidate_keys = row_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS)
        keys.append(candidate_keys[_is_within_word(is_letter, order)])
    all_keys = np.concatenate(keys)
    all_keys.sort()
    runs = run_offsets(all_keys)
    distinct_keys = all_keys[runs[:-1]]
    features = (distinct_keys & (FEATURES - 1)).astype(np.intp)
    features_by_text = RaggedArray.of_owned(
        features, distinct_keys >> FEATURE_BITS, len(texts)
    )
    return SparseRows(features_by_text, np.diff(runs))


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors, using sublinear term frequency (1 + log count)."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(
        counts.features.values
    )
    norms = np.sqrt(RaggedArray(values**2, counts.features.offsets).sums())
    return SparseRows(
        counts.features, values / np.repeat(norms, counts.features.lengths)
    )


def _is_within_word(is_letter: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the n-grams that contain a letter and have padding only at their ends."""
    if order == 1:
        return is_letter
    if order == 2:
        return is_letter[:-1] | is_letter[1:]
    num_ngrams = max(len(is_letter) - order + 1, 0)
    return np.logical_and.reduce(
        [is_letter[i : i + num_ngrams] for i in range(1, order - 1)]
    )
