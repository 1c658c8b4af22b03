"""Convert Arrow string arrays to flat arrays of bytes, code points or words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.arrays import (
    RaggedArray,
    SpanHasher,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of each text. Texts must not be null."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets.astype(np.int64) - offsets[0])


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text. Texts must not be null."""
    utf32_bytes = str(to_utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def classify_code_points(
    code_points: np.ndarray, classifier: Callable[[list[str]], np.ndarray]
) -> np.ndarray:
    """Apply a character classifier to code points, evaluating each distinct character only once."""
    distinct_points = np.union1d(np.arange(128), code_points[code_points >= 128])
    char_classes = classifier([chr(code_point) for code_point in distinct_points])
    lookup_table = np.zeros(distinct_points[-1] + 1, char_classes.dtype)
    lookup_table[distinct_points] = char_classes
    return lookup_table.take(code_points)


def in_categories(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points in any of the given major Unicode categories, e.g. 'LN'."""
    return classify_code_points(
        code_points,
        lambda characters: np.array(
            [unicodedata.category(c)[0] in categories for c in characters]
        ),
    )


@dataclass(frozen=True)
class Words:
    """Texts split into ASCII-lowercased words. `hashes` has one row of word hashes per text."""

    hashes: RaggedArray
    _data: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split texts into words on the given ASCII separators."""
        lowercased = to_utf8_bytes(pc.ascii_lower(texts))
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            lowercased.values.tobytes().translate(word_byte_table), bool
        )
        starts, ends = find_true_runs(RaggedArray(is_word_byte, lowercased.offsets))
        hashes = SpanHasher(lowercased.values)(starts, ends)
        hashes_by_text = RaggedArray(
            hashes, np.searchsorted(starts, lowercased.offsets)
        )
        return cls(hashes_by_text, lowercased.values, starts, ends)

    def spell(self, word_indices: RaggedArray) -> pa.ListArray:
        """Return the list of word strings for each row of indices into `hashes.values`."""
        starts = self._starts[word_indices.values]
        lengths = self._ends[word_indices.values] - starts
        word_bytes = RaggedArray(
            self._data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).to_binary()
        return RaggedArray(
            word_bytes.cast(pa.string()), word_indices.offsets
        ).to_lists()
