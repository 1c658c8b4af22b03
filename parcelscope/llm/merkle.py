"""Merkle trees over text, with four levels: root, sections, paragraphs and sentences.

The leaves cover every character, including separators, so equal roots imply equal texts. A
paragraph ends at a newline. A section ends after a blank line, before a heading, or at a boundary
chosen by paragraph hash. This content-defined chunking splits long runs of plain paragraphs into
sections whose boundaries are stable under insertions.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from parcelscope.llm.arrays import (
    RaggedArray,
    list_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_struct_array,
    find_true_runs,
)
from parcelscope.llm.sentences import find_sentence_offsets
from parcelscope.llm.texts import to_code_points, to_utf8_bytes

LEVELS = ("sections", "paragraphs", "sentences")
TREE_TYPE = "root string, " + ", ".join(
    f"{level} array<struct<digest: long, size: int>>" for level in LEVELS
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
DIFFERENCE_TYPE = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
_MEAN_SECTION_PARAGRAPHS = 8
_DIGEST_BYTES = 32


def build_trees(texts: pa.Array) -> pa.StructArray:
    """Build the Merkle tree of each text, with schema `TREE_TYPE`.

    All nodes are SHA-256 digests, stored truncated to eight bytes below the root. A node's `size`
    is its number of children, or its number of code points for a sentence.
    """
    utf8 = to_utf8_bytes(texts)
    code_points = to_code_points(texts)
    offsets = find_sentence_offsets(code_points)
    byte_offsets = np.flatnonzero(np.append((utf8.values & 0xC0) != 0x80, True))[
        offsets
    ]
    first_bytes = utf8.values[byte_offsets[:-1]]
    last_bytes = utf8.values[byte_offsets[1:] - 1]
    digests = _hash_segments(b"\0", utf8.values.tobytes(), byte_offsets)
    sentences = _TreeLevel(
        digests, offsets, np.searchsorted(offsets, code_points.offsets)
    )

    paragraphs = sentences.parents(b"\1", np.flatnonzero(last_bytes == ord("\n")) + 1)
    prefixes = first_bytes[paragraphs.children[:-1]]
    ends_section = np.isin(prefixes, list(b"\r\n")) | (
        paragraphs.short() % _MEAN_SECTION_PARAGRAPHS == 0
    )
    headings = np.flatnonzero(prefixes == ord("#"))
    sections = paragraphs.parents(
        b"\2", np.append(np.flatnonzero(ends_section) + 1, headings)
    )

    roots = _hash_segments(b"\3", sections.digests, _DIGEST_BYTES * sections.texts)
    return make_struct_array(
        root=pa.array(roots.hex(" ", _DIGEST_BYTES).split(), pa.string()),
        sections=sections.to_lists(),
        paragraphs=paragraphs.to_lists(),
        sentences=sentences.to_lists(),
    )


def compare_trees(old: pa.StructArray, new: pa.StructArray) -> pa.StructArray:
    """Diff pairs of trees top-down, skipping matching subtrees. Returns `DIFFERENCE_TYPE`."""
    roots = [tree.field("root").to_numpy(zero_copy_only=False) for tree in (old, new)]
    changed_rows = np.flatnonzero(roots[0] != roots[1])
    frontiers = [_DiffFrontier(tree, changed_rows) for tree in (old, new)]
    for level in LEVELS:
        old_keys, new_keys = (frontier.step_down(level) for frontier in frontiers)
        frontiers[0].close(np.isin(old_keys, new_keys, assume_unique=True))
        frontiers[1].close(np.isin(new_keys, old_keys, assume_unique=True))
    removed, added = (frontier.open_spans() for frontier in frontiers)
    changed, total = sum(frontier.characters() for frontier in frontiers)
    return make_struct_array(
        likeness=1 - changed / np.maximum(total, 1), removed=removed, added=added
    )


@dataclass(frozen=True)
class _TreeLevel:
    """One level of a batch of trees: node digests, child offsets and per-text node offsets."""

    digests: bytes
    children: np.ndarray
    texts: np.ndarray

    def short(self) -> np.ndarray:
        return np.frombuffer(self.digests, "<i8")[:: _DIGEST_BYTES // 8].copy()

    def parents(self, tag: bytes, starts: np.ndarray) -> _TreeLevel:
        """Build the parent level, starting a node at each of `starts` and at each text boundary."""
        children = np.union1d(starts, self.texts)
        digests = _hash_segments(tag, self.digests, _DIGEST_BYTES * children)
        return _TreeLevel(digests, children, np.searchsorted(children, self.texts))

    def to_lists(self) -> pa.ListArray:
        nodes = make_struct_array(
            digest=self.short(), size=np.diff(self.children).astype(np.int32)
        )
        return RaggedArray(nodes, self.texts).to_lists()


def _hash_segments(tag: bytes, data: bytes, offsets: np.ndarray) -> bytes:
    """Hash consecutive segments of `data`. The tag provides domain separation between levels."""
    return b"".join(
        [
            sha256(tag + data[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ]
    )


class _DiffFrontier:
    """One side of a tree diff, tracking the unmatched (open) nodes at the current level."""

    def __init__(self, trees: pa.StructArray, rows: np.ndarray) -> None:
        self._trees, self._open = trees, rows
        self._children = self._texts = list_offsets(trees.field(LEVELS[0]))

    def step_down(self, level: str) -> np.ndarray:
        """Replace the unmatched nodes with their children and return a match key for each child.

        Keys include the occurrence index, so the nth duplicate of a node within a text matches only
        the nth duplicate on the other side.
        """
        starts = self._children[self._open]
        self._open = concat_ranges(starts, self._children[self._open + 1] - starts)
        nodes = self._trees.field(level)
        digests, sizes = (field.to_numpy() for field in nodes.flatten().flatten())
        self._texts, self._children = list_offsets(nodes), lengths_to_offsets(sizes)

        rows = RaggedArray(digests, self._texts).owners_at(self._open)
        keys = mix64(rows).view(np.int64) ^ digests[self._open]
        order = np.argsort(keys, kind="stable")
        run_lengths = np.diff(run_offsets(keys[order]))
        keys[order] += concat_ranges(np.zeros_like(run_lengths), run_lengths)
        return keys

    def close(self, matched: np.ndarray) -> None:
        self._open = self._open[~matched]

    def characters(self) -> np.ndarray:
        """Return the unmatched and total code point counts for each text."""
        sizes = np.diff(self._children)
        return np.stack(
            [RaggedArray(n, self._texts).sums() for n in (sizes * self._flags(), sizes)]
        )

    def open_spans(self) -> pa.ListArray:
        """Return each text's runs of unmatched sentences, as code point offsets into the text."""
        mask = RaggedArray(self._flags(), self._texts)
        run_starts, run_stops = find_true_runs(mask)
        rows = mask.owners_at(run_starts)
        starts, ends = (
            self._children[[run_starts, run_stops]] - self._children[self._texts[rows]]
        )
        return RaggedArray.of_owned(
            make_struct_array(start=starts, end=ends), rows, len(mask)
        ).to_lists()

    def _flags(self) -> np.ndarray:
        mask = np.zeros(len(self._children) - 1, bool)
        mask[self._open] = True
        return mask
