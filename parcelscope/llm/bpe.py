"""Vectorized byte-level BPE encoding and decoding.

The distinct words in a slice of texts are stored in one flat symbol array. In each iteration, every
word merges all occurrences of its lowest-ranked pair, and words with no merges left are removed.
Ranks are looked up by binary search in the sorted pair keys, and only for newly formed pairs. An
iteration costs the total length of the active words, so words are first split at every byte
boundary that no merge can cross.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from parcelscope.functions.numbers import as_column
from parcelscope.llm.arrays import (
    RaggedArray,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from parcelscope.llm.tasks import (
    SLICE_BYTES,
    make_arrow_udf,
    iter_slice_bounds,
    map_texts,
)
from parcelscope.llm.texts import classify_code_points, to_code_points, to_utf8_bytes

# Larger slices contain more duplicate words, and each distinct word is merged only once.
_ENCODING_SLICE_BYTES = 1 << 20
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that the GPT-2 split pattern keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in a vocabulary file; the rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode text as token ids. Null or empty text yields an empty array.

    Special token strings are encoded as special tokens wherever they occur. When pairs of equal
    rank overlap, the leftmost is merged. Text is never truncated, and duplicate rows get equal ids.
    """
    return map_texts(
        lambda texts: tokenizer.encode(texts).to_lists(),
        text,
        "array<int>",
        _ENCODING_SLICE_BYTES,
    )


def encode_with_round_trip_check(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Return the token `ids` and a `round_trips` flag, computed in a single Python worker."""

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts).to_lists()
        return make_struct_array(
            ids=ids, round_trips=pc.equal(tokenizer.decode(ids), texts)
        )

    return map_texts(
        encode_and_verify,
        text,
        "ids array<int>, round_trips boolean",
        _ENCODING_SLICE_BYTES,
    )


def token_count(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Return the size of `encode(text)` without transferring the ids back from Python."""
    return map_texts(
        lambda texts: pa.array(tokenizer.encode(texts).lengths),
        text,
        "long",
        _ENCODING_SLICE_BYTES,
    )


def decode(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode token ids, including special tokens. A null or empty array yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(np.diff(list_offsets(id_lists)), SLICE_BYTES)
        return pa.concat_arrays(
            [tokenizer.decode(id_lists[start:stop]) for start, stop in bounds]
        )

    return make_arrow_udf(decode_batch, "string")(as_column(ids))


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize token ids as little-endian uint32 values for training jobs to memory-map."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        rows = RaggedArray.of_lists(id_lists)
        return RaggedArray(
            rows.values.astype("<u4").view(np.uint8), 4 * rows.offsets
        ).to_binary()

    return make_arrow_udf(pack_batch, "binary")(as_column(ids))


class ByteBpe:
    """An array-backed byte-level BPE tokenizer that uses the GPT-2 split pattern."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[str, int],
    ) -> None:
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        # Sentinel id past the vocabulary: marks end-of-word when merging and decodes to no bytes.
        self._nothing = max(id_to_token) + 1
        token_bytes = [
            id_to_token.get(token_id, b"") for token_id in range(self._nothing + 1)
        ]
        lengths = np.array([len(token) for token in token_bytes])
        self._spellings = RaggedArray(
            np.frombuffer(b"".join(token_bytes), np.uint8), lengths_to_offsets(lengths)
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._special_ids = dict(special_ids)

        left, right = (
            np.array([ids[pair[side]] for pair in merges], np.int32) for side in (0, 1)
        )
        keys = np.append(self._pair_keys(left, right), np.iinfo(np.int64).max)
        self._key_ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._sorted_keys = keys[self._key_ranks]
        self._merged_ids = np.array([ids[a + b] for a, b in merges], np.int32)
        self._no_rank = len(merges)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[[a[-1] for a, _ in merges], [b[0] for _, b in merges]] = True

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a Hugging Face `tokenizer.json`. Executors do not need access to the file.

        Raises:
            ValueError: if the file does not describe a plain byte-level BPE tokenizer.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        unprintable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        code_point_to_byte = dict(enumerate(unprintable_bytes, 256))

        def to_bytes(token: str) -> bytes:
            return token.translate(code_point_to_byte).encode("latin-1")

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_ids
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        text_bytes = to_utf8_bytes(texts)
        starts = _word_starts(texts, list(self._special_ids))
        words = RaggedArray(
            text_bytes.values, np.append(starts, len(text_bytes.values))
        ).to_binary()
        distinct_words = words.dictionary_encode()
        merged = self._merge_in_parts(self._symbols(distinct_words.dictionary))
        tokens = merged.take(distinct_words.indices.to_numpy())
        return RaggedArray(
            tokens.values, tokens.offsets[np.searchsorted(starts, text_bytes.offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < self._nothing)
        tokens = self._spellings.take(np.where(in_vocab, ids, self._nothing))
        text_bytes = RaggedArray(tokens.values, tokens.offsets[list_offsets(id_lists)])
        decoded = [
            str(text_bytes[row], "utf-8", "replace") for row in range(len(text_bytes))
        ]
        return pa.array(decoded, pa.string())

    def _symbols(self, words: pa.BinaryArray) -> RaggedArray:
        """Map each word to its byte token ids, or to a single id if it is a special token."""
        word_bytes = to_utf8_bytes(words)
        special_tokens = pa.array(
            [token.encode() for token in self._special_ids], pa.binary()
        )
        special_index = pc.index_in(words, special_tokens).fill_null(-1).to_numpy()
        special_ids = np.array(list(self._special_ids.values()), np.int32)
        candidates = RaggedArray(
            np.append(self._byte_ids[word_bytes.values], special_ids),
            lengths_to_offsets(
                np.append(word_bytes.lengths, np.ones_like(special_ids))
            ),
        )
        return candidates.take(
            np.where(
                special_index < 0, np.arange(len(words)), len(words) + special_index
            )
        )

    def _merge_in_parts(self, words: RaggedArray) -> RaggedArray:
        """Split words at byte boundaries no merge can cross, then merge each part independently."""
        byte_values = self._spellings.values[self._spellings.offsets[words.values]]
        split_points = (
            np.flatnonzero(~self._joinable[byte_values[:-1], byte_values[1:]]) + 1
        )
        part_offsets = np.union1d(words.offsets, split_points)
        tokens = self._merge(RaggedArray(words.values, part_offsets))
        return RaggedArray(
            tokens.values, tokens.offsets[np.searchsorted(part_offsets, words.offsets)]
        )

    def _merge(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges to all words. `ranks[i]` is the merge rank of symbols i and i + 1."""
        symbols = np.insert(words.values, words.offsets[1:], self._nothing)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active = np.arange(len(words))
        lengths = words.lengths + 1
        finished = [(active[:0], lengths[:0], symbols[:0])]
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < self._no_rank
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (active[~can_merge], lengths[~can_merge] - 1, symbols[~keep_mask])
            )

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )
            symbols[to_merge] = self._merged_ids[ranks[to_merge]]
            ranks[to_merge] = -1
            keep_mask[to_merge + 1] = False
            active = active[can_merge]
            lengths = np.add.reduceat(keep_mask, starts)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self._ranks(symbols[merged], symbols[merged + 1])
            ranks[merged - 1] = self._ranks(symbols[merged - 1], symbols[merged])
        word_indices, lengths, symbols = map(np.concatenate, zip(*finished))
        tokens = RaggedArray(
            symbols[symbols != self._nothing], lengths_to_offsets(lengths)
        )
        return tokens.take(np.argsort(word_indices, kind="stable"))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._sorted_keys, keys)
        ranks = np.where(
            self._sorted_keys[positions] == keys,
            self._key_ranks[positions],
            self._no_rank,
        )
        return ranks[pairs.indices.to_numpy()]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._nothing + 1) + right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (as in 'aaaa'), leftmost first."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[runs[:-1]], np.diff(runs))) % 2 == 0
    ]


def _word_starts(texts: pa.Array, special_tokens: Sequence[str]) -> np.ndarray:
    """Return the byte offsets where the GPT-2 pattern splits texts, keeping special tokens intact.

    A word is a contraction; a run of letters, numbers or other characters, with an optional leading
    space; or a run of whitespace, excluding its last character if more text follows.
    """
    code_points = to_code_points(texts)
    codes = code_points.values
    char_classes = classify_code_points(code_points.values, _classify_characters)
    special_starts, special_ends = _special_spans(
        texts, code_points.offsets, special_tokens
    )
    # The pattern never matches across the boundary of a text or special token.
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[code_points.offsets] = is_boundary[special_starts] = is_boundary[
        special_ends
    ] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )

    is_first_byte = (to_utf8_bytes(texts).values & 0xC0) != 0x80
    is_first_byte[is_first_byte.copy()] = is_start[:-1]
    return np.flatnonzero(is_first_byte)


def _classify_characters(characters: list[str]) -> np.ndarray:
    chars = pa.array(characters)
    # Arrow treats the four separators U+001C to U+001F as whitespace, but Unicode does not.
    is_separator = pc.match_substring_regex(chars, r"[\x1c-\x1f]")
    masks = (
        is_separator,
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.utf8_is_space(chars),
    )
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(conditions, [_OTHER, _LETTER, _NUMBER, _SPACE], _OTHER).astype(
        np.uint8
    )


def _special_spans(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return the start and end code point offsets of special tokens, using the longest match."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(offsets, texts.to_pylist() if special_tokens else [])
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
