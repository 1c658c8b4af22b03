"""Find candidate licence notice passages in a text, based on the templates they must match."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa

TERM_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_LINE_END = r"\n|(?<=[.!?])[ \t]+"
_SENTENCE_TERMINATORS = (".", "!", "?")
# Maximum number of consecutive sentences or lines without a keyword within a notice.
_MAX_GAP = 3
# Cosine similarities are rounded before they are compared with the threshold.
_ROUNDING_TOLERANCE = 1e-8

_Span = tuple[int, int]


def tokenize_words(text: str) -> list[str]:
    """Split a text into lowercase word and number tokens."""
    return re.findall(TERM_PATTERN, text.lower())


@dataclass(frozen=True)
class NoticeFinder:
    """Extracts candidate passages around `keywords`. `pairs` holds the templates' word bigrams."""

    keywords: frozenset[str]
    pairs: frozenset[tuple[str, ...]]
    idf: Mapping[str, float]
    top_weights: Mapping[str, float]
    min_similarity: float

    @classmethod
    def of(
        cls,
        vectors: Sequence[Mapping[str, float]],
        idf: Mapping[str, float],
        min_similarity: float,
    ) -> NoticeFinder:
        """Build a finder from the templates' unit vectors so that every match contains a keyword.

        Cosine similarity is bounded by the norm of the template vector over the terms it shares
        with a passage. The shortest words, which are the most common in other text, are therefore
        excluded from the keywords as long as their combined norm stays below `min_similarity`.
        """
        keywords = set()
        for vector in vectors:
            terms = [
                (max(term.split(), key=len), weight) for term, weight in vector.items()
            ]
            squared_norm = 0.0
            for word, weight in sorted(terms, key=lambda term: (len(term[0]), term[0])):
                squared_norm += weight**2
                if squared_norm >= min_similarity**2 - _ROUNDING_TOLERANCE:
                    keywords.add(word)
        bigrams = (
            tuple(term.split()) for vector in vectors for term in vector if " " in term
        )
        max_weights = dict(
            sorted(item for vector in vectors for item in vector.items())
        )
        return cls(
            frozenset(keywords), frozenset(bigrams), idf, max_weights, min_similarity
        )

    def find_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.find(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    def find(self, text: str) -> list[str]:
        """Return the candidate passages that could reach the similarity threshold.

        Candidates are each line with a keyword, its enclosing phrase, and each run of nearby
        phrases including the lines between them. Sentences are treated as lines. A phrase continues
        across a line break if the words on either side form a template bigram. A candidate that
        starts or ends mid-sentence also produces a variant that includes the adjacent line.
        """
        if self.keywords.isdisjoint(tokenize_words(text)):
            return []
        tokenized = (
            (line.strip(), tokenize_words(line)) for line in re.split(_LINE_END, text)
        )
        lines, line_tokens = zip(
            *((line, tokens) for line, tokens in tokenized if tokens)
        )
        keyword_mask = [not self.keywords.isdisjoint(tokens) for tokens in line_tokens]
        boundaries = (
            i
            for i, (a, b) in enumerate(pairwise(line_tokens), 1)
            if (a[-1], b[0]) not in self.pairs
        )
        phrases = [
            (a, b)
            for a, b in pairwise([0, *boundaries, len(lines)])
            if any(keyword_mask[a:b])
        ]
        # Merging these on their own separates a notice from nearby text that only shares keywords.
        template_phrases = [
            (a, b) for a, b in phrases if self._is_mostly_quoted(line_tokens[a:b])
        ]
        line_spans = [
            (i, i + 1) for i, has_keyword in enumerate(keyword_mask) if has_keyword
        ]
        is_mid_sentence = [
            False,
            *(not line.endswith(_SENTENCE_TERMINATORS) for line in lines[:-1]),
            False,
        ]
        spans = {
            (start, stop)
            for a, b in (
                *line_spans,
                *phrases,
                *_merge_spans(phrases),
                *_merge_spans(template_phrases),
            )
            for start in (a, a - is_mid_sentence[a])
            for stop in (b, b + is_mid_sentence[b])
        }
        return [
            "\n".join(lines[a:b])
            for a, b in sorted(spans)
            if self._can_match(line_tokens[a:b])
        ]

    def _can_match(self, lines: Sequence[list[str]]) -> bool:
        """Check whether an upper bound on the cosine similarity reaches the threshold.

        The bound uses each term's maximum weight across all templates.
        """
        words = [word for line in lines for word in line]
        dot = squared_norm = 0.0
        for term, count in Counter([*words, *map(" ".join, pairwise(words))]).items():
            weight = (1 + math.log(count)) * self.idf.get(term, 1.0)
            dot += weight * self.top_weights.get(term, 0.0)
            squared_norm += weight * weight
        return dot >= (self.min_similarity - _ROUNDING_TOLERANCE) * math.sqrt(
            squared_norm
        )

    def _is_mostly_quoted(self, lines: Sequence[list[str]]) -> bool:
        in_template = [
            bigram in self.pairs
            for bigram in pairwise(word for line in lines for word in line)
        ]
        return 2 * sum(in_template) > len(in_template)


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for start, stop in spans:
        should_merge = merged and start - merged[-1][1] <= _MAX_GAP
        merged.append((merged.pop()[0] if should_merge else start, stop))
    return merged
