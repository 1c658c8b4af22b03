"""Tests for benchmark overlap, checked against a brute-force comparison of all word windows."""

import random

import pytest

from parcelscope.llm.decontamination import benchmark_overlap, drop_contaminated
from parcelscope.llm.queries import benchmark_contamination
from parcelscope.llm.statements import BENCHMARK_CONTAMINATION_SQL
from parcelscope.llm.winnowing import Winnower
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import disable_broadcast_and_coalescing, frame, rows, unordered

QUESTION = " ".join(f"q{n}" for n in range(20))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(frame(spark, "item_id long, text string", items))


def brute_force_contamination(text, items, window_words):
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        size = min(len(item_words), window_words)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("winnower", [Winnower(), Winnower(11, 2)], ids=str)
def test_overlap_matches_brute_force_on_repetitive_texts(spark, winnower):
    rng = random.Random(0)

    def make_random_text(n_words):
        return " ".join(rng.choices("xy", k=n_words))

    items = [
        *enumerate(make_random_text(n) for n in (9, 10, 12, 13, 14, 40, 60, 80)),
        (8, "x " * 15),
    ]
    texts = [make_random_text(rng.randrange(200)) for _ in range(80)] + [
        "x " * n for n in (12, 13, 50)
    ]
    with disable_broadcast_and_coalescing(spark):
        overlap_df = benchmark_overlap(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            winnower,
        )
    actual = [
        (
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in overlap_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        brute_force_contamination(text, items, winnower.window_words) for text in texts
    ]


def test_threshold_boundaries_and_edge_case_rows(spark):
    window = " ".join(QUESTION.split()[:13])
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, window),
        (None, "née X"),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        (1, window.upper().replace(" ", ",\n") + " pad" * 247),
        (2, window + " pad" * 248),
        (3, window.removesuffix(" q12")),
        *(
            (4, None),
            (5, ""),
            (None, "Née x"),
            (6, "NÉE x"),
            (6, "née_x"),
            (6, "née_x"),
        ),
        (7, "pad " * 200_000 + QUESTION),
    ]
    docs_df = create_documents_df(spark, texts)
    overlap_df = benchmark_overlap(docs_df, create_benchmark_df(spark, items)).drop(
        "spans"
    )
    assert unordered(rows(overlap_df)) == [
        (None, 2, 2, [], True),
        (1, 260, 13, [9, 10], True),
        (2, 261, 13, [9, 10], False),
        (3, 12, 0, [], False),
        *((4, 0, 0, [], False), (5, 0, 0, [], False)),
        *((6, 2, 0, [], False), (6, 2, 2, [], True), (6, 2, 2, [], True)),
        (7, 200_020, 20, [9, 10], False),
    ]
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert clean_df.schema == docs_df.schema
    assert sorted(rows(clean_df, "doc_id")) == [(2,), (3,), (4,), (5,), (6,), (7,)]


def test_common_phrase_matches_only_when_full_window_is_shared(spark):
    phrase = " ".join(QUESTION.split()[:12])
    items = [(n, f"item{n} {phrase} end{n}") for n in range(5_000)]
    texts = [f"doc{n} {phrase} end{n}" for n in range(20_000)]
    overlap_df = benchmark_overlap(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    expected = [
        (n, 13, [n]) if n < len(items) else (n, 0, []) for n in range(len(texts))
    ]
    assert sorted(rows(overlap_df, "doc_id", "n_hit", "item_ids")) == expected


def test_empty_benchmark_has_no_overlap(spark):
    overlap_df = benchmark_overlap(
        create_documents_df(spark, [QUESTION]), create_benchmark_df(spark, [])
    )
    assert rows(overlap_df) == [(0, 20, 0, [], [], False)]


def test_matches_reference_sql_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert result_df.filter("contaminated").count() > 0
