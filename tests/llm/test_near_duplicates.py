"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm import selection
from parcelscope.llm.minhash import MinHash
from parcelscope.llm.near_duplicates import drop_near_duplicates, near_duplicates
from parcelscope.llm.queries import near_duplicate_groups
from parcelscope.llm.stars import connected_components
from parcelscope.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from parcelscope.workspace import scratch
from tests import brute_force
from tests.llm.support import assert_matches_sql, create_documents_df, generate_text
from tests.support import disable_broadcast_and_coalescing, frame, rows, unordered

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def brute_force_duplicate_groups(texts, shingle_words=5):
    words_by_id = {doc_id: text.encode().lower().split() for doc_id, text in texts}
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        }
        for doc_id, words in words_by_id.items()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = brute_force.find_components(
        [(node, pair) for pair in similar_pairs for node in pair]
    )
    return sorted(
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in shingles
    )


def make_overlapping_texts():
    """Build near-threshold variants, a chain of overlaps, texts sharing a passage, and copies."""
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for position in rng.sample(range(0, len(words), 9), n_edits):
            words[position] = f"edit{rng.randrange(2)}"
        return " ".join(words)

    texts = [
        apply_random_edits(generate_text("base", 120), rng.randint(1, 5))
        for _ in range(90)
    ]
    texts += [make_numbered_words(8 * step, 8 * step + 100) for step in range(12)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    texts += [generate_text("copied", 30)] * 40
    return list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


@pytest.mark.parametrize(
    "block_places", [256, 4], ids=["whole buckets", "split buckets"]
)
def test_groups_match_brute_force(spark, block_places):
    texts = make_overlapping_texts()
    groups_df = near_duplicates(
        create_documents_df(spark, texts), block_places=block_places
    )
    assert sorted(rows(groups_df, *RESULT_COLUMNS)) == brute_force_duplicate_groups(
        texts
    )


def test_inclusive_threshold_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    long_text = make_numbered_words(1_000, 61_000)
    texts = [
        *((1, make_numbered_words(0, 14)), (2, make_numbered_words(0, 12))),
        *((3, make_numbered_words(100, 204)), (4, make_numbered_words(100, 183))),
        *((5, None), (6, ""), (7, " \t\n"), (None, "no id")),
        *(
            (8, "Two\x0bWORDS"),
            (9, "two words"),
            (10, "Élan"),
            (11, "élan"),
            (12, "two\xa0words"),
        ),
        *((13, long_text), (14, f"{long_text} more")),
        *(
            (15, "twice"),
            (15, "twice"),
            (16, "short"),
            (16, make_numbered_words(0, 14)),
        ),
    ]
    with disable_broadcast_and_coalescing(spark):
        actual = rows(
            near_duplicates(create_documents_df(spark, texts)), *RESULT_COLUMNS[:3]
        )
    assert sorted(actual) == [
        *(
            (1, 10, 1),
            (2, 8, 1),
            (3, 100, 3),
            (4, 79, 4),
            (5, 0, 5),
            (6, 0, 6),
            (7, 0, 7),
        ),
        *((8, 1, 8), (9, 1, 8), (10, 1, 10), (11, 1, 11), (12, 1, 12)),
        *((13, 59_996, 13), (14, 59_997, 13), (15, 1, 15), (16, 10, 1)),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = [
        (3, "a b"),
        (2, "A  b"),
        (4, "c"),
        (4, "c"),
        (None, "c"),
        (5, None),
        (6, None),
    ]
    docs_df = create_documents_df(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert unordered(rows(deduplicated_df, "doc_id", "text", "text_hash")) == [
        (doc_id, text, "other")
        for doc_id, text in ((None, "c"), (2, "A  b"), (4, "c"), (5, None), (6, None))
    ]


def test_matches_reference_sql_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    groups_df = near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_minhash_collision_statistics_satisfy_false_negative_bound_assumptions():
    minhash = MinHash(shingle_words=1)
    texts = [
        make_numbered_words(n + offset, n + offset + 45)
        for n in range(0, 10**5, 50)
        for offset in (0, 5)
    ]
    band_keys = minhash.signatures(
        minhash.shingle_sets(pa.array(texts))
    ).values.reshape(len(texts), -1)
    minima, (bands, band_rows) = minhash.minima_bytes(band_keys), minhash.banding
    agreements = (minima[::2] == minima[1::2]).sum(axis=1)
    band_collisions = (band_keys[::2] == band_keys[1::2]).sum(axis=1)
    assert agreements.mean() == pytest.approx(0.8 * bands * band_rows, rel=0.005)
    assert agreements.std() == pytest.approx(
        np.sqrt(0.16 * bands * band_rows), rel=0.08
    )
    assert band_collisions.mean() == pytest.approx(0.8**band_rows * bands, rel=0.02)
    assert agreements.min() >= minhash.required_agreements and band_collisions.min() > 0
    assert (1 - 0.8**band_rows) ** bands <= minhash.miss


def test_connected_components_handles_long_chain_and_min_and_max_id_hubs(spark):
    ids = random.Random(0).sample(range(1, 10**6), 500)
    edges = [*zip(ids[:60], ids[1:60]), (7, 7), (ids[0], ids[1])]
    edges += [(-1, n) for n in ids[100:300]] + [(10**7, n) for n in ids[300:]]
    with disable_broadcast_and_coalescing(spark), scratch(spark) as materialize:
        actual = rows(
            connected_components(frame(spark, "a long, b long", edges), materialize)
        )
    expected = brute_force.find_components(
        [(node, edge) for edge in edges for node in edge]
    ).items()
    assert sorted(actual) == sorted(pair for pair in expected if pair[0] != pair[1])
