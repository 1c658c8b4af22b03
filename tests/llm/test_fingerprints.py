"""Tests that Merkle root hashes identify equal texts and tree diffs locate edits."""

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm.fingerprints import (
    fingerprint_documents,
    merkle_tree,
    diff_snapshots,
)
from parcelscope.llm.merkle import build_trees, compare_trees
from tests.llm.support import create_documents_df, generate_text
from tests.support import rows

TEXT_STRATEGY = st.text("aé. \n#", max_size=14)


def build_trees_from_texts(*texts):
    return build_trees(pa.array(texts, pa.string()))


def diff_texts(old_text, new_text):
    (diff,) = compare_trees(
        build_trees_from_texts(old_text), build_trees_from_texts(new_text)
    ).to_pylist()
    sides = ((old_text, diff["removed"]), (new_text, diff["added"]))
    passages = (
        [text[span["start"] : span["end"]] for span in spans] for text, spans in sides
    )
    return diff["likeness"], *passages


def test_root_hash_is_computed_from_child_digests():
    def hash_node(tag, *children):
        return sha256(bytes([tag]) + b"".join(children)).digest()

    title = hash_node(
        2, hash_node(1, hash_node(0, b"One. "), hash_node(0, "Twö\n".encode()))
    )
    chapter = hash_node(2, hash_node(1, hash_node(0, b"# Three")))
    assert (
        build_trees_from_texts("One. Twö\n# Three")[0]["root"].as_py()
        == hash_node(3, title, chapter).hex()
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_trees_are_batch_independent_and_unique_per_text(texts):
    batched_trees = build_trees_from_texts(*texts).to_pylist()
    assert batched_trees == [build_trees_from_texts(text)[0].as_py() for text in texts]
    assert len({tree["root"] for tree in batched_trees}) == len(set(texts))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=5))
def test_diff_accounts_for_all_changed_characters(pairs):
    old_texts, new_texts = zip(*pairs)
    for old, new, diff in zip(
        old_texts,
        new_texts,
        compare_trees(
            build_trees_from_texts(*old_texts), build_trees_from_texts(*new_texts)
        ).to_pylist(),
    ):
        similarity, removed, added = diff_texts(old, new)
        assert sorted(old + "".join(added)) == sorted(new + "".join(removed))
        n_changed = len("".join(removed + added))
        assert diff["likeness"] == similarity == 1 - n_changed / max(len(old + new), 1)


def test_locates_edits_in_long_text():
    paragraphs = [f"{generate_text(n, 32)}\n" for n in range(3_000)]
    edited = [*paragraphs[:10], "New 😀.\n", *paragraphs[10:2_000], *paragraphs[2_001:]]
    edited[-1] = f"Said first. {edited[-1]}"
    similarity, removed, added = diff_texts("".join(paragraphs), "".join(edited))
    assert (removed, added) == ([paragraphs[2_000]], ["New 😀.\n", "Said first. "])
    assert 0.999 < similarity < 1
    old_sections, new_sections = (
        build_trees_from_texts("".join(paragraphs), "".join(edited))
        .field("sections")
        .to_pylist()
    )
    assert (
        len(old_sections) > 300
        and sum(section not in old_sections for section in new_sections) <= 4
    )


def test_diff_handles_repeated_sentences_and_empty_texts():
    assert diff_texts("a. a. ", "a. a. a. ") == (0.8, [], ["a. "])
    assert diff_texts("", "") == (1.0, [], [])
    assert diff_texts("", "a") == (0.0, [], ["a"])


def test_null_is_treated_as_empty_text(spark):
    null_row, empty_row = rows(
        create_documents_df(spark, [None, ""]).select(merkle_tree("text"))
    )
    assert null_row == empty_row and null_row[0].sentences == []


def test_diffs_snapshots_using_only_fingerprints(spark):
    old_docs = [
        (1, "Same."),
        (1, "Same."),
        (2, "Kept. Old."),
        (3, "Gone."),
        (5, None),
        (None, "x"),
    ]
    new_docs = [(1, "Same."), (2, "Kept. Newer."), (4, "New."), (5, ""), (None, "y")]
    before_df, after_df, empty_df = (
        fingerprint_documents(create_documents_df(spark, docs))
        for docs in (old_docs, new_docs, [])
    )
    assert sorted(rows(diff_snapshots(before_df, after_df))) == [
        (2, "edited", 1 - 10 / 22, [(6, 10)], [(6, 12)]),
        (3, "removed", 0.0, [(0, 5)], []),
        (4, "added", 0.0, [], [(0, 4)]),
    ]
    assert rows(diff_snapshots(empty_df, empty_df)) == []
