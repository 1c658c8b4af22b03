"""Merkle tree document fingerprints: compare roots to test equality and subtrees to locate edits.

A tree is a fraction of the size of its text, and diffing two trees needs neither text. A crawl can
therefore retain only the trees of an old snapshot and still detect what changed, and where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column
from parcelscope.llm.arrays import list_offsets
from parcelscope.llm.merkle import (
    DIFFERENCE_TYPE,
    TREE_TYPE,
    build_trees,
    compare_trees,
)
from parcelscope.llm.tasks import make_arrow_udf, iter_slice_bounds, map_texts

_LEAF_BATCH_SIZE = 1 << 15


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text: its hex `root`, `sections`, `paragraphs` and `sentences`.

    Null text is treated as empty text, whose tree has only a root. The tree covers the full text
    regardless of length and depends on nothing else, so duplicate rows get identical trees.
    """
    return map_texts(build_trees, text, TREE_TYPE)


def diff_trees(old_tree: Column | str, new_tree: Column | str) -> Column:
    """Diff two Merkle trees. A null tree is treated as the tree of empty text.

    `removed` lists the spans of the old text missing from the new, and `added` the reverse, each
    with a `start` and an `end` as zero-based code point offsets. `likeness` is the fraction of both
    texts outside those spans: 1 for equal texts (including empty ones) and for texts whose parts
    were only reordered. For duplicate passages, the later occurrences count as added or removed.
    """

    def diff_batch(
        old_trees: pa.StructArray, new_trees: pa.StructArray
    ) -> pa.StructArray:
        leaf_counts = sum(
            np.diff(list_offsets(tree.field("sentences")))
            for tree in (old_trees, new_trees)
        )
        bounds = iter_slice_bounds(leaf_counts, _LEAF_BATCH_SIZE)
        return pa.concat_arrays(
            [
                compare_trees(old_trees[start:stop], new_trees[start:stop])
                for start, stop in bounds
            ]
        )

    return make_arrow_udf(diff_batch, DIFFERENCE_TYPE)(
        as_column(old_tree), as_column(new_tree)
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and Merkle `tree` of every row in `docs_df`."""
    return docs_df.select("doc_id", merkle_tree("text").alias("tree"))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the documents that differ between two outputs of `fingerprint_documents`.

    Each row has a `change` of 'added', 'removed' or 'edited', plus the fields from `diff_trees`.
    Rows with a null id are dropped, and each snapshot is deduplicated by id, keeping the max root.
    """
    old_deduped_df, new_deduped_df = (
        trees_df.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max_by("tree", "tree.root").alias(name))
        for name, trees_df in (("old", old_df), ("new", new_df))
    )
    changed_df = old_deduped_df.join(new_deduped_df, "doc_id", "full").filter(
        "NOT old.root <=> new.root"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("edited")
    )
    diff_df = changed_df.withColumn("difference", diff_trees("old", "new"))
    return diff_df.select("doc_id", change_type.alias("change"), "difference.*")
