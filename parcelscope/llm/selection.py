"""Document selection: ID filters, holdout splits and size-bounded training samples."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column

# This many 64-bit IDs produce a broadcast table of about 100 MB.
MAX_BROADCAST_IDS = 4_000_000
# Per-row overhead added to the text size, so the byte budget also caps a sample's row count.
_SAMPLE_ROW_BYTES = 256
# Each sampling level holds 2 ** (-1 / 16) times as many rows as the level below it.
_LEVELS_PER_HALVING = 16
_MAX_HALVINGS = 53


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`.

    This triggers a count of `ids`, so it should be materialized first.
    """
    return _join_ids(docs, ids, docs["doc_id"], "left_semi")


def exclude_by_ids(
    docs: DataFrame, ids: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the documents whose integer `key` (default `doc_id`) is null or not in `ids.doc_id`."""
    return _join_ids(docs, ids, docs["doc_id"] if key is None else key, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, key: Column, how: str) -> DataFrame:
    """Join `docs` to `ids`, broadcasting the IDs when small enough to avoid shuffling the texts."""
    join_keys = ids.select(F.col("doc_id").alias("listed"))
    if join_keys.count() <= MAX_BROADCAST_IDS:
        join_keys = F.broadcast(join_keys)
    return docs.join(join_keys, key == join_keys["listed"], how)


def is_held_out(doc_id: Column | str, n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout set: its ID's CRC-32 is divisible by `n_folds`.

    Documents with a null ID are held out.
    """
    checksum = F.crc32(as_column(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == 0, F.lit(True))


def sample_training_data(rows: DataFrame, max_bytes: int, max_labels: int) -> DataFrame:
    """Draw a deterministic stratified sample of rows (`doc_id`, `label`, `n_bytes`, ...).

    `max_bytes` is split equally between the labels, which are strings, so rare labels are not
    crowded out. The added `weight` column is the number of rows of the same label that a sampled
    row represents. Rows are hashed into a few hundred levels of decreasing size, and whole levels
    are selected while they fit. The budget is never exceeded, and a label that fits within its
    allocation is included in full.

    Raises:
        ValueError: if there are more than `max_labels` labels.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MAX_HALVINGS) + 1
    ) / 2.0**_MAX_HALVINGS
    rows = rows.withColumn("level", F.floor(-_LEVELS_PER_HALVING * F.log2(uniform)))
    total_bytes = F.sum(F.col("n_bytes").cast("long") + _SAMPLE_ROW_BYTES)
    level_sizes = rows.groupBy("label", "level").agg(F.count("*"), total_bytes)
    levels_by_label = defaultdict(list)
    for label, *level_stats in level_sizes.take(
        max_labels * (_MAX_HALVINGS * _LEVELS_PER_HALVING + 1) + 1
    ):
        levels_by_label[label].append(level_stats)
    if len(levels_by_label) > max_labels:
        raise ValueError(f"There are more than {max_labels} labels to learn")

    selected_levels = []
    for label, levels in levels_by_label.items():
        remaining_bytes, sampled_counts = max_bytes // len(levels_by_label), {}
        for level, count, size in sorted(levels, reverse=True):
            if size <= remaining_bytes:
                remaining_bytes, sampled_counts[level] = remaining_bytes - size, count
        weight = sum(count for _, count, _ in levels) / max(
            sum(sampled_counts.values()), 1
        )
        selected_levels += [
            dict(label=label, level=level, weight=weight) for level in sampled_counts
        ]
    schema = pa.schema(
        {"label": pa.string(), "level": pa.int64(), "weight": pa.float64()}
    )
    level_weights = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_levels, schema)
    )
    return rows.join(F.broadcast(level_weights), ["label", "level"]).drop("level")
