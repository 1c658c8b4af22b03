"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column
from parcelscope.llm.arrays import lengths_to_offsets, run_offsets

# Vectorized code uses tens of bytes per byte of text; slices of this size fit in the CPU caches.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the content size, so the byte budget also caps a slice's row count.
ROW_BYTES = 64
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    By default a batch of texts is tens of megabytes. The JVM and every Python worker each hold
    several off-heap copies of it, and retain that memory for later tasks.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, _BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def iter_slice_bounds(
    row_sizes: np.ndarray, slice_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges that each fit in `slice_bytes`, excluding the last row."""
    return pairwise(
        run_offsets(
            lengths_to_offsets(row_sizes + ROW_BYTES)[:-1] // slice_bytes
        ).tolist()
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a text array into slices of about `slice_bytes`. Individual texts are never split."""
    return (
        texts[start:stop]
        for start, stop in iter_slice_bounds(
            pc.binary_length(texts).to_numpy(), slice_bytes
        )
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in a UDF that passes it whole Arrow arrays."""

    def apply_to_arrays(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply_to_arrays, return_type)


def prevent_inlining(column: Column) -> Column:
    """Stop Spark from inlining a column and recomputing it in every expression that uses it."""
    return F.explode(F.array(column))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `sanitize_text(text)` and return the result as a column."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return make_arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing each batch and its group offsets.

    This replaces `applyInArrow` for millions of small groups, where the overhead of one call per
    group would dominate. Keys must be integers, and the caller must ensure that no group is large.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = get_group_offsets(batch)[:-1]
            pending = [batch.slice(group_starts[-1])]
            if len(group_starts) > 1:
                yield func(batch.slice(0, group_starts[-1]), group_starts)
        yield from (func(batch, get_group_offsets(batch)) for batch in pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )
