"""Aggregations and joins on high-cardinality keys, with nearly as many values as rows.

Spark sizes shuffle partitions by compressed bytes and never exceeds the session's configured
count. Narrow rows take about twenty times that space in a hash table or a sort, so these operators
size partitions by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.joins import fits_broadcast, find_hot_keys
from parcelscope.session import get_shuffle_partitions

ROWS_PER_TASK = 1_000_000


def estimate_partitions(table: DataFrame) -> int:
    """Return a partition count giving at most `ROWS_PER_TASK` rows each, or 1 to defer to Spark."""
    if fits_broadcast(table):
        return 1
    min_partitions = math.ceil(table.count() / ROWS_PER_TASK)
    spark = table.sparkSession
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, parallelism) if min_partitions > 1 else 1


def repartition_and_aggregate(
    rows: DataFrame,
    by: Sequence[Column | str],
    aggregates: Sequence[Column],
    num_partitions: int,
) -> DataFrame:
    """Aggregate on `by`, hash-partitioning its first column into `num_partitions`.

    Rows are shuffled before aggregation, because map-side aggregation would build a large hash
    table for little reduction. Only hot keys are pre-aggregated, to avoid skew.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*by).agg(*aggregates)

    if num_partitions == 1:
        return aggregate(rows)
    key = by[0]
    hot_keys = find_hot_keys(rows, F.xxhash64(key), num_partitions)
    if not hot_keys:
        return aggregate(rows.repartition(num_partitions, key))
    is_hot = F.xxhash64(key).isin(*hot_keys)
    unskewed = aggregate(rows.filter(~is_hot).repartition(num_partitions, key))
    return unskewed.unionByName(
        aggregate(rows.filter(is_hot)).repartition(num_partitions, key)
    )


def merge_join(
    left: DataFrame, right: DataFrame, on: str, how: str, num_partitions: int
) -> DataFrame:
    """Sort-merge join two DataFrames with few rows per key, using `num_partitions` partitions.

    Reuses the partitioning produced by `repartition_and_aggregate`.
    """
    if num_partitions > 1:
        left = left.repartition(num_partitions, on)
        right = right.repartition(num_partitions, on)
    return left.join(right.hint("merge"), on, how)


def find_orphan_keys(
    children: DataFrame,
    parents: DataFrame,
    on: str,
    parent_key: str,
    num_partitions: int = 1,
) -> DataFrame:
    """Return the non-null values of `on` with no matching parent, with their count as `rows`."""
    child_keys = repartition_and_aggregate(
        children.filter(F.isnotnull(on)),
        [on],
        [F.count("*").alias("rows")],
        num_partitions,
    )
    parent_keys = parents.select(
        F.col(parent_key).alias(on), F.lit(True).alias("_known")
    )
    # Use a left join and filter, because Spark would push an anti join below the repartition.
    return (
        merge_join(child_keys, parent_keys, on, "left", num_partitions)
        .filter(F.isnull("_known"))
        .drop("_known")
    )
