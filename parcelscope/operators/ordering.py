"""Ranks, running totals and medians over groups too large for one task.

A plain window sorts a whole group in one task. These operators either reduce the group to its
distinct values first or range-partition it and sum the partitions in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column
from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer, materialize


def with_rank_counts(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Add `above` and `below`: the number of rows in the group scoring strictly higher and lower.

    Null scores sort lowest. A group's distinct scores are processed in one task, so use this for
    low-cardinality scores such as rounded values and counts.
    """
    keyed = df.withColumn("_tie", F.struct(*by, score))
    group_window = Window.partitionBy(*(f"_tie.{name}" for name in by))
    cumulative_count = F.sum("count").over(group_window.orderBy(f"_tie.{score}"))
    score_counts = keyed.groupBy("_tie").count()
    rank_counts = score_counts.select(
        "_tie",
        (F.sum("count").over(group_window) - cumulative_count).alias("above"),
        (cumulative_count - F.col("count")).alias("below"),
    )
    return keyed.join(rank_counts, "_tie").drop("_tie")


def rank_top_and_bottom_k(
    df: DataFrame, by: Sequence[str], score: str, k: int
) -> DataFrame:
    """Return the rows in the top and bottom `k` ranks of each group, including ties.

    `is_top` distinguishes the two sets; a row in both appears once, with `is_top` true.
    """
    ranked = with_rank_counts(df, by, score).withColumn("is_top", F.col("above") < k)
    return ranked.filter(F.col("is_top") | (F.col("below") < k)).drop("above", "below")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number as `place`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_k = df.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_k.withColumn("place", F.col("place").cast("long"))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, Column | str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add each named weight's running sum as `name` and its group total as `name_total`.

    `order` must be unique within a group. The rows are range-partitioned in that order and
    materialized to fix the partition boundaries. Each partition is summed in its own task, offset
    by the total of the preceding ones, so the group-wide window sees only one row per partition.
    """
    partitioned = df.repartitionByRange(*by, *order)
    partitioned = materializer(
        partitioned.withColumn(
            "_range", F.struct(*by, F.spark_partition_id().alias("_n"))
        )
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    group_window = Window.partitionBy(*(f"_range.{name}" for name in by))
    running_window = group_window.orderBy("_range._n")
    offsets = subtotals.select(
        "_range",
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(as_column(w)).over(local_window)
        for name, w in weights.items()
    }
    return (
        partitioned.join(offsets, "_range").withColumns(running_totals).drop("_range")
    )


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Return `count`, cumulative count `at_most` and `at_most_total` per group and non-null value."""
    counts = df.filter(F.isnotnull(value)).groupBy(*by, value).count()
    return with_running_totals(counts, by, [value], {"at_most": "count"})


def with_percentile(
    df: DataFrame, by: Sequence[str], value: str, row_id: str, name: str
) -> DataFrame:
    """Add `name`: the percentage of the group's non-null values at or below the row's value."""
    percentile = F.col("at_most") * 100.0 / F.col("at_most_total")
    percentiles = compute_cumulative_counts(df, by, value).select(
        *by, value, percentile.alias(name)
    )
    return lookup(df, percentiles, [*by, value], spread_by=row_id, how="left")


def exact_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's `median`, ignoring nulls and averaging the middle two for even counts."""
    twice_cumulative = 2 * F.col("at_most")
    group_size = F.col("at_most_total")
    spans_midpoint = (twice_cumulative >= group_size) & (
        twice_cumulative - 2 * F.col("count") <= group_size
    )
    middle_values = compute_cumulative_counts(df, by, value).filter(spans_midpoint)
    return middle_values.groupBy(*by).agg(F.avg(value).alias("median"))
