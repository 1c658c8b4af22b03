"""Grouped counts, rates and shares. All use partial aggregation before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import coalesce_zero, rounded_pct
from parcelscope.operators.partitions import repartition_and_aggregate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_by_conditions(
    df: DataFrame,
    conditions: Mapping[str, Column],
    by: Sequence[Column | str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Count the rows matching each named condition in a single pass, weighted by `weight`.

    A null condition is treated as false. Without `by`, an empty input returns nulls rather than
    zeros, to distinguish "no rows checked" from "no rows matched".
    """
    counts = [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*by).agg(*counts)


def sum_by(
    df: DataFrame, by: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Roll additive measures up to a coarser grain, keeping their names."""
    return df.groupBy(*by).agg(*(F.sum(name).alias(name) for name in measures))


def compute_rates_by(
    df: DataFrame,
    conditions: Mapping[str, Column],
    total: str,
    by: Sequence[Column | str] = (),
    digits: int = 2,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's count as `total` and the rounded percentage matching each condition."""
    counts_df = count_by_conditions(df, {total: F.lit(True), **conditions}, by, weight)
    percentages = {name: rounded_pct(name, total, digits) for name in conditions}
    return counts_df.withColumns({total: coalesce_zero(total), **percentages})


def approx_quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    total: str,
    rank_error: float,
) -> DataFrame:
    """Return each group's count as `total` and approximate quantiles from one mergeable sketch.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    sketch = F.percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    aggregated_df = df.groupBy(*by).agg(
        F.count("*").alias(total), sketch.alias("_quantiles")
    )
    estimates = (
        F.col("_quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated_df.select(*by, total, *estimates)


def build_pivot_conditions(
    column: str, pivot_values: Mapping[str, str], total: str
) -> dict[str, Column]:
    """Build the count conditions for a crosstab: a total, plus one column per pivot value.

    Unlike `pivot`, empty cells are 0 and unlisted values still count towards the total.
    """
    conditions = {name: F.col(column) == value for name, value in pivot_values.items()}
    return {total: F.lit(True), **conditions}


def explode_rollup_levels(**labels: Column | str) -> Column:
    """Explode each row into one row per rollup level, with columns for the level name and label."""
    return F.explode(F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values())))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], partitions: int = 1
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `n`."""
    return repartition_and_aggregate(
        df, keys, [F.count("*").alias("n")], partitions
    ).filter(F.col("n") > 1)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Aggregate all of `df` as a scalar subquery, without moving its rows to a single partition."""
    return df.agg(agg_expr).scalar()


def with_share_of_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
    digits: int = 1,
) -> DataFrame:
    """Add `output_col`: a count as a rounded percentage of its sum, overall or per `within` group.

    Scales to any number of rows and groups, but each `within` group must be small.
    """
    if within:
        total = F.sum(value_col).over(Window.partitionBy(*within))
    else:
        total = global_aggregate(df, F.sum(value_col))
    return df.withColumn(output_col, rounded_pct(value_col, total, digits))
