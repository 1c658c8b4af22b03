"""Operators on time series with one row per group and period.

Series length is bounded by the number of periods rather than by data volume, so a window
partitioned by group is always small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_period_growth(
    series: DataFrame, by: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add the `previous` observed value and the period-over-period `growth`, as a fraction.

    Both are null on a group's first row. Missing periods are skipped, not filled.
    """
    previous = F.lag(value).over(Window.partitionBy(*by).orderBy(period))
    lagged = series.withColumn("previous", previous)
    return lagged.withColumn("growth", F.try_divide(value, "previous") - 1)


def compute_recent_mean(
    series: DataFrame, by: Sequence[str], period: str, value: str, n: int
) -> DataFrame:
    """Return the `recent_mean` of each group's latest `n` rows, or of all rows if it has fewer.

    `recent_total` and `recent_periods` are its numerator and denominator, for exact comparisons.
    """
    recency_rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(period)))
    latest = series.withColumn("_age", recency_rank).filter(F.col("_age") <= n)
    return latest.groupBy(*by).agg(
        F.avg(value).alias("recent_mean"),
        F.sum(value).alias("recent_total"),
        F.count(value).alias("recent_periods"),
    )


def with_run_id(
    series: DataFrame, by: Sequence[str], period: str, starts: Column
) -> DataFrame:
    """Add `run`, a per-group id that increments on every row where `starts` is true."""
    running_window = Window.partitionBy(*by).orderBy(period)
    flagged = series.withColumn("run", starts)
    return flagged.withColumn("run", F.count_if("run").over(running_window))


def with_clamped_running_sum(
    series: DataFrame, by: Sequence[str], period: str, delta: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, a running sum of `delta` that starts at 0 and is floored at 0 on each row.

    No recursion is needed: this equals the plain running sum minus its running minimum, whenever
    that minimum is negative.
    """
    running_window = Window.partitionBy(*by).orderBy(period)
    unclamped = series.withColumn(output_col, F.sum(delta).over(running_window))
    return unclamped.withColumn(
        output_col,
        F.col(output_col) - F.least(F.min(output_col).over(running_window), F.lit(0)),
    )
