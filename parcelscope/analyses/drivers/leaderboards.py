"""Top and bottom drivers per station.

Drivers are ranked at the route's station, not their home station, by success rate rounded to two
decimals, as reported. Drivers with too few attempts for a reliable rate are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.joins import hint_merge_unless_small
from parcelscope.operators.ordering import top_k_per_group, rank_top_and_bottom_k
from parcelscope.plans.counts import SUCCESS_COUNTS, get_route_counts

COHORT_SIZE = 5
MIN_ATTEMPTS = 500


def driver_cohorts(
    network: Network, k: int = COHORT_SIZE, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Return drivers in each station's top and bottom `k` ranks, with `cohort` and their counts."""
    ranked_df = rank_top_and_bottom_k(
        _eligible_drivers(network, min_attempts), ["station_id"], "success_pct", k
    )
    cohorts_df = ranked_df.withColumn("cohort", _cohort_label(F.col("is_top"), k))
    return cohorts_df.join(network.stations, "station_id")


def driver_leaderboard(
    network: Network, k: int = COHORT_SIZE, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Return each station's top and bottom `k` drivers. Ties can make a cohort larger than `k`."""
    attempts = F.col("first_attempts").alias("attempts")
    return (
        driver_cohorts(network, k, min_attempts)
        .select("station_code", "cohort", "driver_name", attempts, "success_pct")
        .orderBy("station_code", F.desc("success_pct"), "driver_name")
    )


def success_by_cohort(
    network: Network, k: int = COHORT_SIZE, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Compute the success rate of the top and bottom cohorts, pooled across all stations."""
    cohorts_df = sum_by(
        driver_cohorts(network, k, min_attempts), ["cohort"], SUCCESS_COUNTS
    )
    return cohorts_df.select(
        "cohort", "first_attempts", rules.success_pct().alias("success_pct")
    )


def driver_leaderboard_strict(
    network: Network, k: int = COHORT_SIZE, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Return at most `k` drivers per cohort with their `place`. Ties go to the lower driver id."""
    drivers_df = _eligible_drivers(network, min_attempts)
    top_df = top_k_per_group(
        drivers_df, ["station_id"], [F.desc("success_pct"), F.asc("driver_id")], k
    )
    bottom_df = top_k_per_group(
        drivers_df, ["station_id"], [F.asc("success_pct"), F.desc("driver_id")], k
    )
    driver_counts_df = drivers_df.groupBy("station_id").agg(
        F.count("success_pct").alias("field")
    )
    rank_from_top = F.col("field") + 1 - F.col("place")
    bottom_df = (
        bottom_df.join(driver_counts_df, "station_id")
        .withColumn("place", rank_from_top)
        .drop("field")
    )
    ranked_df = top_df.unionByName(bottom_df.filter(F.col("place") > k))
    return ranked_df.join(network.stations, "station_id").select(
        "station_code",
        "driver_id",
        _cohort_label(F.col("place") <= k, k).alias("cohort"),
        "place",
        F.col("first_attempts").alias("attempts"),
        "success_pct",
    )


def _eligible_drivers(network: Network, min_attempts: int) -> DataFrame:
    """Return `success_pct` per station and known driver with enough first attempts there."""
    counts_df = sum_by(
        get_route_counts(network, SUCCESS_COUNTS),
        ["station_id", "driver_id"],
        SUCCESS_COUNTS,
    )
    counts_df = counts_df.filter(F.col("first_attempts") >= min_attempts)
    drivers_df = hint_merge_unless_small(network.drivers)
    return counts_df.join(drivers_df, "driver_id").withColumn(
        "success_pct", rules.success_pct()
    )


def _cohort_label(is_top: Column, k: int) -> Column:
    return F.when(is_top, f"top {k}").otherwise(f"bottom {k}")
