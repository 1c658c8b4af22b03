"""Cost and recovery rate of second delivery attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import seconds_between
from parcelscope.functions.numbers import pct, rounded_pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import count_by_conditions, global_aggregate
from parcelscope.operators.ordering import exact_median
from parcelscope.plans.attempts import aggregate_by_package
from parcelscope.plans.counts import get_station_counts
from parcelscope.workspace import materialize


def reattempt_cost(
    network: Network, unit_cost: float = rules.REATTEMPT_COST_EUR
) -> DataFrame:
    """Return each station's second attempts, of any outcome, and their cost, highest first."""
    cost = rules.reattempt_cost_eur("second_attempts", unit_cost).alias(
        "est_reattempt_cost_eur"
    )
    stations_df = get_station_counts(network, ["second_attempts"])
    costs_df = stations_df.select("station_code", "second_attempts", cost)
    return costs_df.orderBy(F.desc("second_attempts"), "station_code")


def reattempt_cost_share(
    network: Network, unit_cost: float = rules.REATTEMPT_COST_EUR
) -> DataFrame:
    """Compare each station's reattempt cost with the network total, summed before rounding."""
    stations_df = get_station_counts(network, ["second_attempts"])
    stations_df = stations_df.withColumn(
        "in_network", global_aggregate(stations_df, F.sum("second_attempts"))
    )
    return stations_df.select(
        "station_code",
        rules.reattempt_cost_eur("second_attempts", unit_cost).alias(
            "est_reattempt_cost_eur"
        ),
        rules.reattempt_cost_eur("in_network", unit_cost).alias("network_cost_eur"),
        rounded_pct("second_attempts", "in_network", 1).alias("pct_of_network_cost"),
    )


def reattempt_recovery(network: Network) -> DataFrame:
    """Compute the second-attempt recovery rate and median wait per first-attempt failure reason.

    Attempts are deduplicated by package and attempt number, keeping the earliest timestamped row.
    The median is exact.
    """
    failed_df = materialize(_failed_packages(network))
    conditions = {
        "failed_packages": F.lit(True),
        "reattempted": F.isnotnull("wait_seconds"),
        "recovered": F.col("recovered"),
    }
    reason_counts_df = count_by_conditions(failed_df, conditions, ["failure_reason"])
    median_waits_df = exact_median(failed_df, ["failure_reason"], "wait_seconds").toDF(
        "reason", "median"
    )
    join_condition = F.col("failure_reason").eqNullSafe(F.col("reason"))
    return reason_counts_df.join(median_waits_df, join_condition, "left").select(
        "failure_reason",
        *conditions,
        pct("recovered", "reattempted").alias("recovery_pct"),
        (F.col("median").cast("double") / 3600).alias("median_wait_hours"),
    )


def _failed_packages(network: Network) -> DataFrame:
    """Return one row per package whose first attempt failed, with any second-attempt outcome."""

    def get_earliest_attempt(condition: Column) -> Column:
        attempt = F.struct("attempt_time", "attempt_id", "status", "failure_reason")
        return F.min(F.when(condition, attempt))

    is_first = rules.is_first_attempt()
    is_second = rules.is_second_attempt()
    packages_df = aggregate_by_package(
        network,
        get_earliest_attempt(is_first).alias("first"),
        get_earliest_attempt(is_second).alias("second"),
        where=rules.has_attempt_time() & (is_first | is_second),
    )
    return packages_df.filter(F.col("first.status") == "failed").select(
        "first.failure_reason",
        seconds_between("first.attempt_time", "second.attempt_time").alias(
            "wait_seconds"
        ),
        (F.col("second.status") == "delivered").alias("recovered"),
    )
