"""Expansion planning for stations that are approaching capacity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.analyses.capacity.territories import rezone
from parcelscope.functions import rules
from parcelscope.functions.numbers import coalesce_zero, periods_until, round_float
from parcelscope.network import Network
from parcelscope.plans.counts import WORKLOAD_COUNTS, get_station_counts
from parcelscope.plans.volume import (
    get_current_volume,
    get_daily_volume,
    get_latest_route_date,
)
from parcelscope.workspace import materialize


@dataclass(frozen=True)
class ExpansionPolicy:
    """Assumptions used for expansion planning.

    Attributes:
        horizon_weeks: Forecast horizon over which capacity must cover demand.
        target_pct: Maximum target utilization, in percent. Determines each station's shortfall,
            the spare capacity of its neighbours, and how much capacity must be added.
        max_upgrade: Maximum capacity a site can add, as a fraction of its current capacity.
        closed_after_days: Idle days after which a station counts as closed and receives no volume.
    """

    horizon_weeks: int = 12
    target_pct: int = rules.HOT_PCT
    max_upgrade: float = 0.5
    closed_after_days: int = 28


def expansion_plan(
    network: Network, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Recommend the smallest sufficient action for each station forecast to exceed its target load.

    The `shortfall` at the horizon is first allocated to neighbours that will still be within their
    own target, smallest shortfall first, without allocating spare capacity twice. The `action` is
    'rezone' if neighbours absorb all of it, 'upgrade' if expanding the site keeps the remainder
    within the target, and 'new_station' otherwise. `added_capacity` is the capacity to be built.
    Results are ordered by weeks until capacity, then by reattempt cost descending.
    """
    forecast_df = materialize(_forecast_demand(network, policy))
    rezoned_df = (
        rezone(network, forecast_df, policy.target_pct)
        .groupBy(F.col("from_station_id").alias("station_id"))
        .agg(F.sum("packages_per_day").alias("rezoned"))
    )
    attempt_counts_df = get_station_counts(network, WORKLOAD_COUNTS).select(
        "station_id", *WORKLOAD_COUNTS
    )
    capacity = rules.usable_capacity()
    load = F.col("load")
    target_load = rules.target_load(policy.target_pct)
    over_target_df = (
        forecast_df.filter(load > target_load)
        .join(rezoned_df, "station_id", "left")
        .join(attempt_counts_df, "station_id", "left")
    )
    remaining_load = load - coalesce_zero("rezoned")
    added_capacity = F.greatest(
        F.ceil(remaining_load * 100.0 / policy.target_pct) - capacity, F.lit(0)
    )
    weeks_until_capacity = periods_until(
        F.col("recent_mean"), capacity, F.col("growth")
    )
    action = (
        F.when(added_capacity == 0, "rezone")
        .when(added_capacity <= capacity * policy.max_upgrade, "upgrade")
        .otherwise("new_station")
    )
    return over_target_df.select(
        "station_id",
        "station_code",
        action.alias("action"),
        weeks_until_capacity.alias("weeks_until_capacity"),
        "daily_capacity",
        F.col("recent_mean").alias("current_daily"),
        round_float(F.col("growth") * 100, 2).alias("weekly_growth_pct"),
        load.alias("projected_daily"),
        (load - target_load).alias("shortfall"),
        coalesce_zero("rezoned").alias("rezoned_per_day"),
        added_capacity.alias("added_capacity"),
        rules.success_pct().alias("first_attempt_success_pct"),
        rules.reattempt_cost_eur(coalesce_zero("second_attempts")).alias(
            "est_reattempt_cost_eur"
        ),
    ).orderBy(
        F.asc_nulls_last("weeks_until_capacity"),
        F.desc("est_reattempt_cost_eur"),
        "station_id",
    )


def _forecast_demand(network: Network, policy: ExpansionPolicy) -> DataFrame:
    """Forecast each station's weekly `growth` and peak daily `load` within the horizon.

    Growth comes from a log-linear regression of volume, controlling for weekday. Unlike a mean of
    week-over-week changes, it is not inflated by a partial first week or the year boundary.
    """
    weekday_window = Window.partitionBy("station_id", F.weekday("route_date"))
    epoch_day = F.unix_date("route_date")
    daily_df = get_daily_volume(network).withColumn(
        "weeks", (epoch_day - F.avg(epoch_day).over(weekday_window)) / 7
    )
    slope = F.try_divide(
        F.sum(F.col("weeks") * F.log("packages")), F.sum(F.col("weeks") ** 2)
    )
    growth = F.round(F.zeroifnull(F.expm1(slope)), 12)
    trends_df = daily_df.groupBy("station_id").agg(
        growth.alias("growth"), F.max("route_date").alias("last_day")
    )
    clamped_growth = F.greatest("growth", F.lit(0.0))
    projected_load = F.ceil(
        round_float(
            F.col("recent_mean") * (1 + clamped_growth) ** policy.horizon_weeks, 6
        )
    )
    is_closed = (
        F.datediff(get_latest_route_date(network), "last_day")
        >= policy.closed_after_days
    )
    load = F.when(is_closed, rules.target_load(policy.target_pct)).otherwise(
        projected_load
    )
    stations_df = get_current_volume(network).join(trends_df, "station_id")
    return stations_df.select(
        "station_id",
        "station_code",
        "daily_capacity",
        "recent_mean",
        "growth",
        load.alias("load"),
    )
