"""Volume growth and capacity runway per station.

Weeks without packages are skipped and partial weeks are not scaled. The year boundary splits a
week in two, which appears as a drop followed by a rise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import numbers
from parcelscope.functions.rules import HOT_PCT, RECENT_DAYS, load_band
from parcelscope.network import Network
from parcelscope.plans import volume


def weekly_growth(network: Network) -> DataFrame:
    """Return each station's mean week-over-week growth in percent, highest first.

    Weekly values are rounded to two decimals, as reported, before averaging, so the last digit
    can differ from the growth in `capacity_runway`.
    """
    weekly_df = volume.get_station_weekly_volume(network).filter(
        F.isnotnull("previous")
    )
    wow_change = F.col("packages") - F.col("previous")
    basis_points = numbers.decimal_ratio(wow_change, "previous", 4) * 10_000
    avg_growth_pct = numbers.rounded_ratio(F.sum(basis_points), F.count("*") * 100, 2)
    return (
        weekly_df.groupBy("station_id")
        .agg(avg_growth_pct.alias("avg_wow_growth_pct"))
        .join(network.stations, "station_id")
        .select("station_code", "avg_wow_growth_pct")
        .orderBy(F.desc("avg_wow_growth_pct"), "station_code")
    )


def station_weekly_trend(network: Network, smoothing_weeks: int = 4) -> DataFrame:
    """Return each station's weekly volume with week-over-week growth and a moving average."""
    station_window = Window.partitionBy("station_id").orderBy("year_week")
    rolling_window = station_window.rowsBetween(1 - smoothing_weeks, 0)
    weekly_df = volume.get_station_weekly_volume(network).withColumn(
        "moving_avg", F.avg("packages").over(rolling_window)
    )
    wow_change = F.col("packages") - F.col("previous")
    return weekly_df.join(network.stations, "station_id").select(
        "station_code",
        "year_week",
        "packages",
        F.col("previous").alias("previous_packages"),
        numbers.rounded_pct(wow_change, "previous", 2).alias("wow_growth_pct"),
        "moving_avg",
    )


def capacity_runway(network: Network, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Estimate the whole weeks until each station reaches capacity at its mean growth rate.

    0 means now or within a week, and null means never. Results are sorted ascending, nulls first.
    Stations with fewer than two weeks of volume have no trend and are excluded.
    """
    growth = F.col("growth")
    weeks_until_capacity = numbers.periods_until(
        F.col("recent_mean"), F.col("daily_capacity"), growth
    )
    stations_df = volume.get_volume_trend(network, recent_days).filter(
        growth.isNotNull()
    )
    return stations_df.select(
        "station_code",
        "daily_capacity",
        numbers.rounded_ratio("recent_total", "recent_periods", 0).alias(
            "current_avg_daily"
        ),
        volume.current_utilization_pct().alias("current_utilization_pct"),
        numbers.round_float(growth * 100, 2).alias("avg_weekly_growth_pct"),
        weeks_until_capacity.alias("weeks_until_capacity"),
    ).orderBy("weeks_until_capacity", "station_code")


def capacity_status(
    network: Network, hot_pct: float = HOT_PCT, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Classify each station as 'over', 'hot' or 'ok' based on its unrounded current volume."""
    return volume.get_current_volume(network, recent_days).select(
        "station_code",
        volume.current_utilization_pct().alias("current_utilization_pct"),
        load_band("recent_total", volume.recent_capacity(), hot_pct).alias("status"),
    )


def capacity_outlook(network: Network, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Aggregate station count, capacity and current volume by outlook category."""
    outlook = (
        F.when(F.isnull("growth"), "too_new")
        .when(F.col("recent_total") >= volume.recent_capacity(), "full")
        .when(F.col("growth") <= numbers.GROWTH_EPSILON, "no_breach")
        .otherwise("filling")
    )
    stations_df = volume.get_volume_trend(network, recent_days)
    return stations_df.groupBy(outlook.alias("outlook")).agg(
        F.count("*").alias("stations"),
        F.sum("daily_capacity").alias("total_capacity"),
        F.sum("recent_mean").alias("total_current_daily"),
    )


def capacity_scenarios(
    network: Network,
    weekly_growth_pcts: Sequence[int] = (1, 2, 5),
    weeks_ahead: Sequence[int] = (4, 12, 52),
    hot_pct: float = HOT_PCT,
) -> DataFrame:
    """Compute the capacity each station needs to stay within `hot_pct`, by growth and horizon."""
    scenarios_df = volume.get_current_volume(network)
    for col_name, values in (
        ("weekly_growth_pct", weekly_growth_pcts),
        ("weeks_ahead", weeks_ahead),
    ):
        scenarios_df = scenarios_df.withColumn(
            col_name, F.explode(F.lit(list(values)).cast("array<long>"))
        )
    projected_daily = F.col("recent_mean") * F.pow(
        1 + F.col("weekly_growth_pct") / 100, "weeks_ahead"
    )
    return scenarios_df.select(
        "station_code",
        "weekly_growth_pct",
        "weeks_ahead",
        projected_daily.alias("projected_daily"),
        numbers.pct(projected_daily, "daily_capacity").alias(
            "projected_utilization_pct"
        ),
        (projected_daily / (hot_pct / 100)).alias("required_capacity"),
    )
