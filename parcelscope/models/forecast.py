"""Forecast each station's daily volume for the coming weeks.

Log volume is modelled as a level, a trend and weekly seasonality, fitted by weighted least squares
that favours recent weeks. Each station's trend and seasonality are shrunk towards the network-wide
estimates, which stabilises stations with a short or noisy history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import coalesce_zero
from parcelscope.models.features import HOLDOUT_DAYS, get_holdout_start
from parcelscope.network import Network
from parcelscope.operators.aggregates import global_aggregate
from parcelscope.plans.volume import get_station_daily_volume
from parcelscope.workspace import materialize

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_WEEKS = 4
# Prior strengths at which a station's trend or seasonality gets the same weight as the network's.
_TREND_PRIOR = 60
_PATTERN_PRIOR = 15
# Maximum absolute trend to extrapolate, in log volume per week.
_MAX_TREND = 0.1


def volume_forecast(
    network: Network, holdout_days: int = HOLDOUT_DAYS, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` from the start of the holdout period, training only on earlier days.

    `actual_packages` is populated on holdout days for evaluation. With `holdout_days=0`, all
    history is used and the forecast starts on the day after the latest route.
    """
    holdout_start = get_holdout_start(network, holdout_days)
    day_offset = F.datediff("route_date", holdout_start).alias("day")
    volumes_df = get_station_daily_volume(network).select(
        "station_id", "station_code", day_offset, "packages"
    )
    volumes_df = materialize(volumes_df)
    weekday_trends_df = materialize(
        _fit_weekday_trends(volumes_df.filter(F.col("day") < 0))
    )
    # Safe to broadcast: at most seven rows, one per day of the week.
    seasonality_df = F.broadcast(_compute_weekly_seasonality(weekday_trends_df))

    joined_df = weekday_trends_df.join(seasonality_df, "weekday")
    stations_df = joined_df.groupBy("station_id", "station_code").agg(
        _weighted_mean(F.col("own_level") - F.col("usual_offset")).alias("level"),
        F.max("trend").alias("trend"),
        F.min("first_day").alias("opened"),
        F.max("last_day").alias("last_active"),
    )
    station_weekdays_df = weekday_trends_df.select(
        "station_id", "weekday", "own_level", "weight", "last_day", "recent_days"
    )
    calendar_df = (
        stations_df.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("weekday", F.pmod("day", F.lit(7)))
        .join(seasonality_df, "weekday", "left")
        .join(station_weekdays_df, ["station_id", "weekday"], "left")
        .join(volumes_df.drop("station_code"), ["station_id", "day"], "left")
    )
    baseline = F.col("level") + F.col("usual_offset")
    station_weight = F.col("weight") / (F.col("weight") + _PATTERN_PRIOR)
    log_volume = (
        baseline
        + coalesce_zero(station_weight * (F.col("own_level") - baseline))
        + F.col("trend") * _day_in_weeks()
    )
    return calendar_df.select(
        "station_code",
        F.date_add(holdout_start, "day").alias("forecast_date"),
        F.when(F.col("day") < holdout_days, coalesce_zero("packages")).alias(
            "actual_packages"
        ),
        F.when(_is_working_day(), F.exp(log_volume))
        .otherwise(0.0)
        .alias("forecast_packages"),
    )


def _fit_weekday_trends(history_df: DataFrame) -> DataFrame:
    """Fit a `trend` per station and a day-0 intercept, `own_level`, per station and weekday."""
    station_window = Window.partitionBy("station_id")
    age_weeks = (F.max("day").over(station_window) - F.col("day")) / 7
    weighted_df = history_df.withColumn(
        "weight", F.pow(0.5, age_weeks / _HALF_LIFE_WEEKS)
    )
    weekday = F.pmod("day", F.lit(7)).alias("weekday")
    weeks = _day_in_weeks()
    log_volume = F.log("packages")
    mean_weeks = _weighted_mean(weeks)
    mean_log_volume = _weighted_mean(log_volume)
    moments_df = weighted_df.groupBy("station_id", "station_code", weekday).agg(
        F.count_if(F.col("day") >= -4 * 7).alias("recent_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("weight").alias("weight"),
        mean_weeks.alias("mean_weeks"),
        mean_log_volume.alias("mean_size"),
        (F.sum("weight") * (_weighted_mean(weeks * weeks) - mean_weeks**2)).alias(
            "spread"
        ),
        (
            F.sum("weight")
            * (_weighted_mean(weeks * log_volume) - mean_weeks * mean_log_volume)
        ).alias("rise"),
    )
    network_trend = global_aggregate(
        moments_df, F.sum("rise") / (F.sum("spread") + _TREND_PRIOR)
    )
    trend = (
        F.sum("rise").over(station_window) + _TREND_PRIOR * F.col("usual_trend")
    ) / (F.sum("spread").over(station_window) + _TREND_PRIOR)
    return (
        moments_df.withColumn("usual_trend", network_trend)
        .withColumn(
            "trend", F.least(F.greatest(trend, F.lit(-_MAX_TREND)), F.lit(_MAX_TREND))
        )
        .withColumn(
            "own_level", F.col("mean_size") - F.col("trend") * F.col("mean_weeks")
        )
    )


def _compute_weekly_seasonality(weekday_trends_df: DataFrame) -> DataFrame:
    """Return each weekday's mean offset from the station level and whether most stations work it."""
    station_level = F.avg("own_level").over(Window.partitionBy("station_id"))
    offsets_df = weekday_trends_df.withColumn(
        "offset", F.col("own_level") - station_level
    )
    seasonality_df = offsets_df.groupBy("weekday").agg(
        _weighted_mean(F.col("offset")).alias("usual_offset"),
        F.count("*").alias("working"),
    )
    usually_worked = 2 * F.col("working") > global_aggregate(
        weekday_trends_df, F.count_distinct("station_id")
    )
    return seasonality_df.select(
        "weekday", "usual_offset", usually_worked.alias("usually_worked")
    )


def _is_working_day() -> Column:
    """Return whether a station is expected to operate on a given day of the week.

    True if it operated on that day last week. A day missed only once counts as a holiday if the
    station has been active since, and as a closure otherwise. If the station opened too recently
    to have data for that day, fall back to the majority of stations.
    """
    same_day_last_week = F.col("weekday") - 7
    was_holiday = (F.col("recent_days") >= 3) & (
        F.col("last_active") > same_day_last_week
    )
    is_open_by_default = (F.col("opened") > same_day_last_week) & F.col(
        "usually_worked"
    )
    return (F.col("last_day") == same_day_last_week) | was_holiday | is_open_by_default


def _day_in_weeks() -> Column:
    return F.col("day") / 7


def _weighted_mean(value: Column) -> Column:
    return F.try_divide(F.sum(value * F.col("weight")), F.sum("weight"))
