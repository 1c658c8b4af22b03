"""Pre-dispatch features, labels and the train/holdout split shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import is_weekday
from parcelscope.network import Network
from parcelscope.operators.joins import lookup
from parcelscope.plans.attempts import get_first_attempt_outcomes, join_packages
from parcelscope.plans.facts import get_routes_with_station, with_hire_date
from parcelscope.plans.volume import get_daily_volume

HOLDOUT_DAYS = 14


def get_holdout_start(network: Network, days: int = HOLDOUT_DAYS) -> Column:
    """Return the start of the `days`-day period ending on the latest route date, as a literal.

    The result is null if no route has a date, so comparisons against it match no rows.
    """
    max_epoch_day = network.routes.agg(F.unix_date(F.max("route_date"))).first()[0]
    return F.date_from_unix_date(F.lit(max_epoch_day).cast("int") + 1 - days)


def build_route_features(network: Network) -> DataFrame:
    """Return dated routes with the flags `overloaded`, `rookie`, `urban` and `weekday`.

    Flags that depend on a missing station or hire date default to false, and `fully_known` is
    false for those routes.
    """
    routes_df = with_hire_date(get_routes_with_station(network), network)
    volumes_df = get_daily_volume(network).withColumnRenamed("packages", "day_volume")
    routes_df = lookup(
        routes_df.filter(F.isnotnull("route_date")),
        volumes_df,
        ["station_id", "route_date"],
        spread_by="route_id",
        how="left",
        like=network.routes,
    )
    flags = {
        "overloaded": F.col("day_volume") >= F.col("daily_capacity"),
        "rookie": rules.is_rookie(),
        "urban": F.col("zone_type") == "urban",
        "weekday": is_weekday("route_date"),
        "fully_known": F.isnotnull("daily_capacity") & F.isnotnull("hire_date"),
    }
    return routes_df.withColumns(
        {name: flag.eqNullSafe(True) for name, flag in flags.items()}
    )


def label_packages(network: Network, how: str = "inner") -> DataFrame:
    """Return packages with a `same_day` flag and `failed` label; 'left' keeps unattempted ones."""
    packages_df = join_packages(get_first_attempt_outcomes(network), network, how)
    return packages_df.withColumn("same_day", F.col("service_type") == "prime_same_day")
