"""Route-level efficiency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import approx_quantiles_by
from parcelscope.operators.ordering import with_percentile
from parcelscope.plans.counts import SUCCESS_COUNTS, VOLUME_COUNTS, get_all_route_counts


def route_efficiency(network: Network) -> DataFrame:
    """Return the package count, stops per hour, overrun and first-attempt success of each route.

    `overrun_percentile` is the percentage of the station's routes with an equal or lower overrun.
    """
    overrun = F.when(rules.has_durations(), rules.overrun_pct()).alias("overrun_pct")
    route_overruns = with_percentile(
        network.routes.select("route_id", "station_id", overrun),
        by=["station_id"],
        value="overrun_pct",
        row_id="route_id",
        name="overrun_percentile",
    )
    duration_min = F.col("actual_duration_min")
    routes = get_all_route_counts(network, VOLUME_COUNTS + SUCCESS_COUNTS)
    return routes.join(route_overruns.drop("station_id"), "route_id").select(
        "route_id",
        "station_id",
        "packages",
        F.when(duration_min > 0, F.col("planned_stops") * 60.0 / duration_min).alias(
            "stops_per_hour"
        ),
        "overrun_pct",
        "overrun_percentile",
        pct("delivered", "first_attempts").alias("success_pct"),
    )


def approx_overrun_quantiles(network: Network, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 route overrun percentage per station."""
    routes = network.routes.filter(rules.has_durations())
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    overrun = rules.overrun_pct()
    station_quantiles = approx_quantiles_by(
        routes, ["station_id"], overrun, quantiles, "routes", rank_error
    )
    return station_quantiles.join(network.stations, "station_id").select(
        "station_code", "routes", *quantiles
    )
