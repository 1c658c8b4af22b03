"""Row-level enrichment for results that cannot be computed from additive counts.

Each step is a skew-safe `lookup`. Parent tables are joined first, starting from the smallest, so
that the largest table is joined only once and hot-key detection always runs on a plain table
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelscope.functions.rules import tenure_days
from parcelscope.network import Network
from parcelscope.operators.joins import lookup
from parcelscope.schema import ATTEMPTS


def with_hire_date(routes: DataFrame, network: Network) -> DataFrame:
    """Add the driver's `hire_date` to each route, or null if the driver is unknown."""
    hire_dates = network.drivers.select("driver_id", "hire_date")
    return lookup(
        routes, hire_dates, ["driver_id"], "route_id", "left", like=network.routes
    )


def with_route(packages: DataFrame, network: Network) -> DataFrame:
    """Inner-join packages to routes, adding `station_id`, `driver_id` and `route_date`."""
    routes = network.routes.select("route_id", "station_id", "driver_id", "route_date")
    return lookup(packages, routes, ["route_id"], "package_id", like=network.packages)


def get_routes_with_station(network: Network) -> DataFrame:
    """Return routes with their station's columns, which are null if the station is unknown."""
    return lookup(network.routes, network.stations, ["station_id"], "route_id", "left")


def attempt_facts(network: Network) -> DataFrame:
    """Return every attempt with its package, route, station and driver tenure; null if unmatched."""
    route_columns = [
        "station_id",
        "driver_id",
        "route_date",
        "station_code",
        "zone_type",
    ]
    routes = with_hire_date(get_routes_with_station(network), network).select(
        "route_id", *route_columns, tenure_days().cast("long").alias("tenure_days")
    )
    package_columns = ["route_id", "service_type", "promised_date"]
    packages = network.packages.select("package_id", *package_columns)
    packages = lookup(packages, routes, ["route_id"], "package_id", "left")
    facts = lookup(network.attempts, packages, ["package_id"], "attempt_id", "left")
    return facts.select(
        *ATTEMPTS.columns, *package_columns, *route_columns, "tenure_days"
    )
