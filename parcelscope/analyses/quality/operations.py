"""Business rule checks on attempts and routes. Each returns the violating ids with a `rule_name`.

A rule is not violated when a timestamp, date or parent row that it depends on is missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of
from parcelscope.network import Network
from parcelscope.operators.aggregates import union_all
from parcelscope.operators.joins import lookup
from parcelscope.plans.attempts import aggregate_by_package
from parcelscope.plans.facts import with_hire_date, with_route

_DRIVER_DAY_STATION_KEY = ("driver_id", "route_date", "station_id")


def attempt_sequence_audit(network: Network) -> DataFrame:
    """Return the packages whose attempts violate the expected sequence.

    The first attempt should be on the route date, any second attempt on the following day, and no
    attempt should follow a delivery.
    """
    is_first = rules.is_first_attempt()
    is_second = rules.is_second_attempt()
    package_summaries = aggregate_by_package(
        network,
        (F.bool_or(is_second) & ~F.bool_or(is_first)).alias("starts_with_retry"),
        day_of(rules.earliest_time(is_first)).alias("first_date"),
        day_of(rules.earliest_time(is_second)).alias("second_date"),
        rules.earliest_time(rules.is_delivered()).alias("delivered_at"),
        F.max("attempt_time").alias("last_time"),
    )
    packages_with_route = with_route(network.packages, network)
    checks = {
        "second_without_first": F.col("starts_with_retry"),
        "attempt_after_delivery": F.col("last_time") > F.col("delivered_at"),
        "second_not_next_day": F.datediff("second_date", "first_date") != 1,
        "first_off_route_date": F.col("first_date") != F.col("route_date"),
    }
    return _failed_checks(
        package_summaries.join(packages_with_route, "package_id", "left"),
        "package_id",
        checks,
    )


def route_assignment_audit(network: Network) -> DataFrame:
    """Return the routes that are double-booked, empty, or would distort tenure or overrun metrics."""
    routes = network.routes
    routes_with_packages = network.packages.select("route_id").distinct()
    booking_checks = {name: F.col(name) for name in ("repeated_tour", "two_stations")}
    route_checks = {
        "before_hire": rules.tenure_days() < 0,
        "bad_duration": ~rules.has_durations(),
    }
    check_groups = (
        (
            lookup(
                routes, _double_bookings(routes), _DRIVER_DAY_STATION_KEY, "route_id"
            ),
            booking_checks,
        ),
        (with_hire_date(routes, network), route_checks),
        (
            routes.join(routes_with_packages, "route_id", "left_anti"),
            {"no_packages": F.lit(True)},
        ),
    )
    return union_all(
        _failed_checks(df, "route_id", checks) for df, checks in check_groups
    )


def _double_bookings(routes: DataFrame) -> DataFrame:
    """Return (driver, date, station) rows for days when a driver has multiple routes in total."""
    route_counts = (
        routes.filter(F.isnotnull("route_date"))
        .groupBy(*_DRIVER_DAY_STATION_KEY)
        .count()
    )
    multi_route_days = (
        route_counts.groupBy("driver_id", "route_date")
        .agg(F.sum("count").alias("routes"), (F.count("*") > 1).alias("two_stations"))
        .filter(F.col("routes") > 1)
    )
    double_booked = route_counts.join(multi_route_days, ["driver_id", "route_date"])
    return double_booked.select(
        *_DRIVER_DAY_STATION_KEY,
        "two_stations",
        (F.col("count") > 1).alias("repeated_tour"),
    )


def _failed_checks(
    df: DataFrame, key_col: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and violated rule. A condition in `checks` is true on violation."""
    rule_names = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    return df.select(key_col, F.explode(rule_names).alias("rule_name")).filter(
        F.isnotnull("rule_name")
    )
