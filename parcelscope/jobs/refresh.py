"""Incrementally refresh daily metrics with late-arriving and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.operators.aggregates import count_by_conditions, sum_by, union_all
from parcelscope.operators.versions import upsert
from parcelscope.plans.counts import (
    SUCCESS_COUNTS,
    VOLUME_COUNTS,
    get_attempt_conditions,
    get_package_counts,
)
from parcelscope.schema import ATTEMPTS, DATE, LONG, PACKAGES, ROUTES, make_schema
from parcelscope.sources.feeds import get_latest_typed_rows, read_feed
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.ledger import FeedLedger
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network, read_table
from parcelscope.workspace import map_concurrently, run_concurrently, scratch

STATION_DAY_KEY = ["station_id", "route_date"]


def daily_volume_table(output: OutputFolder) -> KeyedTable:
    """Return the table of `packages` per station-day maintained by `refresh_daily_volume`."""
    schema = make_schema(station_id=LONG, route_date=DATE, packages=LONG)
    return KeyedTable(output.spark, output / "daily_volume", schema, STATION_DAY_KEY)


def refresh_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily volume table from the route and package feeds.

    The first run counts the stored packages per route and per station-day. Every run then looks up
    the previous routes of changed packages, applies signed deltas to the affected route counts,
    and propagates them to the old and new station-days. Station-days whose count drops to zero are
    deleted. Returns the initial and current volume for each station-day.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    stored = read_network(spark, data_dir)
    daily_volumes = daily_volume_table(output)
    route_schema = make_schema(route_id=LONG, packages=LONG)
    route_volumes = KeyedTable(
        spark, output / "route_volume", route_schema, ["route_id"]
    )
    if not daily_volumes.has_version(0):
        route_volumes.upsert(
            0,
            sum_by(
                get_package_counts(stored, VOLUME_COUNTS), ["route_id"], VOLUME_COUNTS
            ),
        )
        daily_volumes.upsert(
            0,
            _sum_by_station_day(route_volumes.read(0).join(stored.routes, "route_id")),
        )

    # All other tables use the daily table's version, so an interrupted run is redone in full.
    version = daily_volumes.latest_version() + 1
    ledgers = {
        table: FeedLedger(output, "refresh", table) for table in (ROUTES, PACKAGES)
    }
    feeds = {table: read_feed(spark, data_dir, table) for table in ledgers}
    map_concurrently(
        spark, lambda table: ledgers[table].record(feeds[table], version), ledgers
    )
    new_routes, new_packages = (
        ledger.accepted.changes(version) for ledger in ledgers.values()
    )

    with scratch(spark) as materializer:
        old_packages = ledgers[PACKAGES].applied_for(
            stored.packages, new_packages, version - 1
        )
        route_deltas = materializer(
            _route_volume_deltas(old_packages, new_packages, new_routes)
        )
        old_counts, old_routes = run_concurrently(
            spark,
            lambda: materializer(route_volumes.read_for(version - 1, route_deltas)),
            lambda: materializer(
                ledgers[ROUTES].applied_for(stored.routes, route_deltas, version - 1)
            ),
        )
        new_counts = route_deltas.join(old_counts, "route_id", "left")
        new_counts = new_counts.withColumn(
            "packages", coalesce_zero("packages") + F.col("change")
        )
        route_volumes.upsert(version, new_counts, live=F.col("packages") > 0)

        routes = upsert(old_routes, new_routes, ["route_id"])
        additions = route_volumes.changes(version).join(routes, "route_id")
        retractions = old_counts.withColumn("packages", -F.col("packages")).join(
            old_routes, "route_id"
        )
        daily_deltas = _sum_by_station_day(additions.unionByName(retractions)).filter(
            F.col("packages") != 0
        )
        updated_days = daily_volumes.plus(
            version - 1, daily_deltas, VOLUME_COUNTS, materializer
        )
        daily_volumes.upsert(version, updated_days, live=F.col("packages") > 0)

    before = daily_volumes.read(0).withColumnRenamed("packages", "packages_before")
    after = daily_volumes.read(version).withColumnRenamed("packages", "packages_after")
    return before.join(after, STATION_DAY_KEY, "full").fillna(0)


def restated_success(attempts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return before and after counts for days whose first attempts or deliveries the feed changes.

    Both sets of counts come from a single scan of the stored attempts: every row contributes to
    the before counts, and rows that the feed does not replace also contribute to the after counts.
    """
    latest_records = get_latest_typed_rows(feed, ATTEMPTS)
    replaced_ids = latest_records.select("attempt_id", "record_id")
    stored = attempts.join(replaced_ids, "attempt_id", "left").withColumns(
        {"before": F.lit(True), "after": F.isnull("record_id")}
    )
    combined = stored.unionByName(
        latest_records.withColumns({"before": F.lit(False), "after": F.lit(True)})
    )
    conditions = {
        f"{name}_{snapshot}": condition & F.col(snapshot)
        for name, condition in get_attempt_conditions(SUCCESS_COUNTS).items()
        for snapshot in ("before", "after")
    }
    attempt_date = day_of("attempt_time").alias("attempt_date")
    return count_by_conditions(
        combined.filter(rules.is_first_attempt()), conditions, [attempt_date]
    ).filter(
        (F.col("first_attempts_before") != F.col("first_attempts_after"))
        | (F.col("delivered_before") != F.col("delivered_after"))
    )


def restate_daily_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose first-attempt metrics need restating after applying the attempt feed."""
    attempts = read_table(spark, data_dir, ATTEMPTS)
    return restated_success(attempts, read_feed(spark, data_dir, ATTEMPTS))


def _route_volume_deltas(
    old_packages: DataFrame, new_packages: DataFrame, changed_routes: DataFrame
) -> DataFrame:
    """Return the net `change` in package count for each route affected by a package or route update."""
    signed_inputs = ((old_packages, -1), (new_packages, 1), (changed_routes, 0))
    deltas = union_all(
        df.select("route_id", F.lit(sign).alias("change")) for df, sign in signed_inputs
    )
    return sum_by(deltas, ["route_id"], ["change"])


def _sum_by_station_day(routes: DataFrame) -> DataFrame:
    return sum_by(
        routes.filter(F.isnotnull("route_date")), STATION_DAY_KEY, VOLUME_COUNTS
    )
