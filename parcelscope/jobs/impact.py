"""Enforce validity and referential integrity, and measure the impact on the headline KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.analyses.kpis import headline
from parcelscope.functions import rules
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.jobs.cleaning import KEPT, attempt_verdicts
from parcelscope.network import Network
from parcelscope.operators.aggregates import union_all
from parcelscope.operators.joins import (
    lookup,
    hint_merge_unless_small,
    split_by_candidate_keys,
)
from parcelscope.plans.counts import get_station_counts, precompute_counts
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, TABLES, Table
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network, read_table, write_table
from parcelscope.workspace import Materializer, map_concurrently, materialize, scratch

# Verdict for an otherwise valid row whose parent row was removed.
PARENT_REMOVED = "parent_removed"


def network_verdicts(
    network: Network, materializer: Materializer = materialize
) -> dict[Table, DataFrame]:
    """Return routes, packages and attempts with a `verdict` column: 'kept' or the removal reason.

    A row's own validation failure takes precedence over the removal of its parent. Packages and
    attempts whose parent is known to be kept are not shuffled or materialized for the parent check.
    """
    routes = _join_parent_verdict(
        network.routes, ROUTES, network.stations, "station_id", F.lit(KEPT)
    )
    routes = _join_parent_verdict(
        routes, ROUTES, network.drivers, "driver_id", F.lit(KEPT)
    )
    verdict = (
        F.when(F.isnull("route_date"), "no_date")
        .when(F.isnull("by_station_id"), "no_station")
        .when(F.isnull("by_driver_id"), "no_driver")
        .otherwise(KEPT)
    )
    routes = materializer(routes.select(*ROUTES.columns, verdict.alias("verdict")))

    inherited_verdict = F.when(F.col("verdict") == KEPT, KEPT).otherwise(PARENT_REMOVED)
    candidates, routed_packages = split_by_candidate_keys(
        network.packages,
        materializer(_irregular_route_ids(network, routes)),
        "route_id",
    )
    candidates = materializer(
        _join_parent_verdict(
            candidates, PACKAGES, routes, "route_id", inherited_verdict
        )
    )
    packages = candidates.unionByName(
        routed_packages.withColumn("by_route_id", F.lit(KEPT))
    )
    missing_date_verdict = F.when(F.isnull("promised_date"), "no_date")
    verdict = F.coalesce(missing_date_verdict, "by_route_id", F.lit("no_route"))
    packages = packages.select(*PACKAGES.columns, verdict.alias("verdict"))

    removed_packages = materializer(
        packages.filter(F.col("verdict") != KEPT).select("package_id", "verdict")
    )
    candidates, unaffected_attempts = split_by_candidate_keys(
        attempt_verdicts(network, materializer), removed_packages, "package_id"
    )
    candidates = materializer(
        _join_parent_verdict(
            candidates, ATTEMPTS, removed_packages, "package_id", inherited_verdict
        )
    )
    attempts = candidates.unionByName(unaffected_attempts, allowMissingColumns=True)
    verdict = F.coalesce(F.nullif("verdict", F.lit(KEPT)), "by_package_id", F.lit(KEPT))
    attempts = attempts.select(*ATTEMPTS.columns, verdict.alias("verdict"))
    return {ROUTES: routes, PACKAGES: packages, ATTEMPTS: attempts}


def quality_impact_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned tables and quarantined rows, and compare seven metrics before and after.

    The output directory can itself be read as a network. `quarantine` contains the removed rows
    with their verdicts, and `quality_impact_report` contains the metrics.

    Raises:
        RuntimeError: If a table's kept and quarantined row counts do not sum to its input count.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    raw = read_network(spark, data_dir)
    with scratch(spark) as materializer:
        classified = network_verdicts(raw, materializer)

        def save_table(table: Table) -> None:
            rows = classified.get(table, raw[table].withColumn("verdict", F.lit(KEPT)))
            write_table(rows.filter(F.col("verdict") == KEPT), output.path, table)
            quarantined_df = output.save(
                f"quarantine/{table.name}", rows.filter(F.col("verdict") != KEPT)
            )
            valid_df = read_table(spark, output.path, table)
            if valid_df.count() + quarantined_df.count() != raw[table].count():
                raise RuntimeError(
                    f"Kept and quarantined rows do not add up to {table.name}"
                )

        map_concurrently(spark, save_table, TABLES)
    networks = {"raw_value": raw, "clean_value": read_network(spark, output.path)}
    raw_metrics, clean_metrics = map_concurrently(
        spark, lambda name: _compute_metrics(networks[name], name), networks
    )
    return output.save(
        "quality_impact_report", raw_metrics.join(clean_metrics, "measure")
    )


def _irregular_route_ids(network: Network, routes: DataFrame) -> DataFrame:
    """Return each package `route_id`, including null, that does not identify a unique kept route."""
    is_regular = (F.count("*") == 1) & F.bool_and(F.col("verdict") == KEPT)
    valid_ids = (
        routes.groupBy("route_id").agg(is_regular.alias("regular")).filter("regular")
    )
    referenced_ids = network.packages.select("route_id").distinct()
    return referenced_ids.join(
        hint_merge_unless_small(valid_ids), "route_id", "left_anti"
    )


def _join_parent_verdict(
    rows: DataFrame,
    table: Table,
    parents: DataFrame,
    key: str,
    inherited_verdict: Column,
) -> DataFrame:
    """Add a `by_<key>` column with the verdict inherited from the parent, or null if unmatched."""
    parent_verdicts = parents.select(key, inherited_verdict.alias(f"by_{key}"))
    return lookup(rows, parent_verdicts, [key], spread_by=table.key, how="left")


def _compute_metrics(network: Network, name: str) -> DataFrame:
    network = precompute_counts(
        network, ["delivered_packages", "on_time", "second_attempts"]
    )
    cost = rules.reattempt_cost_eur(coalesce_zero(F.sum("second_attempts")))
    metrics = {
        "routes": network.routes.groupBy().count(),
        "packages": network.packages.groupBy().count(),
        "attempts": network.attempts.groupBy().count(),
        "first_attempt_success_pct": headline.first_attempt_success(network),
        "on_time_pct": headline.on_time_delivery(network),
        "undelivered_pct": headline.undelivered_rate(network),
        "reattempt_cost_eur": get_station_counts(network, ["second_attempts"]).agg(
            cost.alias("cost")
        ),
    }
    return union_all(
        df.select(F.lit(measure), F.col(df.columns[-1]).cast("double")).toDF(
            "measure", name
        )
        for measure, df in metrics.items()
    )
