"""Data marts for dashboards and downstream analysis. Each run overwrites the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.analyses.kpis import punctuality, reach
from parcelscope.analyses.stations import scorecard
from parcelscope.plans.facts import attempt_facts
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network


def build_attempt_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save attempts joined to package, route, station and driver, partitioned by route date."""
    output = OutputFolder(spark, output_dir, data_dir)
    facts = attempt_facts(read_network(spark, data_dir))
    return output.save_by_day(
        "attempt_facts", facts, "route_date", then_by="attempt_id"
    )


def station_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily station volume, utilization, success rate and minutes, partitioned by date."""
    output = OutputFolder(spark, output_dir, data_dir)
    daily_kpis = scorecard.station_daily_kpis(read_network(spark, data_dir))
    return output.save_by_day(
        "station_daily_kpis", daily_kpis, "route_date", then_by="station_code"
    )


def package_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one row per package summarizing its attempts, delivery, lateness and last failure."""
    outcomes = punctuality.package_outcomes(read_network(spark, data_dir))
    return OutputFolder(spark, output_dir, data_dir).save("package_outcomes", outcomes)


def approx_attempted_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily cardinality sketches and use them to estimate distinct packages per period."""
    sketches = reach.daily_package_sketches(read_network(spark, data_dir))
    saved = OutputFolder(spark, output_dir, data_dir).save(
        "daily_package_sketches", sketches
    )
    return reach.estimate_distinct_packages(saved)
