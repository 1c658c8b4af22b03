"""Nightly pipeline: merge the raw feeds, run data quality checks and report station totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.analyses.stations.scorecard import station_totals
from parcelscope.jobs.merge import apply_feeds
from parcelscope.jobs.reports import audit_quality
from parcelscope.jobs.sections import SECTION_COUNTS
from parcelscope.plans.counts import WORKLOAD_COUNTS, precompute_counts
from parcelscope.sources.feeds import read_feeds
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network
from parcelscope.workspace import run_concurrently


def nightly_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feeds to copies of the tables, audit the copies and return totals per station.

    The output directory contains the five updated tables, ready for downstream queries, along with
    the rejected records, `data_quality_report` and `station_totals`.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    updated = apply_feeds(
        read_network(spark, data_dir), read_feeds(spark, data_dir), output
    )
    updated = precompute_counts(updated, SECTION_COUNTS["quality"] + WORKLOAD_COUNTS)
    _, totals = run_concurrently(
        spark,
        lambda: output.save("data_quality_report", audit_quality(updated, output)),
        lambda: output.save("station_totals", station_totals(updated)),
    )
    return totals
