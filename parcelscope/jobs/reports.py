"""One job per section of the standard analysis. Each saves its results and returns a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.analyses.capacity.growth import capacity_outlook
from parcelscope.analyses.drivers.leaderboards import success_by_cohort
from parcelscope.analyses.failures.timing import failures_by_weekday
from parcelscope.analyses.stations.scorecard import station_overview
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.jobs.sections import SECTION_COUNTS, save_section
from parcelscope.network import Network
from parcelscope.operators.aggregates import global_aggregate, union_all
from parcelscope.plans.counts import precompute_counts
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network


def audit_quality(network: Network, output: OutputFolder) -> DataFrame:
    """Save the five audits and return ten checks, each with a `value` and a `passed` flag.

    Row count checks pass if the table is non-empty. All other checks pass if there are no violations.
    """
    saved = save_section(network, output, "quality")
    row_count_checks = saved.pop("table_row_counts").select(
        F.concat(F.lit("rows_"), "table_name").alias("check_name"),
        F.col("rows").alias("value"),
        (F.col("rows") > 0).alias("passed"),
    )
    duplicates = saved.pop("duplicate_attempts").agg(
        F.count("*").alias("duplicate_attempts")
    )
    violations = union_all(
        counts.unpivot([], counts.columns, "check_name", "value")
        for counts in (*saved.values(), duplicates)
    )
    return row_count_checks.unionByName(
        violations.fillna(0).withColumn("passed", F.col("value") == 0)
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the KPI input tables. Failed checks are reported, not raised."""
    return audit_quality(
        read_network(spark, data_dir), OutputFolder(spark, output_dir, data_dir)
    )


def network_kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the four network KPIs and return their headline values in a single row."""
    network = read_network(spark, data_dir)
    output = OutputFolder(spark, output_dir, data_dir)
    saved = save_section(network, output, "network")
    kpis = {
        "first_attempt_success_pct": saved["first_attempt_success"],
        "on_time_pct": saved["on_time_delivery"],
        "undelivered_pct": saved["undelivered_rate"],
    }
    routed_total = saved["weekly_volume"].agg(
        coalesce_zero(F.sum("packages")).alias("routed_packages")
    )
    rates = (
        global_aggregate(result, F.max(name)).alias(name)
        for name, result in kpis.items()
    )
    return routed_total.select(*rates, "routed_packages")


def station_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the scorecard and capacity utilization, and return an overview flagging hot stations."""
    output = OutputFolder(spark, output_dir, data_dir)
    network = precompute_counts(
        read_network(spark, data_dir), SECTION_COUNTS["stations"]
    )
    save_section(network, output, "stations")
    return station_overview(network)


def failure_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save first-attempt failures by reason, zone and weekday, along with the reattempt cost.

    Returns a summary with one value per label. In the summary, attempts without a timestamp have
    no weekday label.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    network = precompute_counts(
        read_network(spark, data_dir), SECTION_COUNTS["failures"], with_kinds=True
    )
    saved = save_section(network, output, "failures")
    weekday_failures = failures_by_weekday(network, untimed_label=None)
    metrics = {
        "reason": saved["failure_reasons"].select("failure_reason", "failures"),
        "zone": saved["failures_by_zone"].select("zone_type", "total_failures"),
        "weekday": weekday_failures.select("weekday", "failure_rate_pct"),
        "cost": saved["reattempt_cost"].select(
            "station_code", "est_reattempt_cost_eur"
        ),
    }
    return union_all(
        df.toDF("label", "value").select(
            F.lit(section).alias("section"), "label", F.col("value").cast("double")
        )
        for section, df in metrics.items()
    )


def driver_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save success by tenure and the leaderboards, and return success rates by bucket and cohort."""
    output = OutputFolder(spark, output_dir, data_dir)
    network = precompute_counts(
        read_network(spark, data_dir), SECTION_COUNTS["drivers"]
    )
    saved = save_section(network, output, "drivers")
    segments = (saved["success_by_tenure"], success_by_cohort(network))
    return union_all(
        df.toDF("segment", "first_attempts", "success_pct") for df in segments
    )


def capacity_planning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save weekly growth and capacity runway, and summarize how much of the network is at capacity."""
    output = OutputFolder(spark, output_dir, data_dir)
    network = precompute_counts(
        read_network(spark, data_dir), SECTION_COUNTS["capacity"]
    )
    save_section(network, output, "capacity")
    return capacity_outlook(network)
