"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from parcelscope import read_network
from parcelscope.analyses.capacity.growth import capacity_runway
from parcelscope.analyses.capacity.territories import served_zips
from parcelscope.analyses.drivers.leaderboards import (
    driver_leaderboard,
    driver_leaderboard_strict,
)
from parcelscope.analyses.failures.postal_codes import zip_failure_hotspots
from parcelscope.analyses.failures.reasons import reason_zone_share
from parcelscope.analyses.failures.reattempts import (
    reattempt_cost,
    reattempt_cost_share,
)
from parcelscope.jobs.cleaning import attempt_verdicts
from parcelscope.jobs.sections import SECTION_COUNTS, SECTIONS
from parcelscope.plans.counts import precompute_counts
from parcelscope.plans.facts import attempt_facts
from parcelscope.schema import ATTEMPTS
from tests.support import disable_broadcast_and_coalescing, get_physical_plan, rows

STANDARD_ANALYSES = [analysis for section in SECTIONS.values() for analysis in section]


@pytest.fixture
def network(spark, samples):
    with disable_broadcast_and_coalescing(spark):
        yield read_network(spark, str(samples / "sf0.01"))


def test_standard_analyses_avoid_python_udfs_broadcasts_and_global_windows(network):
    forbidden_pattern = (
        r"Python|Arrow|Broadcast|Cartesian|Window .*\n.*Sort .*\n.*SinglePartition"
    )
    for analysis in STANDARD_ANALYSES:
        assert not re.search(
            forbidden_pattern, get_physical_plan(analysis(network))
        ), analysis.__name__


def test_predicate_pushdown_and_column_pruning(network):
    plan = get_physical_plan(reattempt_cost(network))
    assert "EqualTo(attempt_number,2)" in plan
    assert "ReadSchema: struct<package_id:bigint,attempt_number:bigint>" in plan
    assert "ReadSchema: struct<package_id:bigint,route_id:bigint>" in plan


@pytest.mark.parametrize(
    "analysis",
    [
        capacity_runway,
        driver_leaderboard,
        driver_leaderboard_strict,
        reattempt_cost_share,
    ],
)
def test_reused_intermediate_result_is_computed_once(network, analysis):
    result_df = analysis(network)
    result_df.collect()
    # A reused exchange is printed without its child plan, so every scan shown is actually executed.
    package_scan_pattern = r"FileScan parquet \[(package_id#\d+L,)?route_id#\d+L\]"
    assert len(re.findall(package_scan_pattern, get_physical_plan(result_df))) == 1


@pytest.mark.parametrize("analysis", [served_zips, reason_zone_share])
def test_packages_are_aggregated_before_shuffle_by_route(network, analysis):
    plan = get_physical_plan(analysis(network))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(route_id.*\n(?=(.*\n.*))", plan
    )
    package_scans = re.findall(r"FileScan.*(dest_zip|package_id.*route_id)", plan)
    assert shuffle_inputs and len(package_scans) == 1
    for subplan in shuffle_inputs:
        assert (
            "HashAggregate" in subplan.splitlines()[0]
            or "station_id" in subplan.splitlines()[1]
        )


def test_precomputed_counts_by_kind_avoid_attempts_scan(network):
    precomputed = precompute_counts(network, ["packages"], with_kinds=True)
    analysis_names = (
        "table_row_counts",
        "status_reason_violations",
        "first_attempt_success",
    )
    for analysis in STANDARD_ANALYSES:
        if analysis.__name__ in (
            *analysis_names,
            "failure_reasons",
            "failures_by_weekday",
        ):
            assert not any(
                ATTEMPTS.name in file for file in analysis(precomputed).inputFiles()
            )


def test_top_k_applies_partial_limit_before_shuffle(network):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(zip_failure_hotspots(network))
    )


def test_precomputed_counts_avoid_large_table_joins_in_standard_analyses(network):
    precomputed = precompute_counts(
        network, (name for names in SECTION_COUNTS.values() for name in names)
    )
    for analysis in STANDARD_ANALYSES:
        assert not re.search(
            r"Join \[package_id", get_physical_plan(analysis(precomputed))
        ), analysis.__name__


@pytest.mark.parametrize("enrich", [attempt_facts, attempt_verdicts])
def test_skewed_package_key_is_spread_across_partitions(network, enrich):
    hot_key = network.packages.first().package_id
    package_id = F.when(F.col("attempt_id") % 2 == 0, hot_key).otherwise(
        F.col("package_id")
    )
    skewed_network = network.replace(
        ATTEMPTS, network.attempts.withColumn("package_id", package_id)
    )
    partition_sizes = dict(
        rows(enrich(skewed_network).groupBy(F.spark_partition_id()).count())
    ).values()
    assert max(partition_sizes) < sum(partition_sizes) / 4
