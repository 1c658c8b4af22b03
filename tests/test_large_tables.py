"""Test limits on broadcasts, task size and shuffle volume for large tables."""

import re

import pytest
from pyspark.sql import functions as F

from parcelscope import read_network
from parcelscope.cli import discover_commands
from parcelscope.jobs.sections import SECTION_COUNTS, SECTIONS
from parcelscope.operators import joins, partitions
from parcelscope.plans.counts import precompute_counts
from parcelscope.schema import PACKAGES
from tests.awkward import build_edge_case_network
from tests.support import (
    NetworkBuilder,
    disable_broadcast_and_coalescing,
    assert_matches_sql,
    assert_same_rows,
    configured,
    get_physical_plan,
    rows,
    rows_moved,
)

ROWS_PER_TASK = 6_000
PACKAGE_LEVEL_JOBS = (
    "failures_by_service_type",
    "data_quality_report",
    "packages_without_attempts",
    "check_foreign_keys",
    "station_daily_kpis",
    "station_rankings",
    "driver_leaderboard",
    "driver_leaderboard_strict",
    "driver_report",
    "overload_effect",
    "route_efficiency",
    "station_performance_report",
    "station_scorecard",
    "success_by_tenure",
    "tenure_gap",
    "utilization_failure_correlation",
    "weekly_success_bridge",
)


@pytest.fixture
def large(spark, monkeypatch):
    """Yield a session where the sample data needs three times the configured shuffle partitions."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    with disable_broadcast_and_coalescing(spark), configured(
        spark, {"spark.sql.shuffle.partitions": "4"}
    ):
        yield spark


def test_routes_and_drivers_are_not_broadcast_despite_small_file_size(spark, samples):
    input_dir = samples / "sf0.01"
    count_names = (name for names in SECTION_COUNTS.values() for name in names)
    network = precompute_counts(read_network(spark, str(input_dir)), count_names)
    file_size = (input_dir / "routes.parquet").stat().st_size
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": str(file_size)}):
        for analysis in (
            analysis for section in SECTIONS.values() for analysis in section
        ):
            plan = get_physical_plan(analysis(network))
            assert not re.search(
                r"BroadcastHashJoin \[(route|driver)_id", plan
            ), analysis.__name__


def test_hot_and_null_keys_are_preaggregated_and_join_reuses_partitioning(large):
    key_sql = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1 END AS key"
    facts = large.range(30_000).selectExpr(key_sql)
    keys = large.range(0, 30_000, 3).toDF("key")
    counts = partitions.repartition_and_aggregate(
        facts, ["key"], [F.count("*").alias("n")], 12
    )
    assert dict(rows(counts)) == {
        **dict.fromkeys(range(0, 30_000, 3), 1),
        1: 10_000,
        None: 10_000,
    }
    with rows_moved(large) as metrics:
        assert (
            len(rows(partitions.merge_join(keys, counts, "key", "inner", 12))) == 10_000
        )
    assert metrics["shuffled"] < 20_100


@pytest.mark.parametrize("name", PACKAGE_LEVEL_JOBS)
def test_task_size_is_bounded_with_few_shuffle_partitions(large, samples, name):
    input_dir = str(samples / "sf0.01")
    with rows_moved(large) as metrics:
        assert_matches_sql(discover_commands()[name](large, input_dir), name, input_dir)
    assert 0 < metrics["per_task"] < 3 * ROWS_PER_TASK


def test_expansion_plan_is_independent_of_task_size(large, samples, monkeypatch):
    job = discover_commands()["expansion_plan"]
    input_dir = str(samples / "sf0.01")
    with rows_moved(large) as metrics:
        small_task_rows = rows(job(large, input_dir))
    assert small_task_rows and 0 < metrics["per_task"] < 3 * ROWS_PER_TASK
    monkeypatch.undo()
    assert_same_rows(small_task_rows, rows(job(large, input_dir)))


@pytest.mark.parametrize("words", [1, 1_000])
def test_key_filter_has_no_false_negatives_or_lost_rows_even_if_saturated(
    large, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = large.range(4_000).selectExpr("id", "nullif(id div 2, 0) AS key")
    keys_df = large.range(200).selectExpr("int(nullif(id, 0)) AS key")
    candidates, rest = (
        rows(part, "id") for part in joins.split_by_candidate_keys(df, keys_df, "key")
    )
    assert sorted(candidates + rest) == list(zip(range(4_000)))
    assert set(zip(range(400))) <= set(candidates) and (
        words == 1 or len(candidates) < 420
    )


def test_valid_rows_are_written_only_once(large, samples):
    name = "quality_impact_report"
    input_dir = str(samples / "sf0.01")
    network = read_network(large, input_dir)
    with rows_moved(large) as metrics:
        assert_matches_sql(discover_commands()[name](large, input_dir), name, input_dir)
    assert (
        0
        < metrics["written"]
        < 1.5 * (network.packages.count() + network.attempts.count())
    )


def test_clean_attempts_handles_edge_cases_in_large_table(large, monkeypatch, tmp_path):
    name = "clean_attempts"
    input_dir = build_edge_case_network().write(tmp_path)
    attempt_count = read_network(large, input_dir).attempts.count()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", attempt_count // 5)
    assert_matches_sql(discover_commands()[name](large, input_dir), name, input_dir)


def test_merge_does_not_shuffle_unaffected_rows(large, tmp_path):
    builder = NetworkBuilder()
    output_dir = str(tmp_path / "out")
    builder.tour(5_000)
    builder.record(PACKAGES, 1, 7)
    builder.record(PACKAGES, 2, 8, route_id=2)
    builder.record(PACKAGES, 3, 5_001)
    input_dir = builder.write(tmp_path / "in")
    with rows_moved(large) as metrics:
        assert_matches_sql(
            discover_commands()["merge_feeds"](large, input_dir, output_dir),
            "merge_feeds",
            input_dir,
        )
    assert metrics["shuffled"] < 500
    merged = rows(read_network(large, output_dir).packages, "package_id", "route_id")
    assert sorted(merged) == [(key, 2 if key == 8 else 1) for key in range(1, 5_002)]
