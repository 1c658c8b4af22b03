"""Check relational operators against plain Python, using the query plans chosen for large data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import joins, ordering, series, versions
from parcelscope.operators.rates import Factor, fit_rates
from tests.support import disable_broadcast_and_coalescing, frame, rows, unordered


@pytest.fixture(autouse=True)
def large(spark):
    with disable_broadcast_and_coalescing(spark):
        yield


@pytest.fixture
def scores():
    """Return (id, team, score) rows with a skewed team key, null teams and scores, and ties."""
    rng = random.Random(0)
    teams = ["big"] * 6 + ["small", None]
    values = [None, *[7] * 15, *range(30)]
    return [(index, rng.choice(teams), rng.choice(values)) for index in range(500)]


@pytest.fixture
def scored(spark, scores):
    return frame(spark, "id long, team string, score long", scores)


def get_team_scores(scores, team):
    return [
        score for _, row_team, score in scores if row_team == team and score is not None
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    key = F.expr("CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END")
    fact_df = spark.range(9_000).select("id", key.alias("key"))
    dim_df = spark.range(8_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("x")
    )
    joined_df = joins.lookup(fact_df, dim_df, ["key"], spread_by="id", how=how)

    assert unordered(rows(joined_df)) == unordered(
        rows(fact_df.join(dim_df, "key", how))
    )
    partition_sizes = Counter(rows(joined_df, F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_lookup_preserves_hot_key_rows_when_key_types_differ(spark):
    fact_df = spark.range(1_000).withColumn("key", F.lit(5).cast("int"))
    assert (
        joins.lookup(fact_df, spark.range(9).toDF("key"), ["key"], "id").count()
        == 1_000
    )


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert joins.find_hot_keys(spark.range(1_000), F.col("id"), 8) == {}
    assert joins.find_hot_keys(spark.range(0), F.col("id"), 8) == {}


def test_lookup_rejects_join_types_that_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError):
        joins.lookup(spark.range(1), spark.range(1), ["id"], "id", how="full")


def test_running_totals_carry_across_range_partitions(scored, scores):
    weights = {"sum": F.coalesce("score", F.lit(0)), "n": F.lit(1)}
    totals_df = ordering.with_running_totals(scored, ["team"], [F.desc("id")], weights)
    sums, counts, expected = Counter(), Counter(), []
    for index, team, score in reversed(scores):
        sums[team] += score or 0
        counts[team] += 1
        expected.append(
            (index, sums[team], counts[team], sum(get_team_scores(scores, team)))
        )
    assert sorted(rows(totals_df, "id", "sum", "n", "sum_total")) == sorted(expected)


def test_rank_counts_exclude_ties_and_rank_nulls_lowest(scored, scores):
    scores_by_team = defaultdict(list)
    for _, team, score in scores:
        scores_by_team[team].append(-1 if score is None else score)
    ranked = rows(
        ordering.with_rank_counts(scored, ["team"], "score"),
        "team",
        "score",
        "above",
        "below",
    )
    assert len(ranked) == len(scores)
    for team, score, above, below in ranked:
        value = -1 if score is None else score
        assert above == sum(other > value for other in scores_by_team[team])
        assert below == sum(other < value for other in scores_by_team[team])


def test_percentiles_include_ties(scored, scores):
    non_null_team_df = scored.filter(F.isnotnull("team"))
    ranked_df = ordering.with_percentile(
        non_null_team_df, ["team"], "score", "id", "percentile"
    )
    for team, score, percentile in rows(ranked_df, "team", "score", "percentile"):
        values = get_team_scores(scores, team)
        expected = (
            None
            if score is None
            else 100 * sum(x <= score for x in values) / len(values)
        )
        assert percentile == expected


def test_medians_are_exact_for_odd_and_even_counts(spark):
    rng = random.Random(1)
    teams = {
        size: rng.choices(range(9), k=size) for size in (1, 2, 3, 4, 5, 6, 200, 201)
    }
    data = [
        (team, value) for team, values in teams.items() for value in (*values, None)
    ]
    medians_df = ordering.exact_median(
        frame(spark, "team long, x long", data), ["team"], "x"
    )
    assert dict(rows(medians_df)) == {
        team: statistics.median(x) for team, x in teams.items()
    }


def test_running_sum_clamps_at_zero_without_carrying_deficit(spark):
    df = frame(spark, "day long, change long", enumerate([-5, 3, 4, -2, -9, 1]))
    stock_df = series.with_clamped_running_sum(
        df, [], "day", F.col("change"), "stock"
    ).orderBy("day")
    assert rows(stock_df, "stock") == [(0,), (3,), (7,), (5,), (0,), (1,)]


def test_latest_by_key_returns_entire_latest_row(spark):
    data = [
        (1, 1, "old"),
        (1, 3, None),
        (1, 3, None),
        (1, 2, "between"),
        (2, 0, "only"),
    ]
    latest_df = versions.get_latest_by_key(
        frame(spark, "key long, v long, x string", data), ["key"], "v"
    )
    assert sorted(rows(latest_df)) == [(1, 3, None), (2, 0, "only")]


def test_rate_model_shrinks_only_sparse_categories_towards_mean(spark):
    history = [("high", 3_000, 10_000), ("low", 1_000, 10_000), ("rare", 1, 1)]
    history = frame(spark, "kind string, outcome long, exposure long", history)
    model = fit_rates(history, [Factor(("kind",), prior=5)], default_rate=0.5)
    categories_df = frame(spark, "kind string", zip(["high", "low", "rare", "unseen"]))
    rates = dict(rows(model.predict(categories_df, F.lit(1.0), "rate", row_id="kind")))
    assert rates == pytest.approx(
        {"high": 0.3, "low": 0.1, "rare": 0.23, "unseen": 0.2}, abs=0.002
    )
