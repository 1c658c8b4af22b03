"""Station rankings across KPIs, and the rank correlation between utilization and failure rate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.analyses.stations.scorecard import route_averages
from parcelscope.functions import rules
from parcelscope.functions.numbers import round_float
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.ordering import with_rank_counts
from parcelscope.plans.counts import WORKLOAD_COUNTS, get_route_counts
from parcelscope.plans.volume import current_utilization_pct, get_volume_trend
from parcelscope.workspace import materialize


def station_rankings(network: Network) -> DataFrame:
    """Rank stations by utilization, growth, failure rate, overrun and retry cost (1 is highest).

    Only stations with first attempts and two weeks of volume are included. Ranks use the rounded
    values as reported. Ties share the minimum rank, and nulls tie for last.
    """
    measures = {
        "utilization_rank": current_utilization_pct(),
        "growth_rank": round_float(F.col("growth") * 100, 2),
        "failure_rank": 100 - rules.success_pct(),
        "overrun_rank": F.col("avg_route_overrun_pct"),
        "cost_rank": F.col("second_attempts"),
    }
    return _ranks(
        _rankable_stations(network).join(route_averages(network), "station_id"),
        measures,
    )


def utilization_failure_correlation(network: Network) -> DataFrame:
    """Return the correlation between the utilization and failure ranks of `station_rankings`.

    The correlation is null if there are fewer than two stations or either rank is constant.
    """
    measures = {"load": current_utilization_pct(), "failure": 100 - rules.success_pct()}
    stddev_product = F.stddev_pop("load") * F.stddev_pop("failure")
    correlation = F.try_divide(F.covar_pop("load", "failure"), stddev_product)
    return _ranks(_rankable_stations(network), measures).agg(
        F.count("*").alias("stations"),
        round_float(correlation, 4).alias("rank_correlation"),
    )


def _rankable_stations(network: Network) -> DataFrame:
    """Return the stations eligible for ranking, with their volume trend and attempt counts."""
    attempt_counts = sum_by(
        get_route_counts(network, WORKLOAD_COUNTS), ["station_id"], WORKLOAD_COUNTS
    )
    stations = get_volume_trend(network).join(attempt_counts, "station_id")
    return stations.filter(F.isnotnull("growth") & (F.col("first_attempts") > 0))


def _ranks(stations: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return one row per `station_code` with its descending rank on each measure."""
    id_cols = ["station_id", "station_code"]
    scores = stations.select(
        *id_cols, *(expr.cast("double").alias(name) for name, expr in measures.items())
    )
    scores = materialize(scores.unpivot(id_cols, list(measures), "measure", "score"))
    ranked = with_rank_counts(scores, ["measure"], "score")
    rank_exprs = (
        F.max(F.when(F.col("measure") == name, F.col("above") + 1)).alias(name)
        for name in measures
    )
    return ranked.groupBy(*id_cols).agg(*rank_exprs).drop("station_id")
