"""Odds ratios for suspected risk factors of first-attempt delivery failure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.models.features import label_packages, build_route_features
from parcelscope.network import Network
from parcelscope.operators.aggregates import count_by_conditions, sum_by

FACTORS = ("overloaded", "rookie", "urban_weekday", "same_day")

_MAX_STEPS = 200
_TOLERANCE = 1e-10


def failure_factor_odds(network: Network) -> DataFrame:
    """Return odds ratios from an unpenalised logistic regression of failure on four binary factors.

    Each package with a first attempt, a dated route, a station and a known hire date is one
    observation. Spark aggregates them into counts for the 16 factor combinations, which are
    sufficient statistics for the likelihood. The odds ratio is null for a constant factor, and for
    every term if there is no unique, finite fit.
    """
    counts_df = _count_by_factors(network)
    counts = np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
        -1, len(counts_df.columns)
    )
    flags = counts[:, :-2]
    packages = counts[:, -2]
    failures = counts[:, -1]
    design_matrix = np.column_stack([np.ones_like(packages), flags])
    exposed_counts = packages @ design_matrix
    in_model = exposed_counts > 0
    in_model[1:] &= exposed_counts[1:] < exposed_counts[0]

    odds_ratios = np.full(len(exposed_counts), np.nan)
    odds_ratios[in_model] = np.exp(
        fit_logistic(design_matrix[:, in_model], packages, failures)
    )
    nullable_ratios = pa.array(odds_ratios, mask=np.isnan(odds_ratios))
    columns = {
        "term": ["intercept", *FACTORS],
        "packages": exposed_counts,
        "odds_ratio": nullable_ratios,
    }
    return counts_df.sparkSession.createDataFrame(pa.table(columns))


def fit_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood coefficients for grouped data, or NaNs if no unique fit exists."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        probability = 1 / (1 + np.exp(-design_matrix @ coefficients))
        fisher_info = (
            design_matrix.T * (trials * probability * (1 - probability))
        ) @ design_matrix
        if not fisher_info.size or np.linalg.matrix_rank(fisher_info) < len(
            coefficients
        ):
            break
        step = np.linalg.solve(
            fisher_info, design_matrix.T @ (events - trials * probability)
        )
        # Damp the Newton step to avoid overshooting: no log-odds may change by more than 1.
        max_logit_change = np.abs(design_matrix @ step).max()
        coefficients += step / max(1.0, max_logit_change)
        if max_logit_change < _TOLERANCE:
            return coefficients
    return np.full(len(coefficients), np.nan)


def _count_by_factors(network: Network) -> DataFrame:
    """Count `packages` and `failures` for each observed combination of factors."""
    conditions = {"packages": F.lit(True), "failures": F.col("failed")}
    route_counts_df = count_by_conditions(
        label_packages(network), conditions, ["route_id", "same_day"]
    )
    routes_df = build_route_features(network).filter("fully_known")
    routes_df = routes_df.withColumn("urban_weekday", F.col("urban") & F.col("weekday"))
    return sum_by(route_counts_df.join(routes_df, "route_id"), FACTORS, conditions)
