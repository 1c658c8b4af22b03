"""Predict each package's probability of first-attempt failure before dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.models.features import (
    HOLDOUT_DAYS,
    get_holdout_start,
    label_packages,
    build_route_features,
)
from parcelscope.network import Network
from parcelscope.operators.joins import lookup
from parcelscope.operators.rates import Factor, fit_rates
from parcelscope.workspace import materialize

_ROUTE_FLAGS = ("overloaded", "rookie", "urban", "weekday")
# Priors are in expected failures. Postal codes vary more than drivers, so their prior is weaker.
FACTORS = (
    Factor((*_ROUTE_FLAGS, "same_day"), prior=15),
    Factor(("dest_zip",), prior=5),
    Factor(("driver_id",), prior=25),
)
# Clip predicted probabilities away from exactly 0 and 1.
_PROBABILITY_EPSILON = 1e-4


def failure_risk_model(network: Network, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Score packages from the last `holdout_days` with a model trained on all earlier days.

    The risk is the network-wide failure rate times one multiplier each for the day's conditions,
    the postal code and the driver. `failed` is the actual outcome, or null if there was no first
    attempt; it is included for evaluation only and is not used in the prediction.
    """
    is_holdout = (
        F.col("route_date") >= get_holdout_start(network, holdout_days)
    ).alias("held_out")
    routes_df = build_route_features(network).select(
        "route_id", "driver_id", is_holdout, *_ROUTE_FLAGS
    )
    packages_df = label_packages(network, "left").drop("service_type", "promised_date")
    packages_df = lookup(
        packages_df, routes_df, ["route_id"], "package_id", like=network.packages
    )
    packages_df = materialize(packages_df.drop("route_id"))

    train_df = packages_df.filter(
        ~F.col("held_out") & F.isnotnull("failed")
    ).withColumns({"outcome": F.col("failed").cast("long"), "exposure": F.lit(1)})
    model = fit_rates(train_df, FACTORS, default_rate=0.5)
    scored_df = model.predict(
        packages_df.filter("held_out"), F.lit(1.0), "risk", row_id="package_id"
    )
    probability = F.least(
        F.greatest("risk", F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )
    return scored_df.select(
        "package_id", "failed", probability.alias("failure_probability")
    )
