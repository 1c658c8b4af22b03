"""Predict actual route durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.models.features import (
    HOLDOUT_DAYS,
    get_holdout_start,
    build_route_features,
)
from parcelscope.network import Network
from parcelscope.operators.aggregates import global_aggregate
from parcelscope.operators.rates import Factor, fit_rates
from parcelscope.workspace import materialize

# A longer recorded duration indicates a route that was never closed out.
MAX_SHIFT_MINUTES = 960

# Priors are in minutes driven; 150 is about half a route.
_CONDITIONS_FACTOR = Factor(("overloaded", "rookie", "urban", "weekday"), prior=600)
_DRIVER_FACTOR = Factor(("driver_id",), prior=150)
# Driver pace and route conditions are confounded, so both factors are fitted twice.
FACTORS = (_CONDITIONS_FACTOR, _DRIVER_FACTOR, _CONDITIONS_FACTOR, _DRIVER_FACTOR)


def route_duration_model(
    network: Network, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict route durations in minutes for the last `holdout_days`, training on all earlier days.

    The planned duration is adjusted for the day's conditions and the driver's pace. A missing
    planned duration is first imputed from the number of stops. `usable` flags routes whose planned
    and actual durations are both plausible; only those are suitable for training and evaluation.
    """
    planned = F.col("planned_duration_min")
    actual = F.col("actual_duration_min")
    routes_df = build_route_features(network).select(
        "route_id",
        "planned_stops",
        *_DRIVER_FACTOR.columns,
        *_CONDITIONS_FACTOR.columns,
        planned.alias("exposure"),
        actual.alias("outcome"),
        ((planned > 0) & actual.between(1, MAX_SHIFT_MINUTES)).alias("usable"),
        (F.col("route_date") >= get_holdout_start(network, holdout_days)).alias(
            "held_out"
        ),
    )
    routes_df = materialize(routes_df)
    train_df = routes_df.filter(F.col("usable") & ~F.col("held_out"))
    model = fit_rates(train_df, FACTORS, default_rate=1.0)

    minutes_per_stop = global_aggregate(
        train_df, F.try_divide(F.sum("exposure"), F.sum("planned_stops"))
    )
    imputed_minutes = F.greatest(F.col("planned_stops") * minutes_per_stop, F.lit(0.0))
    baseline_minutes = F.when(F.col("exposure") > 0, F.col("exposure")).otherwise(
        imputed_minutes
    )
    predictions_df = model.predict(
        routes_df.filter("held_out"),
        baseline_minutes,
        "predicted_min",
        row_id="route_id",
    )
    return predictions_df.select("route_id", "usable", "predicted_min")
