"""Driver failure rates adjusted for postal code difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.models.features import label_packages
from parcelscope.network import Network
from parcelscope.operators.aggregates import count_by_conditions, sum_by
from parcelscope.operators.effects import fit_adjusted_effects
from parcelscope.plans.facts import with_route
from parcelscope.workspace import materialize


def adjusted_driver_effects(network: Network, penalty: float = 100) -> DataFrame:
    """Estimate each driver's first-attempt failure rate in an average postal code.

    Failure is modelled as the network-wide rate plus a driver effect plus a postal code effect.
    `penalty` shrinks each effect towards 0 and is equivalent to adding that many average packages.
    """
    conditions = {"packages": F.lit(True), "failures": F.col("failed")}
    packages_df = with_route(label_packages(network), network)
    counts_df = materialize(
        count_by_conditions(packages_df, conditions, ["driver_id", "dest_zip"])
    )
    network_rate = (
        counts_df.agg(F.try_divide(F.sum("failures"), F.sum("packages"))).first()[0]
        or 0.0
    )
    residuals_df = counts_df.select(
        F.col("driver_id").alias("subject"),
        F.col("dest_zip").alias("context"),
        F.col("packages").alias("n"),
        (F.col("failures") - F.col("packages") * network_rate).alias("total"),
    )
    effects_df = fit_adjusted_effects(residuals_df, penalty).select(
        F.col("subject").alias("driver_id"),
        ((F.col("effect") + network_rate) * 100).alias("adjusted_failure_pct"),
    )
    return sum_by(counts_df, ["driver_id"], conditions).join(effects_df, "driver_id")
