"""First-attempt failures by postal code. Codes are used as is, including malformed ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import (
    count_by_conditions,
    global_aggregate,
    sum_by,
)
from parcelscope.operators.ordering import top_k_per_group
from parcelscope.plans.attempts import count_attempts_by_package
from parcelscope.plans.facts import with_route


def zip_failure_hotspots(network: Network, k: int = 5) -> DataFrame:
    """Return each station's top `k` postal codes by packages with a customer-side failure.

    These are candidates for lockers or access arrangements. Each package is counted once,
    regardless of duplicate scans. On a tie, the code with fewer packages ranks first.
    """
    attempt_conditions = {"customer_side": rules.is_customer_side_failure()}
    packages_df = count_attempts_by_package(
        network, rules.is_first_attempt(), attempt_conditions
    )
    package_conditions = {
        "packages": F.lit(True),
        "customer_failures": F.col("customer_side") > 0,
    }
    zip_counts_df = count_by_conditions(
        with_route(packages_df, network), package_conditions, ["station_id", "dest_zip"]
    )
    sort_order = [F.desc("customer_failures"), F.asc("packages"), F.asc("dest_zip")]
    hotspots_df = top_k_per_group(
        zip_counts_df.filter(F.col("customer_failures") > 0),
        ["station_id"],
        sort_order,
        k,
    )
    return hotspots_df.join(network.stations, "station_id").select(
        "station_code",
        "dest_zip",
        "place",
        *package_conditions,
        pct("customer_failures", "packages").alias("failure_rate_pct"),
    )


def top_failure_zips(network: Network, min_share: float = 0.002) -> DataFrame:
    """Return the postal codes that account for at least `min_share` of all failed first attempts.

    Counts are exact. An approximate sketch would not help, since looking up each failure's postal
    code costs far more than the aggregation.
    """
    is_failed = rules.is_failed_first_attempt()
    packages_df = count_attempts_by_package(network, is_failed, {"failures": is_failed})
    zip_counts_df = sum_by(packages_df, ["dest_zip"], ["failures"])
    zip_counts_df = zip_counts_df.withColumn(
        "total_failures", global_aggregate(zip_counts_df, F.sum("failures"))
    )
    return zip_counts_df.filter(
        F.col("failures") >= F.col("total_failures") * Decimal(str(min_share))
    )
