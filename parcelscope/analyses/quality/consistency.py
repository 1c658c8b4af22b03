"""Basic completeness and cross-table consistency checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.network import Network
from parcelscope.operators.aggregates import (
    count_by_conditions,
    find_duplicate_keys,
    sum_by,
    union_all,
)
from parcelscope.operators.joins import hint_merge_unless_small
from parcelscope.plans.counts import (
    VOLUME_COUNTS,
    count_attempts_by_kind,
    get_network_counts,
    get_package_counts,
)
from parcelscope.schema import ATTEMPTS, TABLES


def table_row_counts(network: Network) -> DataFrame:
    """Return the number of `rows` in each of the five tables."""
    row_counts = {
        table: network[table].agg(F.count("*").alias("rows")) for table in TABLES
    }
    if network.attempt_summary is not None:
        row_counts[ATTEMPTS] = network.attempt_summary.agg(
            coalesce_zero(F.sum("n")).alias("rows")
        )
    return union_all(
        count_df.select(F.lit(table.name).alias("table_name"), "rows")
        for table, count_df in row_counts.items()
    )


def orphan_packages(network: Network) -> DataFrame:
    """Count the packages whose route does not exist."""
    route_counts = sum_by(
        get_package_counts(network, VOLUME_COUNTS), ["route_id"], VOLUME_COUNTS
    )
    unmatched_routes = route_counts.join(
        hint_merge_unless_small(network.routes), "route_id", "left_anti"
    )
    return unmatched_routes.agg(
        coalesce_zero(F.sum("packages")).alias("orphan_packages")
    )


def packages_without_attempts(network: Network) -> DataFrame:
    """Count the packages that have no delivery attempts."""
    unattempted_count = (F.col("packages") - F.col("attempted")).alias(
        "packages_without_attempts"
    )
    return get_network_counts(network, ["packages", "attempted"]).select(
        unattempted_count
    )


def status_reason_violations(network: Network) -> DataFrame:
    """Count deliveries with a failure reason and failures without one.

    Both counts are null if there are no attempts.
    """
    violation_conditions = {
        "delivered_with_reason": rules.is_delivered_with_reason(),
        "failed_without_reason": rules.is_failed_without_reason(),
    }
    return count_by_conditions(
        count_attempts_by_kind(network), violation_conditions, weight=F.col("n")
    )


def duplicate_attempts(network: Network) -> DataFrame:
    """Return each duplicated (`package_id`, `attempt_number`) key with its row count."""
    keys = ["package_id", "attempt_number"]
    return find_duplicate_keys(network.attempts, keys, network.partitions(ATTEMPTS))
