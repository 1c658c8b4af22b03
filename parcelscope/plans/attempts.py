"""Delivery attempts aggregated to one row per package."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.network import Network
from parcelscope.operators.partitions import repartition_and_aggregate, merge_join
from parcelscope.schema import ATTEMPTS, PACKAGES


def aggregate_by_package(
    network: Network,
    *aggregates: Column,
    where: Column | None = None,
    split: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate attempts by `package_id` and `split`, optionally filtered by `where`."""
    attempts = network.attempts if where is None else network.attempts.filter(where)
    return repartition_and_aggregate(
        attempts, ["package_id", *split], aggregates, network.partitions(ATTEMPTS)
    )


def join_packages(
    per_package: DataFrame, network: Network, how: str = "inner"
) -> DataFrame:
    """Join the packages table (left side) to aggregates with few rows per `package_id`.

    Uses a sort-merge join to prevent an automatic broadcast: both sides grow at the same rate, and
    their compressed size on disk greatly underestimates their size in memory.
    """
    num_partitions = network.partitions(PACKAGES, ATTEMPTS)
    return merge_join(network.packages, per_package, "package_id", how, num_partitions)


def count_attempts_by_package(
    network: Network,
    where: Column,
    conditions: Mapping[str, Column],
    split: Sequence[Column | str] = (),
) -> DataFrame:
    """Count the attempts matching `where` per existing package, with the package's columns.

    Args:
        conditions: The conditions to count, keyed by output column name.
        split: Low-cardinality attempt attributes to use as additional grouping keys.
    """
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return join_packages(
        aggregate_by_package(network, *count_exprs, where=where, split=split), network
    )


def delivered_date() -> Column:
    """Return an aggregate expression for the date of a package's earliest timestamped delivery."""
    return day_of(rules.earliest_time(rules.is_delivered())).alias("delivered_date")


def get_package_deliveries(network: Network) -> DataFrame:
    """Return every package with its `attempts` and `deliveries` counts and `delivered_date`."""
    per_package = aggregate_by_package(
        network,
        F.count("*").alias("attempts"),
        F.count_if(rules.is_delivered()).alias("deliveries"),
        delivered_date(),
    )
    packages = join_packages(per_package, network, "left")
    return packages.withColumns(
        {name: coalesce_zero(name) for name in ("attempts", "deliveries")}
    )


def get_first_attempt_outcomes(network: Network) -> DataFrame:
    """Return whether each package's first attempt `failed`, deduplicated by lowest `attempt_id`."""
    min_attempt_id = F.min("attempt_id")
    min_failed_id = F.min(F.when(rules.is_failed(), F.col("attempt_id")))
    failed = min_attempt_id.eqNullSafe(min_failed_id).alias("failed")
    return aggregate_by_package(network, failed, where=rules.is_first_attempt())
