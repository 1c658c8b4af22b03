"""Validate and deduplicate attempts, quarantining rows that fail the data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.network import Network
from parcelscope.operators.joins import lookup, split_by_candidate_keys
from parcelscope.operators.partitions import repartition_and_aggregate
from parcelscope.plans.attempts import aggregate_by_package, join_packages
from parcelscope.schema import ATTEMPT_NUMBERS, ATTEMPTS, PACKAGES, STATUSES
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network
from parcelscope.workspace import Materializer, materialize

KEPT = "kept"


def attempt_verdicts(network: Network, keep: Materializer = materialize) -> DataFrame:
    """Return every attempt with a `verdict` column: the first check it fails, or 'kept'.

    Otherwise valid rows are deduplicated by package and attempt number: the earliest is kept and
    the rest are marked 'duplicate'. This uses an aggregate rather than a window, so a skewed
    package with many scans is never sorted in a single task.

    Most attempts have a matching package and no duplicate. In a large table, those are validated
    in place and only the remaining rows are shuffled with all their columns.
    """
    if network.partitions(ATTEMPTS) == 1:
        return _classify_attempts(network)
    irregular_ids = keep(_irregular_package_ids(network))
    candidates, regular_attempts = split_by_candidate_keys(
        network.attempts, irregular_ids, "package_id"
    )
    packages, _ = split_by_candidate_keys(network.packages, irregular_ids, "package_id")
    classified = keep(
        _classify_attempts(
            network.replace(ATTEMPTS, candidates).replace(PACKAGES, packages)
        )
    )
    return classified.unionByName(
        regular_attempts.withColumn(
            "verdict", F.coalesce(_row_level_defect(), F.lit(KEPT))
        )
    )


def _irregular_package_ids(network: Network) -> DataFrame:
    """Return each `package_id` that does not have the expected rows.

    A regular ID has exactly one package row, at most one first attempt, at most one second attempt
    and no other attempts.
    """
    first_bit, second_bit, package_bit = 1, 2, 4
    attempt_bit = F.when(rules.is_first_attempt(), first_bit).when(
        rules.is_second_attempt(), second_bit
    )
    role = F.when(F.isnotnull("attempt_id"), attempt_bit).alias("role")
    rows = network.attempts.select("package_id", role).unionByName(
        network.packages.select("package_id", F.lit(package_bit).alias("role"))
    )
    role_mask = F.zeroifnull(F.bit_or("role"))
    is_regular = (
        (role_mask >= package_bit) & (F.bit_count(role_mask) == F.count("*"))
    ).alias("regular")
    packages = repartition_and_aggregate(
        rows, ["package_id"], [is_regular], network.partitions(PACKAGES, ATTEMPTS)
    )
    return packages.filter(~F.col("regular")).select("package_id")


def _classify_attempts(network: Network) -> DataFrame:
    """Compute verdicts by joining each attempt to its package and its earliest valid attempts."""
    sort_key = F.struct("attempt_time", "attempt_id")
    earliest_attempts = aggregate_by_package(
        network,
        F.min(F.when(rules.is_first_attempt(), sort_key))["attempt_id"].alias(
            "first_id"
        ),
        F.min(F.when(rules.is_second_attempt(), sort_key))["attempt_id"].alias(
            "second_id"
        ),
        where=_row_level_defect().isNull(),
    )
    packages = join_packages(earliest_attempts, network, "left").select(
        *earliest_attempts.columns, F.lit(True).alias("known")
    )
    attempts = lookup(network.attempts, packages, ["package_id"], "attempt_id", "left")
    is_earliest = F.col("attempt_id").isin(F.col("first_id"), F.col("second_id"))
    verdict = F.coalesce(
        F.when(F.isnull("known"), "no_package"),
        _row_level_defect(),
        F.when(is_earliest, KEPT).otherwise("duplicate"),
    )
    return attempts.select(*ATTEMPTS.columns, verdict.alias("verdict"))


def clean_attempts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all attempts to `judged_attempts` in a single write and return their verdicts.

    Valid rows are written unchanged to the `kept=true/verdict=kept` partition, and quarantined
    rows to `kept=false`.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    classified = attempt_verdicts(read_network(spark, data_dir))
    classified = classified.withColumn("kept", F.col("verdict") == KEPT)
    saved = output.save("judged_attempts", classified, "kept", "verdict")
    return saved.select("attempt_id", "package_id", "verdict")


def _row_level_defect() -> Column:
    """Return the first row-level check that an attempt fails, or null if it passes them all."""
    return (
        F.when(~rules.has_attempt_time(), "no_time")
        .when(~F.col("attempt_number").isin(*ATTEMPT_NUMBERS), "bad_number")
        .when(~F.col("status").isin(*STATUSES), "bad_status")
        .when(rules.has_status_reason_conflict(), "reason_mismatch")
    )
