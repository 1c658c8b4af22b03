"""Approximate distinct counts of attempted packages from mergeable daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of
from parcelscope.network import Network
from parcelscope.operators.aggregates import explode_rollup_levels

# 2**14 HyperLogLog registers: up to about 16 KiB per daily sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_package_sketches(network: Network) -> DataFrame:
    """Return the exact `attempts` count and an HLL `sketch` of package ids per `attempt_date`."""
    timestamped_attempts = network.attempts.filter(rules.has_attempt_time())
    return timestamped_attempts.groupBy(
        day_of("attempt_time").alias("attempt_date")
    ).agg(
        F.count("*").alias("attempts"),
        F.hll_sketch_agg("package_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_packages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct packages per day, per month and overall by merging daily sketches."""
    day = F.col("attempt_date").cast("string")
    levels = explode_rollup_levels(
        day=day, month=F.substring_index(day, "-", 2), all=F.lit("all")
    )
    exploded = sketches.select(levels.alias("level", "period"), "attempts", "sketch")
    return exploded.groupBy("level", "period").agg(
        F.sum("attempts").alias("attempts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("packages"),
    )
