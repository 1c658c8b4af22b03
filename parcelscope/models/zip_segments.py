"""Segment postal codes by failure reason to find groups that need the same intervention."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.network import Network
from parcelscope.operators.aggregates import build_pivot_conditions, sum_by
from parcelscope.plans.attempts import count_attempts_by_package
from parcelscope.schema import FAILURE_REASONS
from parcelscope.workspace import map_concurrently, materialize


def build_failure_profiles(network: Network, min_failures: int = 20) -> DataFrame:
    """Build a `profile` vector of failure reason shares for each `dest_zip`.

    Only reasons in `FAILURE_REASONS` count towards `failures`. Postal codes with fewer than
    `min_failures` are dropped.
    """
    conditions = build_pivot_conditions(
        "failure_reason", {name: name for name in FAILURE_REASONS}, "failures"
    )
    is_known_failure = rules.is_failed_first_attempt() & F.col("failure_reason").isin(
        *FAILURE_REASONS
    )
    zip_counts_df = sum_by(
        count_attempts_by_package(network, is_known_failure, conditions),
        ["dest_zip"],
        conditions,
    )
    shares = F.array(*(F.col(reason) / F.col("failures") for reason in FAILURE_REASONS))
    eligible_df = zip_counts_df.filter(F.col("failures") >= min_failures)
    return eligible_df.select(
        "dest_zip", "failures", array_to_vector(shares).alias("profile")
    )


def zip_failure_segments(
    network: Network, segments: int = 4, min_failures: int = 20, starts: int = 4
) -> DataFrame:
    """Cluster postal codes by their failure reason distribution using k-means.

    K-means can converge to a poor local optimum, so it runs with `starts` different seeds and the
    lowest-cost model is kept. Segments are numbered from 1 in descending order of their share of
    customer-not-home failures.
    """
    profiles_df = materialize(
        build_failure_profiles(network, min_failures).sortWithinPartitions("dest_zip")
    )
    if profiles_df.select("profile").distinct().limit(2).count() < 2:
        return profiles_df.select(
            "dest_zip", "failures", F.lit(1).cast("long").alias("segment")
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(featuresCol="profile", k=segments, seed=seed, maxIter=100).fit(
            profiles_df
        )

    models = map_concurrently(profiles_df.sparkSession, fit_kmeans, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    segment = F.lit(segment_ids)[F.col("prediction")].cast("long")
    return best_model.transform(profiles_df).select(
        "dest_zip", "failures", segment.alias("segment")
    )
