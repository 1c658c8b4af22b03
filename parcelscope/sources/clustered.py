"""A clustered storage layout for the three fact tables, optimized for filters and joins.

- Routes are sorted by station and date, so a filter on those columns skips most files.
- Packages and attempts are co-bucketed by package, so their join needs no shuffle. Within a
  bucket, packages are sorted by route and attempts by package, which supports lookups by either.
- Each bucket is read by one task. To avoid skew, the attempts of hot packages, such as a catch-all
  for unreadable labels, go to an unbucketed overflow table that can be read in parallel.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.numbers import coalesce_zero
from parcelscope.network import Network
from parcelscope.operators.joins import find_hot_keys
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, Table
from parcelscope.session import get_output_partitions
from parcelscope.sources.files import HadoopPath
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import InputError, read_network
from parcelscope.workspace import run_concurrently

_OVERFLOW_TABLE = "overflow_attempts"


@dataclass(frozen=True)
class ClusteredFacts:
    """The stored fact tables, loaded with their bucketing metadata."""

    routes: DataFrame
    packages: DataFrame
    bucketed_attempts: DataFrame
    overflow_attempts: DataFrame
    hot_packages: list[int]

    @property
    def attempts(self) -> DataFrame:
        return self.bucketed_attempts.unionByName(self.overflow_attempts)

    def attempts_with_packages(self) -> DataFrame:
        """Inner join attempts with packages, without a shuffle."""
        # Safe to broadcast: at most `MAX_HOT_KEYS` rows, regardless of table size.
        hot_packages_df = F.broadcast(
            self.packages.filter(F.col("package_id").isin(self.hot_packages))
        )
        bucket_joined_df = self.bucketed_attempts.join(
            self.packages.hint("merge"), "package_id"
        )
        return bucket_joined_df.unionByName(
            self.overflow_attempts.join(hot_packages_df, "package_id")
        )


def store_clustered(
    network: Network, output: OutputFolder, buckets: int | None = None
) -> None:
    """Write or overwrite the layout. `buckets` defaults to the session's output partition count."""
    spark = output.spark
    folder = output.path
    attempts_df = network.attempts
    buckets = buckets or get_output_partitions(spark)
    hot_packages = sorted(find_hot_keys(attempts_df, F.col("package_id"), buckets))
    is_hot = F.col("package_id").isin(hot_packages)

    def write_routes() -> None:
        sort_columns = ["station_id", "route_date", "route_id"]
        routes_df = network.routes.repartitionByRange(
            *sort_columns
        ).sortWithinPartitions(*sort_columns)
        routes_df.write.parquet(f"{folder}/{ROUTES.name}", mode="overwrite")

    def write_bucketed(df: DataFrame, table: Table, sort_by: str) -> None:
        writer = df.repartition(buckets, "package_id").write.bucketBy(
            buckets, "package_id"
        )
        writer = writer.sortBy(sort_by).option("path", f"{folder}/{table.name}")
        writer.saveAsTable(
            _make_catalog_name(folder, table, buckets), "parquet", "overwrite"
        )

    # Overwrite the overflow table first: this deletes the layout marker until all writes finish.
    attempts_df.filter(is_hot).write.parquet(
        f"{folder}/{_OVERFLOW_TABLE}", mode="overwrite"
    )
    run_concurrently(
        spark,
        write_routes,
        lambda: write_bucketed(network.packages, PACKAGES, "route_id"),
        lambda: write_bucketed(attempts_df.filter(~is_hot), ATTEMPTS, "package_id"),
    )
    _get_layout_marker(spark, folder).write_marker(
        {"buckets": buckets, "hot_packages": hot_packages}
    )


def open_clustered(spark: SparkSession, folder: str) -> ClusteredFacts:
    """Load a stored layout in any session, adding its bucketed tables to the catalog if needed."""
    folder = HadoopPath(spark, folder).qualified()
    layout = _get_layout_marker(spark, folder).read_marker()
    if layout is None:
        raise InputError(f"{folder} holds no finished layout")

    def load_bucketed_table(table: Table, sort_by: str) -> DataFrame:
        name = _make_catalog_name(folder, table, layout["buckets"])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (package_id) SORTED BY ({sort_by}) INTO {layout['buckets']:d} BUCKETS "
            "LOCATION {path}",
            path=f"{folder}/{table.name}",
        )
        spark.catalog.refreshTable(name)
        return spark.table(name)

    return ClusteredFacts(
        routes=spark.read.schema(ROUTES.schema).parquet(f"{folder}/{ROUTES.name}"),
        packages=load_bucketed_table(PACKAGES, "route_id"),
        bucketed_attempts=load_bucketed_table(ATTEMPTS, "package_id"),
        overflow_attempts=spark.read.schema(ATTEMPTS.schema).parquet(
            f"{folder}/{_OVERFLOW_TABLE}"
        ),
        hot_packages=layout["hot_packages"],
    )


def write_clustered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the clustered fact tables and return their row counts per station and day."""
    output = OutputFolder(spark, output_dir, data_dir)
    store_clustered(read_network(spark, data_dir), output, buckets)
    facts = open_clustered(spark, output.path)
    routes_df = facts.routes
    dfs_to_count = {
        "packages": facts.packages,
        "attempts": facts.attempts_with_packages(),
    }
    for name, df in dfs_to_count.items():
        route_counts_df = df.groupBy("route_id").agg(F.count("*").alias(name))
        routes_df = routes_df.join(route_counts_df, "route_id", "left")
    return routes_df.groupBy("station_id", "route_date").agg(
        F.count("*").alias("routes"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in dfs_to_count),
    )


def _make_catalog_name(folder: str, table: Table, buckets: int) -> str:
    """Build a table name unique to this layout, so that catalog entries never collide."""
    return f"{table.name}_{hashlib.sha256(f'{folder} {buckets}'.encode()).hexdigest()[:12]}"


def _get_layout_marker(spark: SparkSession, folder: str) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/{_OVERFLOW_TABLE}/_LAYOUT")
