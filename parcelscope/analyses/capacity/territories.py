"""Service territories and volume transfers between stations that share postal codes.

Stations and postal codes form a bipartite graph. Station pairs are never generated, so the cost
of a code served by many stations stays linear in its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import coalesce_zero
from parcelscope.functions.rules import target_load
from parcelscope.network import Network
from parcelscope.operators.components import find_connected_components
from parcelscope.operators.joins import lookup
from parcelscope.operators.transport import compute_max_transfers
from parcelscope.plans.counts import (
    VOLUME_COUNTS,
    roll_up_to_routes,
    roll_up_to_stations,
)
from parcelscope.plans.volume import get_current_volume
from parcelscope.workspace import materialize, scratch

# Minimum number of packages a station must send to a postal code to count as serving it.
MIN_PACKAGES = 20


def served_zips(network: Network, min_packages: int = MIN_PACKAGES) -> DataFrame:
    """Return one row per known `station_id` and well-formed `dest_zip` that it serves."""
    valid_df = network.packages.filter(F.col("dest_zip").rlike(r"\A[0-9]{5}\z"))
    package_counts_df = valid_df.withColumn("packages", F.lit(1))
    route_counts_df = roll_up_to_routes(
        package_counts_df, network, VOLUME_COUNTS, ["dest_zip"]
    )
    station_counts_df = roll_up_to_stations(
        route_counts_df, network, VOLUME_COUNTS, ["dest_zip"]
    )
    return station_counts_df.filter(F.col("packages") >= min_packages).select(
        "station_id", "dest_zip"
    )


def service_territories(
    network: Network, min_packages: int = MIN_PACKAGES
) -> DataFrame:
    """Assign each station to a territory: a connected component of stations sharing postal codes.

    The territory id is its lowest station id. An isolated station forms its own territory.
    """
    with scratch(network.stations.sparkSession) as materialize_temp:
        served_df = materialize_temp(served_zips(network, min_packages))
        components_df = find_connected_components(
            served_df, "station_id", "dest_zip", materialize_temp
        )
        # Each postal code belongs to one territory, so count it once, at its lowest station id.
        zip_owners_df = served_df.groupBy("dest_zip").agg(
            F.min("station_id").alias("station_id")
        )
        zip_counts_df = zip_owners_df.groupBy("station_id").agg(
            F.count("*").alias("zips")
        )
        station_components_df = network.stations.join(
            components_df, "station_id", "left"
        )
        territory_id = F.coalesce("group", "station_id").alias("territory_id")
        stations_df = station_components_df.join(zip_counts_df, "station_id", "left")
        stations_df = materialize(
            stations_df.select("station_id", territory_id, "daily_capacity", "zips")
        )
    territories_df = stations_df.groupBy("territory_id").agg(
        F.count("*").alias("territory_stations"),
        F.sum("daily_capacity").alias("territory_capacity"),
        coalesce_zero(F.sum("zips")).alias("territory_zips"),
    )
    members_df = lookup(
        stations_df, territories_df, ["territory_id"], spread_by="station_id"
    )
    return members_df.select("station_id", *territories_df.columns)


def rezone(
    network: Network,
    loads_df: DataFrame,
    target_pct: int = 100,
    min_packages: int = MIN_PACKAGES,
) -> DataFrame:
    """Transfer as many daily packages as possible from over-target stations to direct neighbours.

    When spare capacity is insufficient, the station with the smallest excess has priority, since
    it needs the least capacity to get back within target. Ties are broken by the lower station id.

    Args:
        loads_df: Integer daily `load` per `station_id`. Missing stations have zero load.
        target_pct: Target utilization. Stations send volume above it and receive volume up to it.
    """
    stations_df = network.stations.join(
        loads_df.select("station_id", "load"), "station_id", "left"
    )
    balance = (coalesce_zero("load") - target_load(target_pct)).alias("balance")
    balances_df = stations_df.select("station_id", balance)
    edges_df = served_zips(network, min_packages).join(balances_df, "station_id")
    transfers_df = compute_max_transfers(
        edges_df, member="station_id", pool="dest_zip", balance="balance"
    )
    return transfers_df.toDF("from_station_id", "to_station_id", "packages_per_day")


def rezoning_plan(network: Network, min_packages: int = MIN_PACKAGES) -> DataFrame:
    """Return the transfers that minimize current overload. Received volume is never forwarded."""
    loads_df = get_current_volume(network).withColumn("load", F.ceil("recent_mean"))
    return rezone(network, loads_df, min_packages=min_packages)
