"""Ad-hoc SQL over the five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.network import Network
from parcelscope.schema import TABLES
from parcelscope.sources.tables import read_network

# Pre-aggregate at each level, from attempts up to cities, to avoid join fan-out.
CITY_SUMMARY_SQL = """
WITH per_package AS (
    SELECT package_id, count(*) AS attempts FROM delivery_attempts GROUP BY package_id
), per_route AS (
    SELECT /*+ MERGE(per_package) */ route_id, count(*) AS packages, sum(attempts) AS attempts
    FROM packages LEFT JOIN per_package USING (package_id)
    GROUP BY route_id
), per_station AS (
    SELECT station_id, count(*) AS routes, sum(packages) AS packages, sum(attempts) AS attempts
    FROM routes LEFT JOIN per_route USING (route_id)
    GROUP BY station_id
), staff AS (
    SELECT home_station_id AS station_id, count(*) AS drivers FROM drivers GROUP BY home_station_id
)
SELECT city,
       count(*) AS stations,
       coalesce(sum(drivers), 0) AS drivers,
       coalesce(sum(routes), 0) AS routes,
       coalesce(sum(packages), 0) AS packages,
       coalesce(sum(attempts), 0) AS attempts
FROM delivery_stations
LEFT JOIN staff USING (station_id)
LEFT JOIN per_station USING (station_id)
GROUP BY city
"""


def create_views(network: Network) -> None:
    """Register each table as a temporary view with the same name."""
    for table in TABLES:
        network[table].createOrReplaceTempView(table.name)


def register_views(
    spark: SparkSession, data_dir: str, statement: str = CITY_SUMMARY_SQL
) -> DataFrame:
    """Register the tables as views and run a SQL statement, by default a summary per city."""
    create_views(read_network(spark, data_dir))
    return spark.sql(statement)
