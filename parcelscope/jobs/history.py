"""Slowly changing dimension (SCD Type 2) history for stations and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.ordering import with_running_totals
from parcelscope.schema import DRIVERS, STATIONS, Table
from parcelscope.sources import feeds
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_table
from parcelscope.workspace import Materializer, map_concurrently, materialize, scratch

_SCD_COLUMNS = ("version", "record_id", "valid_from", "valid_to")


def row_history(
    stored: DataFrame,
    feed: DataFrame,
    table: Table,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return every version of each row, with `version`, `record_id`, `valid_from` and `valid_to`.

    The stored row comes first, followed by the complete feed records in order. A record that
    changes nothing does not create a version. Rows are compared with their predecessors using a
    self-join on row number rather than a window, so a skewed key is never sorted in a single task.
    """
    key = table.key
    content = F.struct(*table.columns).alias("content")
    records = feeds.parse_feed(feed.filter(~feeds.is_incomplete(table)), table)
    records = records.select(
        key, content, "record_id", F.col("logged_at").alias("valid_from")
    )
    states = records.distinct().unionByName(
        stored.select(key, content), allowMissingColumns=True
    )

    numbered = materializer(
        with_running_totals(
            states, [key], ["record_id"], {"number": F.lit(1)}, materializer
        )
    )
    previous_states = numbered.selectExpr(
        key, "number + 1 AS number", "content AS before"
    )
    changes = numbered.join(previous_states, [key, "number"], "left").filter(
        "NOT content <=> before"
    )
    versions = with_running_totals(
        changes, [key], ["number"], {"version": F.lit(1)}, materializer
    )
    next_versions = versions.selectExpr(
        key, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, [key, "version"], "left").select(
        "content.*", *_SCD_COLUMNS
    )


def build_dimension_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the station and driver history tables and return all versions from both.

    History is written under `history`, and incomplete records under `history_rejected`.
    """
    output = OutputFolder(spark, output_dir, data_dir)

    def save_history(table: Table) -> DataFrame:
        stored = read_table(spark, data_dir, table)
        feed = feeds.read_feed(spark, data_dir, table)
        output.save(
            f"history_rejected/{table.name}", feeds.rejected(feed, table).distinct()
        )
        with scratch(spark) as materializer:
            saved = output.save(
                f"history/{table.name}", row_history(stored, feed, table, materializer)
            )
        return saved.withColumns(
            {"table_name": F.lit(table.name), "row_key": F.col(table.key)}
        )

    stations, drivers = map_concurrently(spark, save_history, (STATIONS, DRIVERS))
    return stations.unionByName(drivers, allowMissingColumns=True).select(
        "table_name", "row_key", *_SCD_COLUMNS, "daily_capacity", "home_station_id"
    )
