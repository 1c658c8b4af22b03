"""Full load: rebuild all five tables from their feeds only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.aggregates import global_aggregate, union_all
from parcelscope.operators.joins import lookup
from parcelscope.schema import TABLES, Table
from parcelscope.sources import feeds
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_table, write_table
from parcelscope.workspace import map_concurrently


def enforce_constraints(feed: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split a feed into accepted records and rejected records with a `reject_reason`.

    Incomplete records are rejected, and the rest are deduplicated to the latest record per key. If
    several of those violate a unique constraint, the lowest key is accepted and the others are
    rejected. Orphaned rows and unknown values are left to the data quality audits.
    """
    accepted = feeds.get_latest_records(feed, table)
    rejected = feeds.rejected(feed, table)
    for column in table.also_unique:
        min_keys = accepted.groupBy(column).agg(F.min(table.key).alias("owner"))
        candidates = lookup(
            accepted, min_keys, [column], spread_by=table.key, like=feed
        )
        has_min_key = F.col(table.key) == F.col("owner")
        reason = F.lit(f"duplicate {column}").alias("reject_reason")
        rejected = rejected.unionByName(
            candidates.filter(~has_min_key).select(*feed.columns, reason)
        )
        accepted = candidates.filter(has_min_key).select(*feed.columns)
    return accepted, rejected


def load_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the five tables from the feeds and return reconciled record counts.

    Rejected records are saved under `rejected/`. Each record is rejected, superseded by another
    with the same key, or loaded. Rejected and loaded counts are taken from the written output.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    raw_feeds = feeds.read_feeds(spark, data_dir)

    def load_table(table: Table) -> DataFrame:
        accepted, rejected = enforce_constraints(raw_feeds[table], table)
        write_table(feeds.parse_feed(accepted, table), output.path, table)
        rejected = output.save(f"rejected/{table.name}", rejected)
        return _reconcile_counts(
            table, raw_feeds[table], rejected, read_table(spark, output.path, table)
        )

    return union_all(map_concurrently(spark, load_table, TABLES))


def _reconcile_counts(
    table: Table, feed: DataFrame, rejected: DataFrame, loaded: DataFrame
) -> DataFrame:
    has_null_date = F.isnull(table.temporal.name)
    totals = loaded.agg(
        F.count("*").alias("loaded"), F.count_if(has_null_date).alias("null_dates")
    )
    totals = totals.withColumns(
        {
            "records": global_aggregate(feed, F.count("*")),
            "rejected": global_aggregate(rejected, F.count("*")),
        }
    )
    return totals.select(
        F.lit(table.name).alias("table_name"),
        "records",
        "rejected",
        (F.col("records") - F.col("rejected") - F.col("loaded")).alias("superseded"),
        "loaded",
        "null_dates",
    )
