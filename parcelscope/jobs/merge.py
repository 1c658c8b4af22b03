"""Incremental load: upsert feed records into copies of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.network import Network
from parcelscope.operators.aggregates import union_all
from parcelscope.operators.joins import semi_join, split_by_candidate_keys
from parcelscope.schema import TABLES, Table
from parcelscope.sources.feeds import Feeds, read_feeds
from parcelscope.sources.ledger import FeedLedger
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import read_network, write_table
from parcelscope.workspace import map_concurrently


def get_merge_ledger(output: OutputFolder, table: Table) -> FeedLedger:
    """Return a table's ledger of accepted and rejected records across all merges into `output`."""
    return FeedLedger(output, "merge", table)


def apply_feeds(stored: Network, feeds: Feeds, output: OutputFolder) -> Network:
    """Write copies of the tables with the given feeds and all previous feeds applied.

    The feeds are first recorded in the output directory's ledgers. The copies are then built from
    the stored tables and the ledgers, never from a previous copy, so reruns are idempotent even
    after an interruption. Rows that cannot match any feed record are copied without a shuffle.
    """

    def merge_table(table: Table) -> None:
        ledger = get_merge_ledger(output, table)
        ledger.record(feeds[table])
        candidates, unaffected = split_by_candidate_keys(
            stored[table], ledger.accepted.read(), table.key
        )
        write_table(
            unaffected.unionByName(ledger.applied_to(candidates)), output.path, table
        )

    map_concurrently(output.spark, merge_table, TABLES)
    return read_network(output.spark, output.path)


def classify_merge_actions(
    stored: DataFrame, latest_records: DataFrame, table: Table
) -> DataFrame:
    """Classify the latest record for each key as 'inserted', 'updated' or 'unchanged'."""
    row = F.struct(*table.columns)
    candidates, _ = split_by_candidate_keys(stored, latest_records, table.key)
    existing_rows = semi_join(candidates, latest_records, [table.key]).select(
        table.key, row.alias("before")
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == row, "unchanged")
        .otherwise("updated")
    )
    return latest_records.join(existing_rows, table.key, "left").select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_key"),
        "record_id",
        action.alias("action"),
    )


def merge_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feeds into copies of the five tables and return the merge action for each key.

    The latest complete record for a key replaces or inserts the entire row. No rows are deleted.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    stored = read_network(spark, data_dir)
    apply_feeds(stored, read_feeds(spark, data_dir), output)
    return union_all(
        classify_merge_actions(
            stored[table], get_merge_ledger(output, table).accepted.read(), table
        )
        for table in TABLES
    )
