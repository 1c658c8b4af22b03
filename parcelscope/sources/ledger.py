"""Persistent ingestion state that tracks a feed's accepted and rejected records across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.operators.ranges import filter_by_keys
from parcelscope.operators.versions import upsert
from parcelscope.schema import TEXT, Table, make_schema
from parcelscope.sources import feeds
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.results import OutputFolder


class FeedLedger:
    """Stores the latest accepted row per key with its `record_id`, and every rejected record.

    Because record ids are persisted, a feed can be replayed or delivered in out-of-order batches
    without an older record overwriting a newer one. Each `job` has its own ledgers, so several
    jobs can share an output folder.
    """

    def __init__(self, output: OutputFolder, job: str, table: Table) -> None:
        spark = output.spark
        folder = output / f"{job}/{table.name}"
        rejected_schema = StructType(
            [*table.feed_schema, *make_schema(reject_reason=TEXT)]
        )
        self._table = table
        self.accepted = KeyedTable(
            spark, f"{folder}/accepted", table.versioned_schema, [table.key]
        )
        self.rejected = KeyedTable(
            spark, f"{folder}/rejected", rejected_schema, ["record_id"]
        )

    def start_from(self, base_df: DataFrame) -> None:
        """Seed version 0 from `base_df` if it does not exist. Any record can replace these rows."""
        if not self.accepted.has_version(0):
            self.accepted.upsert(
                0, base_df.withColumn("record_id", F.lit(None).cast("long"))
            )

    def record(self, feed_df: DataFrame, version: int | None = None) -> None:
        """Ingest raw records as the given version, by default the next one."""
        if version is None:
            version = self.accepted.latest_version() + 1
        key = self._table.key
        existing_df = self.accepted.read_for(version - 1, feed_df).filter(
            F.isnotnull("record_id")
        )
        existing_df = existing_df.select(key, F.col("record_id").alias("known_id"))
        candidates_df = feeds.get_latest_typed_rows(feed_df, self._table).join(
            existing_df, key, "left"
        )
        is_newer = F.isnull("known_id") | (F.col("record_id") > F.col("known_id"))
        # Write the accepted rows last, because their commit determines the next version.
        self.rejected.upsert(version, feeds.rejected(feed_df, self._table).distinct())
        self.accepted.upsert(version, candidates_df.filter(is_newer))

    def applied_to(self, base_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return `base_df` upserted with the accepted rows as of a version."""
        return upsert(base_df, self.accepted.read(version), [self._table.key])

    def applied_for(
        self, base_df: DataFrame, keys_df: DataFrame, version: int
    ) -> DataFrame:
        """Like `applied_to`, but limited to the keys in `keys_df`, using at most one scan."""
        key = self._table.key
        accepted_df = self.accepted.read_for(version, keys_df)
        return upsert(filter_by_keys(base_df, keys_df, key), accepted_df, [key])
