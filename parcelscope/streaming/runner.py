"""Shared streaming infrastructure: file sources, checkpointing and the exactly-once sink."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelscope.functions import rules
from parcelscope.operators.joins import fits_broadcast
from parcelscope.operators.ranges import SMALL_PAGE_OPTIONS, filter_by_keys
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, STATIONS, Table
from parcelscope.session import get_output_partitions
from parcelscope.sources import tables
from parcelscope.sources.files import HadoopPath, fingerprint_files
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.results import OutputFolder
from parcelscope.workspace import Materializer, scratch

# Used unless the session overrides them. Spark's default state store keeps all state on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
# Serialize query starts so that streams sharing a session do not restore each other's settings.
_QUERY_START_LOCK = threading.Lock()
# Columns needed from each static table in stream-static joins.
_STATIC_COLUMNS = {
    PACKAGES: ("package_id", "route_id"),
    ROUTES: ("route_id", "station_id", "route_date"),
    STATIONS: ("station_id", "station_code", "daily_capacity"),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which bounds the work lost on failure.
            By default the whole backlog is processed in one batch.
        interval: Processing-time trigger interval, such as '1 minute', for a long-running job.
            By default the job processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """A streaming query that reads an input directory and writes tables to an output directory."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger: TriggerConfig,
    ) -> None:
        self._name = name
        self._spark = spark
        self._data_dir = data_dir
        self._pace = trigger
        self.network = tables.read_network(spark, data_dir)
        self.output = OutputFolder(spark, output_dir, data_dir)
        self._sorted_copies: dict[Table, DataFrame] = {}

    def read_table(self, table: Table) -> DataFrame:
        """Stream the rows of a stored table."""
        return tables.read_table(
            self._spark, self._data_dir, table, read=self._read_stream
        )

    def read_first_scans(self) -> DataFrame:
        """Stream the package, time and status of first attempts with a non-null timestamp."""
        attempts = self.read_table(ATTEMPTS).filter(
            rules.is_first_attempt() & rules.has_attempt_time()
        )
        return attempts.select("package_id", "attempt_number", "attempt_time", "status")

    def read_feed(self, table: Table) -> DataFrame:
        """Stream the raw records of a table's feed."""
        path, file_format = tables.locate_dataset(
            self._spark, self._data_dir, table.feed
        )
        return self._read_stream(self._spark, path, file_format, table.feed_schema)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        ordered_by: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table in the output directory."""
        return KeyedTable(self._spark, self.output / name, schema, key, ordered_by)

    def join_static(
        self, df: DataFrame, table: Table, materialize: Materializer
    ) -> DataFrame:
        """Join a static table to a pre-aggregated batch that has few rows per join key.

        A table too large to broadcast is read from a sorted copy, pruned to the batch's keys.
        """
        static_df = self.network[table].select(*_STATIC_COLUMNS[table])
        if fits_broadcast(static_df):
            return df.join(static_df, table.key)
        df = materialize(df)
        return df.join(
            filter_by_keys(self._sorted_copy(table, static_df), df, table.key),
            table.key,
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int, Materializer], None],
    ) -> None:
        """Run the query, calling `process_batch` on each micro-batch.

        The callback also receives the table version to write, starting at 1, and a materializer
        backed by scratch space.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch(self._spark) as materialize:
                process_batch(batch, batch_id + 1, materialize)

        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.output / f"checkpoints/{self._name}")
            .foreachBatch(on_batch)
        )
        if self._pace.interval:
            writer = writer.trigger(processingTime=self._pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        with _QUERY_START_LOCK, _use_state_store_settings(self._spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _sorted_copy(self, table: Table, df: DataFrame) -> DataFrame:
        """Return a copy sorted by key, rewritten on restart only if the source files changed."""
        if table not in self._sorted_copies:
            name = f"sorted/{self._name}/{table.name}"
            path, _ = tables.locate_dataset(self._spark, self._data_dir, table.name)
            fingerprint = fingerprint_files(self._spark, [path])
            if not self.output.is_finished(name, fingerprint):
                writer = df.orderBy(table.key).write.options(**SMALL_PAGE_OPTIONS)
                writer.parquet(self.output / name, mode="overwrite")
                self.output.mark_finished(name, fingerprint)
            self._sorted_copies[table] = self.output.read(name)
        return self._sorted_copies[table]

    def _read_stream(
        self, spark: SparkSession, path: str, file_format: str, schema: StructType
    ) -> DataFrame:
        if not HadoopPath(spark, path).is_folder():
            # The file source requires a directory or glob, so match the single file with a glob.
            directory, _, file_name = path.rpartition("/")
            path = f"{directory}/{{{file_name}}}"
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        return reader.load(
            path, file_format, schema, **tables.READ_OPTIONS[file_format]
        )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings and shuffle partition count.

    A query copies the session configuration when it starts, so they are only needed until then.
    """
    overrides = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_SETTINGS.items()
    }
    overrides["spark.sql.shuffle.partitions"] = str(get_output_partitions(spark))
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
