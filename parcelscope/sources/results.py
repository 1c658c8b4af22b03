"""A job's output folder, which stores each result as a named Parquet table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import get_output_partitions
from parcelscope.sources.files import HadoopPath
from parcelscope.sources.tables import InputError
from parcelscope.workspace import new_scratch_path, map_concurrently

log = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "_PARCELSCOPE"
_FINISHED_MARKER = "_FINISHED"


class OutputFolder:
    """The destination for job results: `path`, or by default a new shared scratch folder.

    Saving overwrites any result with the same name. To protect unrelated data, the folder must be
    new, empty or an existing output folder, and must not contain the job's input.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, data_dir: str | None = None
    ) -> None:
        self.spark = spark
        folder = HadoopPath(spark, path or new_scratch_path(spark, "output"))
        self.path = folder.qualified().rstrip("/")
        if data_dir and f"{HadoopPath(spark, data_dir).qualified()}/".startswith(
            f"{self.path}/"
        ):
            raise InputError(
                f"The output folder {self.path} holds the input {data_dir}"
            )
        if not folder.names():
            HadoopPath(spark, self / _OWNERSHIP_MARKER).touch()
        elif not HadoopPath(spark, self / _OWNERSHIP_MARKER).exists():
            raise InputError(
                f"{self.path} is neither empty nor the output of an earlier run"
            )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def save(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a result, optionally partitioned by `partition_by`, and read it back."""
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self / name, mode="overwrite", partitionBy=list(partition_by) or None
        )
        log.info("Saved %s", self / name)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self / name)
            .select(*rows.columns)
        )

    def save_by_day(
        self, name: str, rows: DataFrame, day_column: str, then_by: str
    ) -> DataFrame:
        """Save a result partitioned by day, so that readers can use partition pruning.

        Range partitioning on `day_column` and `then_by` balances the write: a low-volume day
        produces one file, while a high-volume day is split across many tasks.
        """
        partitioned_df = rows.repartitionByRange(
            get_output_partitions(self.spark), day_column, then_by
        )
        return self.save(
            name, partitioned_df.sortWithinPartitions(day_column, then_by), day_column
        )

    def save_all(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several results concurrently."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.save(name, results[name]), results
        )
        return dict(zip(results, saved_dfs))

    def read(self, name: str) -> DataFrame:
        """Read a result saved by this or an earlier run."""
        return self.spark.read.parquet(self / name)

    def mark_finished(self, name: str, input_fingerprint: str) -> None:
        """Mark a saved result as complete and record the fingerprint of its input."""
        self._marker(name).write_marker({"source": input_fingerprint})

    def is_finished(self, name: str, input_fingerprint: str) -> bool:
        """Check whether a result is marked complete for this input. Saving clears the marker."""
        return self._marker(name).read_marker() == {"source": input_fingerprint}

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self / name}/{_FINISHED_MARKER}")
