"""A merge-on-read Parquet table that supports upserts, for incremental jobs.

Updating plain Parquet in place risks losing rows in a crash. Instead, each upsert writes only its
own rows to a versioned folder and then commits them with a marker file. Readers merge the
committed deltas into the base data, which is never rewritten. Deltas are compacted in
exponentially growing tiers, so a row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from parcelscope.functions.numbers import coalesce_zero
from parcelscope.operators.joins import semi_join
from parcelscope.operators.ranges import (
    SMALL_PAGE_OPTIONS,
    find_covering_ranges,
    in_ranges,
    to_ordinal,
)
from parcelscope.operators.versions import get_latest_by_key, upsert
from parcelscope.schema import LONG, make_schema
from parcelscope.sources.files import HadoopPath
from parcelscope.workspace import Materializer

COMPACTION_INTERVAL = 8


class KeyedTable:
    """A table with a unique, non-null key and consecutively numbered versions.

    Version 0 is the initial data, and is empty unless written. Rewriting the latest version
    replaces it, so a writer that retries its last batch after a failure, as Structured Streaming
    does, gets exactly-once semantics. Concurrent writers are not supported.

    Files are sorted by `ordered_by`: an id, date or timestamp that is immutable for each key, by
    default the last key column. Lookups on that column skip unrelated Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        ordered_by: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = schema.fieldNames()
        metadata_schema = make_schema(
            _version=LONG, _live=BooleanType(), _position=LONG
        )
        self._file_schema = StructType([*schema, *metadata_schema])
        self._key = list(key)
        self._ordered_by = ordered_by or key[-1]
        self._merge_every = merge_every

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, loading its schema and key from the latest commit."""
        placeholder = cls(spark, path, StructType(), ["unknown"])
        commit = placeholder._marker(placeholder.latest_version()).read_marker()
        if commit is None:
            raise FileNotFoundError(f"{path} holds no committed table")
        schema = StructType.fromJson(commit["schema"])
        return cls(spark, path, schema, commit["key"], commit["ordered_by"])

    def has_version(self, version: int) -> bool:
        return self._marker(version).exists()

    def latest_version(self) -> int:
        """Return the highest committed version, or 0 if there is none."""
        return next(filter(self.has_version, sorted(self._started(), reverse=True)), 0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest."""
        return self._live(
            self._parts(self.latest_version() if version is None else version)
        )

    def read_for(
        self, version: int, keys_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows that match `keys_df` on the columns `on`, by default the table key.

        `keys_df` must include the table's sort column, and is evaluated several times.
        """
        parts = self._parts(version)
        ranges = (
            find_covering_ranges(keys_df, self._position(F.col(self._ordered_by)))
            if parts
            else []
        )
        pruning_filter = in_ranges(F.col("_position"), ranges)
        return self._live(
            parts,
            lambda df: semi_join(df.filter(pruning_filter), keys_df, on or self._key),
        )

    def read_between(self, version: int, after: Column, until: Column) -> DataFrame:
        """Read the rows whose sort column is in (`after`, `until`]. Bounds must be constants."""
        pruning_filter = F.col("_position").between(
            self._position(after), self._position(until)
        )
        is_in_range = (F.col(self._ordered_by) > after) & (
            F.col(self._ordered_by) <= until
        )
        return self._live(
            self._parts(version), lambda df: df.filter(pruning_filter & is_in_range)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by one version."""
        return self._live([f"v{version}/changes"])

    def plus(
        self,
        version: int,
        increments_df: DataFrame,
        count_columns: Sequence[str],
        materialize: Materializer,
    ) -> DataFrame:
        """Return `increments_df` with each key's stored totals added to its `count_columns`."""
        if not self._parts(version):
            return increments_df
        increments_df = materialize(increments_df)
        existing_df = materialize(self.read_for(version, increments_df))
        prior_totals_df = existing_df.select(
            *self._key, F.struct(*count_columns).alias("_so_far")
        )
        totals = {
            name: F.col(name) + coalesce_zero(f"_so_far.{name}")
            for name in count_columns
        }
        return (
            increments_df.join(prior_totals_df, self._key, "left")
            .withColumns(totals)
            .drop("_so_far")
        )

    def upsert(self, version: int, df: DataFrame, live: Column | None = None) -> None:
        """Commit `df` as a version. Rows where `live` is false or null delete their key instead."""
        if self.has_version(version + 1):
            raise RuntimeError(f"{self._path} is already past version {version}")
        parts = [*(self._parts(version - 1) if version else []), f"v{version}/changes"]
        changes_df = df.select(
            *self._columns,
            F.lit(version).cast("long").alias("_version"),
            (F.lit(True) if live is None else live.eqNullSafe(True)).alias("_live"),
            self._position(F.col(self._ordered_by)).alias("_position"),
        )
        self._write(
            changes_df if len(parts) > 1 else changes_df.filter("_live"), parts[-1]
        )
        commit = {
            "parts": self._merged(parts, version),
            "key": self._key,
            "ordered_by": self._ordered_by,
            "schema": self._schema.jsonValue(),
        }
        self._marker(version).write_marker(commit)

    def expired_folders(self) -> list[str]:
        """List the folders no longer needed to read or retry the latest version.

        They are safe to delete once all readers that started before that version have finished.
        """
        previous_version = max(self.latest_version() - 1, 0)
        unused_versions = set(self._started()) - set(
            map(_parse_version, self._parts(previous_version))
        )
        return [
            f"{self._path}/v{version}"
            for version in sorted(unused_versions)
            if version < previous_version
        ]

    def _started(self) -> list[int]:
        names = HadoopPath(self._spark, self._path).names()
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _marker(self, version: int) -> HadoopPath:
        # The marker is inside the changes folder, so an overwrite invalidates the commit first.
        return HadoopPath(self._spark, f"{self._path}/v{version}/changes/_COMMITTED")

    def _parts(self, version: int) -> list[str]:
        """List the folders that make up a version: the base, followed by its deltas."""
        commit = self._marker(version).read_marker()
        if commit is None and version:
            raise RuntimeError(f"{self._path} has no version {version}")
        return commit["parts"] if commit else []

    def _position(self, value: Column) -> Column:
        return to_ordinal(value, self._schema[self._ordered_by].dataType)

    def _merged(self, parts: list[str], version: int) -> list[str]:
        """Compact the deltas of the last n versions and return the updated list of parts.

        n is the largest power of `merge_every` that divides `version`.
        """
        span = 1
        while version and version % (span * self._merge_every) == 0:
            span *= self._merge_every
        recent_parts = [
            part for part in parts[1:] if _parse_version(part) > version - span
        ]
        if len(recent_parts) < 2:
            return parts
        compacted_df = get_latest_by_key(
            self._load(recent_parts), self._key, "_version"
        )
        self._write(
            compacted_df.repartitionByRange("_position", *self._key),
            f"v{version}/merged",
        )
        return [*parts[: -len(recent_parts)], f"v{version}/merged"]

    def _live(
        self,
        parts: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply `prefilter` to the base and deltas, merge them and drop deleted rows."""
        df = prefilter(self._load(parts[:1]))
        if len(parts) > 1:
            changes_df = prefilter(self._load(parts[1:]))
            latest_df = (
                get_latest_by_key(changes_df, self._key, "_version")
                if len(parts) > 2
                else changes_df
            )
            df = upsert(df, latest_df, self._key)
        return df.filter("_live").select(*self._columns)

    def _load(self, parts: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._file_schema)
        df = reader.parquet(*(f"{self._path}/{part}" for part in parts))
        # limit(0) lets the optimizer eliminate joins with a table that is still empty.
        return df if parts else df.limit(0)

    def _write(self, df: DataFrame, part: str) -> None:
        writer = df.sortWithinPartitions("_position").write.options(
            **SMALL_PAGE_OPTIONS
        )
        writer.parquet(f"{self._path}/{part}", mode="overwrite")


def _parse_version(part: str) -> int:
    return int(part.partition("/")[0][1:])
