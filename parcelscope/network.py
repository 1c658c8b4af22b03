"""Container for the five input DataFrames used by every analysis."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from parcelscope.operators.partitions import estimate_partitions
from parcelscope.schema import ATTEMPTS, DRIVERS, PACKAGES, ROUTES, STATIONS, Table


class Network:
    """The tables of one delivery network, each loaded lazily on first access.

    `load` returns the DataFrame for a table, so a network can be backed by files, a catalog or
    DataFrames that the caller has prepared::

        Network(lambda table: spark.table(f"operations.{table.name}"))

    Primary keys must be unique and required columns non-null, except that any date or time may be
    null. Foreign keys, allowed values and ranges are audited rather than assumed to be valid.

    The two summaries hold precomputed counts; see `plans.counts.precompute_counts`.
    """

    def __init__(
        self,
        load: Callable[[Table], DataFrame],
        route_summary: DataFrame | None = None,
        attempt_summary: DataFrame | None = None,
    ) -> None:
        self._load = cache(lambda table: _conform_to_schema(load(table), table))
        self._partitions = cache(lambda table: estimate_partitions(self[table]))
        self.route_summary = route_summary
        self.attempt_summary = attempt_summary

    def __getitem__(self, table: Table) -> DataFrame:
        return self._load(table)

    def partitions(self, *tables: Table) -> int:
        """Return the partition count needed by the largest of `tables`, cached per table."""
        return max(map(self._partitions, tables))

    def replace(self, table: Table, df: DataFrame) -> Network:
        """Return a new network with `table` replaced by `df`, e.g. a filtered or cleaned version."""
        return Network(lambda requested: df if requested is table else self[requested])

    @property
    def stations(self) -> DataFrame:
        return self[STATIONS]

    @property
    def drivers(self) -> DataFrame:
        return self[DRIVERS]

    @property
    def routes(self) -> DataFrame:
        return self[ROUTES]

    @property
    def packages(self) -> DataFrame:
        return self[PACKAGES]

    @property
    def attempts(self) -> DataFrame:
        return self[ATTEMPTS]


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their schema types and drop extra columns, which could collide in joins."""
    if df.schema == table.schema:
        return df
    present_fields = (field for field in table.schema if field.name in df.columns)
    return df.select(*(df[field.name].cast(field.dataType) for field in present_fields))
