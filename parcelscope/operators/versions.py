"""Deduplication and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` for each key.

    Map-side partial aggregation keeps a hot key with many versions from becoming a bottleneck.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(F.max_by(value_struct, version_col).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace or insert whole rows by key. Keys must be non-null and unique on each side."""
    unchanged = target.join(updates, list(key), "left_anti")
    return unchanged.select(*target.columns).unionByName(
        updates.select(*target.columns)
    )
