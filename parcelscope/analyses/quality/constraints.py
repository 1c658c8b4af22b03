"""Checks for schema constraints, which file-based storage does not enforce.

Each check returns `table_name`, `column_name` and `violations`, with one row per constraint,
including those with no violations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import coalesce_zero
from parcelscope.network import Network
from parcelscope.operators.aggregates import union_all
from parcelscope.operators.partitions import find_orphan_keys
from parcelscope.schema import DOMAINS, FOREIGN_KEYS, PACKAGES, Table
from parcelscope.sources.feeds import Feeds, parse_feed


def check_unique(feeds: Feeds) -> DataFrame:
    """Count duplicate records per unique key column, whether exact copies or newer versions."""
    return union_all(
        _count_violations(
            table.feed,
            feed,
            {
                key: F.count(key) - F.count_distinct(key)
                for key in (table.key, *table.also_unique)
            },
        )
        for table, feed in feeds.items()
    )


def check_not_null(feeds: Feeds) -> DataFrame:
    """Count nulls in each required column. Unparseable dates count as null."""
    return union_all(
        _count_violations(
            table.feed,
            parse_feed(feed, table),
            {name: F.count_if(F.isnull(name)) for name in table.required},
        )
        for table, feed in feeds.items()
    )


def check_foreign_keys(network: Network) -> DataFrame:
    """Count the orphan rows for each foreign key."""

    def count_orphans(child: Table, column: str, parent: Table) -> DataFrame:
        # Other parents have many child rows per key, so partial aggregation keeps the shuffle small.
        num_partitions = network.partitions(child, parent) if parent is PACKAGES else 1
        orphans = find_orphan_keys(
            network[child], network[parent], column, parent.key, num_partitions
        )
        return _count_violations(
            child.name, orphans, {column: coalesce_zero(F.sum("rows"))}
        )

    return union_all(count_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def check_domains(network: Network) -> DataFrame:
    """Count the non-null values outside each categorical column's allowed set."""
    return union_all(
        _count_violations(
            table.name,
            network[table],
            {
                name: F.count_if(~F.col(name).isin(*allowed))
                for name, allowed in domains.items()
            },
        )
        for table, domains in DOMAINS
    )


def _count_violations(
    table_name: str, df: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate one aggregate per column in a single pass and unpivot to one row per column."""
    totals = df.agg(
        F.lit(table_name).alias("table_name"),
        *(expr.alias(column) for column, expr in agg_exprs.items()),
    )
    return totals.unpivot("table_name", list(agg_exprs), "column_name", "violations")
