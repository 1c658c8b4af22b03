"""Read, parse and validate feeds of raw records.

Each record is a full row with its date or timestamp still a string. Delivery is at-least-once and
unordered; a higher `record_id` is newer.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.dates import day_of
from parcelscope.operators.aggregates import count_by_conditions, union_all
from parcelscope.operators.versions import get_latest_by_key
from parcelscope.schema import TABLES, Table
from parcelscope.sources.tables import (
    locate_dataset,
    parse_temporal_column,
    read_dataset,
)

Feeds = Mapping[Table, DataFrame]


def read_feed(
    spark: SparkSession, folder: str, table: Table, file_format: str | None = None
) -> DataFrame:
    """Read the raw feed for one table."""
    return read_dataset(
        spark,
        *locate_dataset(spark, folder, table.feed, file_format),
        table.feed_schema,
    )


def read_feeds(
    spark: SparkSession, folder: str, file_format: str | None = None
) -> Feeds:
    """Read all five raw feeds."""
    return {table: read_feed(spark, folder, table, file_format) for table in TABLES}


def parse_feed(feed_df: DataFrame, table: Table) -> DataFrame:
    """Parse the date or timestamp column, keeping all rows. `unreadable` flags parse failures."""
    column_name = table.temporal.name
    parsed_df = feed_df.withColumns(
        {
            "unreadable": F.isnotnull(column_name),
            column_name: parse_temporal_column(table),
        }
    )
    return parsed_df.withColumn(
        "unreadable", F.col("unreadable") & F.isnull(column_name)
    )


def read_typed_feeds(
    spark: SparkSession, folder: str, file_format: str | None = None
) -> Feeds:
    """Read all five feeds and parse them to their tables' column types."""
    raw_feeds = read_feeds(spark, folder, file_format)
    return {table: parse_feed(feed_df, table) for table, feed_df in raw_feeds.items()}


def is_incomplete(table: Table) -> Column:
    """Check whether a raw record has a null required column. Unparseable dates do not count."""
    return reduce(or_, (F.isnull(name) for name in table.required))


def rejected(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return the incomplete raw records, with a `reject_reason` listing their null columns."""
    missing_columns = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in table.required)
    )
    reason = F.concat(F.lit("missing "), missing_columns)
    return feed_df.filter(is_incomplete(table)).withColumn("reject_reason", reason)


def get_latest_records(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest complete raw record for each primary key."""
    return get_latest_by_key(
        feed_df.filter(~is_incomplete(table)), [table.key], "record_id"
    )


def get_latest_typed_rows(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest complete row for each primary key, parsed and with its `record_id`."""
    return parse_feed(get_latest_records(feed_df, table), table).select(
        "record_id", *table.columns
    )


def read_tables(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    """Read the five feeds into typed tables and count the records per feed and day.

    Records without a valid date are grouped under a null `calendar_day`, where `unreadable`
    distinguishes unparseable values from missing ones.
    """
    conditions = {"records": F.lit(True), "unreadable": F.col("unreadable")}

    def select_feed_days(table: Table, df: DataFrame) -> DataFrame:
        day = day_of(table.temporal.name).alias("calendar_day")
        return df.select(F.lit(table.feed).alias("feed_name"), day, "unreadable")

    feeds = read_typed_feeds(spark, data_dir, file_format)
    records_df = union_all(select_feed_days(table, df) for table, df in feeds.items())
    return count_by_conditions(records_df, conditions, by=["feed_name", "calendar_day"])
