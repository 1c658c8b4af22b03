"""Streaming duplicate detection with no limit on the time between duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_duplicates(stream_df: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct rows with a running `copies` count and an `is_new` flag.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas an aggregation combines
    them map-side. In a stream, `current_timestamp()` is the batch timestamp and is stable across
    replays, so a row is new if and only if it has been seen at a single timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*stream_df.columns).agg(
        F.count("*").alias("copies"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
    )
