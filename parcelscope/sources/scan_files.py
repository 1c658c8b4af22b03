"""Parse scanner files: CSV lines of delivery attempts uploaded by handheld devices.

Spark's CSV reader tolerates stray and unclosed quotes, so it could accept a truncated scan as
valid. Each line is matched against a strict CSV grammar instead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.dates import parse_timestamp
from parcelscope.schema import ATTEMPTS, LONG, TEXT, make_schema
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import locate_dataset, read_dataset

SCAN_LINES = "scan_lines"
SCAN_LINE_SCHEMA = make_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)

_HEADER = ",".join(ATTEMPTS.columns)
_INTEGER_COLUMNS = ("attempt_id", "package_id", "attempt_number")
# Matches one field and its trailing comma, anchored to the previous match. Possessive quantifiers
# prevent backtracking, so matching takes linear time and constant stack depth for any line length.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def parse_scan_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into an `outcome` and, if that is 'ok', the six typed attempt columns.

    The outcome is 'malformed' unless the line has exactly six fields, and 'bad_number' unless the
    first three are 64-bit integers. An unparseable timestamp becomes null without failing the
    line. Headers and empty lines are skipped.
    """
    records_df = lines_df.filter(~F.col("line_text").isin("", _HEADER))
    terminated_line = F.concat("line_text", F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 1)
    # explode() stops the optimizer from inlining the regex into every filter that uses its result.
    split_df = records_df.withColumn("fields", F.explode(F.array(fields)))
    unquoted_df = split_df.withColumns(
        {
            name: _unquote(F.get("fields", index))
            for index, name in enumerate(ATTEMPTS.columns)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            **{name: _parse_integer(F.col(name)) for name in _INTEGER_COLUMNS},
            "attempt_time": parse_timestamp("attempt_time"),
            "failure_reason": F.nullif("failure_reason", F.lit("")),
        }
    )
    fully_matched = F.array_join("fields", ",") == F.col("line_text")
    outcome = (
        F.when(
            (F.size("fields") != len(ATTEMPTS.columns)) | ~fully_matched, "malformed"
        )
        .when(reduce(or_, map(F.isnull, _INTEGER_COLUMNS)), "bad_number")
        .otherwise("ok")
    )
    attempt_columns = (
        F.when(_is_ok(), F.col(name)).alias(name) for name in ATTEMPTS.columns
    )
    return typed_df.withColumn("outcome", outcome).select(
        *lines_df.columns, "outcome", *attempt_columns
    )


def read_scan_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the parsed lines to `scans` in one write, and return each line's outcome and attempt.

    Partition `readable=true` holds the typed attempts; `readable=false` holds the rejected lines
    with their raw text.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    lines_df = read_dataset(
        spark, *locate_dataset(spark, data_dir, SCAN_LINES), SCAN_LINE_SCHEMA
    )
    quarantine_columns = {
        "readable": _is_ok(),
        "line_text": F.when(~_is_ok(), F.col("line_text")),
    }
    saved_df = output.save(
        "scans", parse_scan_lines(lines_df).withColumns(quarantine_columns), "readable"
    )
    return saved_df.select("line_id", "outcome", *ATTEMPTS.columns)


def _is_ok() -> Column:
    return F.col("outcome") == "ok"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
