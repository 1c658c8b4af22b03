"""Read and write the five tables as `<folder>/<table>.parquet` or `<folder>/<table>.csv`.

Each path may be a single file or a folder of files. Schemas are declared, never inferred.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelscope.functions.dates import to_iso_string, parse_date, parse_timestamp
from parcelscope.network import Network
from parcelscope.schema import DATE, TABLES, Table
from parcelscope.sources.files import HadoopPath

FILE_FORMATS = ("parquet", "csv")

# RFC 4180: quotes inside a field are doubled, and a backslash is an ordinary character.
_CSV_DIALECT = {"header": True, "escape": '"'}
READ_OPTIONS = {
    "parquet": {},
    # Spark reads an unquoted empty field as `nullValue`. A random sentinel that never occurs in
    # the data keeps "" distinct from null.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so each must be small enough for a single task.
    "maxRecordsPerFile": 2_000_000,
}


class InputError(ValueError):
    """Raised when the folders given to a job are invalid or incomplete."""


def locate_dataset(
    spark: SparkSession, folder: str, name: str, file_format: str | None = None
) -> tuple[str, str]:
    """Return a dataset's path and format, preferring Parquet unless a format is given."""
    if file_format not in (None, *FILE_FORMATS):
        raise InputError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    for candidate in [file_format] if file_format else FILE_FORMATS:
        path = f"{folder}/{name}.{candidate}"
        if HadoopPath(spark, path).exists():
            return path, candidate
    raise InputError(f"{name} is missing from {folder}")


def read_dataset(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read Parquet or CSV files with a declared schema."""
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def parse_temporal_column(table: Table, fractions: bool = False) -> Column:
    """Parse the table's date or timestamp column from ISO strings; invalid values become null."""
    name = table.temporal.name
    return (
        parse_date(name)
        if table.temporal.dataType == DATE
        else parse_timestamp(name, fractions)
    )


def read_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str | None = None,
    read: Callable[[SparkSession, str, str, StructType], DataFrame] = read_dataset,
) -> DataFrame:
    """Read one stored table with `read`, which defaults to a batch reader."""
    path, resolved_format = locate_dataset(spark, folder, table.name, file_format)
    if resolved_format == "parquet":
        return read(spark, path, resolved_format, table.schema)
    df = read(spark, path, resolved_format, table.text_schema)
    return df.withColumn(
        table.temporal.name, parse_temporal_column(table, fractions=True)
    )


def read_network(
    spark: SparkSession, folder: str, file_format: str | None = None
) -> Network:
    """Load the tables in a folder lazily. Only those that an analysis uses need to exist."""
    return Network(lambda table: read_table(spark, folder, table, file_format))


def write_table(
    df: DataFrame, folder: str, table: Table, file_format: str = "parquet"
) -> None:
    """Overwrite one stored table so that every value round-trips through `read_table`."""
    df = df.select(*table.columns)
    options = {}
    if file_format == "csv":
        df = df.withColumn(table.temporal.name, to_iso_string(table.temporal.name))
        options = _CSV_WRITE_OPTIONS
    df.write.save(
        f"{folder}/{table.name}.{file_format}", file_format, "overwrite", **options
    )


def require_tables(spark: SparkSession, folder: str) -> None:
    """Raise an `InputError` listing any tables or declared columns missing from the folder.

    Reading with a declared schema would silently fill a missing Parquet column with nulls.
    """
    errors = []
    for table in TABLES:
        try:
            path, file_format = locate_dataset(spark, folder, table.name)
            actual_columns = spark.read.load(
                path, file_format, **READ_OPTIONS[file_format]
            ).columns
        except InputError as exc:
            errors.append(str(exc))
        except AnalysisException:
            errors.append(f"{table.name} has no readable file")
        else:
            errors += [
                f"{table.name} lacks {c}"
                for c in table.columns
                if c not in actual_columns
            ]
    if errors:
        raise InputError("; ".join(errors))
