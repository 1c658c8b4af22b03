"""Test helpers for building small networks and comparing results with their reference SQL."""

import math
import re
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema

import parcelscope
from parcelscope import Network
from parcelscope.schema import ATTEMPTS, DRIVERS, PACKAGES, ROUTES, STATIONS, TABLES
from parcelscope.sources.scan_files import SCAN_LINE_SCHEMA, SCAN_LINES

SQL_FILES = {
    path.stem: path for path in sorted(Path(parcelscope.__file__).parent.rglob("*.sql"))
}
SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{table.feed: table.feed_schema for table in TABLES},
    SCAN_LINES: SCAN_LINE_SCHEMA,
}
MONDAY = date(2026, 3, 2)

_DEFAULTS = {
    STATIONS: dict(
        city="Town", zone_type="urban", daily_capacity=100, opened_date=MONDAY
    ),
    DRIVERS: dict(driver_name="Driver", home_station_id=1, hire_date=date(2020, 1, 1)),
    ROUTES: dict(
        station_id=1,
        driver_id=1,
        route_date=MONDAY,
        planned_stops=10,
        planned_duration_min=100,
        actual_duration_min=110,
    ),
    PACKAGES: dict(
        route_id=1, dest_zip="01234", service_type="standard", promised_date=MONDAY
    ),
    ATTEMPTS: dict(
        package_id=1,
        attempt_number=1,
        attempt_time=datetime(2026, 3, 2, 12),
        status="delivered",
        failure_reason=None,
    ),
}


def failed(reason="customer_not_home"):
    """Return the column values for a failed attempt."""
    return {"status": "failed", "failure_reason": reason}


class NetworkBuilder:
    """Build a test network row by row, using defaults for any columns a test does not set."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table, **values):
        """Add a table row and return its primary key, which auto-increments from 1 unless given."""
        row = self._row(
            table, values.pop(table.key, len(self.rows[table.name]) + 1), values
        )
        self.rows[table.name].append(row)
        return row[table.key]

    def station(self, **values):
        return self.add(STATIONS, **values)

    def driver(self, **values):
        return self.add(DRIVERS, **values)

    def route(self, **values):
        return self.add(ROUTES, **values)

    def package(self, **values):
        return self.add(PACKAGES, **values)

    def attempt(self, **values):
        return self.add(ATTEMPTS, **values)

    def tour(self, packages, failures=0, dest_zip="01234", **route_values):
        """Add a route with `packages` packages and one attempt each, of which `failures` fail."""
        route_id = self.route(**route_values)
        for index in range(packages):
            package_id = self.package(route_id=route_id, dest_zip=dest_zip)
            self.attempt(
                package_id=package_id, **(failed() if index < failures else {})
            )
        return route_id

    def record(
        self, table, record_id, key, logged_at=datetime(2026, 3, 2, 13), **values
    ):
        """Add a feed record."""
        row = self._row(table, key, values)
        if isinstance(row[table.temporal.name], date):
            row[table.temporal.name] = row[table.temporal.name].isoformat()
        self.rows[table.feed].append(
            {"record_id": record_id, "logged_at": logged_at, **row}
        )

    def scan_line(self, text):
        line_id = len(self.rows[SCAN_LINES]) + 1
        self.rows[SCAN_LINES].append(
            dict(line_id=line_id, file_name="gate.csv", line_text=text)
        )

    def frame(self, spark, name):
        return spark.createDataFrame(self._arrow(name), SCHEMAS[name])

    def network(self, spark):
        return Network(lambda table: self.frame(spark, table.name))

    def feeds(self, spark):
        return {table: self.frame(spark, table.feed) for table in TABLES}

    def write(self, data_dir):
        """Append the rows to each dataset as a new Parquet part file and return `data_dir`."""
        for name in SCHEMAS:
            dataset_dir = Path(data_dir) / f"{name}.parquet"
            dataset_dir.mkdir(parents=True, exist_ok=True)
            num_files = len(list(dataset_dir.iterdir()))
            if self.rows[name] or not num_files:
                pq.write_table(
                    self._arrow(name), dataset_dir / f"part-{num_files}.parquet"
                )
        return str(data_dir)

    def _arrow(self, name):
        return pa.Table.from_pylist(self.rows[name], to_arrow_schema(SCHEMAS[name]))

    @staticmethod
    def _row(table, key, values):
        assert set(values) <= set(table.columns)
        code_default = {"station_code": f"S{key}"} if table is STATIONS else {}
        return {table.key: key, **code_default, **_DEFAULTS[table], **values}


def frame(spark, schema, data):
    """Create a DataFrame from tuples as a local relation, so scanning it needs no Python worker."""
    struct_type = spark.createDataFrame([], schema).schema
    records = [dict(zip(struct_type.fieldNames(), row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def unordered(data):
    """Sort rows for order-insensitive comparison, using a null-safe key with rounded floats."""

    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(map(tuple, data), key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual, expected):
    """Assert that rows are equal, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def get_physical_plan(df):
    """Return the physical plan as text; after execution, only the final AQE plan is included."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path_glob}'")
    return connection


def assert_matches_sql(
    result_df, query_name, data_dir, ordered=True, may_be_empty=False
):
    """Assert that a DataFrame has the same schema and rows as its reference SQL run in DuckDB.

    Row order is also checked if `ordered` is true and the query ends with ORDER BY.
    """
    query = SQL_FILES[query_name].read_text(encoding="utf-8")
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    type_mapping = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
    expected_types = [
        type_mapping.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    normalize = (
        list if ordered and query.splitlines()[-1].startswith("ORDER BY") else unordered
    )
    expected_rows = normalize(expected.fetchall())
    assert expected_rows or may_be_empty, "this input gives the query nothing to find"
    assert_same_rows(normalize(rows(result_df)), expected_rows)


@contextmanager
def stopped_at(owner, method, when=lambda *_: True):
    """Simulate a killed job by patching `method` to raise, and assert that the block is aborted."""
    original = getattr(owner, method)

    def inject_failure(instance, *args):
        if when(*args):
            raise InterruptedError
        return original(instance, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast_and_coalescing(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    return configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@contextmanager
def rows_moved(spark):
    """Collect 'read', 'shuffled' and 'written' row counts for all tasks run within the block.

    'per_task' is the maximum, across stages, of the average shuffle records read per task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().nextJobId()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scala_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(written=stage.outputRecords())
            records_per_task = stage.shuffleReadRecords() // max(stage.numTasks(), 1)
            metrics["per_task"] = max(metrics["per_task"], records_per_task)
