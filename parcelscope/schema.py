"""Schemas, keys and value domains for the five tables of a delivery network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table and the raw feed that it is loaded from.

    The first column is the primary key, and exactly one column is a date or a timezone-naive timestamp.
    """

    name: str
    feed: str
    schema: StructType
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def temporal(self) -> StructField:
        """The table's date or timestamp column."""
        return next(field for field in self.schema if field.dataType in (DATE, TIME))

    @property
    def text_schema(self) -> StructType:
        """The schema used in feeds and CSV files, with the date or timestamp as a string."""
        data_types = {field.name: field.dataType for field in self.schema}
        return make_schema(**{**data_types, self.temporal.name: TEXT})

    @property
    def feed_schema(self) -> StructType:
        """The feed record schema: offset and timestamp in the source log, then the full row."""
        return StructType(
            [*make_schema(record_id=LONG, logged_at=TIME), *self.text_schema]
        )

    @property
    def versioned_schema(self) -> StructType:
        """The typed schema, preceded by the `record_id` of the source feed record."""
        return StructType([*make_schema(record_id=LONG), *self.schema])


STATIONS = Table(
    "delivery_stations",
    "station_feed",
    make_schema(
        station_id=LONG,
        station_code=TEXT,
        city=TEXT,
        zone_type=TEXT,
        daily_capacity=LONG,
        opened_date=DATE,
    ),
    also_unique=("station_code",),
)
DRIVERS = Table(
    "drivers",
    "driver_feed",
    make_schema(driver_id=LONG, driver_name=TEXT, home_station_id=LONG, hire_date=DATE),
)
ROUTES = Table(
    "routes",
    "route_feed",
    make_schema(
        route_id=LONG,
        station_id=LONG,
        driver_id=LONG,
        route_date=DATE,
        planned_stops=LONG,
        planned_duration_min=LONG,
        actual_duration_min=LONG,
    ),
)
PACKAGES = Table(
    "packages",
    "package_feed",
    make_schema(
        package_id=LONG,
        route_id=LONG,
        dest_zip=TEXT,
        service_type=TEXT,
        promised_date=DATE,
    ),
)
ATTEMPTS = Table(
    "delivery_attempts",
    "attempt_feed",
    make_schema(
        attempt_id=LONG,
        package_id=LONG,
        attempt_number=LONG,
        attempt_time=TIME,
        status=TEXT,
        failure_reason=TEXT,
    ),
    optional=("failure_reason",),
)
TABLES = (STATIONS, DRIVERS, ROUTES, PACKAGES, ATTEMPTS)

# Each entry is (child table, foreign key column, parent table whose primary key it references).
FOREIGN_KEYS = (
    (DRIVERS, "home_station_id", STATIONS),
    (ROUTES, "station_id", STATIONS),
    (ROUTES, "driver_id", DRIVERS),
    (PACKAGES, "route_id", ROUTES),
    (ATTEMPTS, "package_id", PACKAGES),
)

# Documented values of the categorical columns. These are not enforced on write.
ZONE_TYPES = ("urban", "suburban", "rural")
SERVICE_TYPES = ("standard", "prime_same_day")
ATTEMPT_NUMBERS = (1, 2)
STATUSES = ("delivered", "failed")
FAILURE_REASONS = (
    "customer_not_home",
    "access_problem",
    "address_issue",
    "package_damaged",
    "out_of_time",
)
DOMAINS = (
    (STATIONS, {"zone_type": ZONE_TYPES}),
    (PACKAGES, {"service_type": SERVICE_TYPES}),
    (
        ATTEMPTS,
        {
            "attempt_number": ATTEMPT_NUMBERS,
            "status": STATUSES,
            "failure_reason": FAILURE_REASONS,
        },
    ),
)
