"""A small test network with every kind of edge-case row and many ties.

All data is synthetic, including the deliberately corrupted text.
"""

import random
from datetime import date, datetime, time, timedelta

from parcelscope.schema import (
    ATTEMPTS,
    DRIVERS,
    FAILURE_REASONS,
    PACKAGES,
    ROUTES,
    STATIONS,
    TABLES,
)
from tests.support import NetworkBuilder, failed

HOT_KEY_ID = 0
BUSY_STATION_ID = 500
EDGE_CASE_STRINGS = (
    "",
    " padded ",
    "Failed",
    'said "no", left',
    "back\\slash\\",
    "two\r\nlines\n",
    "\\N",
    "# hash",
    "Zoë \U0001f4e6",
    "Ａ wide",
    "long " * 3000,
)
EDGE_CASE_DATES = (
    "18.04.2026",
    "2026-4-18",
    "2026-02-30",
    "0000-01-01",
    "2026-03-02\n",
    " 2026-03-02",
    "２026-03-02",
    "2026",
    "n/a",
    "",
    "0001-01-02",
    "1582-10-10",
    "2024-02-29",
)
EDGE_CASE_TIME_SUFFIXES = (
    "T24:00:00",
    "T10:00:60",
    " 10:00:00",
    "T10:00",
    "T10:00:00Z",
    "T10:00:00.5",
)
EDGE_CASE_TIMESTAMPS = [f"{day}T10:00:00" for day in EDGE_CASE_DATES] + [
    f"2026-03-02{t}" for t in EDGE_CASE_TIME_SUFFIXES
]
# Dates around the year boundary and the start of European daylight saving time (DST).
DAYS = [
    *(date(2025, 12, 27) + timedelta(offset) for offset in range(12)),
    *(date(2026, 3, 26) + timedelta(offset) for offset in range(6)),
]
ROW_COUNTS = {STATIONS: 9, DRIVERS: 16, ROUTES: 260, PACKAGES: 1500, ATTEMPTS: 3000}


def build_edge_case_network(seed=1):
    """Build tables, feeds and scanner lines, with a third of the attempts skewed to one package."""
    rng = random.Random(seed)
    builder = NetworkBuilder()
    for table in TABLES:
        for key in range(-1, ROW_COUNTS[table] - 1):
            builder.add(table, **{table.key: key}, **_generate_row_values(rng, table))
        _add_feed(builder, rng, table)
    builder.station(station_id=2**62, daily_capacity=2**40)
    _add_busy_drivers(builder, rng)
    _add_dst_failure_spike(builder)
    _add_high_failure_day(builder)
    _add_scan_lines(builder, rng)
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder


def _generate_row_values(rng, table):
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    def sample_foreign_key(parent_table):
        return rng.randrange(
            -1, ROW_COUNTS[parent_table] + ROW_COUNTS[parent_table] // 20
        )

    day = sample_value(DAYS, [None])
    if table is STATIONS:
        return dict(
            city=rng.choice(["Town", "TOWN", "all"]),
            zone_type=rng.choice(["urban", "urban", "rural", "Urban ", ""]),
            daily_capacity=rng.choice([-3, 0, 5, 8, 10, 10, 16, 40]),
            opened_date=day,
        )
    if table is DRIVERS:
        tenure = timedelta(rng.choice([-2, 0, 88, 90, 363, 365, 900]))
        return dict(
            driver_name=rng.choice(["Sam", *EDGE_CASE_STRINGS[:5]]),
            home_station_id=sample_foreign_key(STATIONS),
            hire_date=day and day - tenure,
        )
    if table is ROUTES:
        return dict(
            station_id=sample_foreign_key(STATIONS),
            driver_id=sample_foreign_key(DRIVERS),
            route_date=day,
            planned_stops=rng.randrange(6),
            planned_duration_min=sample_value([60, 80, 120], [0, -5]),
            actual_duration_min=sample_value([60, 70, 90, 140], [0, -1, 2880]),
        )
    if table is PACKAGES:
        return dict(
            route_id=sample_foreign_key(ROUTES),
            dest_zip=sample_value(
                [f"0{code}" for code in range(1000, 1008)], EDGE_CASE_STRINGS
            ),
            service_type=sample_value(
                ["standard", "prime_same_day"], EDGE_CASE_STRINGS[:3]
            ),
            promised_date=sample_value([day], [date(2027, 1, 1), date(2025, 11, 1)]),
        )
    time_of_day = time(
        rng.choice([0, 1, 2, 3, 23]), rng.choice([0, 30]), 0, sample_value([0], [1])
    )
    status = sample_value(["delivered", "delivered", "failed"], EDGE_CASE_STRINGS[:3])
    reasons = FAILURE_REASONS if status == "failed" else [None]
    return dict(
        package_id=HOT_KEY_ID if rng.random() < 1 / 3 else sample_foreign_key(PACKAGES),
        attempt_number=sample_value([1, 1, 2], [0, 3, 9]),
        attempt_time=day
        and datetime.combine(sample_value([day], [date(1969, 12, 31)]), time_of_day),
        status=status,
        failure_reason=sample_value(reasons, [None, None, *EDGE_CASE_STRINGS]),
    )


def _add_feed(builder, rng, table):
    """Add unchanged rows, updates and inserts to a feed, some incomplete, malformed or duplicated."""
    row_count = ROW_COUNTS[table]
    temporal_column = table.temporal.name
    for record_id in range(row_count // 3 + 25):
        if rng.random() < 0.25:
            values = dict(rng.choice(builder.rows[table.name]))
        else:
            values = {
                table.key: rng.randrange(row_count // 2, row_count + 12),
                **_generate_row_values(rng, table),
            }
        if table is STATIONS and rng.random() < 0.4:
            values["station_code"] = "shared"
        if rng.random() < 0.15:
            values[temporal_column] = rng.choice(
                EDGE_CASE_TIMESTAMPS if table is ATTEMPTS else EDGE_CASE_DATES
            )
        if rng.random() < 0.15:
            values[rng.choice(table.columns)] = None
        logged_at = datetime(2026, 3, 29) + timedelta(minutes=30 * rng.randrange(60))
        key = values.pop(table.key)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            builder.record(table, record_id, key, logged_at, **values)


def _add_busy_drivers(builder, rng):
    """Add enough scans for drivers to qualify for one station's leaderboard, with many ties."""
    station_id = builder.station(station_id=BUSY_STATION_ID)
    for driver_id in range(ROW_COUNTS[DRIVERS]):
        key = 10_000 + driver_id
        builder.route(route_id=key, station_id=station_id, driver_id=driver_id)
        builder.package(package_id=key, route_id=key)
        failure_count = rng.choice([10, 20, 30, 40, 50, 60, 70, 80])
        for scan_index in range(499 if driver_id == 3 else 500):
            outcome = failed() if scan_index < failure_count else {}
            builder.attempt(
                attempt_id=key * 1000 + scan_index, package_id=key, **outcome
            )


def _add_dst_failure_spike(builder):
    """Add a failure spike spanning the hour skipped by the DST transition."""
    start_time = datetime(2026, 3, 29, 1, 30)
    key = 20_000
    builder.route(
        route_id=key,
        station_id=BUSY_STATION_ID,
        driver_id=99,
        route_date=start_time.date(),
    )
    builder.package(package_id=key, route_id=key)
    for minute in range(120):
        attempt_time = start_time + timedelta(minutes=minute)
        outcome = failed() if minute % 2 else {}
        builder.attempt(
            attempt_id=key * 1000 + minute,
            package_id=key,
            attempt_time=attempt_time,
            **outcome,
        )


def _add_high_failure_day(builder):
    """Add a baseline day with 200 delivered packages, then a day on which 10 of 20 fail."""
    station_id = builder.station(station_id=30_000)
    for day in (0, 1):
        builder.route(
            route_id=station_id + day, station_id=station_id, route_date=DAYS[day]
        )
    for package_index in range(220):
        key = station_id + package_index
        day = package_index // 200
        builder.package(package_id=key, route_id=station_id + day)
        builder.attempt(
            attempt_id=key, package_id=key, **(failed() if day and key % 2 else {})
        )


def _add_scan_lines(builder, rng):
    numbers = ["7"] * 12 + [
        '"7"',
        "-0",
        "007",
        "+7",
        " 7",
        "7.0",
        "",
        str(2**63),
        str(-(2**63)),
    ]
    timestamps = [
        "2026-03-29T02:30:00",
        '"2026-03-02T10:00:00"',
        "2026-03-02T24:00:00",
        "",
    ]
    quoted = [
        '"' + text.replace('"', '""') + '"' for text in (*EDGE_CASE_STRINGS, '"' * 9000)
    ]
    texts = [
        "delivered",
        "",
        " x ",
        "a\\",
        'mid"quote',
        '"open',
        '"closed" late',
        *quoted,
    ]
    for line in ("", ",".join(ATTEMPTS.columns), ",,,,,", " ", "7;7;1;;delivered;"):
        builder.scan_line(line)
    for _ in range(400):
        fields = [
            *rng.choices(numbers, k=3),
            rng.choice(timestamps),
            *rng.choices(texts, k=3),
        ]
        builder.scan_line(",".join(fields[: rng.choice([5, 6, 6, 6, 6, 7])]))
