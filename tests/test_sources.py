"""Tests for file I/O: round trips, input and output validation, layouts and KeyedTable."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelscope import read_network
from parcelscope.schema import ATTEMPTS, LONG, PACKAGES, TEXT, make_schema
from parcelscope.sources import clustered, feeds
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.scan_files import read_scan_files
from parcelscope.sources.tables import InputError
from parcelscope.sources.views import register_views
from tests.awkward import HOT_KEY_ID, build_edge_case_network
from tests.support import (
    MONDAY,
    NetworkBuilder,
    disable_broadcast_and_coalescing,
    frame,
    get_physical_plan,
    rows,
    unordered,
)


def test_csv_feed_preserves_leading_zeros_and_flags_invalid_dates(spark, tmp_path):
    (tmp_path / "package_feed.csv").write_text(
        "record_id,logged_at,package_id,route_id,dest_zip,service_type,promised_date\n"
        "1,2026-03-02T08:00:00,1,1,01234,standard,2026-03-02\n"
        '2,2026-03-02T08:00:00,2,1,"",standard,02.03.2026\n'
        "3,2026-03-02T08:00:00,3,1,,standard,\n"
    )
    parsed_df = feeds.parse_feed(
        feeds.read_feed(spark, str(tmp_path), PACKAGES), PACKAGES
    )
    assert rows(parsed_df, "dest_zip", "promised_date", "unreadable") == [
        ("01234", MONDAY, False),
        ("", None, True),
        (None, None, False),
    ]


def test_network_casts_narrower_types_and_drops_extra_columns(spark):
    builder = NetworkBuilder()
    builder.package()
    network = builder.network(spark)
    nonconforming_df = network.packages.withColumns(
        {"route_id": F.lit(1), "status": F.lit("booked")}
    )
    assert (
        network.replace(PACKAGES, nonconforming_df).packages.dtypes
        == network.packages.dtypes
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="delivery_attempts is missing"):
        read_network(spark, str(tmp_path))[ATTEMPTS]


@pytest.mark.parametrize("output", ["data", "data/", "data/../data", "."])
def test_output_folder_rejects_path_containing_input(spark, tmp_path, output):
    with pytest.raises(InputError, match="holds the input"):
        OutputFolder(spark, f"{tmp_path}/{output}", data_dir=str(tmp_path / "data"))


def test_output_folder_rejects_directory_with_unrelated_content(spark, tmp_path):
    (tmp_path / "routes").mkdir()
    with pytest.raises(InputError, match="neither empty"):
        OutputFolder(spark, str(tmp_path))


def test_invalid_scan_lines_are_retained_with_raw_text(spark, tmp_path):
    builder = NetworkBuilder()
    # Synthetic lines: one valid, one truncated and one with an unreadable package label.
    lines = [
        '1,2,1,soon,failed,"gate ""B"", rear"',
        '2,2,1,,failed,"gate',
        "3,NOREAD,1,,failed,",
    ]
    for line in lines:
        builder.scan_line(line)
    read_scan_files(spark, builder.write(tmp_path / "in"), str(tmp_path / "out"))
    valid_df = spark.read.parquet(str(tmp_path / "out/scans/readable=true"))
    invalid_df = spark.read.parquet(str(tmp_path / "out/scans/readable=false"))
    assert rows(valid_df, *ATTEMPTS.columns) == [
        (1, 2, 1, None, "failed", 'gate "B", rear')
    ]
    assert sorted(rows(invalid_df, "line_id", "file_name", "line_text", "outcome")) == [
        (2, "gate.csv", lines[1], "malformed"),
        (3, "gate.csv", lines[2], "bad_number"),
    ]


def test_custom_sql_can_query_registered_views(spark, tmp_path):
    builder = NetworkBuilder()
    builder.tour(3)
    query = "SELECT count(*) FROM packages JOIN routes USING (route_id)"
    assert rows(register_views(spark, builder.write(tmp_path), query)) == [(3,)]


def test_reopened_clustered_layout_joins_without_shuffle(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "a folder's name"))
    clustered.store_clustered(
        build_edge_case_network(seed=2).network(spark), output, buckets=3
    )
    network = build_edge_case_network().network(spark)
    clustered.store_clustered(network, output, buckets=8)
    for table in spark.catalog.listTables():
        if not table.isTemporary:
            spark.sql(f"DROP TABLE {table.name}")

    facts = clustered.open_clustered(spark, output.path)
    assert facts.hot_packages == [HOT_KEY_ID]
    for name in ("routes", "packages", "attempts"):
        assert unordered(rows(getattr(facts, name))) == unordered(
            rows(getattr(network, name))
        )
    with disable_broadcast_and_coalescing(spark):
        joined_df = facts.attempts_with_packages()
        expected_df = network.attempts.join(network.packages, "package_id")
        assert unordered(rows(joined_df)) == unordered(rows(expected_df))
        assert "hashpartitioning" not in get_physical_plan(joined_df)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), make_schema(k=LONG, v=TEXT), ["k"], merge_every=2
        )

    @staticmethod
    def write(spark, table, version, changes):
        """Upsert a mapping of keys to values, where a value of None deletes the key."""
        changes_df = frame(spark, "k long, v string", changes.items())
        table.upsert(version, changes_df, live=F.isnotnull("v"))

    def test_upserts_match_dict_semantics_across_compactions(self, spark, table):
        batches = [
            {1: "a", 2: "b", 9: None},
            {1: None},
            {1: "c", 3: "d"},
            {2: None},
            {},
            {3: "e"},
        ]
        expected = {}
        assert rows(table.read()) == []
        for version, changes in enumerate(batches, 1):
            self.write(spark, table, version, changes)
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            assert sorted(rows(table.read())) == sorted(expected.items())
        assert rows(table.read(2)) == [(2, "b")]
        assert rows(
            table.read_for(6, frame(spark, "k long", [(2,), (3,), (None,)]))
        ) == [(3, "e")]
        assert [Path(folder).name for folder in table.expired_folders()] == ["v2", "v3"]

    def test_compaction_does_not_rewrite_initial_snapshot(self, spark, table, tmp_path):
        self.write(spark, table, 0, dict.fromkeys(range(100), "old"))
        for version in range(1, 5):
            self.write(spark, table, version, {version: "new"})
        assert spark.read.parquet(str(tmp_path / "v4/merged")).count() == 4
        assert sorted(rows(table.read().groupBy("v").count())) == [
            ("new", 4),
            ("old", 96),
        ]

    def test_failed_write_is_not_visible_and_retry_replaces_version(self, spark, table):
        self.write(spark, table, 1, {1: "a"})
        failing_df = spark.range(1).select(
            F.col("id").alias("k"), F.raise_error("lost").cast(TEXT)
        )
        with pytest.raises(Exception, match="lost"):
            table.upsert(2, failing_df.toDF("k", "v"))
        assert rows(table.read()) == [(1, "a")]
        self.write(spark, table, 2, {2: "b"})
        self.write(spark, table, 2, {3: "c"})
        assert sorted(rows(table.read())) == [(1, "a"), (3, "c")]

    def test_rejects_stale_or_skipped_versions(self, spark, table):
        self.write(spark, table, 1, {1: "a"})
        self.write(spark, table, 2, {1: "b"})
        for version in (1, 4):
            with pytest.raises(RuntimeError):
                self.write(spark, table, version, {1: "c"})
