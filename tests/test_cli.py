"""Tests for the command-line interface."""

import pytest

from parcelscope import cli


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_commands())


def test_prints_and_saves_analysis_result(spark, samples, tmp_path, capsys):
    cli.main(["table_row_counts", str(samples / "sf0.001"), "--output", str(tmp_path)])
    assert "delivery_attempts" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "table_row_counts")).count() == 5


def test_passes_options_to_job(spark, samples, tmp_path, capsys):
    data_dir = str(samples / "sf0.001")
    output_args = ["--output", str(tmp_path)]
    cli.main(
        [
            "register_views",
            data_dir,
            "--sql",
            "SELECT 'ad' || 'hoc' FROM routes LIMIT 1",
        ]
    )
    assert "adhoc" in capsys.readouterr().out
    cli.main(["run_full_analysis", data_dir, *output_args, "--sections", "capacity"])
    cli.main(
        ["stream_capacity_alerts", data_dir, *output_args, "--files-per-batch", "1"]
    )
    output_dirs = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    streaming_dirs = {"booked_volume", "capacity_alerts", "checkpoints"}
    assert output_dirs == {"weekly_growth", "capacity_runway", *streaming_dirs}


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["weekly_volume", str(tmp_path)])
    assert exc_info.value.code == 2 and "packages is missing" in capsys.readouterr().err
