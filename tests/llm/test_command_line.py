"""Tests for the corpus operator CLI."""

import pytest

from parcelscope.llm.__main__ import main


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out


def test_writes_query_result_and_archive_files(spark, samples, tmp_path):
    main(["archived_pages", str(samples / "sf0.001"), str(tmp_path)])
    pages_df = spark.read.parquet(str(samples / "sf0.001/pages.parquet"))
    assert (
        spark.read.parquet(str(tmp_path / "archived_pages")).count() == pages_df.count()
    )
    assert list(tmp_path.glob("archived_pages_files/*.warc.gz"))
