"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from parcelscope import local_session

pytest.register_assert_rewrite("tests.brute_force", "tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = local_session(cores=8, memory_gb=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample networks sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
