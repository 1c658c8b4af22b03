"""Check that every query with a reference SQL statement matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from parcelscope.cli import discover_commands
from tests.awkward import build_edge_case_network
from tests.support import (
    SQL_FILES,
    NetworkBuilder,
    disable_broadcast_and_coalescing,
    assert_matches_sql,
)

NETWORKS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module", params=NETWORKS)
def comparisons(request, spark, tmp_path_factory):
    """Run a network's selected comparisons concurrently, as each alone leaves most cores idle."""
    network_name = request.param
    if network_name == "sample":
        data_dir = str(request.getfixturevalue("samples") / "sf0.01")
    else:
        builder = (
            build_edge_case_network() if network_name == "awkward" else NetworkBuilder()
        )
        data_dir = builder.write(tmp_path_factory.mktemp(network_name))

    def run_comparison(name):
        session = spark.newSession()
        with (
            disable_broadcast_and_coalescing(session)
            if network_name == "awkward"
            else nullcontext()
        ):
            result_df = discover_commands()[name](session, data_dir)
            assert_matches_sql(
                result_df, name, data_dir, may_be_empty=network_name == "empty"
            )

    test_items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_params = (item.callspec.params for item in test_items)
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == network_name
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_comparison, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
