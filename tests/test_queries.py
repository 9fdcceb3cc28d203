"""Test every exact query against its DuckDB reference SQL on sample, edge-case and empty data."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.util import find_spec

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from chandlery.plans.catalog import Query, named_queries
from tests.compare import assert_tables_equal, run_sql

# These queries are approximate, model-based or stateful, and are tested in separate modules.
QUERIES_WITHOUT_SQL = {
    "approx_arrival_delay",
    "approx_distinct_keys",
    "approx_volume_quantiles",
    "backtest_breakout",
    "cluster_trading_hours",
    "column_profile",
    "forecast_range",
    "predict_direction",
    "score_candle_anomalies",
}

QUERIES = named_queries()


def _get_reference_sql(query: Query) -> str | None:
    module = f"{query.__module__}_sql"
    if find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    pool, futures = ThreadPoolExecutor(5), {}
    for test in tests:
        name, folder = test.callspec.params["name"], test.callspec.params["folder"]
        futures[test.nodeid] = pool.submit(
            run_query, name, request.getfixturevalue(folder)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_every_exact_query_has_reference_sql():
    assert {
        name for name, query in QUERIES.items() if _get_reference_sql(query) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, folder, name):
    expected = run_sql(
        request.getfixturevalue(folder), _get_reference_sql(QUERIES[name])
    )
    assert_tables_equal(results[request.node.nodeid].result(), expected)
