"""Validate every query on three datasets against its SQL specification, or a Python check if it has none."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from barrilake.catalog import discover_queries
from tests import brute_force
from tests.support import assert_tables_equal, run_sql

QUERIES = discover_queries()
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "cluster",
    "empty_dir": "spark",
}


def get_spec_sql(query_name: str) -> str | None:
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.specs"), query_name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since Spark scheduling overhead dominates on small tables."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_query(name: str, tables: str):
        session = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[tables])
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](session, data_dir).toArrow())

    yield {(case["name"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_query(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = results[name, tables].result()
    if sql := get_spec_sql(name):
        assert_tables_equal(actual, run_sql(sql, data_dir))
    else:
        getattr(brute_force, f"check_{name}")(actual.to_pandas(), data_dir)
    assert actual.num_rows > 0 or tables == "empty_dir"
