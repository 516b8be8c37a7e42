"""Tests that each named query with reference SQL matches DuckDB's result on the same files."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from skyledger.catalog import AREAS, get_area_queries
from tests.support.compare import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: (query, sql)
    for area in AREAS
    for name, query in get_area_queries(area).items()
    if (sql := getattr(import_module(f"skyledger.{area}.sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, delivery):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare_with_sql(query, sql):
        assert_matches_sql(query(spark, delivery), delivery, sql)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare_with_sql, *QUERIES_WITH_REFERENCE_SQL[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
