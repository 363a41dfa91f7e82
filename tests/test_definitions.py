"""Tests for every named query, against its SQL definition and on empty tables.

Queries run concurrently in one SparkSession, as they would under a scheduler. This also speeds up the tests.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from latebell.plans.definitions import named_queries, sql_files
from tests.comparing import assert_matches_definition

QUERIES = named_queries()


@pytest.fixture(scope="module")
def runs(request, spark, odd_data, empty_data):
    """Submit each selected test's query up front and yield the futures, keyed by test item."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item: pool.submit(
            run_query,
            item.callspec.params["name"],
            empty_data if "empty" in item.originalname else odd_data,
        )
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def own_run(request, runs) -> Future:
    return runs[request.node]


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql_files()])
def test_query_matches_sql_definition(own_run, odd_data, name):
    assert_matches_definition(own_run.result(), name, odd_data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(own_run, name):
    assert own_run.result().num_rows == 0
