"""Test each query against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from starcask.cli import discover_queries
from tests.comparison import STATEMENTS, assert_same_table, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if name in STATEMENTS
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
# A query may register tables or views in the catalog, so run it on one dataset at a time.
QUERY_LOCKS = {name: Lock() for name in QUERIES}


def compare(spark, data_dir: str, name: str) -> None:
    with QUERY_LOCKS[name]:
        result_df = QUERIES[name](spark, data_dir)
        assert_same_table(result_df, run_sql(data_dir, STATEMENTS[name]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_dir, odd_dir, empty_dir):
    """Run all selected test cases concurrently, since each mostly waits on small Spark jobs."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(compare, spark, data_dirs[case[0]], case[1]) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
