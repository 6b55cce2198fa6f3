"""Tests that every query with a SQL equivalent returns the same rows as its SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardrisk.catalog import get_named_queries
from cardrisk.statements import get_sql_path, load_sql
from tests.helpers import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_sql_path(query).exists()
}

# Maps each scenario to the names of its Spark session and data directory fixtures.
SCENARIOS = {
    "usual": ("spark", "small_dir"),
    "awkward": ("spark", "awkward_dir"),
    "split": ("splitting_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected cases, run concurrently because a single query leaves most cores idle."""

    def run_query(query, spark, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["scenario"]): pool.submit(
            run_query,
            QUERIES_WITH_SQL[case["name"]],
            *map(request.getfixturevalue, SCENARIOS[case["scenario"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(request, results, scenario, name):
    data_dir = request.getfixturevalue(SCENARIOS[scenario][1])
    assert_same_rows(
        results[name, scenario].result(),
        run_sql(load_sql(QUERIES_WITH_SQL[name]), data_dir),
    )
