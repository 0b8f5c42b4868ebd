"""Compare each query's column names, types and rows with the DuckDB statement of the same name."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallymill.core.settings import overridden
from tallymill.registry import all_queries
from tests.support.compare import assert_matches_sql
from tests.support.spark import LOW_THRESHOLDS


def get_sql_statement(query):
    sql_module = import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_statement(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a comparison future per selected query on one dataset, run concurrently for speed."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(query):
        assert_matches_sql(query(spark, folder), folder, get_sql_statement(query))

    conf_overrides = LOW_THRESHOLDS if request.param == "awkward" else {}
    with overridden(spark, conf_overrides), ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare, QUERIES_WITH_SQL[name])
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
