"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support.fixtures import tiny_size_limits
from tests.support.plans import assert_no_cross_join_or_python_udf, intermediate_results
from tests.support.sql_comparison import assert_same_rows, run_sql
from wattledger.cli import named_queries


def _get_reference_sql(name, query):
    module_name = query.__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


_QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := _get_reference_sql(name, query))
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    """Run the selected queries on one dataset. They run concurrently because each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query_and_reference(name):
        query, reference_sql = _QUERIES_WITH_SQL[name]
        result_df = query(spark, data_dir)
        return result_df, result_df.toArrow(), run_sql(reference_sql, data_dir)

    size_limits = (
        tiny_size_limits(spark) if request.param == "awkward" else nullcontext()
    )
    with size_limits, intermediate_results(spark) as intermediates, ThreadPoolExecutor(
        4
    ) as pool:
        futures = {
            name: pool.submit(run_query_and_reference, name)
            for name in sorted(selected_names)
        }
    for intermediate in intermediates:
        assert_no_cross_join_or_python_udf(intermediate)
    return futures


@pytest.mark.parametrize("name", _QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    result_df, actual, expected = outcomes[name].result()
    assert_no_cross_join_or_python_udf(result_df)
    assert_same_rows(actual, expected)
