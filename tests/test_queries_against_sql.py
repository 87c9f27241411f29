"""Check every query that has reference SQL in its package's ``expected`` module against DuckDB's result for that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from stowline.cli import get_snapshot_queries
from tests.support import bag, run_duckdb_query

QUERIES = get_snapshot_queries()
EXPECTED_SQL = {
    name: statement
    for package in ("plans", "sources", "streaming", "models", "quality")
    for name, query in QUERIES.items()
    if query.__module__ == f"stowline.{package}.queries"
    if (
        statement := getattr(
            importlib.import_module(f"stowline.{package}.expected"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, snapshot):
    """Run the selected queries concurrently, since query planning dominates the runtime on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES[name](spark, snapshot).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in EXPECTED_SQL
            if name in selected_names
        }


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(results, snapshot, name):
    actual = results[name].result()
    expected = run_duckdb_query(snapshot, EXPECTED_SQL[name])
    assert actual.column_names == expected.column_names
    assert bag(actual) == bag(expected)
