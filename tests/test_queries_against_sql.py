"""Check each built-in query that has reference SQL against DuckDB's result for that SQL."""

from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

import pytest

from tablewright.queries.catalog import discover_queries
from tests.support import assert_matches_sql


def sql_beside(query: Callable) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES = list(filter(sql_beside, discover_queries().values()))


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(results, any_dir, query):
    assert_matches_sql(results[query], any_dir, sql_beside(query))
