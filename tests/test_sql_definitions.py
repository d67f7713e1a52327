"""Check that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from functools import partial

import pytest

from tests.support import assert_matches_sql
from tidytill.catalog import discover_queries
from tidytill.runtime.parallelism import run_concurrently
from tidytill.sql_definitions import get_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_sql_definition(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.fixture
def folders(small_tables, awkward_tables, one_row_tables, empty_tables) -> list[str]:
    return [small_tables, awkward_tables, one_row_tables, empty_tables]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, folders, name):
    run_concurrently(
        spark, *(partial(check, spark, name, data_dir) for data_dir in folders)
    )
