"""Test the named queries against their SQL definitions and on empty tables."""

import pytest

from snapledger.definitions import get_sql_definitions
from snapledger.queries import get_named_queries
from tests.support.tables import assert_same_rows, run_sql_definition


def parametrize_queries(query_names):
    return pytest.mark.parametrize(
        "name",
        [pytest.param(name, marks=pytest.mark.query(name)) for name in query_names],
    )


@parametrize_queries(get_sql_definitions())
def test_query_matches_sql_definition(name, result, data_dir):
    expected = run_sql_definition(name, data_dir)
    assert expected, "the data doesn't exercise this query"
    assert_same_rows(result, expected)
    assert list(result[0]) == list(expected[0])


@parametrize_queries(get_named_queries())
@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
def test_query_handles_empty_tables(name, result, data_dir):
    assert_same_rows(
        result,
        run_sql_definition(name, data_dir) if name in get_sql_definitions() else [],
    )
