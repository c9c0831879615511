"""Check that each built-in query matches its SQL equivalent, where one exists."""

import importlib

import pytest

from landfall.queries import find_queries
from landfall.session import session_settings
from tests.support import NO_COALESCE_CONF, assert_matches_sql, get_data_dir


def find_queries_with_sql():
    for name, query in find_queries().items():
        sql_module = importlib.import_module("..sql", query.__module__)
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


QUERIES = list(find_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_platform_tables(spark, query, sql):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_edge_case_tables(spark, odd_tables, query, sql):
    with session_settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(query(spark, odd_tables), sql, odd_tables)
