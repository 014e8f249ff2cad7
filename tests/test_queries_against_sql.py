"""Test that every deterministic query matches its reference SQL statement."""

import re
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan


def find_queries_with_sql(
    package="pointstream.queries",
    module_names=("outliers", "clustering", "items", "files"),
):
    for module_name in module_names:
        queries = import_module(f"{package}.{module_name}")
        for name, sql in vars(import_module(f"{package}.{module_name}_sql")).items():
            if name.isupper() and callable(getattr(queries, name.lower(), None)):
                yield pytest.param(getattr(queries, name.lower()), sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_sql(spark, tables, capsys, query, sql):
    result_df = query(spark, tables)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df, capsys)
    )
    assert_matches_sql(result_df, tables, sql)
