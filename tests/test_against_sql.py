"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty data."""

from importlib import import_module

import pytest

from tests.support import assert_same_table, get_executed_plan, run_sql


def _discover_sql_queries():
    for package in ("cleaning", "quality", "reports", "plans", "streaming"):
        queries, sql = (
            import_module(f"deedbook.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if getattr(query, "__module__", None) == queries.__name__ and hasattr(
                sql, name.upper()
            ):
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, any_dir, query, statement):
    result_df = query(spark, any_dir)

    assert_same_table(result_df, run_sql(any_dir, statement))
    plan = get_executed_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
