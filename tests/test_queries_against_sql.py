"""Compare each predefined query that has a SQL equivalent against DuckDB."""

from importlib import import_module

import pytest

from lotwise.plans.catalogue import discover_queries
from lotwise.runtime.limits import TASK_ROWS_SETTING
from tests import odd_tables
from tests.builders import get_physical_plan, session_settings
from tests.comparison import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in discover_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]

# Deliberately far from the defaults: query results must not depend on any of these settings.
NON_DEFAULT_SPARK_CONF = {
    TASK_ROWS_SETTING: "100",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(
    scope="module", params=[odd_tables.constant_tables, odd_tables.empty_tables]
)
def degenerate_data(request, spark, tmp_path_factory):
    return odd_tables.write_data_dir(
        request.param(spark), tmp_path_factory.mktemp("degenerate")
    )


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_sql_on_sample_data(spark, data, query, statement):
    result_df = query(spark, data)
    assert_matches_sql(result_df, statement, data)
    plan = get_physical_plan(result_df)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_sql_on_dirty_data_with_non_default_conf(
    spark, dirty_data, query, statement
):
    with session_settings(spark, NON_DEFAULT_SPARK_CONF):
        assert_matches_sql(query(spark, dirty_data), statement, dirty_data)


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_sql_on_degenerate_tables(
    spark, degenerate_data, query, statement
):
    assert_matches_sql(query(spark, degenerate_data), statement, degenerate_data)
