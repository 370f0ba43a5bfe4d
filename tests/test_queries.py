"""Tests that every query expressible in SQL exactly matches its reference SQL."""

from pathlib import Path

import pytest

from quillmeter.queries.registry import QUERIES, get_reference_sql
from tests.odd_tables import write_edge_case_tables
from tests.result_columns import RESULT_COLUMNS
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def format_schema(df):
    return ", ".join(map(" ".join, df.dtypes))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, tables, name
):
    result_df = QUERIES[name](spark, tables)
    assert format_schema(result_df) == RESULT_COLUMNS[name]
    assert_matches_sql(result_df, get_reference_sql(name), tables)
    for operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_handles_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), get_reference_sql(name), empty_tables
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimate_or_model_handles_empty_tables(spark, empty_tables, name):
    global_aggregate_rows = {
        "approx_vocabulary_size": [(True, None, 0, 0)],
        "fare_model": [(0, None, None, None, None)],
    }
    result_df = QUERIES[name](spark, empty_tables)
    assert format_schema(result_df) == RESULT_COLUMNS[name]
    assert result_df.collect() == global_aggregate_rows.get(name, [])


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []
