"""Tests that every query with reference SQL matches the result of that SQL in DuckDB."""

import re

import pytest

from alertloom.plans.catalog import QUERIES
from alertloom.plans.statements import has_statement
from alertloom.sources import tables
from tests.support import assert_same_rows, get_physical_plan, run_reference_query

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_query_matches_reference_sql(
    spark, request, monkeypatch, written_plans, data, name
):
    # Repartition even these small tables so that rows with the same key start in different tasks.
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    expected = run_reference_query(data_dir, name)

    assert expected
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(r"Filter .*UDF\(", plan), "a filter runs the model again"
