"""Tests that results are unchanged when all executor data is lost between the steps of a job."""

import pytest

from alertloom.plans.catalog import QUERIES
from alertloom.scaling import joins
from tests.support import assert_same_rows, simulate_executor_loss, run_reference_query


@pytest.mark.usefixtures("losing_after_every_step")
@pytest.mark.parametrize(
    "name", ["first_reporters", "incident_clusters", "upsert_index_stream"]
)
def test_recomputes_data_after_executor_loss(spark, monkeypatch, odd_dir, name):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    result_df = QUERIES[name](spark, odd_dir)
    expected = run_reference_query(odd_dir, name)
    assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
