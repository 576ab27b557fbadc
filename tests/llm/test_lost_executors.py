"""Test that corpus queries return the same rows when all executor data is lost between steps."""

import pytest

from alertloom.llm import queries
from tests.support import assert_same_rows, simulate_executor_loss, collect_rows


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.near_duplicates, queries.packed_pieces],
)
def test_recomputes_data_after_executor_loss(spark, request, small_sample_dir, query):
    expected = collect_rows(query(spark, small_sample_dir))
    request.getfixturevalue("losing_after_every_step")
    result = query(spark, small_sample_dir)
    assert_same_rows(result, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
