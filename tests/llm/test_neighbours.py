"""Test the nearest-neighbour block join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from alertloom.llm import neighbours
from alertloom.llm.neighbours import Block, cosine_bounds, nearest_neighbours
from tests.support import assert_same_rows, make_dataframe


def vectors(spark, rows):
    records = [{"vec_id": i, "embedding": vector, "row": "extra"} for i, vector in rows]
    return make_dataframe(
        spark, "vec_id bigint, embedding array<double>, row string", records
    )


def find_neighbours_brute_force(query_ids, embeddings, k):
    def cosine(a, b):
        return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)

    for query_id in query_ids:
        scored = sorted(
            (-cosine(embeddings[query_id], v), i)
            for i, v in embeddings.items()
            if i != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -neg_score,
            }


@pytest.mark.parametrize("block_values", [400, neighbours.BLOCK_VALUES])
def test_matches_brute_force_with_duplicates_and_dense_clusters(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 64)
    points = np.random.default_rng(0).normal(size=(600, 16))
    points[::3] = points[0]
    points[1::6] = points[1] + 1e-3 * points[1::6]
    embeddings = dict(enumerate(points.tolist()))

    df = vectors(spark, embeddings.items())
    result = nearest_neighbours(df.filter("vec_id % 11 = 0"), df, 5, block_values)
    assert_same_rows(
        result, find_neighbours_brute_force(range(0, 600, 11), embeddings, 5)
    )


def test_scores_only_lowest_ids_among_duplicate_vectors(monkeypatch):
    scored_ids, original = [], neighbours._cosines

    def record_scored_ids(queries, query_indices, tile, candidate_indices):
        scored_ids.extend(tile.ids[candidate_indices].tolist())
        return original(queries, query_indices, tile, candidate_indices)

    monkeypatch.setattr(neighbours, "_cosines", record_scored_ids)
    assignments = [(2, True), *((vec_id, False) for vec_id in reversed(range(5_000)))]
    rows = [
        {"vec_id": i, "embedding": [1.0, 2.0], "is_query": is_query}
        for i, is_query in assignments
    ]
    result = neighbours._search_blocks(pa.Table.from_pylist(rows), 5)

    assert sorted(result["vec_id"].to_pylist()) == sorted(scored_ids) == [0, 1, 3, 4, 5]


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid = {
        -(2**63): [1.0, 0.0],
        1: [3e200, 5e200],
        2: [-1e-200, 1e-200],
        3: [2.0, 1.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    edge_cases = [
        (3, [2.0, 1.0]),
        (3, [1.0, 5.0]),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    df = vectors(spark, [*valid.items(), *enumerate(invalid, start=10), *edge_cases])

    rescaled = valid | {1: [3.0, 5.0], 2: [-1.0, 1.0]}
    assert_same_rows(
        nearest_neighbours(df, df, 5), find_neighbours_brute_force(valid, rescaled, 5)
    )


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_bounds_contain_exact_cosine_and_are_tight(width):
    points = np.random.default_rng(width).normal(size=(100, width))
    block = Block.quantize(np.arange(100), points)
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    lower, upper = cosine_bounds(block, block)

    assert block.codes.dtype == np.int8
    assert (lower <= normalized @ normalized.T).all() and (
        normalized @ normalized.T <= upper
    ).all()
    assert (upper - lower).max() < 0.06
