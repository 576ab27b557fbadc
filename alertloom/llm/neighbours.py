"""Exact k-nearest-neighbour search by cosine similarity, as a block join of queries and candidates.

Each task multiplies the int8-quantized vectors of its two blocks, tile by tile. The quantization
errors bound how far each product can be from the true cosine, so only pairs that could still be in
a query's top k are rescored in double precision and pushed onto its heap. No true neighbour is lost.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from alertloom.llm.batches import pack_binary_array
from alertloom.scaling.ranking import get_top_rows

# Target total number of vector components per block.
BLOCK_VALUES = 2**21

# Candidate blocks shrink, down to this size, when cores would otherwise be idle.
MIN_BLOCK_VALUES = 2**16

TILE_QUERIES = 256
TILE_CANDIDATES = 2048

_MAX_CODE = 127
_ROUNDING_SLACK = 1e-6
_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Block(NamedTuple):
    """Vectors and their int8 codes: ``codes * steps`` is within ``errors`` of the unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantize(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
        return cls(ids, vectors, norms, codes, steps, errors)

    def take(self, rows: np.ndarray | slice) -> "Block":
        return Block(*(values[rows] for values in self))

    def first_copies(self, count: int) -> "Block":
        """Keep the ``count`` rows with the smallest ids for each distinct vector."""
        n_rows, dim = self.vectors.shape
        encoded = pack_binary_array(
            np.arange(n_rows + 1) * dim, self.vectors.ravel()
        ).dictionary_encode()
        return self.take(
            _top_k_per_group(encoded.indices.to_numpy(), [self.ids], count)
        )

    def tiles(self, rows: int) -> list["Block"]:
        return [
            self.take(slice(start, start + rows))
            for start in range(0, len(self.ids), rows)
        ]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``count`` neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is cosine
    similarity, with ties broken by the smaller id. A query never matches its own id or vectors of
    a different dimension. Rows with a null id are skipped, as are vectors that are null, empty or
    all zero, or that contain a null or non-finite component. Rows with the same id are
    deduplicated by keeping the lexicographically greatest vector.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_query_values = _count_values(queries)
    n_candidate_values = _count_values(candidates)
    n_query_blocks = n_query_values // block_values + 1
    n_candidate_blocks = max(
        n_candidate_values // block_values + 1,
        min(parallelism // n_query_blocks, n_candidate_values // MIN_BLOCK_VALUES),
    )

    def assign_blocks(
        rows: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        group_keys = {
            "row": query_block,
            "column": candidate_block,
            "width": size("embedding"),
        }
        return _prepare_embeddings(rows).withColumns(
            {"is_query": lit(is_query), **group_keys}
        )

    def search(rows: pa.Table) -> pa.Table:
        return _search_blocks(rows, count)

    pairs = (
        assign_blocks(
            queries,
            True,
            _assign_block_id(n_query_blocks),
            _explode_block_ids(n_candidate_blocks),
        )
        .union(
            assign_blocks(
                candidates,
                False,
                _explode_block_ids(n_query_blocks),
                _assign_block_id(n_candidate_blocks),
            )
        )
        .groupBy("row", "column", "width")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    top_pairs = get_top_rows(
        pairs, ["query_id"], [desc("score"), "vec_id"], count, rank="rank"
    )
    return top_pairs.select("query_id", "rank", "vec_id", "score")


def cosine_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's cosine, from its quantized dot product."""
    # BLAS has no integer matmul, so cast the codes to a float type that holds every sum exactly.
    exact_dtype = (
        np.float32 if _MAX_CODE**2 * queries.codes.shape[1] < 2**24 else np.float64
    )
    dot_products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates = dot_products.astype(np.float32, copy=False)
    estimates *= queries.steps.astype(np.float32)[:, None]
    estimates *= candidates.steps.astype(np.float32)

    # The slack covers float32 rounding error, here and wherever a bound is compared with a score.
    margins = (1 + queries.errors) * (1 + candidates.errors.max()) - (
        1 - _ROUNDING_SLACK
    )
    margins = margins.astype(np.float32)[:, None]
    return estimates - margins, estimates + margins


def _count_values(rows: DataFrame) -> int:
    return rows.agg(F.sum(array_size("embedding"))).first()[0] or 0


def _prepare_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        rows.filter(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _assign_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_blocks(rows: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count`` candidates within one pair of blocks."""
    sides = rows.filter(rows["is_query"]), rows.filter(pc.invert(rows["is_query"]))
    if not all(map(len, sides)):
        return _PAIRS_SCHEMA.empty_table()
    queries, candidates = (
        Block.quantize(
            side["vec_id"].to_numpy(),
            pc.list_flatten(side["embedding"]).to_numpy().reshape(len(side), -1),
        )
        for side in sides
    )
    # Identical vectors tie, so only the smallest ids can rank. Keep one extra for a self-match.
    candidates = candidates.first_copies(count + 1)
    pairs = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for tile in queries.tiles(TILE_QUERIES)
        for query_id, heap in zip(
            tile.ids, _fill_heaps(tile, candidates, count), strict=True
        )
        for score, negated_id in heap
    ]
    return pa.Table.from_pylist(pairs, _PAIRS_SCHEMA)


def _fill_heaps(
    queries: Block, candidates: Block, count: int
) -> list[list[tuple[float, int]]]:
    """Build a min-heap of the top ``count`` (score, negated id) entries for each query."""
    heaps = [[] for _ in queries.ids]
    thresholds = np.full(len(heaps), -np.inf)
    for tile in candidates.tiles(TILE_CANDIDATES):
        query_idx, candidate_idx = _prune_pairs(queries, tile, thresholds, count)
        scores, ids = (
            _cosines(queries, query_idx, tile, candidate_idx),
            tile.ids[candidate_idx],
        )
        top_idx = _top_k_per_group(query_idx, [-scores, ids], count)
        top_idx = top_idx[scores[top_idx] >= thresholds[query_idx[top_idx]]]
        entries = (values[top_idx].tolist() for values in (query_idx, scores, ids))
        for query, score, vec_id in zip(*entries, strict=True):
            heap = heaps[query]
            push = heapq.heappush if len(heap) < count else heapq.heappushpop
            push(heap, (score, -vec_id))
            if len(heap) == count:
                thresholds[query] = heap[0][0]
    return heaps


def _prune_pairs(
    queries: Block, tile: Block, thresholds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may reach the query's score threshold.

    A query with no threshold yet uses the ``count``-th largest lower bound in the tile.
    """
    lower, upper = cosine_bounds(queries, tile)
    thresholds, is_unset = thresholds.astype(np.float32), np.isinf(thresholds)
    if len(tile.ids) >= count:
        masked_lower = np.where(
            queries.ids[is_unset, None] != tile.ids, lower[is_unset], -np.inf
        )
        thresholds[is_unset] = np.partition(masked_lower, -count, axis=1)[:, -count]
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(upper >= thresholds[:, None]), len(tile.ids)
    )
    is_not_self = queries.ids[query_idx] != tile.ids[candidate_idx]
    return query_idx[is_not_self], candidate_idx[is_not_self]


def _cosines(
    queries: Block, asking: np.ndarray, tile: Block, offered: np.ndarray
) -> np.ndarray:
    """Compute the float64 cosine similarity of each pair, in tile-sized chunks.

    ``asking`` and ``offered`` are parallel arrays of row indices into ``queries`` and ``tile``.
    """
    dot_products = np.empty(len(asking))
    for start in range(0, len(asking), TILE_CANDIDATES):
        chunk = slice(start, start + TILE_CANDIDATES)
        # Unlike matmul, this gives identical sums for identical vectors regardless of position.
        dot_products[chunk] = (
            tile.vectors[offered[chunk]] * queries.vectors[asking[chunk]]
        ).sum(axis=1)
    return dot_products / (tile.norms[offered] * queries.norms[asking])


def _top_k_per_group(
    groups: np.ndarray, sort_keys: list[np.ndarray], count: int
) -> np.ndarray:
    """Return the indices of the first ``count`` elements per group, ordered by ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), groups])
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < count
    ]
