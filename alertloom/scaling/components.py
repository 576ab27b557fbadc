"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local chunk of edges. A node that
appears in several chunks connects their roots, and those connections become the edges of the next
iteration. Edges are partitioned by their higher-ranked endpoint in a new pseudo-random ordering,
so at most the lowest-ranked node of each neighbourhood remains. This removes a constant fraction
of the nodes, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, xxhash64

from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize

LINKS_PER_SHARE = 1_000_000

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Return one (node, component) row per node in the (node_a, node_b) edges, all bigint.

    Each component is identified by one of its nodes. ``near`` lists columns that tend to be equal
    across connected edges; partitioning by them lets the first iteration do nearly all the work.
    """
    return _contract(edges, near, depth=0)


def _contract(edges: DataFrame, near: Sequence[str], depth: int) -> DataFrame:
    rank_a, rank_b = (
        xxhash64(lit(depth), node_col) for node_col in ("node_a", "node_b")
    )
    partitioned_edges = (
        edges.withColumn("share", xxhash64(*near) if near else greatest(rank_a, rank_b))
        .hint("rebalance", "share")
        .sortWithinPartitions("share")
        .select("node_a", "node_b", rank_a.alias("rank_a"), rank_b.alias("rank_b"))
    )
    merge = partial(_merge_in_chunks, links_per_share=LINKS_PER_SHARE)
    local_roots = materialize(
        partitioned_edges.mapInArrow(merge, "node bigint, root bigint")
    )

    roots = local_roots.groupBy("node").agg(
        F.min("root").alias("component"),
        F.max("root").alias("last"),
        count("*").alias("shares"),
    )
    boundary_nodes = materialize(roots.filter(col("component") != col("last")))
    if boundary_nodes.isEmpty():
        return roots.select("node", "component")

    root_edges = (
        salted_join(local_roots, boundary_nodes, ["node"], rows_per_key="shares")
        .filter(col("root") != col("component"))
        .select(col("root").alias("node_a"), col("component").alias("node_b"))
        .distinct()
    )
    component_mapping = _contract(root_edges, (), depth + 1).toDF("component", "merged")
    joined = salted_join(
        roots.select("node", "component"), component_mapping, ["component"], "left"
    )
    return materialize(
        joined.select("node", coalesce("merged", "component").alias("component"))
    )


def _merge_in_chunks(
    batches: Iterator[pa.RecordBatch], links_per_share: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's edges in chunks to bound memory use regardless of partition size."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= links_per_share:
            yield _local_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _local_roots(pa.Table.from_batches(chunk))


def _local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through these edges, using union-find."""
    endpoints, ranks = (
        np.concatenate(
            [edges[f"{prefix}_a"].to_numpy(), edges[f"{prefix}_b"].to_numpy()]
        )
        for prefix in ("node", "rank")
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.argsort(rank_order)[inverse_indices].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (unmerged_mask := parent[a] != parent[b]).any():
        a = parent[a[unmerged_mask]]
        b = parent[b[unmerged_mask]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
