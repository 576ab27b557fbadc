"""Near-duplicate clustering: SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets form one *node*. Nodes whose signatures match in a band share
a *bucket*, and get an edge if their full sets are similar. Candidate pairs are never materialized:

1. Each node is compared with one hub, the most central node of its buckets. This clusters any
   number of near duplicates of one original with a single comparison per node.
2. Buckets that still span several components are split into tiles of bounded size, in which every
   cross-component pair is checked. No bucket is truncated and no candidate is lost.

An oversized bucket would need too many tiles, so two linear-cost steps run in between. Count
filtering prunes nodes that only share a passage, and comparing adjacent blocks merges most others.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from alertloom.llm.batches import iter_groups, map_texts, sanitized_text
from alertloom.llm.rows import unique_column_name, apply_bloom_filter, row_key
from alertloom.llm.similarity import EDGES_SCHEMA, SKETCH_SCHEMA, Similarity
from alertloom.llm.superminhash import SLOT_TYPE
from alertloom.scaling.components import connected_components
from alertloom.scaling.joins import lookup_join, salted_join
from alertloom.scaling.reuse import materialize

# A tile is two blocks of about this weight. Node weight is the shingle count plus a fixed overhead.
BLOCK_WEIGHT = 2**19
NODE_WEIGHT = 2**8

# Above this many blocks, tiling a bucket costs more than counting its shingles.
CROWDED_BLOCKS = 16

# Sentinel ``party`` value for nodes in an oversized bucket that cannot match each other.
_TOO_DISTINCT = -1


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals ``doc_id``. Null texts and texts without words match nothing; long texts are not
    truncated. Each row is compared by its own text, even if ids are duplicated. Null ids sort last,
    and all other columns are dropped.
    """
    doc_id = col("row_key.doc_id")
    component_id = col("keeper.doc_id")
    return _assign_representatives(docs, similarity).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` cluster, even if rows are identical."""
    key_col = unique_column_name(docs, "row_key")
    representatives = (
        _assign_representatives(docs, similarity)
        .select(col("keeper").alias(key_col))
        .distinct()
    )
    distinct_rows = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_rows.join(representatives, key_col, "left_semi").drop(key_col)


def _assign_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``keeper`` (its cluster's minimum key)."""
    key = row_key().alias("row_key")
    sketch = map_texts(similarity.sketch, SKETCH_SCHEMA).alias("sketch")
    sketches = materialize(docs.select(key, sketch).select("row_key", "sketch.*"))
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    components = _find_components(nodes, _Verifier(docs, nodes, similarity), similarity)
    members = components.join(nodes.select("node", "row_key"), "node")
    representatives = members.groupBy("component").agg(
        F.min("row_key").alias("keeper"), count("*").alias("nodes")
    )
    clustered_nodes = salted_join(
        components, materialize(representatives), ["component"], rows_per_key="nodes"
    )
    fingerprint_lookup = nodes.join(clustered_nodes, "node", "left").select(
        "fingerprint", "copies", coalesce("keeper", "row_key").alias("keeper")
    )
    return salted_join(
        sketches.drop("signature"),
        materialize(fingerprint_lookup),
        ["fingerprint"],
        "left",
        rows_per_key="copies",
    ).select("row_key", "n_shingles", coalesce("keeper", "row_key").alias("keeper"))


def _find_components(
    nodes: DataFrame, verifier: "_Verifier", similarity: Similarity
) -> DataFrame:
    """Return (node, component) for every node with at least one edge."""
    buckets = materialize(_find_shared_buckets(nodes, similarity))
    hub_groups = materialize(_group_by_hub(buckets))
    components = verifier.unite(hub_groups)

    initial_component = coalesce("component", "node")
    members = materialize(
        buckets.join(components, "node", "left").select(
            col("bucket").alias("group"),
            "band",
            "node",
            "n_shingles",
            initial_component.alias("component"),
            initial_component.alias("party"),
        )
    )
    oversized_groups = _find_oversized_groups(members)
    if not oversized_groups.isEmpty():
        members = verifier.thin_out(members, oversized_groups)
        oversized_groups = _find_oversized_groups(members)
    if not oversized_groups.isEmpty():
        merges = verifier.unite(
            lookup_join(members, oversized_groups, ["group"], "left_semi"), chained=True
        )
        components = _merge_components(components, merges)
        subgroup = when(col("party") == _TOO_DISTINCT, _TOO_DISTINCT).otherwise(
            col("component")
        )
        members = materialize(
            _relabel_components(members, merges).withColumn("party", subgroup)
        )
    return _merge_components(components, verifier.unite(members))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` to a (node, component) mapping, treating unassigned nodes as singletons."""
    return materialize(
        _relabel_components(components, merges).unionByName(merges).distinct()
    )


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, merges.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_shared_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a row per node and band in a multi-node bucket, with the bucket size as ``nodes``."""
    band_bytes = similarity.band_slots * SLOT_TYPE.itemsize
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    # Encode the band in the bucket id so that buckets from different bands never collide.
    bucket_base = (
        shiftright(xxhash64(band_values), similarity.bands.bit_length())
        * similarity.bands
    )
    members = nodes.select("node", "n_shingles", "signature", band).select(
        "node", "n_shingles", (bucket_base + col("band")).alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    candidates = salted_join(
        members, materialize(shared_buckets), ["bucket"], rows_per_key="nodes"
    )
    return candidates.withColumn(
        "band", pmod("bucket", lit(similarity.bands)).cast("int")
    )


def _group_by_hub(buckets: DataFrame) -> DataFrame:
    """Group each node with the hub that it shares the most buckets with.

    A bucket's hub is the node with the largest total bucket size, which is typically the original
    among its near duplicates.
    """
    total_bucket_size = F.sum("nodes").over(Window.partitionBy("node"))
    hubs = materialize(
        buckets.withColumn("company", total_bucket_size)
        .groupBy("bucket", "nodes")
        .agg(F.max(struct("company", "node", "n_shingles")).alias("hub"))
    )
    spoke_nodes = (
        salted_join(buckets.drop("nodes"), hubs, ["bucket"], rows_per_key="nodes")
        .filter(col("node") != col("hub.node"))
        .groupBy("node", "n_shingles")
        .agg(mode("hub.node", deterministic=True).alias("group"))
    )
    hub_nodes = hubs.select(
        "hub.node", "hub.n_shingles", col("hub.node").alias("group")
    )
    return spoke_nodes.union(hub_nodes.distinct()).withColumns(
        {"band": lit(0), "component": col("node"), "party": col("node") == col("group")}
    )


class _Verifier:
    """Verifies candidate pairs within groups of nodes, first by signature and then by full text."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, similarity: Similarity):
        self._docs = docs
        self._signatures = nodes.select("node", "row_key", "signature")
        self._similarity = similarity

    def unite(self, members: DataFrame, chained: bool = False) -> DataFrame:
        """Merge components that are connected by similar members of a group.

        The result maps each old component id (``node``) to its new ``component``.
        ``members`` has ``group``, ``band``, ``node``, ``n_shingles``, ``component`` and ``party``.
        See ``_deal_into_tiles`` for which members are compared and for ``chained``.
        """
        tile_rows = (
            _deal_into_tiles(members, chained)
            .join(self._signatures, "node")
            .drop("node")
        )
        candidates = materialize(
            _map_tiles(tile_rows, self._similarity.screen, tile_rows.schema)
        )
        edges = _map_tiles(
            self._with_texts(candidates), self._similarity.confirm, EDGES_SCHEMA
        )
        return materialize(connected_components(edges))

    def thin_out(self, members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
        """Prune the members of oversized groups using shared shingle counts.

        A node's overlap with a node in another component is bounded by the number of its shingles
        that occur in any other component. At threshold t, a match needs an overlap of at least t of
        each set and 2t/(1+t) of the smaller one. Nodes below the first bound are dropped. Nodes
        below the second form one subgroup (``party``), which is not compared with itself.
        """
        oversized_members = lookup_join(
            members, oversized_groups, ["group"], "left_semi"
        )
        with_counts = oversized_members.join(
            self._shared_shingles(oversized_members), "node"
        )

        percent = self._similarity.percent
        n_shared = col("shared")
        n_shingles = col("n_shingles")
        can_be_smaller = (100 + percent) * n_shared >= 2 * percent * n_shingles
        subgroup = when(can_be_smaller, col("party")).otherwise(_TOO_DISTINCT)
        candidates = with_counts.filter(
            100 * n_shared >= percent * n_shingles
        ).withColumn("party", subgroup)
        other_members = lookup_join(members, oversized_groups, ["group"], "left_anti")
        return materialize(other_members.unionByName(candidates.drop("shared")))

    def _shared_shingles(self, members: DataFrame) -> DataFrame:
        """Count each node's shingles that also occur in another component, omitting zero counts."""
        nodes = (
            members.select("node", "component")
            .distinct()
            .join(self._signatures, "node")
        )
        shingles = map_texts(self._similarity.shingles, "array<bigint>").alias(
            "shingles"
        )
        texts = self._with_texts(materialize(nodes.drop("signature")))
        shingle_sets = materialize(texts.select("node", "component", shingles))
        postings = shingle_sets.select(
            "node", "component", explode("shingles").alias("shingle")
        )
        spans_components = (F.min("component") < F.max("component")).alias("spread")
        shared = (
            postings.groupBy("shingle")
            .agg(spans_components, count("*").alias("nodes"))
            .filter("spread")
        )
        return (
            salted_join(
                postings,
                materialize(shared),
                ["shingle"],
                "left_semi",
                rows_per_key="nodes",
            )
            .groupBy("node")
            .agg(count("*").alias("shared"))
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Join ``text`` on ``row_key``. A Bloom filter avoids shuffling most unmatched texts."""
        texts = (
            apply_bloom_filter(
                self._docs, xxhash64(row_key()), rows.select(xxhash64("row_key"))
            )
            .groupBy(row_key().alias("row_key"))
            .agg(any_value(sanitized_text()).alias("text"))
        )
        return rows.join(texts, "row_key")


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Plan the block layout of each group that has multiple subgroups (``party`` values).

    Return the largest subgroup by weight, and the block counts for it and for the remaining nodes.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / BLOCK_WEIGHT)

    return (
        members.groupBy("group", "party")
        .agg(
            F.sum(col("n_shingles") + NODE_WEIGHT).alias("weight"),
            count("*").alias("nodes"),
        )
        .groupBy("group")
        .agg(
            F.max(struct("weight", "party"))["party"].alias("main_party"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
            F.sum("nodes").alias("nodes"),
        )
        .filter(col("other_blocks") > 0)
    )


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    return materialize(
        _plan_block_layouts(members).filter(col("other_blocks") > CROWDED_BLOCKS)
    )


def _deal_into_tiles(members: DataFrame, chained: bool) -> DataFrame:
    """Assign the members of each group with multiple subgroups (``party``) to two-block tiles.

    The largest subgroup by weight fills the last blocks. Each earlier block is paired with every
    later block, so that subgroup is not compared with itself and its tile count is linear in its
    size. With ``chained``, only adjacent blocks are paired, so a member is in at most two tiles.
    """
    in_main = col("party") == col("main_party")
    node_hash = xxhash64("node")
    other_blocks = col("other_blocks")
    block = col("block")
    paired_block = col("partner")
    assigned_block = when(
        in_main, other_blocks + pmod(node_hash, "main_blocks")
    ).otherwise(pmod(node_hash, other_blocks))
    last_block = (
        when(in_main, other_blocks).otherwise(other_blocks + col("main_blocks")) - 1
    )
    paired_blocks = (
        array(block - 1, block + 1) if chained else sequence(lit(0), last_block)
    )
    return (
        salted_join(
            members,
            materialize(_plan_block_layouts(members)),
            ["group"],
            rows_per_key="nodes",
        )
        .withColumn("block", assigned_block)
        .withColumn("partner", explode(paired_blocks))
        .filter((block != paired_block) & paired_block.between(0, last_block))
        .select(
            "group",
            (
                shiftleft(least(block, paired_block), 32)
                + greatest(block, paired_block)
            ).alias("tile"),
            (block < paired_block).alias("asks"),
            (F.abs(block - paired_block) == 1).alias("inward"),
            "band",
            "node",
            "n_shingles",
            "component",
        )
    )


def _map_tiles(
    tile_rows: DataFrame,
    process: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process`` to each tile. Most tiles are tiny, so many share one Arrow batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group_batches in iter_groups(batches, "group"):
            for _, tile_batches in iter_groups(group_batches, "tile"):
                if len(result := process(pa.concat_batches(list(tile_batches)))):
                    yield result

    # A tile's edges depend on its row order, so sort to keep task retries deterministic.
    sort_keys = "group", "tile", desc("asks"), "row_key"
    return (
        tile_rows.repartition("group", "tile")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_partition, schema)
    )
