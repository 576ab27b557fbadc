"""Tests for joins, ranking, running max and components, with low thresholds to cover every path."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from alertloom.plans.catalog import QUERIES
from alertloom.scaling import components, joins
from alertloom.scaling.ranking import get_top_rows
from alertloom.scaling.running import BLOCK_BITS, with_preceding_max
from alertloom.sinks.append_table import NumberedTable
from alertloom.sources import tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    settings,
    run_reference_query,
)

NO_AUTO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        (col("id") % 300).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(monkeypatch, skewed, lookup, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    salted_df = joins.salted_join(skewed, lookup, ["key"], how)
    assert_same_rows(salted_df, skewed.join(lookup, "key", how))


def test_salted_join_rejects_mismatched_key_types(skewed, lookup):
    with pytest.raises(TypeError, match="same types"):
        joins.salted_join(
            skewed, lookup.withColumn("key", col("key").cast("int")), ["key"]
        )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_balances_hot_and_null_keys(
    spark, monkeypatch, skewed, lookup, columns
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed = skewed.repartition(100, "id").select(*columns)
    with settings(spark, NO_AUTO_BROADCAST_OR_AQE_CONF):
        joined_df = joins.salted_join(
            skewed, lookup.dropDuplicates(["key"]), ["key"], "left"
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
        )
    assert max(partition_sizes.values()) < 1.5 * 6_000 / len(partition_sizes)


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, monkeypatch, skewed, lookup
):
    size_bytes = joins.measure_table_bytes(lookup)
    with settings(spark, NO_AUTO_BROADCAST_OR_AQE_CONF):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", size_bytes)
        assert "SortMergeJoin" not in get_physical_plan(
            joins.lookup_join(skewed, lookup, ["key"])
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", size_bytes - 1)
        assert "SortMergeJoin" in get_physical_plan(
            joins.lookup_join(skewed, lookup, ["key"])
        )


@pytest.mark.parametrize(
    "name",
    [
        "audit_labels",
        "district_class_counts",
        "geocode_from_message",
        "geocode_misspelt_places",
        "geocode_posts",
        "nearest_place",
        "ranked_text_search",
        "saved_search_hits",
        "stream_sliding_heatmap",
    ],
)
def test_lookups_match_reference_with_broadcast_disabled(
    spark, monkeypatch, odd_dir, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, odd_dir), run_reference_query(odd_dir, name)
        )


def test_read_table_repartitions_only_within_size_range(spark, monkeypatch, odd_dir):
    def is_shuffled():
        return "Exchange" in get_physical_plan(
            tables.read_table(spark, odd_dir, "posts", spread=True)
        )

    assert not is_shuffled()
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    assert is_shuffled()
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 1)
    assert not is_shuffled()


@pytest.mark.parametrize(("row_group_size", "shuffled"), [(400, False), (10**6, True)])
def test_read_table_skips_repartition_with_many_row_groups(
    spark, monkeypatch, sample_dir, at, row_group_size, shuffled
):
    posts = pq.read_table(tables.table_path(sample_dir, "posts"))
    pq.write_table(posts, at("posts.parquet"), row_group_size=row_group_size)
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    monkeypatch.setattr(tables, "MIN_SPLIT_BYTES", 0)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        plan = get_physical_plan(tables.read_table(spark, at(), "posts", spread=True))
    assert ("Exchange" in plan) == shuffled


def test_row_numbers_are_unique_and_increasing_across_batches_and_runs(spark, at):
    def open_table():
        return NumberedTable(spark, at("table"), "number bigint, step int", "number")

    first_run = open_table()
    for step, size in enumerate([50, 0, 30]):
        assert first_run.append(
            spark.range(size).withColumn("step", lit(step)), str(step)
        )
    second_run = open_table()
    assert not second_run.append(spark.range(30).withColumn("step", lit(2)), "2")
    assert second_run.append(spark.range(9).withColumn("step", lit(3)), "3")

    step_by_number = dict(sorted(second_run.read().collect()))
    assert list(step_by_number.values()) == [0] * 50 + [2] * 30 + [3] * 9


def test_numbered_table_reports_size_of_new_empty_and_replayed_batches(spark, at):
    for batch_sizes in ({"a": 3, "b": 0, "c": 2}, {"c": 2, "d": 4}):
        table = NumberedTable(spark, at("table"), "number bigint, id bigint", "number")
        for batch_label, size in batch_sizes.items():
            table.append(spark.range(size), batch_label)
            assert table.batch_size(batch_label) == size

    stored_rows = spark.read.parquet(at("table")).orderBy("number").collect()
    assert "".join(row.batch for row in stored_rows) == "aaaccdddd"
    assert len({row.number for row in stored_rows}) == len(stored_rows)


def test_get_top_rows_applies_partial_limit_before_shuffle(spark, skewed):
    top_df = get_top_rows(skewed, ["key"], [desc("id")], 3)
    assert "3, Partial" in get_physical_plan(top_df)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_same_rows(get_top_rows(skewed, ["key"], [desc("id")], 3), top_df)


@pytest.mark.parametrize("block_bits", [(), (2,), (1, 3), (18, 22), BLOCK_BITS])
def test_preceding_max_matches_single_window(spark, block_bits):
    rng = random.Random(1)
    positions = {rng.randrange(2 ** rng.choice([6, 20, 62])) for _ in range(300)}
    df = make_dataframe(
        spark,
        "key int, position bigint, value int",
        (
            {
                "key": pos % 2,
                "position": pos,
                "value": rng.randrange(pos.bit_length() + 1),
            }
            for pos in positions
        ),
    )
    ordered_window = Window.partitionBy("key").orderBy("position")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_preceding_max(df, "key", "position", "value", block_bits),
        df.withColumn("earlier_max", F.max("value").over(preceding_window)),
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, monkeypatch
):
    rng = random.Random(2)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    star = nodes[400:697]
    pair = nodes[697:699]
    self_loop = nodes[699:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
        self_loop * 2,
    ]
    rng.shuffle(edges)
    rows = ({"node_a": a, "node_b": b} for a, b in edges)
    edges_df = make_dataframe(spark, "node_a bigint, node_b bigint", rows)

    monkeypatch.setattr(components, "LINKS_PER_SHARE", 60)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = components.connected_components(edges_df).collect()

    actual = [
        sorted(n for n, c in labels if c == label) for label in {c for _, c in labels}
    ]
    assert sorted(actual) == sorted(map(sorted, [chain, star, pair, self_loop]))
