"""Streaming sessionization of ongoing incidents into episodes per place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    timestamp_seconds,
    when,
)

from alertloom import folders
from alertloom.operators.episodes import (
    EPISODES_SCHEMA,
    MAX_GAP_SECONDS,
    merge_periods,
    extract_place_events,
    time_slot,
    explode_slots,
)
from alertloom.operators.messages import read_timed_messages
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import cached
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.versions import VERSION, MergeRule
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob, require_same_stream
from alertloom.streaming.state import BATCH_TIME, track_keys

# The rare posts seen in multiple time slots at one place. Only these can be in two episodes.
_MULTI_SLOT_POSTS_SCHEMA = "place string, id string, slots array<bigint>"


def follow_episodes(
    spark: SparkSession, bus: str, episodes: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamJob:
    """Maintain a table of episodes per place, each ending after 30 minutes of inactivity.

    Session windows are finalized once the watermark passes, but here an arbitrarily late record
    may still merge two episodes. Each batch therefore extends the stored episodes using their time
    bounds and adds the posts that the state store identifies as new to them, without rereading an
    episode's earlier records.
    """
    table = episode_table(spark, episodes)
    multi_slot_path = folders.join_path(checkpoint, "episodes", "spread-posts")
    multi_slot_table = VersionedTable(
        spark, multi_slot_path, _MULTI_SLOT_POSTS_SCHEMA, MergeRule(["place", "id"])
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        require_same_stream(table, label)
        with cached(batch):
            slot = when(isnull("id"), time_slot(col("first")))
            slot_stats = F.min(slot), F.max(slot), F.max(size("slots"))
            first_slot, last_slot, max_slot_count = batch.agg(*slot_stats).first()
            if not max_slot_count:
                return
            # Merge episodes first: counts are only correct until multi_slot_table gets this batch.
            if table.last_label() != label:
                with cached(
                    _assign_periods_to_episodes(batch, table, first_slot, last_slot)
                ) as periods:
                    posts = _posts_to_count(
                        batch, periods, multi_slot_table, any_spread=max_slot_count > 1
                    )
                    table.merge(_changed_episodes(periods, posts), label)
            if max_slot_count > 1:
                multi_slot_table.merge(batch.filter(size("slots") > 1), label)

    job = StreamJob(spark, checkpoint, pace)
    state_updates = _track_slots_and_posts(
        extract_place_events(read_timed_messages(job.read_bus(bus)))
    )
    job.start("episodes", state_updates, upsert_batch, output_mode="update")
    return job


def episode_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table maintained by ``follow_episodes``. A null ``alerts`` marks a tombstone."""
    rule = MergeRule(
        ["place", "started_at"], [VERSION, "alerts"], removed="alerts IS NULL"
    )
    return VersionedTable(spark, location, EPISODES_SCHEMA, rule)


def _track_slots_and_posts(events: DataFrame) -> DataFrame:
    """Track, per place, each slot's time bounds (rows with null ``id``) and each post's ``slots``.

    The ``slot`` key is dropped because it can be derived from ``first``. A batch that retains all
    grouping keys also retains their partitioning, which causes a cache miss in every plan that
    references the batch twice.
    """
    exploded_df = events.withColumnRenamed("slot", "own_slot").withColumn(
        "id", explode(array("id", lit(None)))
    )
    return track_keys(
        exploded_df.withColumn("slot", when(isnull("id"), col("own_slot"))),
        ["place", "slot", "id"],
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        collect_set("own_slot").alias("slots"),
        min_by("own_slot", BATCH_TIME).alias("first_seen_in"),
    ).drop("slot")


def _assign_periods_to_episodes(
    batch: DataFrame, table: VersionedTable, first_slot: int, last_slot: int
) -> DataFrame:
    """Assign the batch's slots and the stored episodes they affect to their merged episodes.

    A slot's ``new_posts`` counts the posts first seen in this batch that are in no other slot.
    The table is filtered by time range first so the scan can skip older files.
    """
    lower_bound = timestamp_seconds(lit((first_slot - 1) * MAX_GAP_SECONDS))
    upper_bound = timestamp_seconds(lit((last_slot + 2) * MAX_GAP_SECONDS))
    in_range = (col("ended_at") >= lower_bound) & (col("started_at") < upper_bound)
    stored_df = table.read(lambda df: df.filter(in_range)).toDF(
        "place", "first", "last", "alerts"
    )
    new_posts = count_if(isnotnull("id") & col("is_new")).alias("new_posts")
    slots = (
        batch.filter(size("slots") == 1)
        .groupBy("place", time_slot(col("first")).alias("slot"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), new_posts)
        .drop("slot")
    )
    return merge_periods(
        stored_df.unionByName(slots, allowMissingColumns=True), isnull("alerts")
    )


def _posts_to_count(
    batch: DataFrame, periods: DataFrame, spread: VersionedTable, any_spread: bool
) -> DataFrame:
    """Return the multi-slot posts that can affect a count, with ``slots`` and ``earlier_slots``.

    Includes those in the batch and all multi-slot posts at places where stored episodes merge.
    """
    merged_places = periods.groupBy("place", "started_at").agg(
        count("alerts").alias("stored")
    )
    merged_places = merged_places.filter(col("stored") > 1).select("place").distinct()
    posts = batch.filter(lit(any_spread) & (size("slots") > 1))
    earlier_slots = when(col("is_new"), array()).otherwise(array("first_seen_in"))
    posts = posts.select("place", "id", "slots", earlier_slots.alias("earlier_slots"))
    if spread.last_label() is None or (not any_spread and merged_places.isEmpty()):
        return posts

    affected_places = posts.select("place").union(merged_places).distinct()
    stored_df = spread.read(
        lambda df: lookup_join(df, affected_places, ["place"], "left_semi")
    )
    return posts.join(
        stored_df.withColumnRenamed("slots", "stored"), ["place", "id"], "full"
    ).select(
        "place",
        "id",
        coalesce("slots", "stored").alias("slots"),
        coalesce("stored", "earlier_slots").alias("earlier_slots"),
    )


def _changed_episodes(periods: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the updated episodes, plus a tombstone for each stored episode merged into them.

    Only the multi-slot ``posts`` are looked up; ``periods`` already counts all others. Each one
    adds 1 to an episode's count, minus the number of merged stored episodes that had counted it.
    """
    episode_keys = ["place", "started_at", "ended_at"]
    stored_df = periods.filter(isnotnull("alerts"))
    stored_start = F.max(when(isnotnull("alerts"), col("first"))).alias("stored_start")
    matched_periods = lookup_join(
        periods, posts.select("place").distinct(), ["place"], "left_semi"
    )
    slot_episodes = (
        explode_slots(matched_periods).groupBy(*episode_keys, "slot").agg(stored_start)
    )

    post_slots = posts.withColumn("slot", explode("slots")).select(
        "place",
        "id",
        "slot",
        array_contains("earlier_slots", col("slot")).alias("counted"),
    )
    times_counted = size(collect_set(when(col("counted"), col("stored_start"))))
    deltas = (
        lookup_join(post_slots, slot_episodes, ["place", "slot"])
        .groupBy(*episode_keys, "id")
        .agg((1 - times_counted).alias("alerts"))
    )
    counts = periods.select(
        *episode_keys, coalesce("alerts", "new_posts").alias("alerts")
    )
    totals = (
        counts.union(deltas.drop("id"))
        .groupBy(*episode_keys)
        .agg(F.sum("alerts").alias("alerts"))
    )
    tombstones = stored_df.select("place", "first", "last", lit(None))
    # Repartition so that a few changes do not produce one small file per cached partition.
    return totals.union(tombstones).repartition("place", "started_at")
