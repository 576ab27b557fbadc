"""Sessionize each place's alerts into episodes separated by an inactivity gap.

Time is bucketed into slots of ``MAX_GAP_SECONDS``, so alerts with the same place and slot always
share an episode. Only slots are sorted, which keeps window partitions small even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    sequence,
    when,
)

from alertloom.functions.text import normalized, extract_place_line
from alertloom.functions.times import SECONDS_PER_MINUTE, period_index, seconds_between
from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize, with_expensive_column

MAX_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

EPISODES_SCHEMA = (
    "place string, started_at timestamp, ended_at timestamp, alerts bigint"
)


def time_slot(timestamp: Column) -> Column:
    """Return the index of the slot containing the timestamp."""
    return period_index(timestamp, MAX_GAP_SECONDS)


def extract_place_events(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the place, slot, time and id from timestamped messages with a place line and id."""
    with_place = with_expensive_column(
        messages, "place", normalized(extract_place_line(col("text")))
    )
    return with_place.filter((col("place") != "") & col("id").isNotNull()).select(
        "place",
        time_slot(col("created_at")).alias("slot"),
        "created_at",
        "id",
        *extra_cols
    )


def first_reporters(timestamped_posts: DataFrame) -> DataFrame:
    """Return each author's episode count, how many they reported first, and mean lag in the rest.

    Authors tied for the earliest timestamp all count toward ``led``. Posts with a null author
    are still used to determine when an episode starts.
    """
    events = materialize(extract_place_events(timestamped_posts, "author").distinct())
    lag = seconds_between(col("started_at"), col("joined_at"))
    return (
        with_episode_start(events)
        .filter(col("author").isNotNull())
        .groupBy("place", "started_at", "author")
        .agg(F.min("created_at").alias("joined_at"))
        .groupBy("author")
        .agg(
            count("*").alias("episodes"),
            count_if(lag == 0).alias("led"),
            avg(when(lag > 0, lag)).alias("mean_lag_seconds"),
        )
    )


def with_episode_start(events: DataFrame) -> DataFrame:
    """Add ``started_at``, the start of each event's episode. The input is scanned twice."""
    slots = events.groupBy("place", "slot").agg(
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        count("*").alias("sightings"),
    )
    episode_starts = _with_start(slots).select(
        "place", "slot", "sightings", "started_at"
    )
    joined = salted_join(
        events, episode_starts, ["place", "slot"], rows_per_key="sightings"
    )
    return joined.drop("sightings")


def merge_periods(periods: DataFrame, is_new: Column) -> DataFrame:
    """Add the episode's ``started_at`` and ``ended_at`` to each [``first``, ``last``] period.

    Periods may overlap. Episodes with no period matching ``is_new`` are dropped.
    """
    window = Window.partitionBy("place", "started_at")
    new_cols = {
        "ended_at": F.max("last").over(window),
        "changed": bool_or(is_new).over(window),
    }
    return _with_start(periods).withColumns(new_cols).filter("changed").drop("changed")


def explode_slots(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per slot it overlaps."""
    first_slot = time_slot(col("first"))
    last_slot = time_slot(col("last"))
    return periods.withColumn("slot", explode(sequence(first_slot, last_slot)))


def _with_start(periods: DataFrame) -> DataFrame:
    window = Window.partitionBy("place").orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = seconds_between(previous_end, col("first"))
    episode_start = when(gap.isNull() | (gap > MAX_GAP_SECONDS), col("first"))
    with_boundaries = periods.withColumn("started_at", episode_start)
    return with_boundaries.withColumn("started_at", F.max("started_at").over(window))
