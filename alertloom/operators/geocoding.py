"""Geocode posts by exact match on the place name."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    min_by,
    split,
    struct,
    transform,
)

from alertloom.functions.geo import geo_point, haversine_meters
from alertloom.functions.text import normalized, extract_place_line
from alertloom.scaling.joins import lookup_join, measure_table_bytes
from alertloom.scaling.reuse import materialize, with_expensive_column

# Entries with the same name within this distance are treated as one place.
SAME_PLACE_METERS = 500.0


class Gazetteer:
    """Lookup table of known places. Its size is measured once to decide when to broadcast."""

    # Upper bound on the size of a (normalized name, entry) row, as a multiple of its source row.
    _ENTRY_GROWTH = 3

    def __init__(self, places: DataFrame):
        self.places = places
        self._bytes = measure_table_bytes(places)
        self._exact_names = self.names()

    def prepared(self) -> Self:
        """Materialize the name lookup table for reuse across batches and return ``self``."""
        self._exact_names = materialize(self._exact_names)
        return self

    def for_one_batch(self) -> AbstractContextManager:
        """Return a cleanup context for one batch. Lookup results must be consumed inside it."""
        return nullcontext()

    def named_places(
        self, key_func: Callable[[Column], Column] = normalized
    ) -> DataFrame:
        """Return the places with their join key as ``name``, dropping those with an empty key."""
        with_name = with_expensive_column(
            self.places, "name", key_func(col("place_name"))
        )
        return with_name.filter(col("name") != "")

    def names(self, key_func: Callable[[Column], Column] = normalized) -> DataFrame:
        """Return one (name, entry) row per non-empty name key, keeping the top-ranked entry.

        Entries sort by importance (descending, nulls last) and then by place_id, so the
        minimum of any set of entries is the preferred one.
        """
        sort_key = _importance_sort_key().alias("unimportance")
        entry = struct(sort_key, "place_id", "place_name", "lat", "lng")
        return (
            self.named_places(key_func).groupBy("name").agg(F.min(entry).alias("entry"))
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the ``entry`` for each row's normalized place line ``name`` (null if unmatched)."""
        return self.join(df, self._exact_names, ["name"], "left")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        rows_per_place: int = 1,
    ) -> DataFrame:
        """Join ``df`` to a derived lookup table with at most ``rows_per_place`` rows per place."""
        max_bytes = self._bytes * self._ENTRY_GROWTH * rows_per_place
        return lookup_join(df, lookup, join_keys, how, max_bytes)


def locate(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add each post's ``place`` line and geocoding columns. Never adds or drops rows.

    Unmatched places default to (0, 0), as the index expects, and have ``located`` set to false.
    """
    with_place = posts.withColumn("place", extract_place_line(col("text")))
    with_name = with_expensive_column(with_place, "name", normalized(col("place")))
    lat, lng = (coalesce(f"entry.{axis}", lit(0.0)) for axis in ("lat", "lng"))
    location_cols = {
        "located": col("entry").isNotNull(),
        "place_id": col("entry.place_id"),
        "place_name": col("entry.place_name"),
        "lat": lat,
        "lng": lng,
        "geo": geo_point(lat, lng),
    }
    return gazetteer.look_up(with_name).withColumns(location_cols).drop("name", "entry")


def unresolved_posts(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return posts with no exact gazetteer match, with their normalized place line as ``name``."""
    known_names = gazetteer.named_places().select("name")
    return gazetteer.join(_with_name(posts), known_names, ["name"], "left_anti")


def unresolved_places(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return the post count, author count and last fetch time for each unmatched place line."""
    return (
        unresolved_posts(posts, gazetteer)
        .filter(col("name") != "")
        .groupBy(col("name").alias("place"))
        .agg(
            count_distinct("id").alias("post_count"),
            count_distinct("author").alias("author_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def ambiguous_places(
    posts: DataFrame, gazetteer: Gazetteer, threshold_meters: float = SAME_PLACE_METERS
) -> DataFrame:
    """Return place lines that also match entries over ``threshold_meters`` from the selected one.

    ``rivals`` counts those entries. ``tied`` means one has equal importance and lost on place_id.
    """
    distance = haversine_meters(*map(col, ("lat", "lng", "entry.lat", "entry.lng")))
    ambiguous_names = (
        gazetteer.join(gazetteer.named_places(), gazetteer.names(), ["name"])
        .filter(distance > threshold_meters)
        .groupBy("name", col("entry.place_id").alias("place_id"))
        .agg(
            count("*").alias("rivals"),
            F.max(distance).alias("farthest_meters"),
            bool_or(_importance_sort_key() == col("entry.unimportance")).alias("tied"),
        )
    )
    return (
        gazetteer.join(
            _with_name(posts).select("id", "name"), ambiguous_names, ["name"]
        )
        .groupBy(*ambiguous_names.columns)
        .agg(count_distinct("id").alias("post_count"))
        .withColumnRenamed("name", "place")
    )


class NameFinder:
    """Finds gazetteer ``names`` in text by matching word n-grams.

    Only n-gram sizes that occur among the names are looked up, so cost is linear in text length.
    """

    def __init__(self, names: DataFrame, gazetteer: Gazetteer):
        self._names = names
        self._gazetteer = gazetteer
        self._run_lengths = names.agg(
            collect_set(array_size(split("name", " ")))
        ).first()[0]

    def longest(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Return the ``entry`` of the longest whole-word match in each key's normalized text."""
        words = col("words")
        ngrams = transform(
            words, lambda _, i: array_join(F.slice(words, i + 1, "length"), " ")
        )
        phrases = (
            df.select(key_col, split(text_col, " ").alias("words"))
            .withColumn("length", explode(lit(self._run_lengths).cast("array<int>")))
            .filter(col("length") <= array_size(words))
            .select(key_col, explode(ngrams).alias("name"))
        )
        longest = min_by("entry", struct(-length("name"), "entry")).alias("entry")
        return (
            self._gazetteer.join(phrases, self._names, ["name"])
            .groupBy(key_col)
            .agg(longest)
        )


def locate_by_message(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Geocode each id with an unmatched place line by a place name in its text, if there is one."""
    unmatched = unresolved_posts(posts, gazetteer).withColumn(
        "text", normalized(col("text"))
    )
    matches = NameFinder(gazetteer.names(), gazetteer).longest(unmatched, "id", "text")
    return matches.select("id", "entry.place_id", "entry.lat", "entry.lng")


def _with_name(posts: DataFrame) -> DataFrame:
    return with_expensive_column(
        posts, "name", normalized(extract_place_line(col("text")))
    )


def _importance_sort_key() -> Column:
    return coalesce(-col("importance"), lit(float("inf")))
