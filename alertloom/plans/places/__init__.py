"""Queries for geocoding place names and reverse geocoding to places and districts."""

from pyspark.sql import DataFrame, SparkSession

from alertloom.ml.store import ModelStore
from alertloom.operators import dashboard, geocoding, spatial, spelling
from alertloom.operators.messages import with_tweet
from alertloom.operators.posts import get_latest_fetches
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.tables import read_table, table_path


def geocode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's coordinates and geo point from an exact match on its place line."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    geocoded = geocoding.locate(posts, _gazetteer(spark, data_dir))
    return geocoded.select(
        "id", "fetched_at", "place", "located", "place_id", "lat", "lng", "geo"
    )


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place lines that have no match in the gazetteer."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return geocoding.unresolved_places(posts, _gazetteer(spark, data_dir))


def geocode_misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown place line to the closest gazetteer name within edit distance 2."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return spelling.locate_misspelt(posts, _gazetteer(spark, data_dir))


def geocode_from_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode posts without a known place line using a place name anywhere in their text."""
    posts = get_latest_fetches(read_table(spark, data_dir, "posts"), "text")
    return geocoding.locate_by_message(posts, _gazetteer(spark, data_dir))


def geocode_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's free-form place line to the most likely place."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    geocoded = geocoding.locate(
        posts.select("id", "fetched_at", "text"),
        _gazetteer(spark, data_dir, free_form=True),
    )
    return geocoded.select(
        "id",
        "fetched_at",
        "place",
        "method",
        "located",
        "place_id",
        "place_name",
        "lat",
        "lng",
    )


def ambiguous_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place lines that match several distant entries and may be geocoded incorrectly."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return geocoding.ambiguous_places(posts, _gazetteer(spark, data_dir))


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known place within 500 metres of each indexed alert."""
    documents = read_table(spark, data_dir, "index_docs")
    return spatial.nearest_places(documents, _gazetteer(spark, data_dir))


def district_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by district and class, including zero counts."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return spatial.district_class_counts(
        documents, read_table(spark, data_dir, "districts")
    )


def top_places_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places per class by archived alert count."""
    posts = get_latest_fetches(read_table(spark, data_dir, "posts"), "text")
    geocoded = geocoding.locate(posts, _gazetteer(spark, data_dir))
    return dashboard.top_places(
        ModelStore(spark, data_dir).newest().classify(with_tweet(geocoded))
    )


def _gazetteer(
    spark: SparkSession, data_dir: str, free_form: bool = False
) -> geocoding.Gazetteer:
    return read_gazetteer(spark, table_path(data_dir, "gazetteer"), free_form)
