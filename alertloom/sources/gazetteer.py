"""Reader for the gazetteer, a lookup table of place names and coordinates."""

from pyspark.sql import SparkSession

from alertloom import schemas
from alertloom.operators.free_form import FreeFormGazetteer
from alertloom.operators.geocoding import Gazetteer
from alertloom.sources.tables import read_parquet


def read_gazetteer(
    spark: SparkSession, location: str, free_form: bool = False
) -> Gazetteer:
    """Load a gazetteer for exact name lookups, optionally with free-form matching."""
    places = read_parquet(spark, location, schemas.GAZETTEER)
    return FreeFormGazetteer(places) if free_form else Gazetteer(places)
