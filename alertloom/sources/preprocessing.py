"""Build a preprocessor from job options."""

from pyspark.sql import SparkSession

from alertloom import schemas
from alertloom.operators.preprocessing import Preprocessor, english_words
from alertloom.sources.tables import read_parquet


def read_preprocessor(
    spark: SparkSession, clean: bool, english_from: str | None
) -> Preprocessor | None:
    """Return the configured preprocessor, or None if preprocessing is disabled.

    ``english_from`` is a labels table that supplies the vocabulary for English-only filtering.
    Setting it implies ``clean``.
    """
    if english_from:
        labels = read_parquet(spark, english_from, schemas.LABELS, spread=True)
        return Preprocessor(english_words(labels))
    return Preprocessor() if clean else None
