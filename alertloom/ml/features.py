"""Text feature extraction: tokenization, stop word removal and hashed term counts."""

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    unwrap_udt,
    when,
)

# Number of hash buckets, shared by all saved models.
NUM_BUCKETS = 65_536

TERM_COUNTS_COLUMN = "term_counts"


def build_term_stages(text_col: str = "tweet") -> list[Transformer]:
    """Build MLlib stages that add ``tokens``, ``terms`` and ``term_counts`` for non-null text."""
    return [
        Tokenizer(inputCol=text_col, outputCol="tokens"),
        # Tokens are already lowercase, so the cheaper case-sensitive comparison is sufficient.
        StopWordsRemover(inputCol="tokens", outputCol="terms", caseSensitive=True),
        _build_hashing_tf("terms", TERM_COUNTS_COLUMN),
    ]


def with_terms(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``tokens``, ``terms`` and ``term_counts`` columns. Spark prunes any that are unused.

    The text is lowercased and split on each whitespace character, so tokens can be empty.
    Terms are the tokens that are not English stop words. Null text is treated as an empty string.
    """
    df = df.withColumn("_text", coalesce(text_col, lit("")))
    for stage in build_term_stages("_text"):
        df = stage.transform(df)
    return df.drop("_text")


def with_words(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add a ``words`` column of non-empty terms for human-readable reports."""
    return with_terms(df, text_col).select(
        *df.columns, array_remove("terms", "").alias("words")
    )


def with_bucket(df: DataFrame, term_col: str = "term") -> DataFrame:
    """Add each term's ``bucket_no`` using ``HashingTF``, which differs from SQL's ``hash``."""
    hashed_df = _build_hashing_tf("_term", "_count").transform(
        df.withColumn("_term", array(term_col))
    )
    return hashed_df.select(*df.columns, sparse_indices("_count")[0].alias("bucket_no"))


def explode_computed_array(
    df: DataFrame, array_col: str | Column, output_col: str, *keep_cols: str
) -> DataFrame:
    """Explode a computed array into one row per element, evaluating the array only once.

    With a plain ``explode``, Spark infers a non-empty filter that evaluates the array again.
    """
    exploded_df = df.select(*keep_cols, explode_outer(array_col).alias(output_col))
    return exploded_df.filter(col(output_col).isNotNull())


def explode_with_counts(
    df: DataFrame, array_col: str, output_col: str, *keep_cols: str
) -> DataFrame:
    """Explode each array into one row per distinct element, with its count in ``uses``.

    Counts come from run-length encoding the sorted array, which avoids a shuffle. A row with
    an empty array is kept, with a null element.
    """
    sorted_array = col("_ordered")
    run_ends = col("_ends")
    run_end_markers = transform(
        sorted_array, lambda x, i: when(~x.eqNullSafe(get(sorted_array, i + 1)), i)
    )
    prev_run_end = coalesce(get(run_ends, col("_run") - 1), lit(-1))
    return (
        df.select(*keep_cols, sort_array(array_col).alias("_ordered"))
        .withColumn("_ends", array_compact(run_end_markers))
        .select("*", posexplode_outer(run_ends).alias("_run", "_end"))
        .withColumns(
            {output_col: get(sorted_array, "_end"), "uses": col("_end") - prev_run_end}
        )
        .select(*keep_cols, output_col, "uses")
    )


def explode_buckets(term_counts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each term count vector into one (``bucket_no``, ``term_count``) row per entry."""
    pairs = arrays_zip(
        sparse_indices(TERM_COUNTS_COLUMN), sparse_values(TERM_COUNTS_COLUMN)
    )
    exploded_df = term_counts_df.select(
        *keep_cols, inline(pairs).alias("bucket_no", "term_count")
    )
    return exploded_df.withColumn("term_count", col("term_count").cast("int"))


def sparse_indices(vector_col: str) -> Column:
    """Return the indices of a sparse vector, in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def sparse_values(vector_col: str) -> Column:
    """Return the stored values of a sparse vector, in index order."""
    return unwrap_udt(vector_col)["values"]


def _build_hashing_tf(input_col: str, output_col: str) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=NUM_BUCKETS)
