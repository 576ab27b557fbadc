"""Vocabulary statistics for labelled messages: frequencies, TF-IDF, hash collisions and drift."""

from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
)

from alertloom.functions.classes import CLASS_NUMBERS
from alertloom.functions.times import utc_date
from alertloom.ml.features import (
    TERM_COUNTS_COLUMN,
    explode_computed_array,
    explode_buckets,
    explode_with_counts,
    sparse_indices,
    sparse_values,
    with_bucket,
    with_terms,
    with_words,
)
from alertloom.scaling.ranking import get_top_rows


def bucket_idf(messages_df: DataFrame) -> DataFrame:
    """Compute the document frequency and smoothed IDF of each non-empty hash bucket."""
    return (
        explode_computed_array(
            with_terms(messages_df), sparse_indices(TERM_COUNTS_COLUMN), "bucket_no"
        )
        .groupBy("bucket_no")
        .agg(count("*").alias("doc_freq"))
        .withColumn("idf", _idf(messages_df))
    )


def bucket_counts(messages_df: DataFrame, key_col: str) -> DataFrame:
    """Return the term count per message and hash bucket."""
    return explode_buckets(with_terms(messages_df), key_col)


def tfidf_vectors(messages_df: DataFrame, key_col: str) -> DataFrame:
    """Return each message's TF-IDF vector as ``buckets`` and ``weights`` arrays."""
    term_counts_df = with_terms(messages_df)
    if messages_df.isEmpty():
        tfidf_df = term_counts_df.withColumnRenamed(TERM_COUNTS_COLUMN, "features")
    else:
        tfidf_df = (
            IDF(inputCol=TERM_COUNTS_COLUMN, outputCol="features")
            .fit(term_counts_df)
            .transform(term_counts_df)
        )
    return tfidf_df.select(
        key_col,
        sparse_indices("features").alias("buckets"),
        sparse_values("features").alias("weights"),
    )


def term_frequencies(messages_df: DataFrame) -> DataFrame:
    """Compute the occurrence count, document frequency and smoothed IDF of each term."""
    return (
        explode_with_counts(with_terms(messages_df), "terms", "term")
        .filter(col("uses") > 0)
        .groupBy("term")
        .agg(F.sum("uses").alias("occurrences"), count("*").alias("doc_freq"))
        .withColumn("idf", _idf(messages_df))
    )


def top_words_per_class(labelled_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` words in each class by total TF-IDF weight."""
    class_counts = (
        when(col("sentiment") == class_no, col("uses")) for class_no in CLASS_NUMBERS
    )
    scored_df = (
        explode_with_counts(with_words(labelled_df), "words", "word", "sentiment")
        .filter(col("uses") > 0)
        .groupBy("word")
        .agg(
            array(*map(F.sum, class_counts)).alias("per_class"),
            count("*").alias("doc_freq"),
        )
        .select(
            "word",
            "doc_freq",
            posexplode("per_class").alias("sentiment", "occurrences"),
        )
        .filter(col("occurrences") > 0)
        .withColumn("score", col("occurrences") * _idf(labelled_df))
    )
    top_words_df = get_top_rows(
        scored_df, ["sentiment"], [desc("score"), "word"], top_n
    )
    return top_words_df.select("sentiment", "rank_no", "word", "occurrences", "score")


def hash_collisions(messages_df: DataFrame) -> DataFrame:
    """Find buckets shared by multiple terms. Each distinct term is hashed and listed once."""
    vocabulary_df = (
        explode_computed_array(with_terms(messages_df), "terms", "term")
        .groupBy("term")
        .count()
    )
    sorted_terms = sort_array(collect_list("term"))
    return (
        with_bucket(vocabulary_df)
        .groupBy("bucket_no")
        .agg(sorted_terms.alias("terms"), F.sum("count").alias("occurrences"))
        .filter(array_size("terms") > 1)
    )


def unseen_word_rate(documents_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Compute the daily fraction of indexed word occurrences outside the labelled vocabulary."""
    vocabulary_df = explode_computed_array(
        with_words(labelled_df), "words", "word"
    ).distinct()
    dated_df = documents_df.filter(col("created_at").isNotNull()).select(
        utc_date(col("created_at")).alias("created_day"), "tweet"
    )
    # Count each document once: at position 0, or at the null position if it has no words.
    daily_words_df = (
        with_words(dated_df)
        .select("created_day", posexplode_outer("words").alias("position", "word"))
        .groupBy("created_day", "word")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("docs"),
            count("word").alias("uses"),
        )
    )
    return (
        daily_words_df.join(
            vocabulary_df.withColumn("known", lit(True)), "word", "left"
        )
        .groupBy("created_day")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("uses").alias("word_count"),
            F.sum(when(col("known"), 0).otherwise(col("uses"))).alias("unseen_count"),
        )
        .withColumn("unseen_share", try_divide("unseen_count", "word_count"))
    )


def _idf(messages_df: DataFrame) -> Column:
    num_docs = messages_df.agg(count("*")).scalar()
    return log((num_docs + 1) / (col("doc_freq") + 1))
