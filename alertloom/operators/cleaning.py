"""Clean scraped posts before classification and report on what was removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    when,
)

from alertloom.functions.cleaning import (
    NOISE_RULES,
    cleaning_outcome,
    passes_cleaning_rules,
    has_mention_or_hashtag,
    collapse_spaces,
)
from alertloom.ml.features import with_terms
from alertloom.scaling.reuse import with_expensive_column

# Text of unknown language is treated as English if at least one word in this many is a stop word.
WORDS_PER_STOP_WORD = 10


def clean(posts: DataFrame) -> DataFrame:
    """Keep English posts that are not retweets or bare screen names, and add ``clean_text``."""
    return with_clean_text(
        posts.filter(passes_cleaning_rules(col("text"), col("lang")))
    )


def with_clean_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``clean_text``: the text without links, markup, mentions, hashtags and emoji."""
    clean_text = col("clean_text")
    df = df.withColumn("clean_text", col(text_col))
    for rule in NOISE_RULES:
        df = df.withColumn("clean_text", rule.removed_from(clean_text))
    return with_expensive_column(df, "clean_text", collapse_spaces(clean_text))


def drop_tagged(posts: DataFrame) -> DataFrame:
    """Drop posts whose text is null or contains a mention or hashtag."""
    return posts.filter(~has_mention_or_hashtag(col("text")))


def guess_english(posts: DataFrame) -> DataFrame:
    """Add ``is_english`` from ``lang``, falling back to the stop word ratio if it is unknown."""
    num_tokens, num_terms = (
        array_size(array_remove(name, "")) for name in ("tokens", "terms")
    )
    with_counts = with_terms(posts, "text").select(
        *posts.columns,
        num_tokens.alias("word_count"),
        (num_tokens - num_terms).alias("stop_count")
    )
    word_count = col("word_count")
    stop_count = col("stop_count")
    lang = col("lang")
    likely_english = (word_count > 0) & (stop_count * WORDS_PER_STOP_WORD >= word_count)
    is_english = when(lang.isNull() | (lang == "und"), likely_english).otherwise(
        lang == "en"
    )
    return with_counts.withColumn("is_english", is_english)


def cleaning_report(posts: DataFrame) -> DataFrame:
    """Count rows and distinct posts by author and cleaning outcome."""
    return posts.groupBy(
        coalesce("author", lit("")).alias("author"),
        cleaning_outcome(col("text"), col("lang")).alias("outcome"),
    ).agg(count("*").alias("row_count"), count_distinct("id").alias("post_count"))


def noise_report(posts: DataFrame) -> DataFrame:
    """Count affected rows, matches and removed characters by author and noise rule.

    Each rule is measured on the output of the previous rule to avoid double counting.
    """
    df = posts.filter(passes_cleaning_rules(col("text"), col("lang"))).select(
        "author", "text"
    )
    text = col("text")
    remaining_text = col("rest")
    for rule in NOISE_RULES:
        removal_stats = struct(
            lit(rule.name).alias("noise"),
            rule.count_in(text).alias("pieces"),
            (length(text) - length(remaining_text)).alias("characters"),
        )
        df = df.withColumn("rest", rule.removed_from(text))
        df = df.withColumn(rule.name, removal_stats).withColumn("text", remaining_text)
    return (
        df.select("author", inline(array(*(rule.name for rule in NOISE_RULES))))
        .filter(col("pieces") > 0)
        .groupBy(coalesce("author", lit("")).alias("author"), "noise")
        .agg(
            count("*").alias("row_count"),
            F.sum("pieces").alias("pieces"),
            F.sum("characters").alias("characters"),
        )
    )
