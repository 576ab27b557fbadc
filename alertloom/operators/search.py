"""Run the dashboard's saved searches against the index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    log,
    struct,
    transform,
)

from alertloom.functions.text import tokenize_for_search
from alertloom.scaling.joins import lookup_join, measure_table_bytes
from alertloom.scaling.ranking import get_top_rows
from alertloom.scaling.reuse import materialize

BM25_K1 = 1.2
BM25_B = 0.75
_SCORE_DECIMALS = 9


def match_searches(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per document and matching ``search_id``, for batch or streaming documents.

    Each search is indexed by a join key that all its matches share: its longest term, or its class
    if it has no terms. A document is only evaluated against searches indexed by its own terms or
    class, and against searches that filter on neither.
    """
    query_terms = array_distinct(tokenize_for_search(col("phrase")))
    longest_term = array_max(
        transform(query_terms, lambda w: struct(length(w), w.alias("word")))
    )
    search_key = coalesce(
        longest_term.word, _class_index_key(col("class_name")), lit("")
    )
    indexed_searches = searches.drop("title").withColumns(
        {"wanted": query_terms, "anchor": search_key}
    )

    document_keys = concat("words", array(_class_index_key(col("prediction")), lit("")))
    tokenized = documents.withColumn(
        "words", array_distinct(tokenize_for_search(col("tweet")))
    )
    return (
        lookup_join(
            tokenized.withColumn("anchor", explode(document_keys)),
            indexed_searches,
            ["anchor"],
        )
        .filter(_meets_conditions())
        .select("search_id", *documents.columns)
    )


def saved_search_hits(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return document and distinct alert counts and latest hit time per search, including zeros."""
    hits = (
        match_searches(documents, searches)
        .groupBy("search_id")
        .agg(
            count("*").alias("docs"),
            count_distinct("id").alias("alerts"),
            F.max("created_at").alias("last_at"),
        )
    )
    all_searches = searches.select("search_id").join(hits, "search_id", "left")
    return all_searches.fillna(0, ["docs", "alerts"])


def ranked_search(
    documents: DataFrame, searches: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` documents by BM25 score for each search phrase.

    Texts are scanned once and never shuffled, and only terms that occur in a phrase are kept.
    """
    query_terms = searches.select(
        "search_id",
        explode(array_distinct(tokenize_for_search(col("phrase")))).alias("word"),
    )
    query_terms_bytes = measure_table_bytes(query_terms)

    # Add the sentinel term '' to every document; its postings give the corpus size.
    vocabulary = query_terms.select("word").union(searches.select(lit(""))).distinct()
    tokenized = documents.select(
        "doc_no", tokenize_for_search(col("tweet")).alias("words")
    )
    doc_terms = tokenized.withColumn("word", explode(array_union("words", lit([""]))))
    doc_length = array_size("words")
    term_count = doc_length - array_size(array_remove("words", col("word")))
    postings = materialize(
        lookup_join(
            doc_terms, vocabulary, ["word"], "left_semi", query_terms_bytes
        ).select("doc_no", "word", doc_length.alias("length"), term_count.alias("tf"))
    )
    sentinel_postings = postings.filter(col("word") == "")
    num_docs, mean_length = sentinel_postings.agg(count("*"), avg("length")).first()

    doc_freq, term_freq = col("count"), col("tf")
    idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    term_weights = query_terms.join(
        postings.groupBy("word").count(), "word"
    ).withColumn("idf", idf)
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / lit(mean_length or 1.0)
    )
    scores = (
        lookup_join(postings, term_weights, ["word"], table_bytes=2 * query_terms_bytes)
        .groupBy("search_id", "doc_no")
        .agg(F.sum(col("idf") * term_freq / (term_freq + length_norm)).alias("score"))
    )
    sort_order = [F.round("score", _SCORE_DECIMALS).desc(), "doc_no"]
    return get_top_rows(scores, ["search_id"], sort_order, top_k).select(
        "search_id", "rank_no", "doc_no", "score"
    )


def _class_index_key(class_name: Column) -> Column:
    """Build the join key for a class. Terms never contain a colon, so the keys cannot collide."""
    return concat(lit("class:"), class_name)


def _meets_conditions() -> Column:
    lat = col("lat")
    lng = col("lng")
    created_at = col("created_at")
    predicates = {
        "class_name": lambda name: col("prediction") == name,
        "min_lat": lambda bound: lat >= bound,
        "max_lat": lambda bound: lat <= bound,
        "min_lng": lambda bound: lng >= bound,
        "max_lng": lambda bound: lng <= bound,
        "from_time": lambda bound: created_at >= bound,
        "to_time": lambda bound: created_at < bound,
    }
    condition = array_size(array_except("wanted", "words")) == 0
    for name, predicate in predicates.items():
        condition = (col(name).isNull() | predicate(col(name))) & condition
    return condition
