"""Queries that run each corpus operator on a data directory's tables with production settings.

The queries return hashes instead of full texts and token ids, so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from alertloom import folders
from alertloom.llm.decontamination import mark_contamination
from alertloom.llm.language import fit_language_model, with_language
from alertloom.llm.line_dedup import remove_repeated_lines
from alertloom.llm.near_dedup import find_near_duplicates
from alertloom.llm.neighbours import nearest_neighbours
from alertloom.llm.packing import PackingConfig, pack_sequences, explode_pieces
from alertloom.llm.pii import fit_tagger, with_pii_spans
from alertloom.llm.pii_examples import generate_labelled_examples
from alertloom.llm.pii_patterns import PATTERNS
from alertloom.llm.quality import fit_quality_model, with_quality
from alertloom.llm.rows import text_or_empty
from alertloom.llm.similarity import Similarity
from alertloom.llm.token_counts import with_token_counts
from alertloom.llm.token_files import read_token_files, write_token_files
from alertloom.sources.tables import repartition_if_few_tasks, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_CONFIG = PackingConfig(length=2048, end_id=1)
MIN_QUALITY = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, count=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and the remaining text's hash."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "line_counts.*", sha2(text_or_empty(), 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        col("n_words").cast("bigint"),
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), Similarity(shingle_words=2)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > PACKING_CONFIG.length).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the 20% holdout."""
    docs = read_documents(spark, data_dir)
    score = col("quality_score")
    return with_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the regex matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("pii", lambda span: ~span.learned)
    tagger = fit_tagger(generate_labelled_examples(spark))
    return with_pii_spans(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    output_dir = folders.new_work_dir_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir, spread=False),
        output_dir,
        tokenizer_path,
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_documents(spark, data_dir, spread=False)
    sequences = pack_sequences(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKING_CONFIG
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the 20% holdout."""
    docs = read_documents(spark, data_dir)
    return with_language(docs, fit_language_model(docs.filter(~_is_held_out()))).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def read_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Read all columns of ``documents``, applying ``repartition_if_few_tasks`` if ``spread``."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    return repartition_if_few_tasks(docs, path) if spread else docs


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids outside the 20% holdout whose rows in ``labels`` are all positive."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~_is_held_out())
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return min_labels.filter(col("quality") == 1).select("doc_id")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    """Flag a deterministic 20% of ids. Null ids yield null, so the training split excludes them."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
