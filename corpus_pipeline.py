"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the previous stage's output from a Parquet table in the shared directory. Every
stage but the last preserves its input columns, regardless of their names. See each stage's
underlying operator for how it handles nulls, empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from alertloom import folders
from alertloom.llm import queries
from alertloom.llm.decontamination import drop_contaminated
from alertloom.llm.line_dedup import remove_repeated_lines
from alertloom.llm.near_dedup import drop_near_duplicates
from alertloom.llm.packing import pack_sequences, explode_pieces
from alertloom.llm.quality import drop_low_quality, fit_quality_model
from alertloom.llm.rows import unique_column_name
from alertloom.llm.similarity import Similarity
from alertloom.scaling.reuse import with_expensive_column
from alertloom.session import get_session
from alertloom.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the trusted documents."""
    model = fit_quality_model(docs, queries.read_trusted_ids(spark, sf_dir))
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in earlier documents, and drop documents left blank as a result."""
    report_col = unique_column_name(docs, "line_counts")
    is_changed = col(report_col)["n_dropped"] > 0
    deduped_df = remove_repeated_lines(docs, report=report_col)
    deduped_df = with_expensive_column(deduped_df, "text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_changed | col("text").rlike(r"\S")).drop(report_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per piece, with its token ids."""
    sequences = pack_sequences(
        docs, queries.get_tokenizer_path(queries.WORD_TOKENIZER), queries.PACKING_CONFIG
    )
    return explode_pieces(sequences).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    work_dir = folders.new_work_dir_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folders.join_path(work_dir, name))
        docs = spark.read.parquet(folders.join_path(work_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
