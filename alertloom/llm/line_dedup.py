"""Cross-document line deduplication in Spark SQL, for boilerplate like menus and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from alertloom.llm.rows import (
    ascii_lower,
    unique_column_name,
    row_key,
    text_or_empty,
    left_join_as_struct,
)
from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Key each line by two 64-bit hashes, since a single hash would collide across billions of lines.
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    report: str = "line_counts",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add a ``report`` struct (n_lines, n_dropped).

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in
    the document with the smallest id, which retains all of its occurrences.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document but remain separate output rows. Rows with a null id do not count towards
    ``min_documents``, but still have duplicate lines removed. Lines are shuffled as hashes; the
    full texts are shuffled at most once.
    """
    occurrences = materialize(_hash_lines(docs, min_length))
    duplicate_lines = (
        occurrences.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("row_key.doc_id").alias("documents"),
            F.min("row_key.doc_id").alias("owner"),
            count("*").alias("occurrences"),
        )
        .filter(col("documents") >= min_documents)
    )
    removals = (
        salted_join(
            occurrences,
            materialize(duplicate_lines),
            _LINE_HASH_COLUMNS,
            rows_per_key="occurrences",
        )
        .filter(~col("row_key.doc_id").eqNullSafe(col("owner")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )
    return _reassemble(docs, removals, report)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(row_key().alias("row_key"), "text")
        .select("row_key", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .select(
            "row_key",
            "position",
            *(xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS),
        )
    )


def _reassemble(docs: DataFrame, removals: DataFrame, report: str) -> DataFrame:
    removals_col = unique_column_name(docs, f"{report}_loss")
    lines_col = unique_column_name(docs, f"{report}_lines")
    dropped_positions = col(removals_col)["positions"]
    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_positions
    )
    deduped_text = array_join(
        transform(kept_positions, lambda pos: get(lines_col, pos)), "\n"
    )
    counts = struct(
        size(lines_col).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped_positions), lit(0))
        .cast("bigint")
        .alias("n_dropped"),
    )
    text = when(dropped_positions.isNull(), col("text")).otherwise(deduped_text)
    return (
        left_join_as_struct(docs, removals, removals_col)
        .withColumn(lines_col, _split_lines())
        .withColumns({"text": text, report: counts})
        .drop(removals_col, lines_col)
    )
