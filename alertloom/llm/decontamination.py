"""Detect benchmark contamination in documents with a prefix-filtered set join in Spark SQL.

A *window* is a run of consecutive words from a benchmark item. A document can contain a window only
if it contains all of its word shingles, so it is enough to join on a one-shingle prefix: the
window's rarest shingle in the corpus. Each candidate match gives a start position. If the window
is within the document's bounds at that position, the match is verified word by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from alertloom.llm.rows import (
    ascii_lower,
    unique_column_name,
    apply_bloom_filter,
    row_key,
    text_or_empty,
    left_join_as_struct,
)
from alertloom.scaling.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    measure_table_bytes,
)
from alertloom.scaling.reuse import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a run of digits, ASCII letters and non-ASCII characters. List separators individually:
# Java uses a lookup table for single characters but tests ranges in turn, which is much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add the ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    ``hit_words`` holds the sorted, zero-based positions of the words covered by any window match.
    ``item_ids`` holds the sorted ids of the matched benchmark items; an item with a null id counts
    towards ``hit_words`` but is not listed. Each input row produces one output row, based on its
    own text. See ``find_window_matches`` for the matching rules.
    """
    positions = transform(collect_set(struct("start", "length")), _span_positions)
    matches_by_row = (
        find_window_matches(docs, benchmark, window_words)
        .groupBy("row_key")
        .agg(
            sort_array(array_distinct(flatten(positions))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN))
    )
    match_col = unique_column_name(docs, "found")
    array_cols = {
        c: coalesce(col(match_col)[c], array()) for c in ("hit_words", "item_ids")
    }
    return (
        left_join_as_struct(with_counts, matches_by_row, match_col)
        .withColumns({**array_cols, "contaminated": isnotnull(match_col)})
        .drop(match_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that match no benchmark window, unchanged; see ``find_window_matches``."""
    key_col = unique_column_name(docs, "contaminated_key")
    matches = find_window_matches(docs, benchmark, window_words)
    contaminated_keys = materialize(
        matches.select(col("row_key").alias(key_col)).distinct()
    )
    if measure_table_bytes(contaminated_keys) <= MAX_BROADCAST_BYTES:
        contaminated_keys = broadcast(contaminated_keys)
    return docs.join(contaminated_keys, row_key() == col(key_col), "left_anti")


def find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``row_key``, ``item_id``, and ``start`` and ``length`` in words for each window match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. An item shorter than ``window_words`` words forms a
    single window, and a null or wordless text forms none. Texts of any length are searched in full.
    They are scanned twice, for the shingle frequencies and for the join, and never shuffled.
    """
    windows = materialize(_build_windows(benchmark, window_words))
    shingle_size = least(F.size("words"), lit(SHINGLE_WORDS))
    sizes = [size for (size,) in windows.select(shingle_size).distinct().collect()]
    doc_shingles = _corpus_shingles(docs, sizes or [SHINGLE_WORDS])
    window_shingles = windows.select(
        "*", explode(sequence(lit(0), F.size("words") - shingle_size)).alias("position")
    ).withColumn("shingle", _shingle_hash(shingle_size, SHINGLE_WORDS))
    prefixes = materialize(_select_rarest_shingles(window_shingles, doc_shingles))

    # For each candidate, keep only the words that a window containing it could cover.
    lookback = least("position", lit(window_words - 1))
    candidates = apply_bloom_filter(
        doc_shingles, col("shingle"), prefixes.select("shingle")
    ).select(
        "row_key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        lookback.alias("reach"),
        F.slice("words", col("position") - lookback + 1, lookback + window_words).alias(
            "around"
        ),
    )
    start = col("position") - col("offset")
    length = F.size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidate_words = F.slice("around", col("reach") - col("offset") + 1, length)
    return (
        lookup_join(candidates, prefixes, ["shingle"])
        .filter(when(in_bounds, candidate_words == col("window")))
        .select("row_key", "item_id", start.alias("start"), length.alias("length"))
    )


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    last_start = greatest(F.size("words") - window_words + 1, lit(1))
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") > 0)
        .select("*", explode(sequence(lit(1), last_start)).alias("first"))
        .select("item_id", F.slice("words", col("first"), window_words).alias("words"))
        .distinct()
    )


def _shingle_hash(size: Column, max_words: int) -> Column:
    """Hash ``size`` together with up to ``max_words`` words starting at ``position``."""
    return xxhash64(
        size, *(get("words", col("position") + n) for n in range(max_words))
    )


def _corpus_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per word and shingle size. Spark codegen avoids copying ``words``."""
    shingles = array(*(_shingle_hash(lit(size), size) for size in sizes))
    return (
        docs.select(row_key().alias("row_key"), _tokenize().alias("words"))
        # With a non-outer explode, Spark would infer a filter that tokenizes each text again.
        .select("*", posexplode_outer("words").alias("position", "word")).select(
            "row_key", "words", "position", explode(shingles).alias("shingle")
        )
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Return each window's rarest shingle and its offset, if that shingle occurs in the corpus."""
    shingle_counts = (
        apply_bloom_filter(
            doc_shingles, col("shingle"), window_shingles.select("shingle")
        )
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "position")
    return (
        window_shingles.join(shingle_counts, "shingle", "left")
        .groupBy("item_id", col("words").alias("window"))
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.count") > 0)
        .select(
            "item_id",
            "window",
            "rarest.shingle",
            col("rarest.position").alias("offset"),
        )
    )


def _span_positions(span: Column) -> Column:
    return sequence(span["start"], span["start"] + span["length"] - 1)
