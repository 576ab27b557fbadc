"""Column expressions and joins shared by the corpus operators. None of them uses a Python UDF."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

# Maximum number of rows in a Bloom filter. Each row holds a cell index and a bit mask.
BLOOM_CELLS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a composite key of id and text hash to identify documents with duplicate or null ids.

    The key is never null. Keys sort by id, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no column of ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def left_join_as_struct(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` on ``row_key`` as the struct column ``name``, null if unmatched."""
    structs = results.select(struct(*results.columns).alias(name))
    key_col = unique_column_name(docs, "key")
    # With the join key in its own column, the text is shuffled only if it is used downstream.
    keyed_docs = docs.withColumn(key_col, row_key())
    return keyed_docs.join(structs, col(key_col) == col(name)["row_key"], "left").drop(
        key_col
    )


def apply_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Keep rows whose 64-bit hash is in the single column of ``hashes``, plus some false positives.

    Prefiltering avoids shuffling the other rows for an exact join. The blocked Bloom filter is
    broadcast and has at most ``BLOOM_CELLS`` rows regardless of the number of hashes; beyond a few
    million hashes, only the false positive rate grows.
    """
    cell_col = unique_column_name(rows, "cell")
    bits_col = unique_column_name(rows, "bits")
    known_hash = col(hashes.columns[0])
    bloom_filter = hashes.groupBy(_bloom_cell_index(known_hash).alias(cell_col)).agg(
        bit_or(_bloom_bit_mask(known_hash)).alias(bits_col)
    )
    all_bits_set = _bloom_bit_mask(key_hash).bitwiseAND(bitwise_not(bits_col)) == 0
    return rows.join(
        broadcast(bloom_filter),
        (_bloom_cell_index(key_hash) == col(cell_col)) & all_bits_set,
        "left_semi",
    )


def text_hash_fraction() -> Column:
    """Hash the text to a number in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(text_or_empty()), 11) / 2**53


def _bloom_cell_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(BLOOM_CELLS - 1)


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a mask of three bits chosen by the hash's high bits. Shift counts wrap modulo 64."""
    one = lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, shiftrightunsigned(key_hash, shift).cast("int"))
        for shift in (46, 52, 58)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
