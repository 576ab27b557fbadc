"""Parsing of post text, which is usually a place line followed by a message line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substring_index,
    trim,
    when,
)


def line_count(text: Column) -> Column:
    """Count the non-empty lines. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\n]+"))


def extract_place_line(text: Column) -> Column:
    """Return the first line (possibly empty), or '' if fewer than two lines are non-empty."""
    return when(_is_multiline(text), substring_index(text, "\n", 1)).otherwise("")


def extract_message_line(text: Column) -> Column:
    """Return the second line (possibly empty), or all text if fewer than two lines are non-empty."""
    second_line = split_part(text, lit("\n"), lit(2))
    return when(_is_multiline(text), second_line).otherwise(coalesce(text, lit("")))


def normalized(text: Column) -> Column:
    """Lowercase and trim the text, collapsing each run of ASCII whitespace to one space."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def tokenize_for_search(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Returns an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)


def _is_multiline(text: Column) -> Column:
    return btrim(text, lit("\n")).contains("\n")
