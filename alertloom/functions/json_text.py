"""Strict parsing and canonical serialization of JSON objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_alertloom_end"

# Temporary markers inserted during parsing. They are randomly generated per process and never
# written to output, so producers cannot forge them.
_SENTINEL_VALUE = secrets.randbits(63)
_NUMBER_MARK, _BACKSLASH_MARK = (f"~{secrets.token_hex(8)}" for _ in range(2))

# The _NEXT_* patterns resume from the previous match and skip anything that parses losslessly.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER_PATTERN = r"-?\d{1,38}+(?![\d.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_OTHER_ESCAPE_PATTERN = r"(?is:\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]\p{XDigit}{2}).)"
_NEXT_LONE_SURROGATE_PATTERN = rf"\G((?:[^\\]++|{_OTHER_ESCAPE_PATTERN})*+)\\u"


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse text expected to be exactly one JSON object. Unpack with ``extract_single_object``.

    Spark's parser stops after the first value and would accept ``{...} garbage``. To detect
    trailing content, the text is wrapped in an array whose second element must be the sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":{_SENTINEL_VALUE}}}]'))
    return from_json(
        wrapped,
        f"array<struct<{schema}, {_SENTINEL_KEY} bigint>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Unpack a ``parse_with_sentinel`` result; null unless the input was exactly one object."""
    return when(get(parsed, 1)[_SENTINEL_KEY] == _SENTINEL_VALUE, get(parsed, 0))


def escape_lossy_values(text: Column) -> Column:
    """Escape values that parsing would alter as plain strings, for ``to_sorted_json`` to restore.

    Covers decimals, exponents, very long integers and lone surrogate escapes.
    Invalid JSON stays invalid.
    """
    text = regexp_replace(text, _NEXT_LONE_SURROGATE_PATTERN, f"$1{_BACKSLASH_MARK}u")
    return regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')


def to_sorted_json(escaped_json: Column) -> Column:
    """Sort object keys recursively and restore the values escaped by ``escape_lossy_values``.

    Nulls are preserved. Sorting relies on a round trip through VARIANT; JSON with duplicate keys
    keeps its original order.
    """
    sorted_json = coalesce(to_json(try_parse_json(escaped_json)), escaped_json)
    numbers_restored = regexp_replace(sorted_json, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return replace(numbers_restored, lit(_BACKSLASH_MARK), lit("\\"))
