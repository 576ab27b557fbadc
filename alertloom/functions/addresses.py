"""Address normalization: map different spellings of a place to one canonical form."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    trim,
    try_element_at,
)

from alertloom.functions.cleaning import (
    ENTITY_PATTERN,
    HASHTAG_PATTERN,
    LINK_PATTERN,
    MENTION_PATTERN,
)

INTERSECTION_SEPARATOR = " & "

# Street suffixes and their standard abbreviations.
_ABBREVIATIONS = {
    "avenue": "ave",
    "av": "ave",
    "boulevard": "blvd",
    "drive": "dr",
    "expressway": "expy",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "road": "rd",
    "square": "sq",
    "street": "st",
}
_INTERSECTION_WORDS = {"and": "&", "at": "&", "x": "&"}

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

_NOISE_PATTERN = "|".join(
    [LINK_PATTERN, r"<[^<>]++>", ENTITY_PATTERN, MENTION_PATTERN, HASHTAG_PATTERN]
)
_PREFIX_PATTERN = r"\A(?:(?:rt|near|at|on|in|by|off|outside|opposite|behind|the|corner of|intersection of) ){1,4}"
_HOUSE_NUMBER_PATTERN = (
    r"\A\d+[a-z]? (?:block of )?(?!(?:st|ave|rd|street|avenue|road)\b)"
)


def address_words(text: Column) -> Column:
    """Normalize a place line to a canonical address, with ' & ' between intersecting streets.

    Lowercases and strips accents, punctuation, tags, prefixes such as 'near' and house numbers.
    """
    text = regexp_replace(lower(text), "&amp;", "&")
    text = regexp_replace(text, _NOISE_PATTERN, " ")
    text = regexp_replace(translate(text, _ACCENTED, _UNACCENTED), r"[\p{M}'’]", "")
    text = regexp_replace(text, r"[&/+@]", INTERSECTION_SEPARATOR)
    text = trim(regexp_replace(text, r"[^\p{L}\p{N}&]+", " "))
    text = regexp_replace(
        regexp_replace(text, _PREFIX_PATTERN, ""), _HOUSE_NUMBER_PATTERN, ""
    )

    replacements = _ABBREVIATIONS | _INTERSECTION_WORDS
    replacement_map = map_from_arrays(
        lit(list(replacements)), lit(list(replacements.values()))
    )
    words = transform(
        split(text, " "),
        lambda word: coalesce(try_element_at(replacement_map, word), word),
    )
    return array_join(words, " ")


def swap_intersection_streets(address: Column) -> Column:
    """Reverse the street order of an intersection, leaving other addresses unchanged."""
    return array_join(
        reverse(split(address, INTERSECTION_SEPARATOR)), INTERSECTION_SEPARATOR
    )
