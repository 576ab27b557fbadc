"""Rules for removing noise from post text and filtering out unwanted posts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    substring_index,
    trim,
    when,
)

LINK_PATTERN = r"(?:https?://|www\.)\S+"
ENTITY_PATTERN = r"&[A-Za-z]++;"
MENTION_PATTERN = r"@\w+"
HASHTAG_PATTERN = r"#\w+"
EMOJI_PATTERN = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]"

_HTML_TAG_PATTERN = r"<[^>]++>"
_RETWEET_PATTERN = r"\ART @\w"
_SCREEN_NAME_ONLY_PATTERN = r"\A\s*@\w+\s*\z"


@dataclass(frozen=True)
class NoiseRule:
    """A noise pattern with a cheap pre-check that skips the regex for most rows."""

    name: str
    pattern: str
    may_occur: Callable[[Column], Column]

    def removed_from(self, text: Column) -> Column:
        """Remove this rule's matches. Pass a plain column, as ``text`` is evaluated repeatedly."""
        segments = (
            regexp_replace(segment, pattern, "")
            for segment, pattern in self._searches(text)
        )
        return when(self.may_occur(text), concat(*segments)).otherwise(text)

    def count_in(self, text: Column) -> Column:
        """Count the matches that ``removed_from`` would remove."""
        counts = (
            regexp_count(segment, lit(pattern))
            for segment, pattern in self._searches(text)
        )
        return when(self.may_occur(text), sum(counts)).otherwise(0)

    def _searches(self, text: Column) -> list[tuple[Column, str]]:
        """Return consecutive text segments, each paired with the pattern to apply to it."""
        return [(text, self.pattern)]


class _MarkupRule(NoiseRule):
    def _searches(self, text: Column) -> list[tuple[Column, str]]:
        """Skip tag matching after the last '>', where each unclosed '<' makes the scan quadratic."""
        suffix = substring_index(text, ">", -1)
        return [
            (left(text, length(text) - length(suffix)), self.pattern),
            (suffix, ENTITY_PATTERN),
        ]


_LINK_RULE = NoiseRule(
    "link", LINK_PATTERN, lambda text: text.contains("://") | text.contains("www.")
)

# Applied in order. Links are removed first so that URL fragments are not treated as hashtags.
NOISE_RULES = (
    _LINK_RULE,
    _MarkupRule(
        "markup",
        f"{_HTML_TAG_PATTERN}|{ENTITY_PATTERN}",
        lambda text: text.contains(">") | text.contains(";"),
    ),
    NoiseRule("mention", MENTION_PATTERN, lambda text: text.contains("@")),
    NoiseRule("hashtag", HASHTAG_PATTERN, lambda text: text.contains("#")),
    NoiseRule("emoji", EMOJI_PATTERN, lambda text: length(text) < octet_length(text)),
)


def collapse_spaces(text: Column) -> Column:
    """Trim the text and collapse repeated spaces, preserving tabs and line breaks."""
    return trim(
        when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(text)
    )


def cleaning_outcome(text: Column, lang: Column) -> Column:
    """Return the name of the first rule that rejects a post, or 'kept' if none does."""
    return (
        when(text.isNull(), "no_text")
        .when(text.rlike(_RETWEET_PATTERN), "retweet")
        .when(text.rlike(_SCREEN_NAME_ONLY_PATTERN), "name_only")
        .when(lang == "en", "kept")
        .otherwise("not_english")
    )


def passes_cleaning_rules(text: Column, lang: Column) -> Column:
    """Check whether a post passes all rules, using a conjunction to allow predicate pushdown."""
    return (lang == "en") & is_original(text)


def is_original(text: Column) -> Column:
    """Check that the text is neither a retweet nor just a screen name."""
    return ~text.rlike(_RETWEET_PATTERN) & ~text.rlike(_SCREEN_NAME_ONLY_PATTERN)


def has_mention_or_hashtag(text: Column) -> Column:
    """Check whether the text contains a mention or hashtag outside of links."""
    has_symbol = text.contains("@") | text.contains("#")
    return has_symbol & _LINK_RULE.removed_from(text).rlike(r"[@#]\w")
