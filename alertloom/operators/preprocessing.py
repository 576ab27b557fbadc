"""Optional preprocessing for live messages and manual labels, which have no language field."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    substr,
    unhex,
    when,
)

from alertloom.functions.cleaning import cleaning_outcome
from alertloom.functions.text import extract_place_line
from alertloom.ml.features import explode_computed_array
from alertloom.operators.cleaning import with_clean_text
from alertloom.scaling import joins
from alertloom.scaling.joins import lookup_join, measure_table_bytes
from alertloom.scaling.reuse import cached, materialize, with_expensive_column

KEPT = "kept"

# Spanish, French and German stop words, which leak into the labels via typos and foreign messages.
FOREIGN_STOP_WORDS = (
    "al de del el en entre la las los por que un una "
    "à au aux dans des du et le les près sur une "
    "auf das dem der ein eine einem einer im und"
).split()


class Preprocessor:
    """Drops retweets and bare screen names, removes noise and optionally filters by language.

    If ``vocabulary`` is given, only English texts are kept. A text is English if at least half of
    the words after its place line are in the vocabulary, or if there are no such words.
    ``FOREIGN_STOP_WORDS`` do not count as matches in a text with two or more distinct ones.
    A text is also rejected if at least two of the words after its place line, and at least a
    fifth of them, have no Latin letter, since known street names could otherwise let it pass.
    """

    def __init__(self, vocabulary: DataFrame | None = None):
        self._english = None if vocabulary is None else materialize(vocabulary)
        self._english_bytes = (
            0 if vocabulary is None else measure_table_bytes(self._english)
        )

    @contextmanager
    def judge(
        self,
        df: DataFrame,
        text_column: str,
        reused_as: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Iterator[DataFrame]:
        """Add ``clean_text`` and ``outcome``: the first rule that rejects the text, or 'kept'.

        The language filter reads the cleaned rows twice, so they are cached until the context
        exits. Callers that read the result repeatedly should pass ``reused_as``, a transformation
        applied to the result without the original text column. Its output is yielded instead, and
        is cached unless the language filter's cache already covers it.
        """
        outcome = cleaning_outcome(col(text_column), lit("en"))
        result = with_expensive_column(
            with_clean_text(df, text_column), "outcome", outcome
        )
        result = result.drop(text_column) if reused_as else result
        from_cache = False
        with ExitStack() as stack:
            if self._english_bytes:
                digest = unhex(sha2("clean_text", 256))
                cleaned = stack.enter_context(
                    cached(result.withColumn("_digest", digest))
                )
                rejected = stack.enter_context(cached(self._not_english(cleaned)))
                rejected_bytes = measure_table_bytes(rejected)
                result = _apply_language_filter(
                    lookup_join(cleaned, rejected, ["_digest"], "left", rejected_bytes)
                )
                # A table too large to broadcast needs a shuffle join, which each action would repeat.
                from_cache = rejected_bytes <= joins.MAX_BROADCAST_BYTES
            if reused_as:
                result = reused_as(result)
                if not from_cache:
                    stack.enter_context(cached(result))
            yield result

    def _not_english(self, cleaned: DataFrame) -> DataFrame:
        """Return one row per kept non-English text. Duplicates do not affect its match ratio."""
        clean_text = col("clean_text")
        after_place = substr(clean_text, length(extract_place_line(clean_text)) + 1)
        accepted = cleaned.filter(col("outcome") == KEPT)
        tokenized = with_expensive_column(
            accepted, "words", _extract_words(after_place)
        )
        # array_intersect would rebuild the stop word set for every row.
        stop_words = array_distinct(
            F.filter("words", lambda word: word.isin(FOREIGN_STOP_WORDS))
        )
        has_non_ascii = length(clean_text) < octet_length(clean_text)
        non_latin_count = size(
            F.filter("words", lambda word: ~word.rlike(r"\p{IsLatin}"))
        )
        is_non_latin = has_non_ascii & (
            non_latin_count >= greatest(lit(2), size("words") / 5)
        )
        tokenized = tokenized.withColumns(
            {"mixed": size(stop_words) > 1, "other_script": is_non_latin}
        )
        words = explode_computed_array(
            tokenized, "words", "word", "_digest", "mixed", "other_script"
        )
        vocabulary = self._english.withColumn("listed", lit(True))
        is_foreign = col("mixed") & col("word").isin(FOREIGN_STOP_WORDS)
        too_few_matches = 2 * count_if(col("listed") & ~is_foreign) < count("*")
        return (
            lookup_join(words, vocabulary, ["word"], "left", self._english_bytes)
            .groupBy("_digest")
            .agg((too_few_matches | bool_or("other_script")).alias("_refused"))
            .filter("_refused")
        )


def english_words(labels: DataFrame) -> DataFrame:
    """Build an English vocabulary: each distinct ``word`` in the cleaned, labelled messages."""
    cleaned = with_clean_text(labels.select("tweet"), "tweet")
    return explode_computed_array(
        cleaned, _extract_words(col("clean_text")), "word"
    ).distinct()


def _apply_language_filter(flagged: DataFrame) -> DataFrame:
    """Set ``outcome`` to 'not_english' for flagged rows that passed all earlier rules."""
    outcome = col("outcome")
    final_outcome = when((outcome == KEPT) & col("_refused"), "not_english").otherwise(
        outcome
    )
    return flagged.withColumn("outcome", final_outcome).drop("_digest", "_refused")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
