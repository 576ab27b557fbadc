"""Word-level and document-level language identification, with support for code-switching.

A conditional random field (CRF) labels the words of each line using affix, byte n-gram and lexicon
frequency features. Its transition weights model language switches. Training documents are
monolingual, so transitions are learned from concatenated passages in different languages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
)

from alertloom.llm.batches import (
    SLICE_BYTES,
    Words,
    lengths_to_offsets,
    map_texts,
    parent_indices,
    iter_text_slices,
    unpack_binary_array,
    sanitized_text,
)
from alertloom.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from alertloom.llm.rows import (
    unique_column_name,
    row_key,
    text_hash_fraction,
    left_join_as_struct,
)
from alertloom.scaling.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    measure_table_bytes,
)
from alertloom.scaling.ranking import get_top_rows
from alertloom.scaling.reuse import materialize

UNDETERMINED = "und"

# Training sample size: passages per language, and maximum characters per passage.
PASSAGES_PER_LANGUAGE = 500
PASSAGE_CHARACTERS = 200

# If the lexicon is too large to broadcast, the model keeps only words with a relative frequency of
# at least 1 / LEXICON_WORDS in some language. The rest stay in a DataFrame joined to the texts.
LEXICON_WORDS = 100_000

LANGUAGE_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)

_HASH_BITS = 17
_NGRAM_SIZES = (2, 3, 4)
_AFFIX_SIZES = (1, 2, 3, 4)
_NUM_FREQUENCY_CLASSES = 8
_MIN_WORD_COUNT = 3
_LANGUAGES_PER_SLICE = 8
_CODE_SWITCH_FRACTION = 0.4


@dataclass(frozen=True)
class Lexicon:
    """Frequency class of each word in each language.

    ``classes[word, language]`` is 1 for the most frequent words, higher for rarer words and 0 for
    unlisted words. The last row represents out-of-vocabulary words.
    """

    words: pa.Array
    classes: np.ndarray

    @classmethod
    def empty(cls, n_languages: int) -> "Lexicon":
        return cls(
            pa.array([], pa.large_string()), np.zeros((1, n_languages), np.uint8)
        )

    @property
    def n_features(self) -> int:
        return 2**_HASH_BITS + _NUM_FREQUENCY_CLASSES * self.classes.shape[1]

    def extended(self, entries: pa.Table) -> "Lexicon":
        """Return a lexicon with extra (``word``, ``classes``) rows. Duplicates are allowed."""
        words = entries["word"].cast(pa.large_string())
        classes = np.asarray(pc.list_flatten(entries["classes"])).astype(np.uint8)
        return Lexicon(
            pa.concat_arrays([*words.chunks, self.words]),
            np.vstack([classes.reshape(-1, self.classes.shape[1]), self.classes]),
        )

    def missing_words(self, texts: pa.Array) -> pa.Array:
        """Return the distinct out-of-vocabulary words of each text."""
        words = Words.split(texts)
        encoded = _normalize_words(words.vocabulary).dictionary_encode()
        type_ids = encoded.indices.to_numpy()[words.codes]
        n_types = max(len(encoded.dictionary), 1)
        is_oov = (self._rows(encoded.dictionary) < 0)[type_ids]
        pairs = np.unique((parent_indices(words.bounds) * n_types + type_ids)[is_oov])
        offsets = lengths_to_offsets(
            np.bincount(pairs // n_types, minlength=len(texts))
        )
        oov_words = encoded.dictionary.take(pairs % n_types).cast(pa.string())
        return pa.ListArray.from_arrays(offsets, oov_words)

    def chains(self, words: Words) -> tuple[SequenceBatch, np.ndarray]:
        """Return per-line CRF sequences of the words containing a letter, and the word indices."""
        normalized = _normalize_words(words.vocabulary)
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        type_ids = encoded.indices.fill_null(-1).to_numpy()[words.codes]
        word_idx = np.flatnonzero(type_ids >= 0)
        offsets = np.unique(np.searchsorted(word_idx, words.line_bounds()))
        return (
            SequenceBatch(
                *self._features(encoded.dictionary), type_ids[word_idx], offsets
            ),
            word_idx,
        )

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Return the lexicon row index of each word, or -1 if it is missing.

        ``words`` must be distinct. The hash table is built on them rather than on the lexicon.
        """
        positions = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        row_idx = np.full(len(words), -1)
        matched_idx = np.flatnonzero(positions >= 0)
        row_idx[positions[matched_idx]] = matched_idx
        return row_idx

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word feature ids (prefixes, suffixes, classes, then n-grams) and offsets."""
        offsets, data = unpack_binary_array(words)
        starts, ends = offsets[:-1], offsets[1:]
        byte_windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,))
        word_windows = byte_windows & _low_bytes_mask(
            ends[parent_indices(offsets)] - np.arange(len(data))
        )

        ngrams = [word_windows & _low_bytes_mask(size) for size in _NGRAM_SIZES]
        prefixes = [
            word_windows[starts] & _low_bytes_mask(size) for size in _AFFIX_SIZES
        ]
        suffixes = [
            word_windows[np.maximum(starts, ends - size)] for size in _AFFIX_SIZES
        ]
        hashed = [
            _hash(values, kind)
            for kind, values in enumerate(ngrams + prefixes + suffixes)
        ]
        word_classes = self.classes[self._rows(words)]
        class_offsets = np.arange(
            2**_HASH_BITS, self.n_features, _NUM_FREQUENCY_CLASSES
        )

        per_byte = np.column_stack(hashed[: len(ngrams)])
        per_word = np.column_stack(
            [*hashed[len(ngrams) :], class_offsets + word_classes]
        )
        feature_offsets = per_byte.shape[1] * offsets + per_word.shape[1] * np.arange(
            len(offsets)
        )
        is_word_feature = np.zeros(feature_offsets[-1], bool)
        is_word_feature[feature_offsets[:-1, None] + np.arange(per_word.shape[1])] = (
            True
        )
        features = np.empty(len(is_word_feature), np.intp)
        features[is_word_feature], features[~is_word_feature] = (
            per_word.ravel(),
            per_byte.ravel(),
        )
        return features, feature_offsets


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, with ``languages`` in sorted order.

    ``rare_words`` holds the rest of the lexicon when the full lexicon is too large to broadcast.
    """

    languages: list[str]
    lexicon: Lexicon
    field: LinearChainCRF
    rare_words: DataFrame | None = None

    def identify(self, texts: pa.Array, entries: pa.Array | None = None) -> pa.Array:
        """Return a ``LANGUAGE_SCHEMA`` struct for each text.

        ``entries`` lists the matching ``rare_words`` rows for each text.
        """
        words, lexicon = Words.split(texts), self.lexicon
        if entries is not None:
            lexicon = lexicon.extended(pa.Table.from_struct_array(entries.flatten()))
        sequences, word_idx = lexicon.chains(words)
        posterior = self.field.marginals(sequences)
        text_idx = parent_indices(words.bounds)[word_idx]

        expected_counts = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in posterior]
        )
        n_words = expected_counts.sum(axis=0)
        names = pa.array([*self.languages, UNDETERMINED])
        columns = {
            "lang": names.take(
                np.where(n_words, expected_counts.argmax(axis=0), len(names) - 1)
            ),
            "score": expected_counts.max(axis=0) / np.where(n_words, n_words, 1),
            "spans": _spans(
                words, word_idx, text_idx, names.take(posterior.argmax(axis=0))
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column with ``lang``, ``score`` and ``spans`` fields.

    ``lang`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. A span is a run of words with the same most likely
    language, given as end-exclusive code point offsets. Null texts and texts without letters get
    ``und`` with score 0. Rows are labelled independently and without truncation. No shuffle is
    needed unless the model has ``rare_words``, which are joined to the documents on ``row_key``.
    """
    # Memory per slice grows with the number of words times the number of languages.
    slice_bytes = SLICE_BYTES // math.ceil(len(model.languages) / _LANGUAGES_PER_SLICE)
    if model.rare_words is None:
        return docs.withColumn(
            "language", map_texts(model.identify, LANGUAGE_SCHEMA, slice_bytes)
        )

    oov_words = map_texts(model.lexicon.missing_words, "array<string>")
    words = docs.select(row_key().alias("row_key"), oov_words.alias("words"))
    words = words.select("row_key", explode_outer("words").alias("word"))
    rare_entries = materialize(
        lookup_join(words, model.rare_words, ["word"])
        .groupBy("row_key")
        .agg(collect_set(struct("word", "classes")).alias("entries"))
    )
    lookup_col = unique_column_name(docs, "found")
    identify = replace(model, rare_words=None).identify
    language = map_texts(
        identify, LANGUAGE_SCHEMA, slice_bytes, beside=col(lookup_col)["entries"]
    )
    return (
        left_join_as_struct(docs, rare_entries, lookup_col)
        .withColumn("language", language)
        .drop(lookup_col)
    )


def fit_language_model(
    labelled: DataFrame,
    passages: int = PASSAGES_PER_LANGUAGE,
    lexicon_words: int = LEXICON_WORDS,
    lexicon_bytes: int = MAX_BROADCAST_BYTES,
) -> LanguageModel:
    """Fit a model on rows with non-null ``lang`` and ``text``; with none, it predicts ``und``.

    The lexicon contains every word that occurs at least three times in a language. It is collected
    to the driver if it fits in ``lexicon_bytes``; otherwise at most ``lexicon_words`` words per
    language are collected. Neither limit affects the results. At most ``passages`` passages per
    language are collected.
    """
    labelled = labelled.filter(isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    sample = _sample_passages(labelled, passages)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    entries = _build_lexicon(labelled, languages)
    rare_words = None
    if measure_table_bytes(entries) > lexicon_bytes:
        is_rare = col("rarity") > lexicon_words
        entries, rare_words = entries.filter(~is_rare), entries.filter(is_rare).drop(
            "rarity"
        )
    lexicon = Lexicon.empty(len(languages)).extended(entries.drop("rarity").toArrow())

    texts = sample["passage"].combine_chunks()
    words = Words.split(texts)
    sequences, word_idx = _extend_lexicon(texts, lexicon, rare_words).chains(words)
    passage_labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    labels = passage_labels[parent_indices(words.bounds)[word_idx]]

    # Passages are in random order, so dropping some sequence boundaries simulates code-switching.
    keep_boundary = (
        np.random.default_rng(0).random(len(sequences.bounds)) >= _CODE_SWITCH_FRACTION
    )
    keep_boundary[[0, -1]] = True
    code_switched = SequenceBatch(
        sequences.features,
        sequences.feature_bounds,
        sequences.types,
        sequences.bounds[keep_boundary],
    )
    shape = (1, len(languages), lexicon.n_features)
    crf = fit_crf(code_switched, labels, shape, penalty=10.0, max_steps=30)
    return LanguageModel(languages, lexicon, crf, rare_words)


def _sample_passages(labelled: DataFrame, max_passages: int) -> pa.Table:
    """Sample up to ``max_passages`` distinct passages per language from about as many texts.

    The sampling rate is based on distinct texts containing a letter, so duplicate and blank texts
    cannot cause a language to be undersampled.
    """
    n_texts = approx_count_distinct(
        when(col("text").rlike(r"\pL"), text_hash_fraction())
    )
    rate = try_divide(lit(max_passages), n_texts).alias("rate")
    rates = materialize(labelled.groupBy("lang").agg(rate))
    passage_pattern = (
        rf"\S.{{0,{PASSAGE_CHARACTERS - 1}}}(?!\S)|\S{{1,{PASSAGE_CHARACTERS}}}"
    )
    passage = explode(regexp_extract_all("text", lit(passage_pattern), 0))
    passages = (
        lookup_join(labelled, rates, ["lang"])
        .filter(text_hash_fraction() < col("rate"))
        .select("lang", passage.alias("passage"))
        .filter(col("passage").rlike(r"\pL"))
        .distinct()
        .withColumn("draw", xxhash64("passage", "lang"))
    )
    return (
        get_top_rows(passages, ["lang"], ["draw"], max_passages)
        .toArrow()
        .sort_by("draw")
    )


def _extend_lexicon(
    texts: pa.Array, lexicon: Lexicon, rare_words: DataFrame | None
) -> Lexicon:
    """Return the lexicon extended with the rare words that occur in ``texts``."""
    if rare_words is None:
        return lexicon
    oov_words = pa.table({"word": lexicon.missing_words(texts).flatten().unique()})
    lookup_keys = broadcast(rare_words.sparkSession.createDataFrame(oov_words))
    return lexicon.extended(rare_words.join(lookup_keys, "word", "left_semi").toArrow())


def _build_lexicon(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """Return each ``word`` with its per-language frequency ``classes`` and minimum ``rarity``."""
    counts = materialize(
        labelled.filter(col("lang").isin(languages))
        .mapInArrow(_count_words, "lang string, word string, count bigint")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter(
            (col("count") >= _MIN_WORD_COUNT)
            & length("word").between(1, PASSAGE_CHARACTERS)
        )
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    rarity = col("total") / col("count")
    # Each class is eight times as rare as the one before it.
    rarity_class = 1 + sum(
        (rarity >= 8**power).cast("int")
        for power in range(1, _NUM_FREQUENCY_CLASSES - 1)
    )
    word_classes = lookup_join(counts, totals, ["lang"]).select(
        "lang", "word", rarity.alias("rarity"), rarity_class.alias("class")
    )
    lang = col("lang")
    classes = [
        F.max(when(lang == name, col("class")).otherwise(0)) for name in languages
    ]
    return materialize(
        word_classes.groupBy("word").agg(
            array(*classes).cast("array<tinyint>").alias("classes"),
            F.min("rarity").alias("rarity"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                words = Words.split(texts[text_slice])
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words.vocabulary)),
                        "word": _normalize_words(words.vocabulary).cast(pa.string()),
                        "count": np.bincount(words.codes),
                    }
                )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


def _spans(
    words: Words, word_idx: np.ndarray, text_idx: np.ndarray, languages: pa.Array
) -> pa.Array:
    is_span_start = np.ones(len(word_idx), bool)
    language_changed = pc.not_equal(languages[1:], languages[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_span_start[1:] = language_changed | (text_idx[1:] != text_idx[:-1])
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    columns = {
        "start": words.code_points(
            text_idx[first], words.starts[word_idx[first]]
        ).astype(np.int32),
        "end": words.code_points(text_idx[last], words.ends[word_idx[last]]).astype(
            np.int32
        ),
        "lang": languages.take(first),
    }
    offsets = lengths_to_offsets(
        np.bincount(text_idx[first], minlength=len(words.bounds) - 1)
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def _low_bytes_mask(n_bytes: np.ndarray | int) -> np.ndarray:
    """Return a 32-bit mask that selects the lowest ``n_bytes`` bytes."""
    return np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32).take(
        n_bytes, mode="clip"
    )


def _hash(values: np.ndarray, kind: int) -> np.ndarray:
    """Apply multiply-shift hashing with a different odd multiplier for each kind of feature."""
    return values * np.uint32(0x9E3779B1 * (2 * kind + 1) % 2**32) >> (32 - _HASH_BITS)
