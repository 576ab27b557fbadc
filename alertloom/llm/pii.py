"""PII detection, using regular expressions for fixed formats and a sequence tagger for the rest.

The tagger is a conditional random field (CRF) over the word shapes in a line. It learns from a
small labelled dataset that ``Dr. Aa Aa`` is a name, ``999-99-9999`` a social security number, and
so on. ``pii_examples`` provides a starter dataset.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, forall, isnotnull, size, when, xxhash64

from alertloom.llm.batches import (
    Words,
    as_list,
    lengths_to_offsets,
    map_texts,
    pack_binary_array,
    unpack_binary_array,
)
from alertloom.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from alertloom.llm.pii_examples import OUTSIDE
from alertloom.llm.pii_patterns import Span, find_pattern_spans

# Maximum number of labelled lines sampled to fit the tagger.
MAX_LINES = 20_000

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

# Context words that signal PII. Only these get lexical features; other words use shape alone.
CUE_WORDS = (
    "mr mrs ms dr prof name contact author patient address lives street avenue road lane drive "
    "call phone tel fax mobile ssn born dob iban token secret password api_key"
).split()

_CONTEXT_RADIUS = 2
_BIAS_FEATURE = "word"
_PUNCTUATION = ".,:;!?\"'"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)
_PiiSpan = tuple[str, int, int, bool]

# Map uppercase letters to 'A', lowercase letters and non-ASCII bytes to 'a', and digits to '9'.
# All other bytes map to themselves.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("9")


@dataclass(frozen=True)
class Tagger:
    """A fitted PII tagger: its labels (``OUTSIDE`` first), feature index and CRF weights."""

    labels: list[str]
    features: dict[str, int]
    field: LinearChainCRF

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans of each text, matching ``SPANS_SCHEMA``."""
        return pa.array(self._spans(texts), pa.list_(_SPAN_TYPE))

    def mask(self, texts: pa.Array) -> pa.Array:
        """Replace the PII spans in each text with placeholders."""
        return pa.array(
            map(_mask_spans, as_list(texts), self._spans(texts)), pa.string()
        )

    def _spans(self, texts: pa.Array) -> Iterator[list[_PiiSpan]]:
        spans_by_text = [[] for _ in range(len(texts))]
        for text_idx, span in find_pattern_spans(texts):
            spans_by_text[text_idx].append((*span, False))
        for text_idx, span in self._tagged_spans(texts):
            spans_by_text[text_idx].append((*span, True))
        return map(_resolve_spans, spans_by_text)

    def _tagged_spans(self, texts: pa.Array) -> list[tuple[int, Span]]:
        """Merge adjacent same-label words in a line into PII spans, trimming outer punctuation."""
        words = Words.split(texts)
        line_offsets = words.line_bounds()
        sequences = _build_shape_sequences(
            words.vocabulary, words.codes, line_offsets, self.features.get
        )
        label_ids = self.field.best_labels(sequences)
        run_offsets = np.union1d(line_offsets, np.flatnonzero(np.diff(label_ids)) + 1)
        is_pii = label_ids[run_offsets[:-1]] > 0
        first_idx = run_offsets[:-1][is_pii]
        last_idx = run_offsets[1:][is_pii] - 1

        leading, trailing = (
            words.vocabulary.take(words.codes[idx]) for idx in (first_idx, last_idx)
        )
        leading = pc.binary_length(pc.ascii_ltrim(leading, _PUNCTUATION)).to_numpy()
        trailing = pc.binary_length(
            pc.ascii_rtrim(trailing, string.punctuation)
        ).to_numpy()
        text_indices = np.searchsorted(words.bounds, first_idx, "right") - 1
        starts = words.code_points(text_indices, words.ends[first_idx] - leading)
        ends = words.code_points(text_indices, words.starts[last_idx] + trailing)
        spans = np.stack([text_indices, label_ids[first_idx], starts, ends], axis=1)
        return [
            (text_idx, Span(self.labels[label_id], start, end))
            for text_idx, label_id, start, end in spans.tolist()
            if start < end
        ]


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``pii`` column with the PII spans in ``text``: kind, start, end and learned.

    Offsets are in code points, with an exclusive end. Spans are sorted by start; on ties, email,
    ip, card and phone matches precede tagger spans. All regex spans are kept, and tagger spans are
    added as ``learned`` unless a regex span covers them. Null or empty texts have no spans. Each
    row is scanned independently and in full, without a shuffle.
    """
    return docs.withColumn("pii", map_texts(tagger.find, SPANS_SCHEMA))


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the spans ``with_pii_spans`` finds in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Everything else,
    including null texts, is unchanged. No shuffle is required.
    """
    return docs.withColumn(
        "text", when(isnotnull("text"), map_texts(tagger.mask, "string"))
    )


def fit_tagger(examples: DataFrame, max_lines: int = MAX_LINES) -> Tagger:
    """Fit a tagger on up to ``max_lines`` rows of aligned ``words`` and ``labels`` arrays.

    Rows whose arrays are empty, contain nulls or differ in length are skipped.
    """
    has_no_nulls = forall(concat("words", "labels"), isnotnull)
    lines = (
        examples.filter(
            (size("words") == size("labels")) & (size("words") > 0) & has_no_nulls
        )
        .select("words", "labels")
        .orderBy(xxhash64("words", "labels"))
        .limit(max_lines)
        .toArrow()
    )
    words, word_labels = (
        pc.list_flatten(column).combine_chunks() for column in lines.columns
    )
    labels = [OUTSIDE, *sorted(set(as_list(word_labels)) - {OUTSIDE})]
    encoded = words.dictionary_encode()
    line_offsets = lengths_to_offsets(pc.list_value_length(lines["words"]))

    features = {_BIAS_FEATURE: 0}

    def register_feature(name: str) -> int:
        return features.setdefault(name, len(features))

    sequences = _build_shape_sequences(
        encoded.dictionary, encoded.indices.to_numpy(), line_offsets, register_feature
    )
    label_ids = pc.index_in(word_labels, pa.array(labels)).to_numpy()
    weights_shape = (2 * _CONTEXT_RADIUS + 1, len(labels), len(features))
    crf = fit_crf(sequences, label_ids, weights_shape, penalty=0.1, max_steps=100)
    return Tagger(labels, features, crf)


def _resolve_spans(spans: list[_PiiSpan]) -> list[_PiiSpan]:
    resolved, max_pattern_end = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        _, _, end, learned = span
        if not learned:
            max_pattern_end = max(max_pattern_end, end)
        if not learned or end > max_pattern_end:
            resolved.append(span)
    return resolved


def _mask_spans(text: str, spans: list[_PiiSpan]) -> str:
    parts, masked_end = [], 0
    for kind, start, end, _ in spans:
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return "".join([*parts, text[masked_end:]])


def _build_shape_sequences(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    line_offsets: np.ndarray,
    get_feature_id: Callable[[str], int | None],
) -> SequenceBatch:
    """Build CRF inputs. Words with the same shape and cue share a type, keeping cardinality low."""
    word_offsets, word_bytes = unpack_binary_array(vocabulary)
    shapes = pack_binary_array(
        word_offsets, _BYTE_TO_SHAPE[word_bytes]
    ).dictionary_encode()
    before_equals = pc.list_element(pc.split_pattern(vocabulary, "=", max_splits=1), 0)
    normalized = pc.ascii_trim(pc.ascii_lower(before_equals), _PUNCTUATION)
    cue_ids = (
        pc.index_in(normalized, pa.array(CUE_WORDS, normalized.type))
        .fill_null(len(CUE_WORDS))
        .to_numpy()
    )

    types = pa.array(
        shapes.indices.to_numpy() * np.int64(len(CUE_WORDS) + 1) + cue_ids
    ).dictionary_encode()
    type_shape_ids, type_cue_ids = np.divmod(
        types.dictionary.to_numpy(), len(CUE_WORDS) + 1
    )
    shape_names = as_list(
        shapes.dictionary.view(pa.large_string()).take(type_shape_ids)
    )
    features = [
        [
            feature_id
            for feature_id in map(get_feature_id, names)
            if feature_id is not None
        ]
        for names in map(
            _feature_names, shape_names, np.array([*CUE_WORDS, ""])[type_cue_ids]
        )
    ]
    flat_features = np.array(
        [feature_id for type_features in features for feature_id in type_features],
        np.intp,
    )
    return SequenceBatch(
        flat_features,
        lengths_to_offsets([*map(len, features)]),
        types.indices.to_numpy()[word_ids],
        line_offsets,
    )


def _feature_names(shape: str, cue: str) -> list[str]:
    stripped = shape.strip(_PUNCTUATION)
    suffix = shape[len(shape.rstrip(_PUNCTUATION)) :][:2]
    digit_shape = re.sub(r"([Aa])\1+", r"\1", stripped)
    short_shape = re.sub(r"(.)\1+", r"\1", digit_shape)[:8]
    char_classes = "".join(sorted(set(stripped)))
    length_bucket = min(len(stripped) // 6, 5)
    shape_features = [
        _BIAS_FEATURE,
        f"outline {short_shape}",
        f"outline {short_shape} ending {suffix}",
        f"classes {char_classes} size {length_bucket}",
    ]
    digit_features = [
        f"digits {digit_shape[:24]}",
        f"digits {digit_shape[:24]} ending {suffix}",
        f"outline {short_shape} with {min(stripped.count('9'), 24)} digits",
    ]
    cue_features = [
        f"cue {cue}",
        f"cue {cue} ending {suffix}",
        f"cue {cue} outline {short_shape[:2]}",
    ]
    return (
        shape_features
        + (digit_features if "9" in stripped else [])
        + (cue_features if cue else [])
    )
