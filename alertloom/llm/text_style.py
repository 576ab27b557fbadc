"""Writing style features that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa

from alertloom.llm.batches import Words, splitmix64, parent_indices, unpack_binary_array

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(5))

# Non-ASCII bytes are treated as lowercase letters.
_BYTE_TO_CLASS = np.full(256, _SYMBOL, np.uint8)
_BYTE_TO_CLASS[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = _SMALL
_BYTE_TO_CLASS[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_TO_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_TO_CLASS[list(b".,;:!?'\"()-")] = _PUNCTUATION

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_NGRAM_SIZES = (1, 2, 4)


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector per text, starting with log1p of word count and of mean word length.

    The remaining features are square roots of the fractions of words that have a given type,
    start a line, or repeat the previous word or an earlier n-gram.
    """
    words = Words.split(texts)
    text_indices = parent_indices(words.bounds)
    n_words = np.diff(words.bounds)

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selected_words], minlength=len(texts))

    adjacent_repeats = np.flatnonzero(
        (np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)
    )
    counts = [
        *(
            count_per_text(flags[words.codes])
            for flags in _word_type_flags(words.vocabulary)
        ),
        count_per_text(words.line_bounds()[:-1]),
        count_per_text(adjacent_repeats),
        *(
            count_per_text(_find_repeated_ngrams(words.codes, text_indices, n))
            for n in _NGRAM_SIZES
        ),
    ]
    word_bytes = np.bincount(text_indices, words.ends - words.starts, len(texts))
    inv_n_words = 1 / np.maximum(n_words, 1)
    sqrt_ratios = [np.sqrt(count * inv_n_words) for count in counts]
    return np.column_stack(
        [np.log1p(n_words), np.log1p(word_bytes * inv_n_words), *sqrt_ratios]
    )


def _word_type_flags(vocabulary: pa.Array) -> list[np.ndarray]:
    offsets, data = unpack_binary_array(vocabulary)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    byte_classes = _BYTE_TO_CLASS[data]
    classes = np.bitwise_or.reduceat(byte_classes, starts)
    n_non_alnum = np.add.reduceat(byte_classes >= _PUNCTUATION, starts, dtype=np.int64)
    return [
        classes & (_SMALL | _CAPITAL) == 0,
        classes & (_SMALL | _CAPITAL) == _CAPITAL,
        *(classes & flag > 0 for flag in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)),
        n_non_alnum > 1,
        (classes == _SMALL) & (lengths <= _SHORT_WORD_BYTES),
        lengths > _LONG_WORD_BYTES,
    ]


def _find_repeated_ngrams(
    codes: np.ndarray, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Return one word index per n-gram repeat, identifying its text but not its exact position."""
    starts = np.flatnonzero(
        text_indices[n - 1 :] == text_indices[: max(len(text_indices) - n + 1, 0)]
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for position in range(n):
        ngram_hashes = splitmix64(
            ngram_hashes + codes[starts + position].astype(np.uint64) + 1
        )
    # Put the text index in the high bits so that sorting keeps n-grams grouped by text.
    sorted_keys = np.sort(
        text_indices[starts].astype(np.uint64) << 40 | ngram_hashes >> 24
    )
    return starts[1:][sorted_keys[1:] == sorted_keys[:-1]]
