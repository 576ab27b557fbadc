"""Utilities for processing Arrow text batches with NumPy in slices of bounded size.

Variable-length lists are flattened with *offsets*: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from alertloom.llm.rows import text_or_empty

SLICE_BYTES = 2 * 2**20

Tool = TypeVar("Tool")


def sanitized_text() -> Column:
    """Return ``text`` for use in Python UDFs, with nulls as empty and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    beside: Column | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text`` and the optional ``beside`` column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice])
        release_memory()

    def apply_to_pairs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, extra_values in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice], extra_values[row_slice])
        release_memory()

    if beside is not None:
        return arrow_udf(apply_to_pairs, return_type)(sanitized_text(), beside)
    return arrow_udf(apply, return_type)(sanitized_text())


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since Python workers are reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        if "tool" not in cache.value:
            cache.value["tool"] = factory(*cache.value["arguments"])
        return cache.value["tool"]

    return get_resource


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``slice_bytes`` or one long text."""
    offsets, _ = unpack_binary_array(texts)
    return _iter_equal_runs(offsets[:-1] // slice_bytes)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with its rows. Input must be sorted by it."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for row_slice in _iter_equal_runs(keys):
                yield int(keys[row_slice.start]), batch[row_slice]

    for value, group in groupby(split_batches(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def unpack_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array without nulls."""
    large_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data = large_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list in a flattened array."""
    byte_offsets = np.ascontiguousarray(offsets, np.int64)
    if values.itemsize > 1:
        byte_offsets = byte_offsets * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(strings: pa.Array) -> list:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded so that each distinct word is processed only once.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans ``data[starts[i]:ends[i]]``. ``bounds``
    holds the word offsets of the texts, and ``text_bounds`` holds their byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts on ASCII whitespace."""
        text_offsets, data = unpack_binary_array(texts)
        in_word = ~is_space(data)
        boundary = np.ones(len(data) + 1, bool)
        boundary[1:-1] = in_word[:-1] != in_word[1:]
        boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & boundary[:-1])
        ends = np.flatnonzero(in_word & boundary[1:]) + 1

        segments = pack_binary_array(
            np.concatenate([[0], np.stack([starts, ends], 1).ravel()]), data
        )
        encoded = segments.take(np.arange(1, len(segments), 2)).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        vocab = encoded.dictionary.view(pa.large_string())
        return cls(
            data, text_offsets, starts, ends, offsets, vocab, encoded.indices.to_numpy()
        )

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets of the lines that contain at least one word."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        return np.union1d(self.bounds, line_starts)

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_bounds[text_indices]
        skipped = continuations.searchsorted(positions) - continuations.searchsorted(
            text_starts
        )
        return positions - text_starts - skipped


def _iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (slice(a, b) for a, b in pairwise([0, *boundaries, len(values)]) if a < b)
