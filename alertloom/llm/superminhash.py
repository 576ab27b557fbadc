"""Word shingle sets and SuperMinHash signatures for estimating their Jaccard similarity.

In SuperMinHash, every element draws its own random permutation of the slots and generates a value
in [j, j + 1) for the slot at rank j. Each slot keeps its minimum. Since an element can rank only
one slot first, the slots are negatively correlated and estimate the Jaccard similarity with lower
variance than independent hashes (Ertl, "SuperMinHash", 2017).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from alertloom.llm.batches import (
    Words,
    as_list,
    lengths_to_offsets,
    splitmix64,
    parent_indices,
)

SLOT_TYPE = np.dtype("<u2")

# Elements per batch, which limits how many permutations are in memory at once.
PORTION = 2**16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in pairwise(self.bounds)
        ]


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Build sets of ``size``-word shingles, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer words yields one shingle containing them all, or an empty set if it has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = as_list(words.vocabulary.view(pa.large_binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]

    n_words = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
    text_indices = parent_indices(offsets)
    shingle_starts = (
        np.arange(len(text_indices)) + (words.bounds - offsets)[text_indices]
    )
    hashes = np.zeros(len(text_indices), np.uint64)
    for position in range(size):
        next_hashes = splitmix64(
            hashes + word_hashes.take(shingle_starts + position, mode="clip")
        )
        hashes = np.where((position < n_words)[text_indices], next_hashes, hashes)

    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return ShingleSets(hashes[is_first], lengths_to_offsets(is_first)[offsets])


def compute_signatures(shingle_sets: ShingleSets, slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` values per set, using the low bits of each slot minimum."""
    minima = np.full((len(shingle_sets.bounds) - 1, slots), slots << 32, np.uint64)
    set_indices = parent_indices(shingle_sets.bounds)
    for start in range(0, len(shingle_sets.hashes), PORTION):
        batch_slice = slice(start, start + PORTION)
        _update_slot_minima(
            minima, shingle_sets.hashes[batch_slice], set_indices[batch_slice]
        )
    return minima.astype(SLOT_TYPE)


def _update_slot_minima(
    minima: np.ndarray, states: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update ``minima`` in place with a Fisher-Yates slot shuffle, vectorized over all elements.

    Each value stores its rank in the upper 32 bits. A set exits early once all of its slots hold
    values from earlier ranks, which for a large set happens after the first rank.
    """
    slots = minima.shape[1]
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots)), len(states)
    )
    perm_offsets = np.arange(len(states)) * slots
    active_sets, sizes = np.unique(set_indices, return_counts=True)
    row_offsets = set_indices * slots

    for rank in range(slots):
        is_active = minima[active_sets].max(axis=1) >> 32 >= rank
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, sizes)
            states = states[mask]
            perm_offsets = perm_offsets[mask]
            row_offsets = row_offsets[mask]
            active_sets = active_sets[is_active]
            sizes = sizes[is_active]

        states = states + _GOLDEN_RATIO
        random = splitmix64(states)
        swap_indices = (
            perm_offsets + rank + ((random >> 32) * (slots - rank) >> 32).view(np.int64)
        )
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            minima.ravel(),
            row_offsets + slot,
            (random & _LOW_32_BITS_MASK) + (rank << 32),
        )
