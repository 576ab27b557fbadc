"""Fixed-memory memoization for functions of short strings, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertloom.llm.batches import splitmix64, pack_binary_array, unpack_binary_array

# The cache resets at this many entries, or when its keys or its values exceed this many bytes.
MEMO_STRINGS = 2**21
CACHE_BYTES = 32 * 2**20

_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 65, dtype=np.uint64))


class DirectMappedCache:
    """Memoizes a function from distinct strings to binary values, computing only cache misses.

    Each key hashes to one slot, which points to the entry most recently stored there. Keys are
    compared in full, so a collision causes a recomputation but never returns a wrong value.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._start_afresh()

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key. Keys must be non-empty strings."""
        slots = (_hash_strings(keys) % len(self._entries)).view(np.int64)
        entry_idx = self._entries[slots]
        is_miss = pc.not_equal(
            self._strings.take(entry_idx), keys.cast(pa.large_binary())
        )
        new_keys = keys.filter(is_miss)
        new_values = self._compute(new_keys)
        values = pc.replace_with_mask(self._values.take(entry_idx), is_miss, new_values)

        new_entry_idx = self._strings.size + np.arange(len(new_keys))
        if self._strings.extend(new_keys) and self._values.extend(new_values):
            self._entries[slots[is_miss.to_numpy(zero_copy_only=False)]] = new_entry_idx
        else:
            self._start_afresh()
        return values

    def _start_afresh(self) -> None:
        self._entries = np.zeros(4 * MEMO_STRINGS, np.int32)
        self._strings, self._values = _BinaryBuffer(), _BinaryBuffer()


class _BinaryBuffer:
    """Fixed-capacity, append-only storage for binary values. Index 0 holds the empty value."""

    def __init__(self):
        self._bounds = np.zeros(MEMO_STRINGS + 1, np.int64)
        self._data = np.empty(CACHE_BYTES, np.uint8)
        self.size = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return pack_binary_array(self._bounds[: self.size + 1], self._data).take(
            indices
        )

    def extend(self, items: pa.Array) -> bool:
        """Append the items if they all fit, and return whether they were appended."""
        offsets, data = unpack_binary_array(items)
        used_bytes = self._bounds[self.size]
        if (
            self.size + len(items) > MEMO_STRINGS
            or used_bytes + len(data) > CACHE_BYTES
        ):
            return False
        self._bounds[self.size : self.size + len(offsets)] = used_bytes + offsets
        self._data[used_bytes : used_bytes + len(data)] = data
        self.size += len(items)
        return True


def _hash_strings(strings: pa.Array) -> np.ndarray:
    offsets, data = unpack_binary_array(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    multipliers = _POSITION_MULTIPLIERS[positions & (len(_POSITION_MULTIPLIERS) - 1)]
    return splitmix64(np.add.reduceat(data * multipliers, offsets[:-1]))
