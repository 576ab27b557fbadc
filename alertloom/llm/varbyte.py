"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. Its length minus one is stored in two bits
of a control byte, lowest bits first, so decoding is branchless (Lemire, Kurz and Rupp, "Stream
VByte: faster byte-oriented integer compression", 2018).
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables by control byte: the lengths, offsets and bit masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_OFFSETS = (_LENGTHS.cumsum(axis=1) - _LENGTHS).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(4 * count_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[position::4] << shift for position, shift in enumerate(_SHIFTS)
    )
    byte_mask = _MASKS.take(control, axis=0).view(np.uint8).ravel() > 0
    return control, padded.view(np.uint8).compress(byte_mask)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values by reading four bytes at each offset and masking them."""
    group_bytes = _GROUP_BYTES[control]
    if group_bytes.sum() != len(data):
        raise ValueError("the data bytes do not match the control bytes")
    starts = (group_bytes.cumsum() - group_bytes)[:, None] + _OFFSETS.take(
        control, axis=0
    )
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    sliding_view = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return (sliding_view[starts] & _MASKS.take(control, axis=0)).ravel()[:count]
