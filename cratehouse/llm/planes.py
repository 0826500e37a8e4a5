"""Byte-plane encoding for arrays: grouping bytes by significance lets unused bytes compress away in a shuffle."""

import numpy as np
from numpy.typing import DTypeLike

_LOW_BIT_MASK = np.uint64(1)


def encode_byte_planes(values: np.ndarray) -> bytes:
    """Serialize an array as the first byte of every value, then the second byte of every value, and so on."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def decode_byte_planes(encoded: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decode the output of :func:`encode_byte_planes` into an array of ``dtype``."""
    planes = np.frombuffer(encoded, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return planes.T.flatten().view(dtype)


def delta_encode(keys: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit keys and serialize the deltas as byte planes.

    Odd and even keys are grouped separately, so keys with all-zero low bits produce deltas with all-zero low bits.
    """
    is_odd = (keys & _LOW_BIT_MASK).astype(bool)
    return encode_byte_planes(
        np.diff(np.concatenate([keys[is_odd], keys[~is_odd]]), prepend=np.uint64(0))
    )


def delta_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`delta_encode` into the original sorted keys."""
    return np.sort(np.cumsum(decode_byte_planes(encoded, np.uint64)), kind="stable")
