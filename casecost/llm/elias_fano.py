"""Compact non-decreasing sequences, read at many places at once."""

from __future__ import annotations

import mmap

import numpy as np

_BYTE_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


def _places_in_byte() -> np.ndarray:
    """Where the k-th one of each byte is, counted from its lowest bit."""
    out = np.zeros((256, 8), dtype=np.uint8)
    for byte in range(256):
        ones = [i for i in range(8) if byte >> i & 1]
        out[byte, : len(ones)] = ones
    return out


_BYTE_PLACES = _places_in_byte()


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own, given back as soon as nothing uses it."""
    if not values.nbytes:
        return values
    out = np.frombuffer(mmap.mmap(-1, values.nbytes), dtype=values.dtype)
    out[:] = values
    return out


class EliasFano:
    """The low bits of each value as they are, the high ones as a bit string in
    which the i-th one stands at the value's high part plus i."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self._shift = np.int64(max(0, (top // max(n, 1)).bit_length() - 1))
        kind = np.uint8 if self._shift <= 8 else np.uint16 if self._shift <= 16 else np.uint64
        self._low = mapped((values & ((1 << int(self._shift)) - 1)).astype(kind))
        ones = (values >> self._shift) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 8 + 1) * 8 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        self._high = mapped(np.packbits(bits, bitorder="little"))
        #: Ones before each byte.
        before = np.cumsum(_BYTE_ONES[self._high], dtype=np.int64)
        self._before = mapped(np.concatenate([[0], before[:-1]]) if n else before)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self._before, at, "right") - 1
        one = byte * 8 + _BYTE_PLACES[self._high[byte], at - self._before[byte]]
        return ((one - at) << self._shift) + self._low[at].astype(np.int64)


def successor(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """In each range ``low`` to ``high`` of ``values``, ascending there, the first place
    that holds ``wanted`` or more; ``high`` if there is none."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = values[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low
