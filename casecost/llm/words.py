"""Words of whole texts as arrays: positions, 64-bit keys and window keys.

Texts stay in the UTF-8 buffers that Arrow delivers. Words are maximal runs of
word bytes, so no text is decoded and no Python object is made per word. Keys
are polynomial hashes modulo 2**64 from prefix sums, finished by a bit mixer:
equal words have equal keys, and different ones collide with a chance of about
one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 19

_U = np.uint64
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so both have inverses modulo 2**64
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)


def _lowered(table: np.ndarray) -> np.ndarray:
    """``table`` by byte, with A-Z looked up as a-z."""
    out = table.copy()
    out[65:91] = table[97:123]
    return out


def _kept_bytes(dropped: list[tuple[int, int]]) -> np.ndarray:
    out = np.ones(256, dtype=bool)
    for first, last in dropped:
        out[first : last + 1] = False
    return out


#: Runs of anything but ASCII white space.
SPACED = _kept_bytes([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _kept_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 2**64)
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = 1 << max(n - 1, 1).bit_length()
            self._up, self._down = (
                np.cumprod(np.concatenate([np.ones(1, _U), np.full(size - 1, b, _U)]), dtype=np.uint64)
                for b in (self._base, self._inverse)
            )
        return self._up[:n], self._down[:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def prefix_sums(x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x) + 1, dtype=x.dtype)
    np.cumsum(x, out=out[1:])
    return out


@dataclass
class Texts:
    """Some consecutive texts of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def span_keys(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit key of the bytes from each ``start`` to its ``end``."""
        up, down = _byte_powers.upto(len(self.data) + 1)
        sums = prefix_sums((_lowered(_BYTE_KEYS) if lower else _BYTE_KEYS)[self.data] * up[:-1])
        return mix((sums[end] - sums[start]) * down[start])

    def words(self, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
        """All words, with A-Z taken as a-z if ``lower``."""
        inside = kind[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[edges] = False
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return Words(start, end, np.searchsorted(start, self.bounds), self.span_keys(start, end, lower))


@dataclass
class Words:
    """Words of some texts: byte positions, keys, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``width`` words within one text: where each text's
        windows begin among them, the position of each window's first word, and
        a 64-bit key of its word sequence. With ``short``, all words of a text
        that has fewer, but some, are one window."""
        per_text = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1) if short else 0)
        begins = prefix_sums(per_text)
        at = np.arange(begins[-1]) + np.repeat(self.bounds[:-1] - begins[:-1], per_text)
        end = np.minimum(at + width, np.repeat(self.bounds[1:], per_text))
        up, down = _word_powers.upto(len(self.keys) + 1)
        sums = prefix_sums(self.keys * up[:-1])
        return begins, at, mix((sums[end] - sums[at]) * down[at])


def texts(column: pa.Array | pa.ChunkedArray, at_once: int = BYTES_AT_ONCE) -> Iterator[Texts]:
    """The column's texts in order, in pieces of about ``at_once`` bytes; null
    reads as empty. One text is never split."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + at_once, "right")) - 1)
        yield Texts(row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        row = last
