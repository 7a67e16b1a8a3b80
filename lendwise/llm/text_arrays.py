"""Numpy views of Arrow string columns: word bounds and rolling hashes without Python strings.

A column prepared with :func:`terminated` has a line feed after every text, so neighbouring
texts in the Arrow buffer never run into each other.  White space is 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def terminated(text: Column) -> Column:
    """The text with a final line feed; null counts as empty."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


def utf8_chunks(column, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive rows of an Arrow string array, about ``chunk_bytes`` at a time."""
    if len(column) == 0:
        return
    width = np.int64 if str(column.type).startswith("large") else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def found(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs(~_SPACE[data])


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_BASE, _INVERSE):
        p = np.full(1 << bits, factor, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class RollingHash:
    """64-bit hashes of any stretch of ``values`` in constant time, from prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(max(10, int(len(values) + 1).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])


def per_text(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``weights`` between consecutive offsets, also right for empty stretches."""
    sums = np.zeros(len(weights) + 1, np.int64)
    np.cumsum(weights, out=sums[1:])
    return np.diff(sums[offsets])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur at least twice; did it occur earlier."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    some = np.zeros(len(keys), bool)
    if len(twice):
        some = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    later = some.copy()
    where = np.flatnonzero(some)
    later[where[np.unique(keys[where], return_index=True)[1]]] = False
    return some, later
