"""Splitting texts into the pieces that byte-level tokenizers encode one by one.

The split pattern looks at most two characters around a bound, so all bounds of a batch follow from
the classes of neighbouring characters.  Equal pieces are encoded once for a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import regex

from lendwise.llm.text_arrays import RollingHash, found

#: The pattern whose matches :func:`piece_bounds` returns.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 20
#: Characters whose new pieces are encoded together.
BATCH_CHARS = 8 << 20
#: Encoded pieces that a worker remembers between batches.
REMEMBERED = 600_000

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            classes[m.start() : m.end()] = kind
    return classes


def piece_bounds(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece; ``points``: code points, with one character after each text at ``ends``."""
    kind = _classes()[points]
    kind[ends] = _END
    before = np.concatenate([[_END], kind[:-1]])
    after = np.concatenate([kind[1:], [_END]])
    after_blank = np.concatenate([[False], (points[:-1] == 0x20) & (kind[:-1] == _SPACE)])
    start = np.where(kind == _SPACE, (before != _SPACE) | (after < _SPACE), (kind != before) & ~after_blank)
    start[ends] = True
    quotes = np.flatnonzero((points == 0x27) & start & (after == _LETTER))
    padded = np.concatenate([points, [0, 0]])
    for ending in _ENDINGS:
        cut = quotes
        for k, letter in enumerate(ending, 1):
            cut = cut[padded[cut + k] == ord(letter)]
        start[cut + 1] = False
        start[cut + 1 + len(ending)] = True
    starts = np.flatnonzero(start)
    stops = np.append(starts[1:], len(points))
    real = kind[starts] != _END
    return starts[real], stops[real]


def ragged(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The stretches ``chosen`` of ``values``, one after another; ``lengths``: of all stretches in order."""
    offsets = np.cumsum(lengths) - lengths
    n = lengths[chosen]
    return values[np.repeat(offsets[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def stretches(sizes, most: int) -> Iterable[tuple[int, int]]:
    """Bounds of consecutive stretches of items that together have at most size ``most``, or are a single item."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(sums, sums[first] + most, "right")) - 1)
        yield first, last
        first = last


class PieceEncoder:
    """Encodes texts piece by piece; ``encode`` turns distinct pieces into ids, each as little-endian bytes.

    Known pieces are kept in three arrays, which take about a tenth of the memory of Python objects.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        #: Hashes of known pieces in ascending order, how many ids each has, and all these ids.
        self._keys, self._lengths, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, "<u4")

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = list(self._encode(pieces))
        lengths = np.concatenate([self._lengths, np.fromiter(map(len, encoded), np.int32, len(encoded)) // 4])
        ids = np.concatenate([self._ids, np.frombuffer(b"".join(encoded), "<u4")])
        keys = np.concatenate([self._keys, keys])
        order = np.argsort(keys, kind="stable")
        self._keys, self._lengths, self._ids = keys[order], lengths[order], ragged(ids, lengths, order)

    def __call__(self, texts: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) for consecutive stretches of ``texts``."""
        for first, last in stretches([len(t) for t in texts], BATCH_CHARS):
            yield from self._batch(texts[first:last])

    def _batch(self, texts: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        chunks, new, pieces = [], np.zeros(0, np.uint64), []
        if len(self._keys) > REMEMBERED:
            self._forget()
        for first, last in stretches([len(t) for t in texts], CHUNK_CHARS):
            joined = "\n".join(texts[first:last]) + "\n"
            points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.cumsum([len(t) + 1 for t in texts[first:last]]) - 1
            starts, stops = piece_bounds(points, ends)
            keys, where, which = np.unique(RollingHash(points)(starts, stops), return_index=True, return_inverse=True)
            unknown = ~found(keys, self._keys) & ~found(keys, np.sort(new))
            where = where[unknown]
            new = np.concatenate([new, keys[unknown]])
            pieces += [joined[s:e] for s, e in zip(starts[where].tolist(), stops[where].tolist(), strict=True)]
            chunks.append((keys, which.astype(np.int32), np.searchsorted(starts, np.concatenate([[0], ends]))))
        self._learn(new, pieces)
        del pieces
        for keys, which, offsets in chunks:
            chosen = np.searchsorted(self._keys, keys)[which]
            yield ragged(self._ids, self._lengths, chosen), np.concatenate([[0], np.cumsum(self._lengths[chosen])])[offsets]
