"""Canonical, length-limited Huffman codes for integer ids, encoded and decoded in numpy.

A stream is a row of 32-bit words.  Every ``BLOCK`` ids a checkpoint notes how many bits the ids took,
so blocks decode independently: all blocks of many texts advance together, one table look-up an id.
"""

from __future__ import annotations

import numpy as np

LONGEST = 18
BLOCK = 64


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each id (0: never seen) that minimize the total among codes of at most ``longest`` bits.

    Package-merge: in each of ``longest`` rounds the cheapest pairs of the last round join the single
    ids; how often an id is among the 2n - 2 cheapest of the last round is its length.
    """
    seen = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    if len(seen) > 1 << longest:
        raise ValueError(f"{len(seen)} ids don't fit codes of {longest} bits")
    order = seen[np.argsort(counts[seen], kind="stable")]
    single = counts[order].astype(np.int64)
    rounds, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([single, packages])
        by_cost = np.argsort(both, kind="stable")
        rounds.append(by_cost < len(single))
        both = both[by_cost]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    # Going back, the items taken in a round say how many packages, so how many items, of the round before.
    taken = 2 * len(single) - 2
    found = np.zeros(len(single), np.uint8)
    for is_single in reversed(rounds):
        alone = int(is_single[:taken].sum())
        found[:alone] += 1
        taken = 2 * (taken - alone)
    lengths[order] = found
    return lengths


class HuffmanCode:
    """The canonical code of ``lengths``: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        size = 1 << (LONGEST - self.lengths[order])
        first = np.cumsum(size) - size
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[order] = first >> (LONGEST - self.lengths[order])
        self._id_at = np.zeros(1 << LONGEST, np.uint32)
        self._id_at[: size.sum()] = np.repeat(order, size)
        self._length_at = self.lengths[self._id_at].astype(np.uint8)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts of ``counts`` ids, one after another, each from a new word on.

        Returns the words, how many each text has, the bits of each block and how many blocks each text has.
        """
        bits = self.lengths[ids]
        sums = np.concatenate([[0], np.cumsum(bits)])
        ends = np.cumsum(counts)
        starts = ends - counts
        words_of = (sums[ends] - sums[starts] + 31) // 32
        shift = (np.cumsum(words_of) - words_of) * 32 - sums[starts]
        at = sums[:-1] + np.repeat(shift, counts)
        value = self._codes[ids] << (64 - bits - at % 32).astype(np.uint64)
        word = at // 32
        # Codes are shorter than a word, so only the last word of a text may have no code that begins in it.
        first = np.flatnonzero(np.diff(word, prepend=-1))
        parts = np.bitwise_or.reduceat(value, first) if len(first) else value
        words = np.zeros(int(words_of.sum()) + 1, np.uint32)
        words[word[first]] = parts >> np.uint64(32)
        words[word[first] + 1] |= parts.astype(np.uint32)
        blocks_of = (counts + BLOCK - 1) // BLOCK
        begin, end = _block_bounds(counts, blocks_of, starts)
        return words[:-1], words_of, (sums[end] - sums[begin]).astype(np.uint16), blocks_of

    def decode(self, words: np.ndarray, words_of: np.ndarray, block_bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all texts, one after another."""
        ends = np.cumsum(counts)
        blocks_of = (counts + BLOCK - 1) // BLOCK
        begin, end = _block_bounds(counts, blocks_of, ends - counts)
        bits = block_bits.astype(np.int64)
        before = np.cumsum(bits) - bits
        first_block = np.cumsum(blocks_of) - blocks_of
        text_bits = np.append(before, bits.sum())[first_block]
        at = before + np.repeat((np.cumsum(words_of) - words_of) * 32 - text_bits, blocks_of)
        padded = np.concatenate([words, [0, 0]]).astype(np.uint64)
        out = np.zeros(int(counts.sum()), np.uint32)
        size = end - begin
        longest_first = np.argsort(-size, kind="stable")
        at, begin, size = at[longest_first], begin[longest_first], size[longest_first]
        for k in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -k))
            at, begin = at[:live], begin[:live]
            word = at >> 5
            both = padded[word] << np.uint64(32) | padded[word + 1]
            code = both >> (64 - LONGEST - (at & 31)).astype(np.uint64) & np.uint64((1 << LONGEST) - 1)
            out[begin + k] = self._id_at[code]
            at += self._length_at[code]
        return out


def _block_bounds(counts: np.ndarray, blocks_of: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    within = np.arange(blocks_of.sum()) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
    begin = np.repeat(starts, blocks_of) + within * BLOCK
    return begin, np.minimum(begin + BLOCK, np.repeat(starts + counts, blocks_of))
