"""Byte-level byte-pair encoding by a rank queue, and decoding.

All pieces of a batch lie in one linked list of tokens.  The queue has a bucket of list positions for
each merge rank and a two-level bitmap of the buckets in use: finding the first set bit gives the
next rank.  Its positions are merged together, and the pairs that arise go to their own buckets; an
entry whose pair has changed meanwhile is stale and skipped.  The work is in proportion to the number
of merges, so one piece of millions of bytes costs no more than many short ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.pieces import BATCH_CHARS, PieceEncoder, ragged, stretches

_NONE = np.iinfo(np.int32).max
_WORD = 256


class RankQueue:
    """Positions in buckets by rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._words = [0] * (ranks // _WORD + 1)
        self._used = 0

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        real = ranks != _NONE
        positions, ranks = positions[real], ranks[real]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        ends = np.append(cuts, len(ranks))[1:]
        for start, end, rank in zip(cuts.tolist(), ends.tolist(), ranks[cuts].tolist(), strict=True):
            self._buckets.setdefault(rank, []).append(positions[start:end])
            self._words[rank // _WORD] |= 1 << rank % _WORD
            self._used |= 1 << rank // _WORD

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self._used:
            return None
        word = (self._used & -self._used).bit_length() - 1
        bits = self._words[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        self._words[word] = bits & (bits - 1)
        if not self._words[word]:
            self._used &= self._used - 1
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairCodec:
    """Encodes and decodes by the ranks of a vocabulary: lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self._size = max(ranks.values()) + 1
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = dict.fromkeys(range(self._size), b"") | {r: t for t, r in ranks.items()}
        self._lengths = np.array([len(tokens[r]) for r in range(self._size)])
        self._text = np.frombuffer(b"".join(tokens[r] for r in range(self._size)), np.uint8)
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * (self._size + 1) + right] = rank
        self._pairs = np.array(sorted(pairs))
        self._merged = np.array([pairs[k] for k in self._pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (self._size + 1) + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._merged[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each piece)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        n = int(lengths.sum())
        # Position n is a stop before and after every piece; no pair holds its token.
        token = np.append(self._bytes[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(self._size))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends[lengths > 0] - 1], before[(ends - lengths)[lengths > 0]] = n, n
        after[n] = before[n] = n
        rank = self._rank(token, token[after])
        queue = RankQueue(self._size)
        queue.add(np.arange(n, dtype=np.int32), rank[:n])
        while (found := queue.pop()) is not None:
            r, at = found
            at = np.unique(at[rank[at] == r])
            if not len(at):
                continue
            # Of a row of overlapping pairs, as in "aaaa", the first, third and so on are merged.
            joined = np.append(False, at[1:] == after[at[:-1]])
            if joined.any():
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            gone = after[at]
            token[at], rank[gone], after[at] = r, _NONE, after[gone]
            before[after[at]] = at
            token[gone] = -1
            changed = np.concatenate([at, before[at]])
            rank[changed] = self._rank(token[changed], token[after[changed]])
            rank[n] = _NONE
            queue.add(changed, rank[changed])
        left = token[:n] >= 0
        kept = np.concatenate([[0], np.cumsum(left)])
        return token[:n][left], kept[ends] - kept[ends - lengths]

    def as_bytes(self, pieces: list[str]) -> list[bytes]:
        ids, counts = self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in pieces])
        data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        return [data[s:e] for s, e in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offset of each id's bytes, and the end)."""
        return ragged(self._text, self._lengths, ids), np.concatenate([[0], np.cumsum(self._lengths[ids])])


@cache
def _codec(vocabulary: bytes) -> tuple[BytePairCodec, PieceEncoder]:
    codec = BytePairCodec(vocabulary)
    return codec, PieceEncoder(codec.as_bytes)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``, or ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def _id_lists(batches: Iterable[pa.Array], vocabulary: bytes) -> Iterator[pa.Array]:
    """The ids of all texts, some texts at a time, so that nobody holds those of a whole batch."""
    encoder = _codec(vocabulary)[1]
    for texts in batches:
        for first, last in stretches(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), BATCH_CHARS):
            for ids, offsets in encoder([t or "" for t in texts[first:last].to_pylist()]):
                yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode_text(text: Column, vocabulary: bytes) -> Column:
    """The ids of a whole text; null and empty texts have none."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _id_lists(batches, vocabulary)

    return F.arrow_udf(of, "array<int>")(text)


def decode_ids(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that a list of ids stands for; null for null."""

    def of(lists: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)[0]
        return pa.array([None if x is None else codec.decode(np.array(x, np.int64))[0].tobytes() for x in lists.to_pylist()], pa.binary())

    return F.arrow_udf(of, "binary")(ids)


def round_trip_digest(text: Column, vocabulary: bytes) -> Column:
    """Encode, decode, and keep only the number of ids and digests of both forms.

    Ids and bytes of a batch stay in numpy, so no list of ids is handed back to Spark.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def of(texts: pa.Array) -> pa.Array:
        codec, encoder = _codec(vocabulary)
        counts, digests, decoded = [], [], []
        for ids, offsets in encoder([t or "" for t in texts.to_pylist()]):
            data, starts = codec.decode(ids)
            ids, data = memoryview(ids.astype("<u4")), memoryview(data)
            counts.extend(np.diff(offsets).tolist())
            for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                digests.append(hashlib.sha256(ids[s:e]).hexdigest())
                decoded.append(hashlib.sha256(data[starts[s] : starts[e]]).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())], names)

    return F.arrow_udf(of, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(text)


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", round_trip_digest(F.col("text"), read_vocabulary(vocabulary)).alias("t")).select("doc_id", "t.*")
