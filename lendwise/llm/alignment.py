"""Aligning the tokens of two tokenizers that cut the same text differently.

A token ends where the bytes of all tokens up to it end.  If these bytes don't add up to the text, the spans
that the tokenizers report serve as coarse cuts.  Where a span isn't as long as its token's own bytes (parts of
a character, bytes that stand in for one) the cut is moved by the length of those bytes.
Places where tokens of both end together cut a text into groups; two tokens are linked if they share bytes.

No token of either tokenizer goes on beyond a blank that follows other text.  Texts are therefore taken
apart there, and distinct words are aligned once.  What the links are worth depends on how often
the whole corpus links the same pair of ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.pieces import stretches
from lendwise.llm.word_sums import common_words, with_rare_words
from lendwise.session import written

#: A blank and what follows, up to the next blank that comes after other text.
_WORD = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?)*+")
#: Characters of words encoded at once (longer texts take longer a character), and words that a task remembers.
_TOGETHER = 1 << 15
_REMEMBERED = 300_000
_B_IDS = 1 << 20


@dataclass
class Aligned:
    """Aligned words, one after another: for each how many tokens, groups and links it has, then all of those."""

    sizes: np.ndarray
    groups: str
    group_ends: np.ndarray
    links: np.ndarray


def _byte_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends: its span's end if the span is as long as the token, else counted on from the last such cut."""
    sums, sure = np.cumsum(lengths), ends - starts == lengths
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    return np.where(last >= 0, ends[last] - sums[last], 0) + sums


class Aligner:
    """Aligns a byte-level tokenizer of the tokenizers library (a) with a sentencepiece model (b)."""

    def __init__(self, tokenizer: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_buffer(tokenizer)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the sentencepiece model has pieces that go on beyond a blank")
        self._b_bytes = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        letters = _byte_letters()
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        a_bytes = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode() for token, i in vocabulary.items()}
        self._a_lengths = np.array([len(a_bytes.get(i, b"")) for i in range(max(a_bytes) + 1)])
        self._b_lengths = np.array(list(map(len, self._b_bytes)))
        #: Each id as it stands before a comma, a bar and a semicolon.
        self._texts = [f"{i}{after}" for i in range(max(len(self._a_lengths), len(names))) for after in ",|;"]
        self._text_lengths = np.array(list(map(len, self._texts)))

    def split(self, text: str | None) -> list[str]:
        """The words of a text with a blank in front; none if a tokenizer doesn't give the text back."""
        if not text or self._b.normalize(text) != "▁" + text.replace(" ", "▁") or "▁" in text:
            return []
        return _WORD.findall(" " + text)

    def align(self, words: list[str]) -> Aligned:
        """Words that don't end in white space are encoded together, since no token joins them."""
        parts, alone = [], [k for k, w in enumerate(words) if w[-1].isspace()]
        for first, last in zip([0, *(k + 1 for k in alone)], [*alone, len(words)], strict=True):
            parts += [self._align(words[first:last][s:e]) for s, e in stretches([len(w) for w in words[first:last]], _TOGETHER)]
            parts += [self._align(words[last : last + 1])] if last < len(words) else []
        if len(parts) == 1:
            return parts[0]
        before = np.cumsum([0, *(len(x.groups) for x in parts)])
        ends = [x.group_ends + n for x, n in zip(parts, before, strict=False)]
        return Aligned(
            np.concatenate([np.zeros((0, 4), np.int64), *(x.sizes for x in parts)]),
            "".join([x.groups for x in parts]),
            np.concatenate([np.zeros(0, np.int64), *ends]),
            np.concatenate([np.zeros(0, np.int64), *(x.links for x in parts)]),
        )

    def _a_tokens(self, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and where each token ends, in bytes; spans are asked for only if the tokens' own bytes don't add up."""
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ends = np.cumsum(self._a_lengths[a])
        if ends[-1] == size:
            return a, ends
        found = self._a.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        data = np.frombuffer(text.encode(), np.uint8)
        spans = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[spans]
        return a, _byte_ends(*spans.T, self._a_lengths[a])

    def _b_tokens(self, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        # A letter in front keeps the blank of the first word as it is within a text.
        data = b"a" + text.encode()
        b = np.array(self._b.encode(data, out_type=int), np.int64)[1:]
        ends = np.cumsum(self._b_lengths[b])
        if ends[-1] == size:
            return b, ends
        found = self._b.encode(data, return_type="offset_mapping", return_bytes=True)
        spans = np.fromiter(chain.from_iterable(found["offsets"]), np.int64).reshape(-1, 2)[1:] - 1
        return b, _byte_ends(*spans.T, self._b_lengths[b])

    def _align(self, words: list[str]) -> Aligned:
        text, sizes = "".join(words), [len(w.encode()) for w in words]
        word_ends = np.cumsum(sizes)
        a, a_ends = self._a_tokens(text, word_ends[-1])
        b, b_ends = self._b_tokens(text, word_ends[-1])

        cuts = np.concatenate([a_ends, b_ends])
        cuts.sort(kind="stable")
        again = np.append(cuts[1:] == cuts[:-1], False)
        both, cuts = cuts[again], cuts[~again]
        links = a[np.searchsorted(a_ends, cuts)] * _B_IDS + b[np.searchsorted(b_ends, cuts)]
        at = np.stack([np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends, both, cuts)], axis=1)

        # Of each group first the tokens of a, then those of b; the last of either has another sign after it.
        side = np.repeat([0, 1], [len(a), len(b)])
        place = np.concatenate([np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)]) * 2 + side
        order = np.argsort(place, kind="stable")
        place = place[order]
        last = np.append(place[1:] != place[:-1], True)
        texts = np.concatenate([a, b])[order] * 3 + np.where(last, 1 + place % 2, 0)
        ends = np.cumsum(self._text_lengths[texts])[at[:, 0] + at[:, 1] - 1]
        return Aligned(np.diff(at, axis=0, prepend=0), "".join([self._texts[i] for i in texts.tolist()]), ends, links)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as it is, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@cache
def _aligner(tokenizer: bytes, pieces: bytes) -> Aligner:
    return Aligner(tokenizer, pieces)


def word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SUMS = ("n_best", "count_sum")
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, n_best double, count_sum double, rare array<long>"


def _text_parts(texts: pa.Array):
    """Stretches of texts that are aligned together."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return [texts[first:last].to_pylist() for first, last in stretches(sizes, 1 << 21)]


def _counted_words(batches, files: tuple[bytes, bytes]):
    """The distinct words of all texts that have tokens, and how often they occur."""
    counts = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["text", "n"])

    for batch in batches:
        for texts in _text_parts(batch.column(0)):
            for text in texts:
                counts.update(_aligner(*files).split(text))
            if len(counts) > _REMEMBERED:
                yield rows()
                counts.clear()
    yield rows()


def _linked_words(batches, files: tuple[bytes, bytes]):
    """Distinct words (text, n) with their hashes and linked pairs."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        aligned = _aligner(*files).align(words)
        ends = np.cumsum([0, *aligned.sizes[:, 3]]).astype(np.int32)
        hashes = np.fromiter(map(word_hash, words), np.uint64, len(words)).view(np.int64)
        links = pa.ListArray.from_arrays(pa.array(ends), pa.array(aligned.links))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(1), links], ["word", "n", "links"])


class _KnownWords:
    """What a worker remembers of aligned words: hash, the four sizes in one number of 32 bits each, and groups.

    Words not met again for a while are forgotten, so common words stay known from one task to the next.
    """

    def __init__(self, aligner: Aligner):
        self._aligner, self._known, self._before = aligner, {}, {}

    def __call__(self, texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
        if len(self._known) > _REMEMBERED:
            self._known, self._before = {}, self._known
        words = [self._aligner.split(t) for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self._known]
        self._known.update([(w, self._before[w]) for w in new if w in self._before])
        new = [w for w in new if w not in self._before]
        if new:
            aligned = self._aligner.align(new)
            sizes = [a | b << 32 | g << 64 | k << 96 for a, b, g, k in aligned.sizes.tolist()]
            ends = aligned.group_ends.tolist()
            groups = [aligned.groups[s:e] for s, e in zip([0, *ends], ends, strict=False)]
            self._known.update(zip(new, zip(map(word_hash, new), sizes, groups, strict=True), strict=True))
        return [[self._known[w] for w in ws] for ws in words]


@cache
def _known_words(files: tuple[bytes, bytes]) -> _KnownWords:
    return _KnownWords(_aligner(*files))


def _aligned(text: Column, files: tuple[bytes, bytes], common, digest: bool) -> Column:
    def of(column: pa.Array) -> pa.Array:
        parts = []
        for texts in _text_parts(column):
            aligned = _known_words(files)(texts)
            sizes = [sum([size for _, size, _ in found]) for found in aligned]
            groups = ["".join([g for _, _, g in found])[:-1] for found in aligned]
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            words = np.fromiter((word for found in aligned for word, _, _ in found), np.uint64)
            sums, rare = common.value.sums(words, np.repeat(np.arange(len(aligned)), [len(found) for found in aligned]), len(aligned))
            fields = [pa.array([size >> shift & 0xFFFFFFFF for size in sizes], pa.int64()) for shift in (0, 32, 64, 96)]
            fields += [pa.array(groups, pa.string()), *map(pa.array, sums), rare]
            parts.append(pa.StructArray.from_arrays(fields, [*_SIZES, "groups", *_SUMS, "rare"]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(of, _ALIGNED)(text)


def word_values(words: DataFrame) -> DataFrame:
    """(word, n, n_best, count_sum) from distinct words (word, n, links); a pair counts as often as the corpus links it."""
    links = words.select("word", "n", F.explode("links").alias("pair"))
    pairs = written(links.groupBy("pair").agg(F.sum("n").alias("count")), "linked-pairs")
    b = F.col("pair") % _B_IDS
    highest = pairs.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    pairs = pairs.withColumn("b", b).join(highest, "b")
    worth = pairs.select("pair", F.col("count").cast("double").alias("count"), (F.col("count") == F.col("highest")).cast("double").alias("best"))
    return links.join(worth, "pair").groupBy("word", "n").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))


def align_texts(rows: DataFrame, text: str, tokenizer: bytes, pieces: bytes, digest: bool = False) -> DataFrame:
    """``rows`` with how their texts' tokens align: n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with ``digest``.  A pair of ids counts as often
    as the corpus links it.  ``count_sum`` adds up these counts over a text's links, and ``n_best`` is the
    number of links whose count is the highest of all pairs with the same id of the second tokenizer.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens: zeros
    and empty groups.  Repeated rows each keep their row.  The column ``text`` goes, and columns called like
    an added one are replaced.
    """
    files = tokenizer, pieces
    words = rows.select(F.col(text).alias("text")).mapInArrow(lambda batches: _counted_words(batches, files), "text string, n long")
    words = words.groupBy("text").agg(F.sum("n").alias("n")).mapInArrow(lambda batches: _linked_words(batches, files), "word long, n long, links array<long>")
    words = written(words, "aligned-words")
    values = written(word_values(words), "word-values")
    common = rows.sparkSession.sparkContext.broadcast(common_words(values, _SUMS))
    added = (*_SIZES, *_SUMS, "groups", text)
    others = F.struct(F.lit(0).alias("_"), *(c for c in rows.columns if c not in added)).alias("of")
    aligned = rows.select(others, _aligned(F.col(text), files, common, digest).alias("s")).select("of", "s.*")
    summed = with_rare_words(aligned, values, _SUMS)
    return summed.select("of.*", *_SIZES, *(F.round(name).cast("long").alias(name) for name in _SUMS), "groups").drop("_")


def document_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer, kept in ``folder``, align in each document."""
    tokenizer, pieces = (Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return align_texts(docs, "text", tokenizer, pieces, digest=True).withColumnRenamed("groups", "groups_sha256")
