"""Long passages that occur more than once in a corpus, found with a family of suffix indexes.

Comparing every position of every text would move many times the corpus.  Each stretch of ``LENGTH``
bytes is therefore represented by its anchor: its run of ``GRAM`` bytes with the smallest hash.
Equal stretches have equal anchors, and neighbouring stretches mostly share theirs, so there is one
anchor for about 150 bytes.  Only around anchors that occur again are texts looked at closely.

There the stretches of each new batch are sorted into an index of their own, which is scanned against
the indexes of earlier batches for matches; indexes of equal size are merged, so there are only
logarithmically many.  They are sorted by 64-bit fingerprints of ``LENGTH`` bytes.

A very common anchor has more surroundings than one task should hold.  These are cut into pieces by where
their stretches begin.  The stretches of a piece share more than the anchor, so they are grouped by that
longer text, and most pieces turn out to be equal or alone.  Groups still too large are cut again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import RollingHash, found, runs, utf8_chunks
from lendwise.session import new_work_dir

LENGTH = 400
GRAM = 100
#: Different surroundings of one anchor that are compared in one task; more are cut into pieces first.
TOGETHER = 250
#: Neighbouring places at which the stretches of a piece begin, from one cut to the next.
WIDTHS = (64, 8, 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, first and last stretch in the text, its hash and that of all its stretches, and its lead.

    The lead says where the first stretch begins, counted from the earliest place that could hold the anchor.
    """
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64, np.int32))
    if len(data) < LENGTH:
        return none
    hashes = RollingHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes(at, at + GRAM)
    # The position in the lower half makes the leftmost of equal runs the smallest.
    order = grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    anchor = (_sliding_minimum(order, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    inside[offsets[long]] += 1
    np.subtract.at(inside, offsets[long + 1] - LENGTH + 1, 1)
    anchor = np.where(np.cumsum(inside[:-1]) > 0, anchor, -1)
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    text = np.searchsorted(offsets, first, "right") - 1
    start = offsets[text]
    around = hashes(first, last + LENGTH)
    lead = (first - anchor[first] + LENGTH - GRAM).astype(np.int32)
    return text, (first - start).astype(np.int32), (last - start).astype(np.int32), grams[anchor[first]].view(np.int64), around.view(np.int64), lead


def _anchors_of(texts: pa.Array) -> pa.Array:
    parts, counts = [], [np.zeros(1, np.int64)]
    for data, offsets in utf8_chunks(texts):
        text, *rest = anchors(data, offsets)
        parts.append(rest)
        counts.append(np.bincount(text, minlength=len(offsets) - 1))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0, t) for t in ("i4", "i4", "i8", "i8", "i4")]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["first", "last", "gram", "around", "lead"])
    return pa.ListArray.from_arrays(np.concatenate(counts).cumsum().astype(np.int32), rows)


def _fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all stretches of ``LENGTH`` bytes of each binary value, and how many each has."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, offsets in utf8_chunks(column):
        hashes, n = RollingHash(data), np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        start = np.arange(n.sum()) + np.repeat(offsets[:-1] - (np.cumsum(n) - n), n)
        keys.append(hashes(start, start + LENGTH))
        counts.append(n)
    return np.concatenate(keys), np.concatenate(counts)


class IndexFamily:
    """Sorted indexes of geometrically growing sizes, and what has been found in two of their batches."""

    def __init__(self):
        self._levels: list[np.ndarray] = []
        self._repeated: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        again = np.append(keys[1:] == keys[:-1], False)
        self._repeated.append(keys[again])
        new = keys[~again]
        for level in self._levels:
            self._repeated.append(new[found(new, level)])
        self._levels.append(new)
        while len(self._levels) > 1 and len(self._levels[-1]) * 2 > len(self._levels[-2]):
            # A stable sort merges two sorted runs in one pass.
            merged = np.sort(np.concatenate([self._levels.pop(), self._levels.pop()]), kind="stable")
            self._levels.append(merged[np.append(merged[1:] != merged[:-1], True)[: len(merged)]])

    def repeated(self) -> np.ndarray:
        return np.unique(np.concatenate(self._repeated or [np.zeros(0, np.uint64)]))


def _repeated_stretches(batches):
    """(gram, around, first, last) of the runs of stretches that occur in another piece of the task."""
    family, seen = IndexFamily(), []
    for batch in batches:
        keys, counts = _fingerprints(batch.column("content"))
        family.add(keys)
        seen.append((batch.column("gram"), batch.column("around"), batch.column("at").to_numpy(), keys, counts))
    repeated = family.repeated()
    for gram, around, at, keys, counts in seen:
        # One unrepeated place after each surrounding keeps runs apart.
        ends = np.cumsum(counts + 1)
        starts = ends - counts - 1
        hit = np.zeros(int((counts + 1).sum()), bool)
        hit[np.arange(len(keys)) + np.repeat(np.arange(len(counts)), counts)] = found(keys, repeated)
        first, end = runs(hit)
        row = np.searchsorted(starts, first, "right") - 1
        columns = [gram.take(pa.array(row)), around.take(pa.array(row)), *(pa.array((x - starts[row] + at[row]).astype(np.int32)) for x in (first, end - 1))]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "first", "last"])


def _saved(df: DataFrame, name: str) -> DataFrame:
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, ranges): the byte ranges (start, end) of a text that are repeated, from rows (key, text)."""
    anchored = docs.select("key", F.explode(F.arrow_udf(_anchors_of, "array<struct<first:int,last:int,gram:long,around:long,lead:int>>")("text")).alias("a"))
    anchored = _saved(anchored.select("key", "a.*"), "anchors")
    surroundings = anchored.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last", "lead")).alias("one"))
    surroundings = _saved(surroundings, "surroundings")
    grams = surroundings.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # Equal surroundings repeat each other whole; different ones are compared, each once.
    whole = surroundings.where("n > 1").select("gram", "around", F.lit(0).alias("first"), (F.col("one.last") - F.col("one.first")).alias("last"))
    compared = surroundings.join(grams, "gram").groupBy("one.key").agg(F.collect_list(F.struct("gram", "around", "one.first", "one.last", "one.lead")).alias("a"))
    content = F.substring(F.col("text").cast("binary"), F.col("a.first") + 1, F.col("a.last") - F.col("a.first") + LENGTH)
    compared = docs.join(compared, "key").select("text", F.explode("a").alias("a")).select("a.gram", "a.around", F.lit(0).alias("at"), "a.lead", F.col("a.gram").alias("group"), content.alias("content"))
    compared, small = _saved(compared, "compared"), []
    for width in WIDTHS:
        large = compared.groupBy("group").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > TOGETHER)
        # Once written, the list has a known size: if it is small, no contents are shuffled to be told apart.
        large = _saved(large.select("group"), "large-groups")
        pieces = _saved(_cut_into_pieces(compared.join(large, "group"), width), "pieces")
        whole = whole.unionByName(_equal_pieces(pieces))
        # Small groups are done; only the pieces of large ones may have to be cut again.
        small.append(compared.join(large, "group", "left_anti"))
        compared = _saved(_distinct_pieces(pieces), "distinct-pieces")
    compared = reduce(DataFrame.unionByName, small, compared)
    compared = compared.select("group", "gram", "around", "at", "content").repartition("group")
    repeated = whole.unionByName(compared.mapInArrow(_repeated_stretches, "gram long, around long, first int, last int"))
    repeated = repeated.withColumnsRenamed({"first": "from", "last": "to"})
    return (
        anchored.join(repeated, ["gram", "around"])
        .select("key", F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + LENGTH).alias("end")).alias("range"))
        .groupBy("key")
        .agg(F.collect_set("range").alias("ranges"))
    )


def _cut_into_pieces(compared: DataFrame, width: int) -> DataFrame:
    """Pieces whose stretches begin at ``width`` neighbouring places, grouped by the text that all of these share.

    ``at`` is where a piece begins in its surrounding, ``lead`` where its first stretch begins (see :func:`anchors`).
    """
    last_lead = F.col("lead") + F.octet_length("content") - LENGTH
    place = F.explode(F.sequence(F.floor(F.col("lead") / width), F.floor(last_lead / width))).alias("place")
    cut = compared.select("*", last_lead.alias("last_lead"), place)
    first, last = F.greatest("lead", F.col("place") * width), F.least("last_lead", F.col("place") * width + width - 1)
    cut = cut.select("*", first.cast("int").alias("from"), last.cast("int").alias("to"))
    inside = F.substring("content", F.col("from") - F.col("lead") + 1, F.col("to") - F.col("from") + LENGTH)
    shared = F.substring("content", (F.col("place") * width + width - F.col("lead")).cast("int"), F.lit(LENGTH + 1 - width))
    return cut.select(
        "gram",
        "around",
        (F.col("at") + F.col("from") - F.col("lead")).alias("at"),
        F.col("from").alias("lead"),
        F.xxhash64("group", "place", shared).alias("group"),
        F.xxhash64(inside).alias("piece"),
        inside.alias("content"),
    )


def _equal_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces found more than once repeat each other whole."""
    again = pieces.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    last = F.col("at") + F.octet_length("content") - LENGTH
    return pieces.join(again, ["group", "piece"], "left_semi").select("gram", "around", F.col("at").alias("first"), last.alias("last"))


def _distinct_pieces(pieces: DataFrame) -> DataFrame:
    """One of each group's equal pieces, to be compared with the others; groups of a single kind have none."""
    kinds = pieces.groupBy("group").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first != last")
    pieces = pieces.join(_saved(kinds.select("group"), "mixed-groups"), "group", "left_semi")
    one = F.min(F.struct("gram", "around", "at", "lead", "content")).alias("one")
    return pieces.groupBy("group", "piece").agg(one).select("one.*", "group")


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, ranges.to_pylist(), strict=True):
        data, kept, done, spans, removed = memoryview(text.as_buffer()), [], 0, 0, 0
        end_of_span = -1
        for start, end in sorted((r["start"], r["end"]) for r in found or ()):
            if start > end_of_span:
                spans += 1
                kept.append(data[done:start])
            removed += max(0, end - max(start, end_of_span))
            done = end_of_span = max(end, end_of_span)
        kept.append(data[done:])
        rows.append((len(data), removed, spans, b"".join(kept)))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept"])


CUT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row: what is left without repeated passages.

    Every byte inside a stretch of 400 bytes that also begins anywhere else is removed, all copies
    alike.  ``kept`` is binary, since a cut may fall inside a character.  Null texts are empty; equal
    rows repeat each other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, body).alias("key"), body.alias("text"))
    ranges = repeated_ranges(keyed.select("key", "text"))
    cut = F.arrow_udf(_cut, CUT)("text", "ranges")
    return keyed.join(ranges, "key", "left").select("doc_id", cut.alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is repeated somewhere, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
