"""Near-duplicate texts by SimHash fingerprints, found with covering locality-sensitive hashing.

Each of the 64 bit positions gets a non-zero vector of ``distance + 1`` bits; for every non-zero
vector v there is one table, keyed by the fingerprint bits whose vector has an odd inner product
with v.  Up to ``distance`` differing positions can't span the whole space, so some v is orthogonal
to all of them: every pair within the distance shares a key in at least one table.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.row_choice import take_rows
from lendwise.llm.text_arrays import WORD
from lendwise.operators.components import connected_components
from lendwise.session import shared_dir, written

#: Distinct fingerprints of one key that are compared at once; larger groups are split by more masks.
GROUP = 2048
_SEED = 42
_WORDS = re.compile(WORD)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half the hashes of the text's shingles; 0 without words."""
    words = _WORDS.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode("utf-8", "surrogatepass")
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20).tolist()
    starts = [0, *(e + 1 for e in ends)]
    ends.append(len(joined))
    n = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[s:e], _SEED) for s, e in zip(starts, ends[n - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a signed integer."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(of, T.LongType())(text)


def covering_masks(distance: int, among: int = (1 << 64) - 1) -> list[int]:
    """Masks over the bits of ``among``: any ``distance`` of its positions lie outside one of them."""
    vectors = (1 << (distance + 1)) - 1
    positions = [i for i in range(64) if among >> i & 1]
    return [
        sum(1 << p for k, p in enumerate(positions) if ((k % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(members: np.ndarray, distance: int) -> list[np.ndarray]:
    """A spanning forest of the links among fingerprints: at most one link fewer than members."""
    rest, found = members, []
    while len(rest):
        reached, rest, k = rest[:1], rest[1:], 0
        while k < len(reached) and len(rest):
            near = np.bitwise_count(rest ^ reached[k]) <= distance
            if near.any():
                new = rest[near]
                found.append(np.stack([np.broadcast_to(reached[k], len(new)), new]))
                reached, rest = np.concatenate([reached, new]), rest[~near]
            k += 1
    return found


def _links_of(groups, distance: int):
    """Links within each group of an Arrow batch of fingerprint lists."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in groups:
        column = batch.column(0)
        offsets, values = np.asarray(column.offsets), np.asarray(column.values).view(np.uint64)
        found = [x for s, e in zip(offsets[:-1], offsets[1:], strict=True) for x in _linked(values[s:e], distance)]
        a, b = np.concatenate(found, axis=1).view(np.int64) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)


def _table_keys(fps: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*(F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)))
    return fps.select("*", F.explode(keys).alias("k")).select(*fps.columns, "k.*")


def near_links(fps: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that join all distinct fingerprints ``fp`` within ``distance`` bits, as forests.

    Fingerprints that share a key are compared in one task as long as there are at most ``GROUP``.
    Larger groups are dealt out again by covering masks over the bits that their key leaves open;
    two masks leave about a quarter of the bits, which bounds the largest group there can be.
    """
    masks = covering_masks(distance)
    keyed = _table_keys(fps, masks)
    sizes = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["t", "key"])
    together = keyed.where(F.col("n") <= GROUP).groupBy("t", "key").agg(F.collect_list("fp").alias("fps"))
    again = F.array(
        *(F.array(*(F.lit(_signed(m)) for m in covering_masks(distance, ~mask & ((1 << 64) - 1)))) for mask in masks)
    )
    split = (
        keyed.where(F.col("n") > GROUP)
        .select("t", "key", "fp", F.posexplode(F.element_at(again, F.col("t") + 1)).alias("t2", "mask"))
        .groupBy("t", "key", "t2", F.col("fp").bitwiseAND(F.col("mask")).alias("key2"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    groups = together.select("fps").unionByName(split.select("fps"))
    return groups.mapInArrow(lambda batches: _links_of(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; component_id: the smallest id it is linked to.

    Two texts are linked if their fingerprints differ in at most ``distance`` bits; links carry on.
    Null and wordless texts have fingerprint zero and are linked like any other.  Repeated rows and
    ids each keep their row; null ids count only where a group has no other id.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fp")).checkpoint()
    smallest = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(smallest.select("fp"), distance)).withColumnRenamed("node", "fp")
    groups = smallest.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fp = groups.join(ids, "component").select("fp", "component_id")
    return marked.join(of_fp, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` of which one stays for each group of linked texts: that of the smallest id.

    Among texts of one id the smallest hash decides, and of equal rows one stays.  The rows are written
    once with a number of their own; only these numbers take part in the decision, so no text is shuffled.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    rows = written(rows, "numbered-texts")
    key = F.struct(F.col("doc")[doc_id].alias("id"), F.xxhash64(F.col("doc")[text]).alias("content"), "row")
    groups = near_duplicates(rows.select(key.alias("doc_id"), F.col("doc")[text].alias("text")), shingle=shingle, distance=distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.row", F.lit(1).alias("copies"))
    return take_rows(rows, kept).select("doc.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is a near copy of."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
