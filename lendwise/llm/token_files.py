"""Token files: the ids of a corpus in document order, Huffman-coded by their global counts.

``<folder>/code`` holds the code length of each id, ``<folder>/ids`` one row for each document with its
words of bits and its checkpoints (see :mod:`lendwise.llm.huffman`).  Files cover ascending, disjoint
ranges of document ids.  Spark writes and reads them, so any file system that it knows will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.huffman import HuffmanCode, code_lengths
from lendwise.llm.pieces import PieceEncoder, stretches
from lendwise.session import new_work_dir

END_ID = 2
#: Ids that are packed or unpacked at once.
CHUNK_IDS = 1 << 19
_SPACED_WORD = regex.compile(r" \p{L}+")


@cache
def _encoder(tokenizer: bytes) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(tokenizer)
    model.encode_special_tokens = True

    def encode(pieces: list[str]) -> Iterable[bytes]:
        # Words that begin with a space stay apart when they are joined, which saves most of the calls.
        found: list[bytes] = [b""] * len(pieces)
        words = [i for i, p in enumerate(pieces) if _SPACED_WORD.fullmatch(p)]
        for k in range(0, len(words), 500):
            some = words[k : k + 500]
            encoded = model.encode("".join([pieces[i] for i in some]), add_special_tokens=False)
            ends = np.flatnonzero(np.diff(encoded.word_ids, append=-1)) + 1
            data, ends = np.array(encoded.ids, "<u4").tobytes(), (ends * 4).tolist()
            for i, s, e in zip(some, [0, *ends[:-1]], ends, strict=True):
                found[i] = data[s:e]
        others = sorted(set(range(len(pieces))).difference(words))
        for k in range(0, len(others), 5000):
            some = others[k : k + 5000]
            for i, encoded in zip(some, model.encode_batch_fast([pieces[i] for i in some], add_special_tokens=False), strict=True):
                found[i] = np.array(encoded.ids, "<u4").tobytes()
        return found

    return PieceEncoder(encode)


def read_tokenizer(path: str | None = None) -> bytes:
    """The tokenizer at ``path``, or ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()


def token_ids(text: Column, tokenizer: bytes, end_id: int = END_ID) -> Column:
    """A text's ids and the end id as little-endian 16-bit numbers; null and empty texts have the end id only."""

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for ids, offsets in _encoder(tokenizer)([t or "" for t in texts.to_pylist()]):
            ids = np.insert(ids, offsets[1:], end_id)
            if len(ids) and ids.max() >= 1 << 16:
                raise ValueError("the tokenizer has ids of more than 16 bits")
            data, ends = ids.astype("<u2").tobytes(), ((offsets[1:] + np.arange(1, len(offsets))) * 2).tolist()
            out.extend(data[s:e] for s, e in zip([0, *ends], ends, strict=False))
        return pa.array(out, pa.binary())

    return F.arrow_udf(of, "binary")(text)


def _counts(batches):
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


@cache
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, np.uint8))


def _slices(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data`` as binary values."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All binary values of a column as one array, and how many numbers each has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(kind).itemsize


def _packed(ids: Column, lengths: bytes) -> Column:
    def of(column: pa.Array) -> pa.Array:
        parts = []
        for first, last in stretches(pa.compute.binary_length(column).to_numpy(), 2 * CHUNK_IDS):
            values, counts = _flat(column[first:last], "<u2")
            words, words_of, blocks, blocks_of = _code(lengths).encode(values, counts)
            fields = [pa.array(counts), _slices(words.astype("<u4"), words_of), _slices(blocks.astype("<u2"), blocks_of)]
            parts.append(pa.StructArray.from_arrays(fields, ["n_ids", "bits", "checkpoints"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_ids", pa.int64()), ("bits", pa.binary()), ("checkpoints", pa.binary())]))

    return F.arrow_udf(of, "n_ids bigint, bits binary, checkpoints binary")(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the texts' ids to ``folder`` in ascending order of ``doc_id`` (null first; equal ids by content)."""
    spark = docs.sparkSession
    plain = new_work_dir(spark, "token-ids")
    tokens = docs.select(F.col(doc_id).alias("doc_id"), token_ids(F.col(text), tokenizer).alias("ids"))
    tokens.write.option("compression", "zstd").parquet(plain)
    tokens = spark.read.parquet(plain)
    counts = np.zeros(1 << 16, np.int64)
    for i, n in tokens.select("ids").mapInArrow(_counts, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n
    lengths = code_lengths(counts)
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id int, length int").coalesce(1).write.parquet(f"{folder}/code")
    packed = tokens.select("doc_id", F.xxhash64("ids").alias("content"), _packed(F.col("ids"), lengths.tobytes()).alias("p"))
    (
        packed.select("doc_id", "content", "p.*")
        .repartitionByRange("doc_id", "content")
        .sortWithinPartitions("doc_id", "content")
        .write.option("compression", "none")
        .parquet(f"{folder}/ids")
    )


def read_code(spark: SparkSession, folder: str) -> bytes:
    """The code lengths of a folder of token files; at most one row for each id of the vocabulary."""
    lengths = np.zeros(1 << 16, np.uint8)
    for i, n in spark.read.parquet(f"{folder}/code").collect():
        lengths[i] = n
    return lengths.tobytes()


def _decoded(code: bytes, counts: pa.Array, bits: pa.Array, checkpoints: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, counts) of consecutive rows."""
    counts = counts.to_numpy(zero_copy_only=False)
    for first, last in stretches(counts, CHUNK_IDS):
        words, words_of = _flat(bits[first:last], "<u4")
        yield _code(code).decode(words, words_of, _flat(checkpoints[first:last], "<u2")[0], counts[first:last]), counts[first:last]


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, ids): the ids of each document."""
    code = read_code(spark, folder)

    def of(counts: pa.Array, bits: pa.Array, checkpoints: pa.Array) -> pa.Array:
        ids = [x.astype(np.int32) for x, _ in _decoded(code, counts, bits, checkpoints)]
        ends = np.concatenate([[0], np.cumsum(counts.to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    stored = spark.read.parquet(f"{folder}/ids")
    return stored.select("doc_id", F.arrow_udf(of, "array<int>")("n_ids", "bits", "checkpoints").alias("ids"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document begins in the corpus, and a checksum of its decoded ids."""
    code = read_code(spark, folder)

    def of(counts: pa.Array, bits: pa.Array, checkpoints: pa.Array) -> pa.Array:
        sums = []
        for ids, n in _decoded(code, counts, bits, checkpoints):
            data, ends = memoryview(ids.astype("<u4")), np.cumsum(n).tolist()
            sums.extend(zlib.crc32(data[s:e]) for s, e in zip([0, *ends], ends, strict=False))
        return pa.array(sums, pa.int64())

    stored = spark.read.parquet(f"{folder}/ids").withColumn("file", F.col("_metadata.file_path"))
    files = stored.groupBy("file").agg(F.min(F.struct("doc_id", "content")).alias("first"), F.sum("n_ids").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_file"))
    checked = stored.select("file", "doc_id", "content", "n_ids", F.arrow_udf(of, "long")("n_ids", "bits", "checkpoints").alias("ids_crc32"))
    within = Window.partitionBy("file").orderBy("doc_id", "content").rowsBetween(Window.unboundedPreceding, -1)
    return (
        checked.withColumn("in_file", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("before_file") + F.col("in_file")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32")
    )


def document_token_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files and return the index read back from them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, read_tokenizer(tokenizer))
    return token_file_index(spark, folder)
