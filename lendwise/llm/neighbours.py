"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Vectors are filed in bands of similar length.  Those of a band get one more coordinate that gives all of
them the same length, so the largest inner product is the smallest angle.  Each table turns them by its own pseudo-random rotation (sign flips and fast
Hadamard transforms) and files them under the signed axis they are nearest to.  A query looks up the
axes nearest to itself in each table and band, and the vectors filed there are ranked by exact inner products.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.session import shared_dir

TABLES = 8
#: Share of a table's signed axes that a query looks up.
PROBED = 1 / 8
#: The longest vector of a band is at most so many times as long as its shortest.
BAND = 1.25
#: Vectors, or queries, of one axis that are compared at once; more are split up.
PART = 4096
#: Vectors that every query is compared with first.  A neighbour has to do better than the k-th best of them.
SAMPLE = 2048
_SEED = 5
_ROUNDING = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


@cache
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(_SEED).choice([-1.0, 1.0], (TABLES, 3, size))


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    rows, size = x.shape
    for flips in signs:
        x = x * flips
        half = 1
        while half < size:
            pairs = x.reshape(rows, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
        x /= np.sqrt(size)
    return x


def axes(vectors: np.ndarray, last: np.ndarray, probes: int) -> np.ndarray:
    """For each vector with its additional coordinate ``last``: its ``probes`` nearest signed axes, table by table.

    The very nearest axis of each table comes first.
    """
    size = 1 << vectors.shape[1].bit_length()
    full = np.zeros((len(vectors), size))
    full[:, : vectors.shape[1]] = vectors
    full[:, vectors.shape[1]] = last
    found = []
    for t, signs in enumerate(_signs(size)):
        turned = _rotate(full, signs)
        # With one index given, the smallest value ends up in the first place.
        near = np.argpartition(np.hstack([-turned, turned]), (0, probes - 1), axis=1)[:, :probes]
        found.append(near + 2 * size * t)
    return np.hstack(found).astype(np.int32)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1]).astype(np.int32), pa.array(rows.ravel()))


def _filed(vector: Column, longest: Column) -> Column:
    def of(column: pa.Array, longest: pa.Array) -> pa.Array:
        x = _matrix(column) / longest.to_numpy(zero_copy_only=False)[:, None]
        return _lists(axes(x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1))), 1))

    return F.arrow_udf(of, "array<int>")(vector, longest)


def _looked_up(vec_id: Column, vector: Column, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> Column:
    """The axes to look up, the k nearest vectors of the sample, and the least of their scores."""

    def of(ids: pa.Array, column: pa.Array) -> pa.Array:
        x = _matrix(column)
        size = 1 << x.shape[1].bit_length()
        scores = x @ sample.T
        scores[ids.to_numpy(zero_copy_only=False)[:, None] == sample_ids] = -np.inf
        near = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        exact = np.take_along_axis(scores, near, axis=1)
        itself = np.isinf(exact)
        exact = np.where(itself, -np.inf, (x[:, None] * sample[near]).sum(axis=2))
        least = exact.min(axis=1) if near.shape[1] == k else np.full(len(x), -np.inf)
        probes = _lists(axes(x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x)), int(2 * size * PROBED)))
        columns = [pa.array(least), probes, _lists(sample_ids[near]), _lists(exact)]
        return pa.StructArray.from_arrays(columns, ["least", "axes", "vec_ids", "scores"])

    return F.arrow_udf(of, "least double, axes array<int>, vec_ids array<long>, scores array<double>")(vec_id, vector)


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Up to k vectors for each query that reach its least score: largest exact inner product, then smallest id."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        ids, x = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"].combine_chunks())
        query_ids, q, least = queries["query_id"].to_numpy(), _matrix(queries["query"].combine_chunks()), queries["least"].to_numpy()
        for s in range(0, len(q), 256):
            near = q[s : s + 256] @ x.T >= least[s : s + 256, None] - _ROUNDING
            near &= query_ids[s : s + 256, None] != ids
            i, j = np.nonzero(near)
            scores = (q[i + s] * x[j]).sum(axis=1)
            order = np.lexsort((ids[j], -scores, i))
            i, j, scores = i[order], j[order], scores[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((query_ids[i[first] + s], ids[j[first]], scores[first]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` picks, its k nearest other vectors found.

    Score: inner product in double precision; ties go to the smaller id.  Rows without id, and vectors
    that are null, zero, not finite or without the usual number of components, take no part.  Rows of one
    id count once, with the smallest of their vectors.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm")
    rows = rows.withColumn("norm", norm).where(usable).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query"), F.max("norm").alias("norm")
    ).checkpoint()
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual.length)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
    sample_ids, sample = sample["vec_id"].to_numpy(), _matrix(sample["vector"].combine_chunks())

    band = F.floor((F.log(F.lit(usual.longest)) - F.log("norm")) / float(np.log(BAND)))
    banded = rows.withColumn("band", band)
    # One row for each band that has vectors: a few dozen, unless lengths differ by many orders of magnitude.
    bands = banded.groupBy("band").agg(F.max("norm").alias("longest")).checkpoint()
    banded = banded.join(F.broadcast(bands), "band")
    filed = banded.select("vec_id", "vector", "band", _filed(F.col("vector"), F.col("longest")).alias("axes")).checkpoint()
    filed = filed.select("vec_id", "vector", "band", F.explode("axes").alias("axis"))
    looked_up = _looked_up(F.col("vec_id"), F.col("vector"), sample_ids, sample, k)
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), looked_up.alias("q")).checkpoint()
    sampled = queries.select("query_id", F.explode(F.arrays_zip("q.vec_ids", "q.scores")).alias("n")).select(
        "query_id", F.col("n.vec_ids").alias("vec_id"), F.col("n.scores").alias("score")
    ).where(F.col("score") > float("-inf"))
    # The nearest axis of each table sets a mark that grows with the data, so the others return few vectors.
    probed = queries.select("query_id", "query", "q.least", F.size("q.axes").alias("n"), F.posexplode("q.axes").alias("at", "axis"))
    nearest_axis = F.col("at") % (F.col("n") / TABLES).cast("int") == 0
    columns = ["query_id", "query", "least", "axis"]
    best = _best(_compare(probed.where(nearest_axis).select(columns), filed, k).unionByName(sampled), k).checkpoint()
    marks = best.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("mark"))
    others = probed.where(~nearest_axis).join(marks, "query_id", "left")
    others = others.withColumn("least", F.coalesce(F.greatest("least", "mark"), "least")).select(columns)
    return _best(_compare(others, filed, k).unionByName(best.drop("rank")), k).select("query_id", "rank", "vec_id", "score")


def _compare(queries: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of up to k vectors for each query, band and axis that reach the query's least score."""
    # One row for each signed axis of each table and band, however many vectors there are.
    parts = _parts(filed, "band", "axis").join(_parts(queries, "axis").withColumnRenamed("parts", "query_parts"), "axis")
    filed = filed.join(F.broadcast(parts), ["band", "axis"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    filed = filed.withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_parts") - 1)))
    queries = queries.join(F.broadcast(parts), "axis").withColumn("query_part", F.pmod(F.xxhash64("query_id"), "query_parts"))
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    key = ["band", "axis", "part", "query_part"]
    return (
        # The band comes from the filed vectors on both sides; under a new alias Spark tells the two apart.
        queries.select(F.col("band").alias("band"), *key[1:], "query_id", "query", "least")
        .groupBy(*key)
        .cogroup(filed.select(*key, "vec_id", "vector").groupBy(*key))
        .applyInArrow(lambda q, v: _nearest(q, v, k), "query_id long, vec_id long, score double")
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query with their ranks; a vector found several times counts once."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )


def _parts(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
