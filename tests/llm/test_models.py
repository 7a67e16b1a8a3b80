"""Learned and approximate operators: gradients, held-out accuracy and recall on made-up data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendwise.llm import neighbours, recurrent, text_arrays, toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in recurrent.new_network(4).items()}
    x, real, y = rng.normal(size=(6, 5, 4)), np.ones((6, 5), bool), np.array([0, 1, 0, 1, 1.0])
    real[4:, 1] = False

    def loss(n):
        scores = recurrent.window_scores(n, x, real)
        return (np.logaddexp(0, scores) - y * scores).mean()

    found = recurrent.gradients(net, x, real, y, np.ones(5))
    for name in net:
        at = (0,) * net[name].ndim
        more, less = ({**net, name: net[name].copy()} for _ in range(2))
        more[name][at] += 1e-3
        less[name][at] -= 1e-3
        assert abs((loss(more) - loss(less)) / 2e-3 - found[name][at]) < 1e-5


def test_toxic_texts_are_told_apart(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(500)]

    def text(toxic: int) -> str:
        some = list(rng.choice(words, rng.integers(20, 200)))
        for _ in range(4 * toxic):
            some[rng.integers(len(some))] = rng.choice(["zzyxo", "qqwrt"])  # stand-ins for insults
        return " ".join(some)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    data = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, toxic int")
    model = spark.sparkContext.broadcast(toxicity.fit_toxicity(data.where("doc_id < 400")))
    scored = data.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model)).collect()
    assert len(scored) == 202 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97


def test_long_clean_texts_stay_clean(spark, data_root):
    tables = f"{data_root}/sf0.1"
    model = toxicity.train_on_tables(spark, tables).value
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(toxicity.held_out(F.col("doc_id")))
    rows = spark.read.parquet(f"{tables}/documents.parquet").join(labels, "doc_id").orderBy("doc_id").select("text", "toxic").collect()
    clean, toxic = ([r.text.lower() + "\n" for r in rows if r.toxic == k] for k in (0, 1))
    long = ["".join(clean), *("".join(clean[k::4]) for k in range(4)), "".join(toxic), "".join(clean[::2] + toxic[:5] + clean[1::2])]
    scores = np.concatenate([model.score(*c) for c in text_arrays.utf8_chunks(pa.array(long))])
    assert (scores >= 0.5).tolist() == [False] * 5 + [True] * 2


def test_model_learns_from_long_texts(spark, monkeypatch):
    # Made-up texts; only those longer than a fair share of the bytes tell what is toxic.
    rows = [(i, ("good " if i % 2 else "zzyxo ") * 5000, 1 - i % 2) for i in range(20)] + [(i, "word " * 9, i % 2) for i in range(20, 40)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda chunks, toxic: seen.append((sum(len(c[0]) for c in chunks), len(toxic))))
    toxicity.fit_toxicity(data)
    assert seen.pop() == (sum(len(text) + 1 for _, text, _ in rows), 40)
    monkeypatch.setattr(toxicity, "LABELLED_BYTES", 100_000)
    toxicity.fit_toxicity(data)
    size, n = seen.pop()
    assert n == 40 and 90_000 < size <= 100_000


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [None] * 32), (0, rows[0][1])]
    data = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(data, F.col("vec_id") % 100 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert sorted(found) == list(range(0, 5000, 100))
    hits = 0
    for q, near in found.items():
        assert sorted(rank for rank, _ in near) == list(range(1, 11))
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({v for _, v in near} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(data.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("lengths", ["one long", "lognormal"])
def test_neighbours_of_unequal_lengths(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "SAMPLE", 64)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, 0.5, (8000, 1)) if lengths == "lognormal" else np.where(np.arange(8000) == 7, 10, 1)[:, None]
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(data, F.col("vec_id") % 100 == 0, k=10).collect()}
    hits = 0
    for q in range(0, 8000, 100):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({(q, int(v)) for v in np.argsort(-scores)[:10]} & found)
    print("recall", hits / 800)
    assert hits >= 0.9 * 800


def test_a_vector_with_an_extra_component_removes_no_others(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(30)] + [(30, [1.0] * 4)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") == 0, k=5).collect()
    assert len(found) == 5 and all(r.vec_id < 30 for r in found)


def test_labels_of_one_class_or_none(spark):
    texts = spark.createDataFrame([(i, f"word {i}") for i in range(4)] + [(9, None)], "doc_id long, text string")
    for label, rows in ((0, 5), (1, 5), (1, 0), (None, 5)):
        model = toxicity.fit_toxicity(texts.withColumn("toxic", F.lit(label).cast("int")).limit(rows))
        scores = texts.select(toxicity.toxicity(F.col("text"), spark.sparkContext.broadcast(model))).collect()
        assert [s[0] for s in scores] == [float(label == 1 and rows > 0)] * 5
