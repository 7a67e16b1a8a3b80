"""The corpus pipeline stage by stage; texts, labels and credentials are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from lendwise.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, n: int) -> tuple[str, list[tuple]]:
    """Clean texts, every fifth with an insult of its own kind, copies, a credential, null fields and a null text."""
    r = random.Random(9)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    texts = [" ".join(r.choice(words) for _ in range(60)) + (" zzvile zzrotten zzscum" * 3 if i % 5 == 0 else "") for i in range(n)]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 11 else None, len(t)) for i, t in enumerate(texts)]
    if n:
        rows += [(1000 + i, texts[1], "en", "s0", len(texts[1])) for i in range(30)] + [rows[2]] * 2
        rows += [(2000, texts[3] + " password = abcdefghijklmnop1234 " + texts[4], "en", "s1", 1), (2001, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(n)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), rows


def test_each_decision_takes_effect(spark, tmp_path):
    tables, rows = _tables(spark, tmp_path, 400)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
        assert name == "tokens" or docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    toxic = {i for i in range(400) if i % 5 == 0}
    left = {r.doc_id for r in seen["toxicity"]}
    assert not toxic & left and len(left) >= len({r[0] for r in rows} - toxic) - 4
    ids = [r.doc_id for r in seen["near_duplicates"]]
    assert len(ids) == len(set(ids)) and set(ids) == {i for i in left if not 1000 <= i < 1030}
    masked = {r.doc_id: r for r in seen["secrets"]}
    assert set(masked) == set(ids) and "[SECRET]" in masked[2000].text and "abcdefghijklmnop1234" not in masked[2000].text
    assert masked[2000].n_chars == len(masked[2000].text) and masked[2001].text is None
    texts = {r.doc_id: r.text for r in seen["mixing"]}
    assert set(texts) <= set(ids) and all(masked[i].text == t for i, t in texts.items())
    decoded = spark.read.parquet(f"{tmp_path}/tokens").select("doc_id", bpe.decode_ids(F.col("ids"), bpe.read_vocabulary()).alias("b"))
    assert all(r.b.decode() == (texts[r.doc_id] or "") for r in decoded.collect()) and len(seen["tokens"]) == len(seen["mixing"])


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, 0)[0]).count() == 0
