"""The Merkle manifest against a plain computation; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from lendwise.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields) -> str:
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``level`` and each leaf's (left, right) siblings from the leaf up."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, k in zip(proofs, at, strict=True):
            proof.append((level[k - 1], "") if k % 2 else ("", "".join(level[k + 1 : k + 2])))
        level = [sha(*level[k : k + 2]) for k in range(0, len(level), 2)]
        at = [k // 2 for k in at]
    return level[0], proofs


def plain_manifest(rows) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((r[0], leaf_digest(*r)) for r in rows if r[2] == lang)
        trees[lang] = mine, *plain_tree([d for _, d in mine])
    root, above = plain_tree([trees[lang][1] for lang in langs])
    out = {}
    for lang, upper in zip(langs, above, strict=True):
        mine, subroot, proofs = trees[lang]
        for (doc_id, leaf), proof in zip(mine, proofs, strict=True):
            out[doc_id] = leaf, subroot, root, sha(*(x for step in proof + upper for x in step)), proof + upper
    return out


def rows_of(sizes: dict) -> list[tuple]:
    rows, doc_id = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc_id += 1
            rows.append((doc_id * 7 % 9973, None if doc_id % 5 == 0 else f"s{doc_id % 3}", lang, None if doc_id % 11 == 0 else doc_id, None if doc_id % 13 == 0 else "é" * (doc_id % 4)))
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 3}, {"en": 300, None: 1, "de": 129, "é": 128, "fr": 17}])
def test_matches_plain_manifest(spark, tmp_path, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("root", F.lit(1))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want, got = plain_manifest(rows), manifest.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(want)
    changed = {r[0]: leaf_digest(*r[:3], None if r[3] is None else r[3] + 1, r[4]) for r in rows if zlib.crc32(str(r[0]).encode()) % 7 == 0}
    for r in got:
        leaf, subroot, root, proof_digest, proof = want[r.doc_id]
        node = changed.get(r.doc_id, leaf)
        for left, right in proof:
            node = sha(left, node, right)
        assert tuple(r) == (r.doc_id, leaf, subroot, root, proof_digest, node, node == root)


def test_repeated_null_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "x"), (1, "x"), (1, "y")], "id long, tree string")
    rows = rows.select("id", "tree", manifest.digest_of_fields(F.col("id"), F.col("tree")).alias("digest"), F.lit("mine").alias("proof"))
    proved = manifest.prove_rows(rows, "tree", "id")
    assert proved.where(manifest.folded(F.col("digest"), F.col("proof")) == F.col("root")).count() == 5
    assert manifest.prove_rows(rows.limit(0), "tree", "id").count() == 0
