"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

A tree joins every ``FAN_OUT`` consecutive digests into one, level by level, until one is left.  The
manifest is a table of records, each found by a digest: what lies under it, level by level, down to
``DEPTH`` levels below.  A proof descends from the root.  The digits of a leaf's rank choose a child on
each level, the other children are collected, and each stretch of the way is turned round, so that the
proof reads from the leaf up.  Leaves below one record descend together, so a record is read once.

Digests are SHA-256 in lowercase hexadecimal, taken over the joined digests of the children as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.session import written

FAN_OUT = 2
#: Levels below one record; it then holds at most ``FAN_OUT ** DEPTH`` leaves.
DEPTH = 7
LEAVES = FAN_OUT**DEPTH


def digest_of_fields(*fields: Column) -> Column:
    """Digest of a row: each field as ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(level: Column) -> Column:
    """The level above: one digest for every ``FAN_OUT`` consecutive ones."""
    firsts = F.sequence(F.lit(1), F.size(level), F.lit(FAN_OUT))
    return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(level, i, FAN_OUT), ""), 256))


def _levels(leaves: Column, height: Column) -> Column:
    """``leaves`` and the levels above them, ``height`` in number; the last holds one digest."""
    steps = F.slice(F.sequence(F.lit(1), F.lit(DEPTH)), F.lit(1), height)
    return F.aggregate(steps, F.array(leaves), lambda done, _: F.concat(done, F.array(_joined(F.element_at(done, -1)))))


def _descent(levels: Column, place: Column) -> Column:
    """From the top of a record down to the leaf at ``place``: the children left and right of the way, lowest level first."""

    def others(level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN_OUT), level)).cast("int")
        first = at - at % FAN_OUT
        row = F.element_at(levels, (level + 1).cast("int"))
        left = F.array_join(F.slice(row, first + 1, at - first), "")
        return F.struct(left.alias("left"), F.array_join(F.slice(row, at + 2, first + FAN_OUT - at - 1), "").alias("right"))

    downwards = F.filter(F.sequence(F.size(levels) - 2, F.lit(-1), F.lit(-1)), lambda level: level >= 0)
    return F.reverse(F.transform(downwards, others))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place in their ``tree`` in ascending order, and ``n_leaves`` of that tree.

    Rows are dealt out by ranges, so a tree that holds most of them is spread over many tasks.
    """
    numbered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = written(numbered.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33)
    parts = numbered.groupBy(F.struct("tree").alias("of"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("of")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("of", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("n_leaves"))
    keyed = numbered.withColumns({"of": F.struct("tree"), "part": part})
    return keyed.join(parts, ["of", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("rank"), "n_leaves")


def _height(n: int) -> int:
    height = 0
    while n > 1:
        n, height = -(-n // FAN_OUT), height + 1
    return height


@dataclass
class Manifest:
    """``stages``: the records (tree, rank, digest, levels), lowest first; the last stage holds one record for each tree."""

    stages: list[DataFrame]

    def roots(self) -> DataFrame:
        """(tree, digest) of each tree."""
        return self.stages[-1].select("tree", "digest")

    def proofs(self, leaves: DataFrame, above: DataFrame | None = None) -> DataFrame:
        """``leaves`` (tree, rank, ...), each at most once, with ``proof``: what to join left and right of it, from the leaf up.

        ``above`` (tree, proof) is appended: the way from the root of each tree to a common one.
        """
        nothing = F.array().cast("array<struct<left:string,right:string>>")
        way = self.roots().withColumn("rank", F.lit(0).cast("long"))
        way = way.withColumn("proof", nothing) if above is None else _same_tree(way, above)
        for depth in range(len(self.stages) - 1, -1, -1):
            if depth:
                below = F.floor(F.col("rank") / F.lit(LEAVES**depth)).alias("rank")
                wanted = leaves.select("tree", below).distinct()
            else:
                wanted = leaves
            record = self.stages[depth].select("digest", "levels").dropDuplicates(["digest"])
            fields = [c for c in wanted.columns if c != "tree"]
            groups = wanted.groupBy("tree", F.floor(F.col("rank") / LEAVES).alias("above")).agg(F.collect_list(F.struct(*fields)).alias("leaf"))
            found = way.join(record, "digest").select(F.struct("tree", F.col("rank").alias("above")).alias("of"), "levels", "proof")
            groups = groups.select(F.struct("tree", "above").alias("of"), "leaf").join(found, "of")
            place = F.pmod(F.col("leaf.rank"), F.lit(LEAVES))
            way = groups.select(F.col("of.tree").alias("tree"), "levels", "proof", F.explode("leaf").alias("leaf")).select(
                "tree",
                *(F.col(f"leaf.{c}").alias(c) for c in fields),
                F.concat(_descent(F.col("levels"), place), "proof").alias("proof"),
                *([F.get(F.element_at("levels", 1), place.cast("int")).alias("digest")] if depth else []),
            )
        return way


def _same_tree(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on equal trees, null like any other."""
    right = right.withColumnRenamed("tree", "tree_of")
    return left.join(right, left["tree"].eqNullSafe(right["tree_of"])).drop("tree_of")


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: tree, rank, n_leaves and digest (see :func:`ranked`).

    Each stage groups at most ``LEAVES`` digests and writes the records over them.
    """
    nodes, stages = leaves.select("tree", "rank", "n_leaves", "digest"), []
    largest = nodes.agg(F.max("n_leaves")).first()[0] or 0
    heights = [FAN_OUT**k for k in range(64) if FAN_OUT**k < max(largest, 1)]
    while True:
        done = len(stages) * DEPTH
        # A tree of n leaves has as many levels above them as there are powers of the fan-out below n.
        height = sum(((F.col("n_leaves") > n).cast("int") for n in heights), F.lit(0)) - done
        height = F.least(F.lit(DEPTH), F.greatest(F.lit(0), height))
        groups = nodes.groupBy("tree", "n_leaves", F.floor(F.col("rank") / LEAVES).alias("rank")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))), lambda x: x.digest).alias("leaves")
        )
        records = groups.select("tree", "rank", "n_leaves", _levels(F.col("leaves"), height).alias("levels"))
        records = records.withColumn("digest", F.element_at(F.element_at("levels", -1), 1))
        stages.append(written(records, "manifest-records"))
        if _height(largest) <= done + DEPTH:
            return Manifest(stages)
        nodes = stages[-1]


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, others: F.sha2(F.concat(others.left, node, others.right), 256))


def digest_of_proof(proof: Column) -> Column:
    """One digest of all digests that a proof holds, in its order."""
    return F.sha2(F.array_join(F.transform(proof, lambda others: F.concat(others.left, others.right)), ""), 256)


def prove_rows(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """``rows`` with their ``digest`` proved: adds ``subroot`` (of their tree), ``root`` (of all trees) and ``proof``.

    Leaves stand in ascending order of ``order``, then of their digest, null first; equal leaves have equal
    digests, so their order doesn't matter.  Trees, a null one included, stand in order of their name.  A
    single leaf or tree is its own root.  Without rows there is nothing to prove.  Other columns stay, but for those of the names added.
    """
    columns = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), "digest", F.struct(*columns).alias("row"))
    leaves = ranked(leaves, "order", "digest")
    manifest = build(leaves)
    trees = ranked(manifest.roots().select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("digest").alias("subroot")), "name")
    top = build(trees.withColumnRenamed("subroot", "digest"))
    above = _same_tree(top.proofs(trees.select("tree", "rank", "name", "subroot")), top.roots().withColumnRenamed("digest", "root"))
    above = above.select(F.col("name").alias("tree"), "subroot", "root", "proof")
    proved = manifest.proofs(leaves.select("tree", "rank", "row"), above.select("tree", "proof"))
    return _same_tree(proved, above.drop("proof")).select("row.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Prove every document against the manifest, a seventh of them with a changed length, which must fail."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang")]
    leaf = digest_of_fields(*fields, F.col("n_chars"), F.col("text"))
    claimed = digest_of_fields(*fields, F.col("n_chars") + F.when(changed, 1).otherwise(0), F.col("text"))
    rows = docs.select("doc_id", "lang", leaf.alias("digest"), F.when(changed, claimed).alias("claimed"))
    proved = prove_rows(written(rows, "manifest-leaves"), "lang", "doc_id")
    return proved.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        digest_of_proof(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("claimed", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
