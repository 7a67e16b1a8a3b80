"""Mixing the sources of a corpus to target weights by systematic sampling.

All documents of a source have the same expected number of copies: the source's target over its
size.  Documents are laid out by size; the expected copies are summed up along the way, one random
offset is added for each source, and a document is emitted once for each whole number that its
stretch crosses.  Since neighbours have like sizes, a source's words come close to its target.

One very long document could still throw a small source off.  The few that hold a hundredth of their
source or more therefore get whole numbers of copies that even each other out, and the expected
copies of the source's other documents make up the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import WORD
from lendwise.session import shared_dir

WEIGHTS = (1, 2, 3)
#: No source grows, and no document is repeated, beyond this many times.
MOST_COPIES = 3
SEED = 17
#: Expected copies are whole numbers of this unit, so that sums are exact.
UNIT = 10**9
#: A document is long if it holds at least one part in so many of its source; there can't be more long ones than that.
LONG_PART = 100
#: Documents of one source and size are numbered in so many groups.
SALTS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in order of their code points, null last, take the weights in turn and share the total
    size by them.  A target stops at ``most`` times its source's size and the excess is shared again
    by weight, until none is above.  That level is found directly: in order of the share at which
    sources are full, the first k are full exactly if the others can take what is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("full", F.col("source").asc_nulls_last())
    before, everything = full_at.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    taken = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - taken) / others)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("weight") * F.col("level"), (most * F.col("source_size")).cast("double")).alias("target"),
        )
    )


def mix_sources(
    rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED
) -> DataFrame:
    """``rows`` (doc_id, source, size, ...) with source_size, target and the number of ``copies`` to take.

    The same rows and seed give the same copies, however the rows are partitioned.  Equal rows are
    numbered one after another.  Sources without words have target 0 and give no copies; a null
    source is a source of its own, and null sizes count as 0.
    """
    rows = rows.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).checkpoint()
    rows = _join(rows, targets, ["source"])
    is_long = (F.col("size") > 0) & (F.col("size") * LONG_PART >= F.col("source_size"))
    columns = [c for c in rows.columns if c != "copies"]
    long = _even_out(rows.where(is_long).select(columns), most).checkpoint()
    placed = long.groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("copies")).alias("long_taken"))
    rates = _join(targets, placed, ["source"], "left").select(
        "source",
        F.try_divide(
            F.col("target") - F.coalesce("long_taken", F.lit(0)), F.col("source_size") - F.coalesce("long_size", F.lit(0))
        ).alias("rate"),
    )
    short = _sample(rows.where(~is_long).select(columns), rates, most, seed)
    return short.select(*columns, "copies").unionByName(long)


def _even_out(rows: DataFrame, most: int) -> DataFrame:
    """Whole copies for at most ``LONG_PART`` long documents a source, longest first; each makes up for those before it."""
    row = F.struct("size", F.xxhash64("doc_id").alias("h"), F.struct(*rows.columns).alias("row"))
    rate = F.col("target") / F.col("source_size")
    nothing = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))

    def place(done: Column, doc: Column) -> Column:
        n = F.least(F.lit(most), F.greatest(F.lit(0), F.round(rate + done.owed / doc.size))).cast("int")
        return F.struct((done.owed + (rate - n) * doc.size).alias("owed"), F.concat(done.copies, F.array(n)).alias("copies"))

    return (
        rows.groupBy("source", "source_size", "target")
        .agg(F.sort_array(F.collect_list(row), asc=False).alias("docs"))
        .withColumn("copies", F.aggregate("docs", nothing, place).copies)
        .select(F.explode(F.arrays_zip("docs", "copies")).alias("doc"))
        .select("doc.docs.row.*", "doc.copies")
    )


def _sample(rows: DataFrame, rates: DataFrame, most: int, seed: int) -> DataFrame:
    """Systematic sampling of ``rows`` along their sizes, with ``rates`` (source, rate) expected copies each."""
    # Sizes over a thousand are told apart by their leading ten bits, so a source has a bounded number of classes.
    bits = F.greatest(F.length(F.bin("size")) - 10, F.lit(0))
    step = F.pow(F.lit(2.0), bits).cast("long")
    size_class = (F.col("size") - F.col("size") % step).alias("class")
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SALTS)).alias("salt")
    # A structure as key treats null sources as equal, and rows keep their place from the count to the join.
    rows = rows.withColumn("cell", F.struct("source", size_class, salt))
    cells = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select("cell.*", "n").checkpoint()
    upto = Window.unboundedPreceding, -1
    of_source = Window.partitionBy("source").orderBy("class").rowsBetween(*upto)
    of_class = Window.partitionBy("source", "class").orderBy("salt").rowsBetween(*upto)
    classes = cells.groupBy("source", "class").agg(F.sum("n").alias("n"))
    classes = classes.select("source", "class", F.coalesce(F.sum("n").over(of_source), F.lit(0)).alias("classes_before"))
    within = cells.select("source", "class", "salt", F.coalesce(F.sum("n").over(of_class), F.lit(0)).alias("before"))
    rate = F.floor(F.least(F.greatest(F.coalesce("rate", F.lit(0)), F.lit(0)), F.lit(most)) * UNIT)
    cells = _join(_join(within, classes, ["source", "class"]), rates, ["source"]).select(
        F.struct("source", "class", "salt").alias("cell"),
        (F.col("before") + F.col("classes_before")).alias("before"),
        rate.cast("decimal(20,0)").alias("rate"),
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT)).cast("decimal(20,0)").alias("offset"),
    )
    number = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "size"))
    numbered = rows.withColumn("number", number).join(cells, "cell")
    end = (F.col("before") + F.col("number")).cast("decimal(17,0)")

    def crossed(k: Column) -> Column:
        return F.call_function("div", k * F.col("rate") + F.col("offset"), F.lit(UNIT))

    return numbered.withColumn("copies", (crossed(end) - crossed(end - 1)).cast("int"))


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null; the keys are kept once."""
    right = right.withColumnsRenamed({k: f"{k}_of" for k in keys})
    same = [left[k].eqNullSafe(right[f"{k}_of"]) for k in keys]
    return left.join(right, same, how).drop(*(f"{k}_of" for k in keys))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes in which every source meets its target."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )
