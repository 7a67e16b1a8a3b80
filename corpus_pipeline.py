"""From raw documents to token ids: clean, thin out, mask, mix and encode a training corpus.

Each stage takes what the stage before it kept.  :func:`run` writes every stage's result as Parquet
under the shared checkpoint folder and reads it again, so a lost executor repeats one stage at most.

Null texts count as empty and are kept as long as a stage has no reason to drop them; null ids and sources
are values like any other.  Of repeated rows one stays.  Without documents there are no tokens, and without
labels of both kinds the toxicity stage drops nothing, unless every label is toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import bpe, mixing, secrets, simhash, toxicity
from lendwise.llm.row_choice import take_rows
from lendwise.session import new_work_dir, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels in ``tables``, doesn't reject."""
    return docs.where(toxicity.toxicity(F.col("text"), toxicity.train_on_tables(spark, tables)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    found = secrets.find_secrets(docs.select("doc_id", "text", others.alias("row")))
    masked = found.select("row", secrets.mask_secrets(F.col("text"), F.col("secrets")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; only numbers and sizes take part in the mixing."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-texts")
    sizes = rows.select("row", "doc.doc_id", "doc.source", mixing.word_count(F.col("doc.text")).alias("size"))
    copies = mixing.mix_sources(written(sizes, "text-sizes")).select("row", "copies")
    taken = take_rows(rows, copies, mixing.MOST_COPIES)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids."""
    return docs.select("doc_id", "source", bpe.encode_text(F.col("text"), bpe.read_vocabulary()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``tables``; returns the token ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
