"""Connected components of a graph given as a table of links, in logarithmically many rounds.

Each round rewires the links twice: every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to the smallest of them.  Paths halve until each component is a
star around its smallest node.  Both steps are one partial aggregation and one join, so a node that
holds a large share of all links is combined before the shuffle and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that is linked to a smaller one; component: its smallest member.

    Nodes that are the smallest of their component, or have no link, get no row.  Links from a node
    to itself and repeated links don't matter; links with a null end are ignored.  Every round is
    written to the shared checkpoint folder, which cuts the lineage.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
        .checkpoint()
    )
    before = _digest(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smaller = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
    return (
        edges.join(smaller, "lo", "left")
        .select("hi", F.coalesce("least", "lo").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("least", "lo")).distinct()
