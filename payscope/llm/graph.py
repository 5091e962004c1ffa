"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has two columns of ids, ``a`` and ``b``. Each round ties a node's
    larger neighbours to its smallest one and then its smaller ones, which
    turns any graph into stars after a number of rounds that grows with the
    logarithm of its size. Rounds are stored, so a lost executor repeats one.
    Both sides of every join grow with the graph, so none is broadcast.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least.hint("merge"), "a").where("b > a and b <> m") \
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = stored(edges, "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least.hint("merge"), "a").where("b <> m").select(
            F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, now = now, _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
