"""Connected components of an undirected graph, as DataFrame joins.

Alternates two steps that keep connectivity: every node links its larger
neighbours to its smallest neighbour, then its smaller ones. The graph ends as
stars around the smallest node of each component after few rounds. Edges stay
distributed throughout; each round is checkpointed, so a lost executor costs
one round and not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a")).checkpoint()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    low = _smallest(edges)
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node it can reach.

    The direction of an edge, repeated edges and edges from a node to itself
    make no difference; a node with no edge to another one is not returned.
    """
    e = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).alias("mark")
    before, now = None, e.select(mark).first()["mark"]
    while now != before and now[0]:
        e = _link_smaller(_link_larger(e).checkpoint()).checkpoint()
        before, now = now, e.select(mark).first()["mark"]
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
