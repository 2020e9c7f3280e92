"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import dealt, written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (longs ``a, b``); root is the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour.  The table never grows and becomes a forest
    of stars in about log(n) rounds.  Nodes without an edge to another node
    do not appear.  Minima are aggregated before the shuffle, and the joins
    on a node with very many neighbours can be split by adaptive execution.
    """
    edges = written(_distinct(edges.select("a", "b")), "components")
    while not _are_stars(edges):
        edges = written(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    """Edges once each, larger node first, without loops."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs under one other, which itself hangs under none."""
    ends = edges.selectExpr("a AS node", "1 AS above", "0 AS below").union(edges.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return not nodes.agg(F.max(F.expr("above > 1 OR above = 1 AND below = 1"))).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _distinct(both.join(dealt(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(dealt(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(hung.union(least))
