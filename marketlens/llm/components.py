"""Connected components of a distributed edge list, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _minimum_of(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges(a, b)`` that is not itself
    the smallest of its component.

    Alternates two star contractions: each node links its larger neighbours to its smallest one, then its smaller
    neighbours. Depth shrinks by a constant factor each round, so long chains take a logarithmic number of rounds.
    Minima combine before the shuffle, so a node with very many neighbours is no burden to one task. Every round is
    checkpointed to the session's shared checkpoint folder, which cuts the lineage and survives lost executors.
    Self-links, repeated and null edges are ignored; no edges give an empty table.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = _minimum_of(both).withColumn("low", F.least("a", "low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _minimum_of(edges)
        edges = (edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
