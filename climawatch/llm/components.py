"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climawatch import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is connected with.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeated edges and loops do
    not matter. Returns ``node`` and ``root`` for every node but the roots themselves.

    Alternates two steps until nothing changes: each node links its larger neighbours to
    the smallest it knows, then its smaller ones. Every step is a grouped minimum and a
    join, so no node's neighbours are ever gathered, and the number of rounds grows with
    the logarithm of a component's size. Each round is written to the checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = workspace.materialize(edges.filter("a > b").distinct())
    state = _state(edges)
    while True:
        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
        lowest = near.select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        hung = edges.join(lowest, "b").select("a", F.col("low").alias("b")).distinct()
        parents = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(parents, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = workspace.materialize(parents.withColumnRenamed("low", "b").union(moved).distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 24"))).first())
