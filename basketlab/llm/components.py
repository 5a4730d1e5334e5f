"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.runtime import saved_table


def _linked(edges: DataFrame) -> DataFrame:
    """Each edge once, as ``high > low``."""
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return edges.where("a <> b").select(high, low).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours of each node to the smallest among them and itself.

    First only the larger neighbours move, seen from either end of an edge, then
    the smaller ones.  Neither step joins or splits a component.
    """
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    edges = saved_table(_linked(larger), "component-edges")
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    smaller = edges.join(smallest, "high").select(F.col("low").alias("a"), F.col("smallest").alias("b"))
    return saved_table(_linked(smaller.union(smallest)), "component-edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, component``.

    ``edges`` has two columns of node ids, in any direction; repeated edges and
    those from a node to itself add nothing, and edges with a null are left out.
    Nodes that are their own smallest are not listed.  The rounds needed grow
    with the logarithm of the longest path.
    """
    edges = saved_table(_linked(edges.toDF("a", "b")), "component-edges")
    state = None
    while True:
        # The same edges as in the round before: every node points at its smallest.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        edges = _to_smallest(edges)
