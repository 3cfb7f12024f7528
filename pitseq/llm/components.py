"""Connected components of a graph given as an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge to another.

    ``edges`` has two columns of 64-bit node ids, in any direction, repeats and
    loops allowed. Returns ``node, root`` for each node whose root is another
    node; a node missing from the result is its own root.

    Each round hangs the larger neighbours of a node under its smallest
    neighbour, then the smaller ones. Only minima are gathered for a node, so
    a node with very many neighbours is pre-aggregated like any other, and
    joins on it can be split. The edge table never grows, and rounds grow with
    the logarithm of the longest chain.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges, before = written(edges, "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        hung = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "component-edges")
