"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.workspace import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it, then each node's smaller ones.

    Both steps keep components as they are and shorten paths, so that each
    component ends as a star around its smallest node.
    """
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with an edge.

    edges has two columns of numbers in any order.  Repeated edges and loops do
    no harm.  The number of passes grows with the logarithm of the longest path.
    """
    one, other = edges.columns
    edges = edges.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).where("high != low").distinct()
    before = None
    while True:
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
        edges = _stars(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
