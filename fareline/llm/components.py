"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``edges`` (longs ``a, b``): the smallest node it reaches.

    Alternates two steps until only stars are left: each node links its larger
    neighbours to the smallest one, then its smaller neighbours.  The graph turns into
    stars after a few rounds, however long its chains are.  Every round is
    written to the shared folder, so plans stay short and lost executors cost
    only their tasks.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while _unfinished(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        edges = saved(smaller.where("a <> b").distinct(), "edges")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or one smaller and one larger."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    joined = ends.groupBy("node").agg(F.sum("low").alias("low"), F.max("high").alias("high"))
    return not joined.where("low + high > 1").isEmpty()
