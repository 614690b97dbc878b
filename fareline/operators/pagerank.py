"""PageRank over a weighted directed edge table, as DataFrame iterations.

Each step joins the rank table with the edge table (weights already
divided by the source's out-weight), sums contributions per target, and
spreads the rank of nodes without outgoing edges evenly over all nodes.

Every step's ranks are written to a folder under the shared checkpoint
folder and read back by the next step, so each step's plan is one scan,
one join and one aggregate deep, whatever the step count, and a lost
executor costs at most the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import table_path, work_path

# Largest node count whose rank table is broadcast to the edge scan.
MAX_BROADCAST_NODES = 5_000_000
# Rank rows per stored file between steps.
ROWS_PER_FILE = 2_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Stationary PageRank of the graph ``edges(src, dst, weight)``.

    Nodes are every id occurring as src or dst; ranks sum to 1.  Iterates
    until the L1 change over a step is below ``tol`` (tested every
    ``check_every`` steps) or ``max_iter`` steps.

    The edge table carries a zero-weight self edge per node, so a step's
    aggregate also brings every node's previous rank and no-out-edge flag
    along and the rank table is read once.  The rank held by nodes without
    outgoing edges enters each step as a scalar subquery over the previous
    step, so a step is one action.
    """
    spark = edges.sparkSession
    work = work_path(spark, "pagerank")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    links = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p"), F.lit(0.0).alias("own")
    )
    selves = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(1.0).alias("own")
    )
    links.unionByName(selves).write.mode("overwrite").parquet(table_path(work, "edges"))
    norm = spark.read.parquet(table_path(work, "edges"))
    nodes.write.mode("overwrite").parquet(table_path(work, "nodes"))
    n = spark.read.parquet(table_path(work, "nodes")).count()
    if not n:
        return spark.createDataFrame([], "node int, rank double")
    path = table_path(work, "ranks-0")
    spark.read.parquet(table_path(work, "nodes")).select(
        "node", "dangling", F.lit(1.0 / n).alias("rank")
    ).write.mode("overwrite").parquet(path)
    files = max(1, -(-n // ROWS_PER_FILE))
    for step in range(1, max_iter + 1):
        ranks = spark.read.parquet(path)
        # Rank held by nodes without outgoing edges, as a scalar subquery
        # evaluated within this step's job.
        held = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * held
        if n <= MAX_BROADCAST_NODES:
            # One row per node, counted above.
            ranks = F.broadcast(ranks)
        path = table_path(work, f"ranks-{step}")
        (
            ranks.join(norm, ranks["node"] == norm["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("rank") * F.col("p")).alias("c"),
                F.sum(F.col("rank") * F.col("own")).alias("old"),
                F.max(F.when(F.col("own") > 0, F.col("dangling"))).alias("dangling"),
            )
            .select("node", "dangling", (base + F.lit(damping) * F.col("c")).alias("rank"), "old")
            .coalesce(files)
            .write.mode("overwrite")
            .parquet(path)
        )
        if step % check_every == 0:
            delta = spark.read.parquet(path).agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} steps")
    return spark.read.parquet(path).select("node", "rank")


__all__ = ["pagerank"]
