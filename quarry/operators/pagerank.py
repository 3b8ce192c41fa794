"""Weighted PageRank by distributed power iteration.

rank(v) = (1 - d) / N + d * ( sum over edges u->v of rank(u) * w(u,v) / W(u)
                              + sum over nodes u without out-edges of rank(u) / N )

Each step joins the edge table (partitioned by source) with the current ranks
and sums contributions per target: one shuffle of at most one row per edge.
The only values that reach the driver each step are two scalars: the mass of
nodes without out-edges and the largest relative change.  Ranks are
checkpointed to the shared checkpoint folder every step, which keeps the plan
a plain file scan and lets a lost executor recompute from the last step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import shared_dir


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_steps: int = 300,
) -> DataFrame:
    """Ranks for a weighted edge list ``(src, dst, weight)``.

    Returns ``node, out_weight, rank``; ranks sum to 1.  Iterates until the
    largest relative change of any rank is below ``tol``; raises if that takes
    more than ``max_steps``.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    # The edge list feeds nodes, out-weights and links: compute it once.
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce(F.col("out_weight"), F.lit(0)).cast("bigint").alias("out_weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    if n == 0:
        nodes.unpersist()
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    links = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    ranks = nodes.select("node", "out_weight", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    dangling = 1.0 / n * nodes.filter(F.col("out_weight") == 0).count()
    teleport = (1.0 - damping) / n
    try:
        for _ in range(max_steps):
            contrib = (
                links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
                .withColumnRenamed("dst", "node")
            )
            spread = F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
            new = ranks.join(contrib, "node", "left").select(
                "node",
                "out_weight",
                (F.lit(teleport) + spread).alias("rank"),
                F.col("rank").alias("previous"),
            )
            # Each step reads the previous ranks twice, so an uncut plan would
            # double in size every step; a checkpoint makes it a file scan.
            new = new.checkpoint(eager=True)
            stats = new.agg(
                F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
                F.sum(F.when(F.col("out_weight") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
            ).first()
            ranks.unpersist()
            ranks = new
            dangling = float(stats["dangling"] or 0.0)
            if stats["change"] is not None and stats["change"] < tol:
                return ranks.select("node", "out_weight", "rank")
        raise RuntimeError(f"ranks still change by more than {tol} after {max_steps} steps")
    finally:
        links.unpersist()
        nodes.unpersist()
