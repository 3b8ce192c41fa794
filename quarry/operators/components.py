"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.staging import drop_staged, stage


def _lowest(links: DataFrame, key: str, other: str) -> DataFrame:
    """For each ``key``, the smallest node among itself and its ``other`` ends."""
    return links.groupBy(key).agg(F.least(F.min(other), F.first(key)).alias("low"))


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Return ``node, component`` for every node of ``links (a, b)``.

    Nodes may be numbers or texts; a component is named after its smallest
    node.  Each round first hangs the larger neighbours of every node below the
    smallest one it knows, then the smaller ones; both keep the components and
    flatten them to stars in a number of rounds that grows with the logarithm of
    their size.  Raises if links still change after ``most_rounds``.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stage(links.distinct(), "links"), None
    for _ in range(most_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both, "a", "b")
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = _lowest(large, "a", "b")
        small = large.join(low, "a").select(F.col("b").alias("x"), "low", "a")
        small = small.select(F.explode(F.array("x", "a")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        last, links = links, stage(small, "links")
        drop_staged(last)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            tops = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        before = state
    raise RuntimeError(f"components still change after {most_rounds} rounds")
