"""How much a cache in front of the site would save, for caches of several sizes.

A cache keeps the pages requested most recently, so a request is a hit if fewer
than its size different others were requested since the last time.  Requests are
cut into blocks in order of time.  What a block finds in the cache are the latest
pages of the blocks before it, no more than the largest cache holds; with those
ahead of its own requests, each block is counted on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import logline
from quarry.operators.numbering import number_rows
from quarry.operators.ranking import top_k_per_group
from quarry.operators.recency import reuse_distances
from quarry.sources.tables import read_access_log
from quarry.staging import drop_staged, stage

CACHE_SIZES = (10, 100, 1000, 10_000)
#: Requests that one task counts at a time; many times the largest cache, or what blocks pass on outweighs them.
BLOCK_REQUESTS = 500_000


def cacheable_requests(lines: DataFrame) -> DataFrame:
    """Pages that were served: ``timestamp, log_file, line_no, url, bytes``, every line once as it first arrived."""
    served = F.struct("timestamp", "method", "status", "url", "bytes")
    parsed = logline.parse_lines(lines, keep=("log_file", "line_no", "arrived_at"))
    first = parsed.groupBy("log_file", "line_no").agg(F.min_by(served, "arrived_at").alias("line"))
    requests = first.select("log_file", "line_no", "line.*").where("method = 'GET' AND status = 200")
    requests = requests.where("url IS NOT NULL AND timestamp IS NOT NULL")
    return requests.select("timestamp", "log_file", "line_no", "url", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def _latest(uses: DataFrame, count: int) -> DataFrame:
    """The pages used last in each block, ``count`` at most, with the position of that use."""
    last = uses.groupBy("block", "url").agg(F.max("position").alias("position"))
    return top_k_per_group(last, ["block"], [F.desc("position")], count).select("block", "url", "position")


def latest_pages(requests: DataFrame, count: int) -> DataFrame:
    """For each block the ``count`` pages used last up to its end, in it or in any before.

    Every step doubles the number of blocks looked back on, and they end as soon as
    no block lacks pages, mostly at once.
    """
    blocks = (requests.agg(F.max("block")).first()[0] or 0) + 1
    held, reach = stage(_latest(requests, count), "latest-pages"), 1
    while reach < blocks:
        filled = held.where(F.col("block") >= reach).groupBy("block").count()
        if filled.where(F.col("count") < count).isEmpty():
            break
        earlier = held.withColumn("block", F.col("block") + reach).where(F.col("block") < blocks)
        last, held = held, stage(_latest(held.unionByName(earlier), count), "latest-pages")
        drop_staged(last)
        reach *= 2
    return held


def cache_savings(lines: DataFrame, sizes: Sequence[int] = CACHE_SIZES, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """Hits and bytes saved by caches of some sizes, and by one without limit (null ``cache_size``)."""
    spark, largest = lines.sparkSession, max(sizes)
    numbered = number_rows(cacheable_requests(lines), ["timestamp", "log_file", "line_no"], "cacheable-requests")
    block = F.floor((F.col("position") - 1) / block_requests).alias("block")
    requests = numbered.select(block, "url", "position", "bytes")

    def count_hits(uses: pd.DataFrame) -> pd.DataFrame:
        uses = uses.sort_values("position")
        distance = reuse_distances(pd.factorize(uses["url"])[0])
        again = uses["requested"].to_numpy() & (distance >= 0)
        hits = [again & (distance < size) for size in sizes]
        saved = [int(uses["bytes"].to_numpy()[hit].sum()) for hit in hits]
        return pd.DataFrame({"cache_size": list(sizes), "hits": [int(hit.sum()) for hit in hits], "saved_bytes": saved})

    before = latest_pages(requests, largest).select(
        (F.col("block") + 1).alias("block"), "url", "position", F.lit(0).cast("long").alias("bytes"), F.lit(False).alias("requested")
    )
    uses = requests.withColumn("requested", F.lit(True)).unionByName(before)
    counted = uses.groupBy("block").applyInPandas(count_hits, "cache_size long, hits long, saved_bytes long")
    counted = counted.groupBy("cache_size").agg(F.sum("hits").alias("hits"), F.sum("saved_bytes").alias("saved_bytes"))

    pages = requests.groupBy("url").agg(
        F.count("*").alias("requests"), F.sum("bytes").alias("bytes"), F.min_by("bytes", "position").alias("first_bytes")
    )
    total, again, saved = pages.agg(
        F.sum("requests"), F.sum(F.col("requests") - 1), F.sum(F.col("bytes") - F.col("first_bytes"))
    ).first()
    rows = spark.createDataFrame([(size,) for size in sizes], "cache_size long").join(counted, "cache_size", "left")
    rows = rows.unionByName(spark.createDataFrame([(None, again, saved)], "cache_size long, hits long, saved_bytes long"))
    hits = F.coalesce("hits", F.lit(0))
    return rows.select(
        "cache_size", F.lit(total or 0).cast("long").alias("requests"), hits.alias("hits"),
        F.try_divide(hits, F.lit(total or 0)).alias("hit_share"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"),
    )


def log_cache_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How large a cache in front of the site should be: requests and bytes saved by size."""
    return cache_savings(read_access_log(spark, root))
