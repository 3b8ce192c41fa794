"""Gap-based sessions numbered from summaries of short time buckets.

A session of a key (a client address) starts at its first event and whenever
the gap to the previous event exceeds ``gap_seconds``.  A window over all events
of a key would sort a crawler's whole history in one task.

Time buckets here are never wider than the gap, so a session can only start at
the first event of a bucket, and all events of a key in one bucket share their
session.  Numbering therefore needs one row per key and bucket, with its first
and last event time; events only join the number of their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def time_bucket(ts: Column, gap_seconds: int = 1800, bucket_seconds: int = 300) -> Column:
    """Start of a time's bucket in microseconds; buckets are at most as wide as the gap."""
    width = max(1, min(bucket_seconds, gap_seconds) * _MICROS)
    return F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(width))


def number_sessions(spans: DataFrame, key: str, gap_seconds: int = 1800, session_col: str = "session_index") -> DataFrame:
    """``key, bucket`` and the 1-based number of the session that the bucket belongs to.

    ``spans`` has ``key, bucket, first, last``, with any number of rows per bucket.
    """
    by_key = Window.partitionBy(key).orderBy("bucket")
    previous = F.lag("last").over(by_key)
    starts = previous.isNull() | (F.unix_micros("first") - F.unix_micros(previous) > gap_seconds * _MICROS)
    return (
        spans.groupBy(key, "bucket")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", starts.cast("int"))
        .select(key, "bucket", F.sum("starts").over(by_key).cast("int").alias(session_col))
    )


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 300,
    session_col: str = "session_index",
) -> DataFrame:
    """Add a 1-based ``session_col`` numbering each key's sessions by start time.

    Rows with null key or time are dropped.  A gap of exactly ``gap_seconds``
    continues the session, and so do equal times.  ``bucket_seconds`` only
    sets the unit of parallel work, never the result.  ``df`` is read twice.
    """
    events = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        "__bucket", time_bucket(F.col(ts), gap_seconds, bucket_seconds)
    )
    spans = events.select(key, F.col("__bucket").alias("bucket"), F.col(ts).alias("first"), F.col(ts).alias("last"))
    numbers = number_sessions(spans, key, gap_seconds, session_col).withColumnRenamed("bucket", "__bucket")
    return events.join(numbers, [key, "__bucket"]).drop("__bucket")
