"""Heavy hitters in one pass with bounded memory, by Spark's frequent-items sketch.

Each task keeps one small sketch, so nothing but sketches is shuffled, whatever
the number of distinct keys, and a hot key costs one counter per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitter_report(values: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``key, est_hits`` for keys whose share of non-null ``column`` values may reach ``support``.

    With n non-null values: every key with count >= support * n is returned;
    no key with count < (support - error) * n is returned; each estimate is at
    most error * n above the true count, never below it.
    """
    most = math.ceil(1 / (support - error))
    # A sketch that tracks m items overestimates by at most 3.5 n / m.
    tracked = max(most, math.ceil(4 / error))
    keys = values.select(F.col(column).cast("string").alias("key")).where("key IS NOT NULL")
    sketch = keys.agg(F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = sketch.select("n", F.inline("top").alias("key", "hits"))
    return (
        found.where(F.col("hits") >= F.lit(support) * F.col("n"))
        .select("key", F.col("hits").cast("bigint").alias("est_hits"))
        .orderBy(F.col("est_hits").desc(), F.col("key").asc())
    )
