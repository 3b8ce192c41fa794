"""Counting, ranking and top-k operators.

Every grouped count is a hash aggregate with a map-side partial step, so a
hot key (one crawler sending a tenth of all requests) is pre-counted in each
task before the shuffle.  Top-k is written as ``orderBy(...).limit(k)``,
which plans as ``TakeOrderedAndProject``: each task keeps its own k best rows
and no global sort happens.  Top-k within groups filters ``row_number() <= k``,
which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
each group ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key: ColumnLike, name: str = "count") -> DataFrame:
    """Rows per value of ``key`` (null is a group), most frequent first, ties by key
    ascending with null first."""
    k = _col(key)
    counted = df.groupBy(k).agg(F.count(F.lit(1)).alias(name))
    key_name = counted.columns[0]
    return counted.orderBy(F.col(name).desc(), F.col(key_name).asc_nulls_first())


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def top_groups(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    aggs: Sequence[Column],
    order: Sequence[Column],
    k: int,
) -> DataFrame:
    """Aggregate by ``keys`` then keep the ``k`` best groups under ``order``."""
    grouped = df.groupBy(*[_col(c) for c in keys]).agg(*aggs)
    return top_rows(grouped, order, k)


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[ColumnLike],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the ``k`` best rows of each partition group with their 1-based rank."""
    w = Window.partitionBy(*[_col(c) for c in partition]).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def one_row_per_group(df: DataFrame, partition: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """The best row of each group under ``order``."""
    return top_k_per_group(df, partition, order, 1, "__rank").drop("__rank")
