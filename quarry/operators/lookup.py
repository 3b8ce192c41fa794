"""Joins with a keyed table in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Join each of ``rows`` with its entry of ``table``, whose ``copies`` counts the rows of each entry.

    Fewer than ``share`` entries can have more than one in ``share`` of all rows.
    Those are sent to every task, so that no task gets all rows of one entry; the
    others meet their rows by key.  Both tables are read twice; keys are not null.
    """
    total = table.agg(F.sum("copies")).first()[0] or 0
    often = F.col("copies") * share > total
    frequent, rare = F.broadcast(table.where(often).drop("copies")), table.where(~often).drop("copies")
    others = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(rare, key))
