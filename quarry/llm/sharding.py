"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to n - 1 in the order of their keys.  A keyed Feistel
network permutes those numbers; numbers that leave the range walk on along
their cycle until they are back in it.  Shard and slot of a row follow from its
permuted number alone, and ``row_at`` gives the row number that any slot holds,
so a reader can find or skip rows without an index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import mix
from quarry.staging import stage

ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A keyed bijection of the integers 0 to ``size`` - 1."""

    size: int
    seed: int = 0

    @property
    def half_bits(self) -> int:
        return max(1, (max(self.size - 1, 1).bit_length() + 1) // 2)

    def _round_keys(self) -> list[np.uint64]:
        base = np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return list(mix(base + np.uint64(self.seed % 2**64)))

    def _network(self, x: np.ndarray, backwards: bool) -> np.ndarray:
        half = np.uint64(self.half_bits)
        mask = np.uint64((1 << self.half_bits) - 1)
        left, right = x >> half, x & mask
        keys = self._round_keys()
        for key in reversed(keys) if backwards else keys:
            if backwards:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        return (left << half) | right

    def _walk(self, numbers: np.ndarray, backwards: bool) -> np.ndarray:
        out = self._network(np.asarray(numbers).astype(np.uint64), backwards)
        outside = np.flatnonzero(out >= self.size)
        while outside.size:
            out[outside] = self._network(out[outside], backwards)
            outside = outside[out[outside] >= self.size]
        return out.astype(np.int64)

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(numbers, backwards=False)

    def invert(self, places: np.ndarray) -> np.ndarray:
        """Which row number went to each place."""
        return self._walk(places, backwards=True)


def row_at(shard: int, slot: int, shards: int, rows: int, seed: int = 0) -> int:
    """The global row number held by a slot of a shard."""
    return int(Permutation(rows, seed).invert(np.array([slot * shards + shard]))[0])


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add gapless global row numbers from 0 in the order of ``order``.

    The rows are range-partitioned, sorted and staged once, each with its partition
    and its place there, so only one row count per partition has to be summed up.
    Rows equal in all of ``order`` share their numbers in any order; nulls come
    first.  Columns of ``df`` keep their names unless they equal ``name``.
    """
    packed = df.select(F.struct(*df.columns).alias("row"))
    keys = [F.col("row")[c] for c in order]
    # The id has the partition above its lowest 33 bits and the place within it in them.
    placed = packed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row", F.monotonically_increasing_id().alias("id"))
    staged = stage(placed, "numbered-rows").select(
        "row", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(F.lit(2**33 - 1)).alias("within")
    )
    counts = staged.groupBy("part").count()
    # One row per partition: a running total over them is small at any scale.
    bases = counts.select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("base")
    )
    return staged.join(F.broadcast(bases), "part").select(
        *[F.col("row")[c].alias(c) for c in df.columns if c != name], (F.col("base") + F.col("within")).alias(name)
    )


def assign_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Shard sizes differ by one row at most, and the slots of a shard run from 0
    without a gap.  The result depends on the rows, ``order``, ``shards`` and
    ``seed`` only, never on how the table is partitioned.  An empty table gives
    an empty result; repeated rows each get a slot of their own.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = number_rows(df, order)
    permutation = Permutation(numbered.count(), seed)

    @F.pandas_udf(T.LongType())
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.apply(numbers.to_numpy()))

    kept = [c for c in numbered.columns if c not in ("shard", "slot")]
    placed = numbered.select(F.struct(*kept).alias("row"), place("row_number").alias("place"))
    return placed.select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )
