"""Nearest neighbours of points in a few dimensions, without comparing all pairs.

Space is cut into cells of about equal numbers of points.  Each point is first
compared with those of its own cell, which bounds how far its neighbours can be;
it then visits only the cells that come nearer than that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.staging import stage

CELL_POINTS = 1000
#: Points that cells are laid out by; of more than that, a random part about as large.
SAMPLE_POINTS = 500_000
FOUND = "id long, other long, distance double"


@dataclass
class Cells:
    """A tree of cuts; node ``i`` has the halves ``2 i + 1`` (below the cut) and ``2 i + 2``."""

    dimension: dict[int, int] = field(default_factory=dict)
    cut: dict[int, float] = field(default_factory=dict)

    @classmethod
    def lay_out(cls, sample: np.ndarray, per_cell: float) -> Cells:
        """Halve along the widest dimension until no cell has more than ``per_cell`` sampled points."""
        cells, parts = cls(), [(0, sample)]
        while parts:
            node, points = parts.pop()
            if len(points) <= max(per_cell, 1):
                continue
            widest = int(np.argmax(np.ptp(points, axis=0)))
            values = points[:, widest]
            middle = float(np.median(values))
            if not (values < middle).any():
                # The lowest value fills half the points: cut right above it.
                above = values[values > middle]
                if not above.size:
                    continue
                middle = float(above.min())
            cells.dimension[node], cells.cut[node] = widest, middle
            parts += [(2 * node + 1, points[values < middle]), (2 * node + 2, points[values >= middle])]
        return cells

    def home(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        at, parts = np.zeros(len(points), dtype=np.int64), [(0, np.arange(len(points)))]
        while parts:
            node, rows = parts.pop()
            at[rows] = node
            if node in self.cut and len(rows):
                below = points[rows, self.dimension[node]] < self.cut[node]
                parts += [(2 * node + 1, rows[below]), (2 * node + 2, rows[~below])]
        return at

    def visits(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell that comes nearer to some points than their ``reach``, with their positions."""
        start = np.arange(len(points)), np.zeros((len(points), points.shape[1]))
        parts = [(0, *start)]
        while parts:
            node, rows, gaps = parts.pop()
            near = (gaps**2).sum(axis=1) < reach[rows] ** 2
            rows, gaps = rows[near], gaps[near]
            if not len(rows):
                continue
            if node not in self.cut:
                yield node, rows
                continue
            along, beyond = self.dimension[node], points[rows, self.dimension[node]] - self.cut[node]
            for half, gap in ((2 * node + 1, np.maximum(beyond, 0)), (2 * node + 2, np.maximum(-beyond, 0))):
                further = gaps.copy()
                further[:, along] = np.maximum(further[:, along], gap)
                parts.append((half, rows, further))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(asking: pa.Table, cell: pa.Table, count: int) -> pa.Table:
    """The ``count`` points of a cell that are nearest to each asking point, those beyond its reach left out."""
    ids, others = asking.column("id").to_numpy(), cell.column("id").to_numpy()
    points, stored, reach = _matrix(asking.column("point")), _matrix(cell.column("point")), asking.column("reach").to_numpy()
    found = []
    step = max(1, 4_000_000 // max(1, stored.size))
    for start in range(0, len(ids) if len(others) else 0, step):
        rows = slice(start, start + step)
        distance = np.sqrt(((points[rows, None, :] - stored[None, :, :]) ** 2).sum(axis=2))
        best = np.argpartition(distance, min(count, len(others)) - 1, axis=1)[:, :count]
        chosen = np.take_along_axis(distance, best, axis=1)
        row, place = np.nonzero(chosen <= reach[rows, None])
        found.append((ids[rows][row], others[best[row, place]], chosen[row, place]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("id", "other", "distance"), columns, strict=True)))


def _in_cells(cells: Cells, slack: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Points with the cell they lie in or, once they have a reach, with each other cell to visit."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, reach = _matrix(batch.column("point")), batch.column("reach").to_numpy()
            home = cells.home(points)
            if np.isinf(reach).all():
                yield batch.append_column("cell", pa.array(home))
                continue
            for cell, rows in cells.visits(points, reach / slack):
                rows = rows[home[rows] != cell]
                if len(rows):
                    yield batch.take(pa.array(rows)).append_column("cell", pa.array(np.full(len(rows), cell, np.int64)))

    return place


def nearest_neighbours(points: DataFrame, count: int, slack: float = 1.1, cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``count`` nearest points to each point, itself included: ``id, other, distance``.

    ``points`` has a unique ``id`` and ``point``, an array of doubles of one length,
    all of them different.  Distances are exact; a point named may be up to
    ``slack`` times as far as the one an exhaustive search gives at its place.
    Points get fewer neighbours only if there are fewer points.
    """
    total = points.count()
    share = min(1.0, SAMPLE_POINTS / max(total, 1))
    sample = (points.sample(share, seed=5) if share < 1 else points).select("point").toPandas()["point"]
    layout = np.stack(sample.to_list()) if len(sample) else np.zeros((0, 1))
    cells = Cells.lay_out(layout, cell_points * len(layout) / max(total, 1))
    schema = "id long, point array<double>, reach double, cell long"
    unbounded = points.select("id", "point", F.lit(float("inf")).alias("reach"))
    homes = stage(unbounded.mapInArrow(_in_cells(cells, slack), schema), "cells")

    at_home = stage(homes.groupBy("cell").applyInArrow(lambda cell: nearest(cell, cell, count), FOUND), "near-points")
    # Where a cell has too few points, the search goes on everywhere.
    reach = at_home.groupBy("id").agg(F.when(F.count("*") == count, F.max("distance")).otherwise(1e150).alias("reach"))
    asking = points.select("id", "point").join(reach, "id").mapInArrow(_in_cells(cells, slack), schema)
    met = asking.groupBy("cell").cogroup(homes.groupBy("cell"))
    further = met.applyInArrow(lambda visitors, cell: nearest(visitors, cell, count), FOUND)
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return at_home.unionByName(further).withColumn("place", place).where(F.col("place") <= count).drop("place")
