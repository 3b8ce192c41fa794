"""Range bucketing of a numeric column into labelled half-open bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[str, float | None, float | None]


def bucketize(value: Column, bands: Sequence[Band]) -> Column:
    """Label of the first band with ``lower <= value < upper`` (a None bound is open).

    A null value, or one no band covers, gives null.
    """
    expr = None
    for label, lower, upper in bands:
        cond = value.isNotNull()
        if lower is not None:
            cond = cond & (value >= F.lit(lower))
        if upper is not None:
            cond = cond & (value < F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
