"""Where the test tables are, and comparison of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    """Folder of one table set: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_DIR, name)


def normalize(value):
    """Comparable form of a cell: UTC-naive timestamps, rounded floats."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in records]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if ordered:
        assert a == e
        return
    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())[:5]
    only_e = list((ce - ca).elements())[:5]
    assert not only_a and not only_e, f"only actual: {only_a}\nonly expected: {only_e}"
