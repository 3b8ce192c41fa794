"""How many different items lie between two uses of the same one."""

from __future__ import annotations

import numpy as np


def earlier_smaller(values: np.ndarray) -> np.ndarray:
    """For each value how many of those before it are smaller; equal values count as smaller.

    Two places first differ in one bit.  For every bit, the places that agree in all
    higher ones stand together in order of value, and each place with the bit set
    counts those without it that come before.
    """
    by_value = np.argsort(values, kind="stable")
    count = np.zeros(len(values), dtype=np.int64)
    for bit in range(max(len(values) - 1, 0).bit_length()):
        place = by_value[np.argsort(by_value >> (bit + 1), kind="stable")]
        later = (place >> bit) & 1 == 1
        # All groups ahead are complete, with half of their places on the early side.
        ahead = (place >> (bit + 1)) << bit
        count[place[later]] += (np.cumsum(~later) - ahead)[later]
    return count


def reuse_distances(items: np.ndarray) -> np.ndarray:
    """For each use of an item the number of other items used since its last use; -1 for a first use."""
    order = np.argsort(items, kind="stable")
    again = items[order[1:]] == items[order[:-1]]
    # Places count from 1 here, and 0 stands for no use before.
    last = np.zeros(len(items), dtype=np.int64)
    last[order[1:][again]] = order[:-1][again] + 1
    # A use since then is the first of its item if that item's last use lies further back.
    return np.where(last > 0, earlier_smaller(last) - last, -1)
