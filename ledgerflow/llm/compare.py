"""Comparing all sets of a group with each other at once, in groups that are cut to a bounded size first."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members that a matrix holds at a time.
COLUMNS = 1 << 13


def common_members(sets: list[np.ndarray], weights: list[np.ndarray] | None = None) -> np.ndarray:
    """How many members each two sets share, or how much those weigh, by matrix products.

    A member weighs the same in all sets.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first, column, counts = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    shared = counts > 1
    weight = None if weights is None else np.concatenate(weights)[first[shared]]
    kept = shared[column]
    row, column = row[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64 if weights is None else np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32 if weights is None else np.float64)
        held[row[low:high], column[low:high] - start] = 1
        if weights is None:
            common += (held @ held.T).astype(np.int64)
        else:
            part = weight[start:start + COLUMNS]
            common += (held[:, :len(part)] * part) @ held[:, :len(part)].T
    return common


def leaders(links: np.ndarray) -> np.ndarray:
    """For each member of a group the first one that it is connected to, from a symmetric matrix of links."""
    leader = np.full(len(links), -1)
    for k in range(len(links)):
        if leader[k] < 0:
            reached = new = np.arange(len(links)) == k
            while new.any():
                new = links[new].any(axis=0) & ~reached
                reached = reached | new
            leader[reached] = k
    return leader


def block_pairs(groups: DataFrame, part: Column, size: Column, most: int) -> DataFrame:
    """``(part, node)`` for groups of which a task can hold ``most``: large ones as all pairs of their blocks.

    ``size`` is the size of a row's whole group; every two members of a group meet in at least one part.
    """
    count = F.when(size <= most, 1).otherwise(F.ceil(2 * size / most)).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit("block")), count).cast("int")
    pair = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.xxhash64(part, F.least(k, own), F.greatest(k, own)))
    return groups.select(F.explode(pair).alias("part"), "node")
