"""Compare the members of candidate groups in blocks, and reduce the links found to one row per member."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlaps(runs: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many distinct shingles each two of ``n`` texts share, as a matrix."""
    shared = np.zeros((n, n), np.float32)
    order = np.lexsort((owners, runs))
    runs, owners = runs[order], owners[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    runs, owners = runs[fresh], owners[fresh]
    sizes = np.bincount(owners, minlength=n)
    starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.zeros(0, int)
    counts = np.diff(np.append(starts, len(runs)))
    column = np.repeat(np.cumsum(counts > 1) - 1, counts)
    kept = np.repeat(counts > 1, counts)
    owners, column = owners[kept], column[kept]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [first, first + 4096]))
        grid = np.zeros((n, 4096), np.float32)
        grid[owners[here], column[here] - first] = 1
        shared += grid @ grid.T
    np.fill_diagonal(shared, sizes)
    return shared


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links reach."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def in_blocks(groups: DataFrame, size: int) -> DataFrame:
    """``groups`` (node, component) with ``blocks``, how many its component is split into, and its own ``block``."""
    counted = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return groups.join(counted, "component").withColumn("block", own)


def block_pairs(members: DataFrame) -> DataFrame:
    """Members once for each pair of blocks (low, high) that theirs belongs to, so that all pairs of members meet."""
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = members.select("*", others)
    return rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
