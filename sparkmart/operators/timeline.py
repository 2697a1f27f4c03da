"""Running values along long time lines, without one task per key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3600 * MICROS
DAY = 24 * HOUR


def running_values(
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    block: int = HOUR,
    before: bool = False,
) -> DataFrame:
    """``points`` with the columns ``sums`` and ``maxima`` replaced by their running sum and maximum per key.

    ``at`` is a time in microseconds, never NULL and unique per key. Each row counts itself, unless ``before`` is
    set. A time line is cut into blocks, which are worked on apart: what came before a block enters it as
    a row of its own. So a key that holds most of the rows is spread over many tasks.
    """
    placed = points.withColumn("__block", F.floor(F.col(at) / F.lit(block))).withColumn("__entry", F.lit(False))
    aggregates = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxima]
    blocks = placed.groupBy(*keys, "__block").agg(*aggregates)
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    entries = blocks.select(
        *keys,
        "__block",
        F.lit(True).alias("__entry"),
        *[F.sum(c).over(earlier).alias(c) for c in sums],
        *[F.max(c).over(earlier).alias(c) for c in maxima],
    )
    within = Window.partitionBy(*keys, "__block").orderBy(F.col("__entry").desc(), at)
    within = within.rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    running = {c: F.sum(c).over(within) for c in sums} | {c: F.max(c).over(within) for c in maxima}
    rows = placed.unionByName(entries, allowMissingColumns=True).withColumns(running)
    return rows.where(~F.col("__entry")).drop("__block", "__entry")
