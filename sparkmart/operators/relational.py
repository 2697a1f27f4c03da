"""Relational steps: filters, aggregates, the merge join, sorts and positional drops.

Two NULL regimes meet in the jobs. pandas-style group sums drop groups whose key is
missing and sum an all-missing group to 0; SQL-style aggregates keep a NULL key as a
group of its own. Both are offered and each job states which one it follows.
Aggregates rely on Spark's partial (map-side) aggregation, so a key holding a large
share of the rows is combined inside every map task before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import col


# ---------------------------------------------------------------- filters

def filter_threshold(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows whose value is at least ``bound``; NULL fails."""
    return df.where(col(column) >= F.lit(bound))


def filter_any_of(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value equals one of ``values`` exactly (case and spaces count)."""
    return df.where(col(column).isin(list(values)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is not NULL; empty strings pass."""
    return df.where(col(column).isNotNull())


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle``, case-sensitively; NULL fails."""
    return df.where(col(column).contains(needle))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is present (run after missing tokens became NULL)."""
    return df.where(col(column).isNotNull())


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column; empty strings are values."""
    if not df.columns:
        return df
    cond = None
    for name in df.columns:
        c = col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Reduce exact duplicate rows to one (partially aggregated before the shuffle)."""
    return df.dropDuplicates()


# ---------------------------------------------------------------- aggregates

def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str | None = None,
    null_keys: str = "drop",
    empty_sum: str = "zero",
) -> DataFrame:
    """Sum ``value`` per key.

    ``null_keys='drop'`` removes rows with a NULL in any key (pandas) and ``'keep'``
    makes NULL a group (SQL). ``empty_sum='zero'`` sums an all-NULL group to 0 (pandas)
    and ``'null'`` leaves it NULL (SQL).
    """
    src = df
    if null_keys == "drop":
        cond = None
        for k in keys:
            c = col(k).isNotNull()
            cond = c if cond is None else cond & c
        if cond is not None:
            src = src.where(cond)
    total = F.sum(col(value))
    if empty_sum == "zero":
        total = F.coalesce(total, F.lit(0).cast(df.schema[value].dataType))
    return src.groupBy(*[col(k).alias(k) for k in keys]).agg(total.alias(out or value))


def group_count_non_null(
    df: DataFrame,
    key: str,
    value: str,
    out: str = "count",
    key_out: str | None = None,
    key_after: Column | None = None,
) -> DataFrame:
    """Count non-NULL ``value`` per raw ``key`` (NULL is a group).

    ``key_after`` rewrites the key after grouping, e.g. ``upper``; rows then keep one
    output row per raw key even where the rewritten keys coincide.
    """
    grouped = df.groupBy(col(key).alias("__key")).agg(F.count(col(value)).alias(out))
    key_col = F.col("__key") if key_after is None else key_after
    return grouped.select(key_col.alias(key_out or key), F.col(out))


def row_count(df: DataFrame, out: str = "total_rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


# ---------------------------------------------------------------- joins

def full_outer_merge(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    key_out: str,
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Full outer equi-join that keeps both unmatched sides and merges the key.

    The output key is the left key, else the right key. NULL keys match nothing, so a
    NULL key on either side survives as its own row. Columns named in ``defaults``
    are filled where the row has no partner. The other columns of both sides follow.
    """
    l_cols = [c for c in left.columns if c != left_key]
    r_cols = [c for c in right.columns if c != right_key]
    lk = left.select(col(left_key).alias("__lk"), *[col(c) for c in l_cols])
    rk = right.select(col(right_key).alias("__rk"), *[col(c) for c in r_cols])
    joined = lk.join(rk, F.col("__lk") == F.col("__rk"), "full_outer")
    defaults = defaults or {}
    out = [F.coalesce(F.col("__lk"), F.col("__rk")).alias(key_out)]
    for c in l_cols + r_cols:
        expr = col(c)
        if c in defaults:
            expr = F.coalesce(expr, F.lit(defaults[c]))
        out.append(expr.alias(c))
    return joined.select(*out)


# ---------------------------------------------------------------- latest per key

def latest_per_key(
    df: DataFrame, key: str, order: Sequence[Column]
) -> DataFrame:
    """One row per ``key``: the first row by ``order`` (which must end in a unique column).

    Spark plans ``row_number() == 1`` as a group limit that also runs before the
    shuffle, so each map task forwards at most one row per key: a key holding a large
    share of the rows does not pile up in one task.
    """
    w = Window.partitionBy(col(key)).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn")


# ---------------------------------------------------------------- sorts and positions

def sort_desc_nulls_last(df: DataFrame, value: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Highest value first, NULL last; ties broken by the given columns ascending."""
    return df.orderBy(col(value).desc_nulls_last(), *[col(t).asc_nulls_last() for t in tie_breakers])


def sort_desc_nulls_first(df: DataFrame, value: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Highest value first with NULL before it, as the source databases sort descending."""
    return df.orderBy(col(value).desc_nulls_first(), *[col(t).asc_nulls_last() for t in tie_breakers])


def sort_asc_nulls_last(df: DataFrame, key: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Lowest key first, NULL last, as the source databases sort ascending."""
    return df.orderBy(col(key).asc_nulls_last(), *[col(t).asc_nulls_last() for t in tie_breakers])


def drop_last_rows(df: DataFrame, order_column: str, n: int) -> DataFrame:
    """Remove the ``n`` rows with the highest ``order_column``; ``n`` or fewer rows leave nothing.

    The ordering column must be unique. The top ``n`` keys are found with a bounded
    top-k (each task keeps at most ``n`` rows) and removed with a left-anti join
    against that ``n``-row list, which is broadcast: its size is bounded by ``n``.
    The table itself is never moved into one partition.
    """
    if n <= 0:
        return df
    last = df.select(col(order_column).alias("__k")).orderBy(F.col("__k").desc_nulls_first()).limit(n)
    return df.join(F.broadcast(last), col(order_column).eqNullSafe(F.col("__k")), "left_anti")


def explode_range(
    df: DataFrame,
    lo: Column,
    hi: Column,
    out: str,
    block: int = 4096,
) -> DataFrame:
    """One row per integer in ``[lo, hi]`` for every input row (none when ``hi < lo``).

    Long ranges are cut into blocks of ``block`` integers first and the blocks are
    spread over the cluster before they are filled in, so no single row expands into
    an unbounded array inside one task.
    """
    base = df.withColumn("__lo", lo.cast("bigint")).withColumn("__hi", hi.cast("bigint"))
    base = base.where(F.col("__hi") >= F.col("__lo"))
    cut = base.withColumn(
        "__b",
        F.explode(
            F.sequence(
                F.floor(F.col("__lo") / F.lit(block)).cast("bigint"),
                F.floor(F.col("__hi") / F.lit(block)).cast("bigint"),
            )
        ),
    )
    blocks = cut.repartition(*[col(c) for c in cut.columns])
    start = F.greatest(F.col("__lo"), F.col("__b") * F.lit(block))
    stop = F.least(F.col("__hi"), F.col("__b") * F.lit(block) + F.lit(block - 1))
    filled = blocks.withColumn(out, F.explode(F.sequence(start, stop)))
    return filled.drop("__lo", "__hi", "__b")
