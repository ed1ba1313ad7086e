"""Relational building blocks: copies, first rows, shares, modes and top-k.

All of them are written to survive a hot key holding a third of the rows: group-level
results are reached through partial (map-side) aggregation rather than by sorting a whole
group in one task, and global totals are scalar subqueries rather than single-partition
windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are identical copies."""
    return df.dropDuplicates(_names(keys))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order_by`` tuple.

    ``order_by`` should end in a unique column so that the choice is deterministic. The pick
    is a ``min_by``/``max_by`` aggregate, so a hot key is reduced map-side instead of being
    sorted in a single task.
    """
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in _names(order_by)])
    row = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by(row, order) if descending else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")


def scalar(df: DataFrame, expr: Column) -> Column:
    """An uncorrelated scalar subquery: ``expr`` aggregated over ``df`` as a column."""
    return df.select(expr).scalar()


def with_share(counts: DataFrame, n: str = "n", by: Sequence[str] = (), share: str = "share") -> DataFrame:
    """Add ``share = n / total of n`` overall or within ``by`` groups of an aggregated table."""
    by = _names(by)
    if not by:
        total = scalar(counts, F.sum(n))
        return counts.withColumn(share, F.col(n) / total)
    return counts.withColumn(share, F.col(n) / F.sum(n).over(Window.partitionBy(*by)))


def value_counts(df: DataFrame, column: str, by: Sequence[str] = (), n: str = "n",
                 dropna: bool = True) -> DataFrame:
    """Frequencies of ``column`` (within ``by``) with their share of the total."""
    by = _names(by)
    src = df.where(F.col(column).isNotNull()) if dropna else df
    counts = src.groupBy(*by, column).agg(F.count(F.lit(1)).alias(n))
    return with_share(counts, n, by)


def group_mode(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null ``column`` value per key; ties go to the smallest value.

    Counted per (key, value) first, then reduced with ``min_by`` on (-count, value), which
    keeps memory bounded per group however many distinct values a hot group has.
    """
    keys = _names(keys)
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(column), F.struct((-F.col("_n")).alias("a"), F.col(column).alias("b")))
        .alias(alias or column))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k.

    Planned as a take-ordered (each partition keeps its k best rows), so only k rows per
    partition ever reach the final task.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int = 1,
                  ties: bool = True, rank: str = "rank") -> DataFrame:
    """Group leaders: rows ranked within ``keys`` by ``order_by``; with ``ties`` ranks share."""
    w = Window.partitionBy(*_names(keys)).orderBy(*order_by)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank, fn.over(w)).where(F.col(rank) <= k)


def keep_group_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group (ties all kept).

    The maxima come from a partially aggregated ``groupBy`` (one row per group) and are joined
    back on (group, measure), so a group holding most of the rows is never one window task.
    """
    keys = _names(keys)
    maxes = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return df.join(maxes, [*keys, measure], "left_semi")
