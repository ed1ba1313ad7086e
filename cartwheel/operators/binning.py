"""Binning: exact quantile bins and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import exact_quantiles
from cartwheel.operators.relational import scalar


def quantile_edges(df: DataFrame, column: str, q: int) -> Column:
    """The inner edges (1/q ... (q-1)/q quantiles) of ``column`` as an array-valued scalar, exact,
    with linear interpolation at position (n - 1)·p."""
    names = [f"_edge{i}" for i in range(1, q)]
    found = exact_quantiles(df, [], column, [i / q for i in range(1, q)], names)
    return scalar(found, F.array(*names))


def right_closed_bin(value: str | Column, edges: Column) -> Column:
    """1 + number of edges strictly below ``value``: bins closed on the right; repeated edges
    leave a bin empty rather than failing. ``edges`` must be a column, not a subquery."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.size(F.filter(edges, lambda e: e < v)) + 1).cast("int")


def quantile_bins(df: DataFrame, column: str, q: int, out: str) -> DataFrame:
    """Add ``out``, the right-closed quantile bin (1..q) of ``column``."""
    edges = quantile_edges(df, column, q)
    return (df.withColumn("_edges", edges).withColumn(out, right_closed_bin(column, F.col("_edges")))
            .drop("_edges"))


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins between each group's min and max, last bin closed; empty bins kept.

    Output: ``*by, bin, lower, upper, n``. Group bounds come from one aggregation; every row is
    then binned with a join to that small per-group table, and the full bin grid per group is
    generated with ``sequence`` so that empty bins appear with n = 0.
    """
    by = list(by)
    v = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    bounds = v.groupBy(*by).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")) if by else \
        v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    if by:
        binned = v.join(bounds, by)
    else:
        binned = v.withColumn("lo", scalar(v, F.min("_v"))).withColumn("hi", scalar(v, F.max("_v")))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = binned.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin",
                      (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                      F.when(F.col("bin") == bins, F.col("hi"))
                      .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))
