"""Positions, running sums and quantiles of large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.relational import scalar


def position_in_group(df: DataFrame, group: Sequence[str], hash_col: str, tiebreak: str,
                      out: str = "position", bucket_bits: int = 12) -> DataFrame:
    """0-based position of each row within ``group`` in (``hash_col``, ``tiebreak``) order.

    ``hash_col`` must be a uniformly spread non-negative 32-bit integer. Its top bits cut each
    group into 2^``bucket_bits`` ordered buckets; rows are numbered inside (group, bucket) and
    offset by the sizes of the earlier buckets, which come from a small per-bucket count table.
    A group holding most of the rows is therefore numbered by many tasks in parallel.
    """
    group = list(group)
    b = F.shiftright(F.col(hash_col), 32 - bucket_bits).alias("_bucket")
    tagged = df.withColumn("_bucket", b)
    sizes = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    inner = Window.partitionBy(*group, "_bucket").orderBy(F.col(hash_col), F.col(tiebreak))
    offsets = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in (*group, "_bucket")], "_offset")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*group, "_bucket")]  # nulls are a group too
    return (tagged.join(offsets, same).drop(*[f"_of_{c}" for c in (*group, "_bucket")])
            .withColumn(out, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
            .drop("_bucket", "_offset"))


RANGES = 256  # ordered ranges that each group is cut into


def sums_before(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Each row with ``<value>_before``: the sum of ``value`` over its group's rows with a smaller ``order``.

    ``order`` must differ within a group and not be null. Approximate quantiles over all groups cut
    it into ranges. Sums of whole ranges give every range its start, and only rows of one range are
    ordered together, so neither a large group nor crowded values end up in one task.
    """
    by, shares = list(by), [i / RANGES for i in range(1, RANGES)]
    cuts = sorted(set(df.agg(F.percentile_approx(order, shares, 20 * RANGES)).first()[0] or []))
    where = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(order))) if cuts else F.lit(0)
    ranged = df.withColumn("_range", where)
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_of_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(c).alias(f"_in_{c}") for c in (*by, "_range")],
                           *[F.coalesce(F.sum(f"_of_{v}").over(earlier), F.lit(0)).alias(f"_of_{v}") for v in values])
    same = [F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in (*by, "_range")]  # nulls are a group too
    inside = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(starts, same).select(*df.columns, *[
        (F.col(f"_of_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"{v}_before") for v in values])


def exact_quantiles(df: DataFrame, by: Sequence[str], column: str, shares: Sequence[float], out: Sequence[str]) -> DataFrame:
    """Exact quantiles of a column per group, between neighbours by linear interpolation; nulls are left out.

    Rows are first counted per distinct value. A quantile is then the value, or two, whose running
    count covers its position, so no task holds the values of a group.
    """
    by = list(by)
    counted = (df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).cast("double").alias("_value"))
               .agg(F.count(F.lit(1)).alias("_n")))
    placed = sums_before(counted, by, "_value", ["_n"])
    if by:
        sizes = counted.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(F.sum("_n").alias("_size"))
        placed = placed.join(sizes, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by])
    else:
        placed = placed.withColumn("_size", scalar(counted, F.sum("_n")))

    def at(position):
        return F.max(F.when((F.col("_n_before") <= position) & (position < F.col("_n_before") + F.col("_n")), F.col("_value")))

    quantiles = []
    for share, name in zip(shares, out):
        position = F.lit(float(share)) * (F.col("_size") - 1)
        low, part = at(F.floor(position)), F.max(position - F.floor(position))
        quantiles.append((low + (at(F.ceil(position)) - low) * part).alias(name))
    return placed.groupBy(*by).agg(*quantiles)


def with_quantiles(groups: DataFrame, df: DataFrame, by: Sequence[str], column: str, shares: Sequence[float],
                   out: Sequence[str]) -> DataFrame:
    """``groups``, one row per group of ``df``, with the exact quantiles of ``column`` beside them."""
    found = exact_quantiles(df, by, column, shares, out).withColumnsRenamed({c: f"_for_{c}" for c in by})
    return (groups.join(found, [F.col(c).eqNullSafe(F.col(f"_for_{c}")) for c in by], "left")
            .drop(*[f"_for_{c}" for c in by]))
