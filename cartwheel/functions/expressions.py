"""Scalar column expressions: bands, calendar parts, elapsed time, money and hashing.

Everything here builds native Catalyst expressions, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
DAY_US = 86_400 * SECOND_US
# Average Gregorian year and month in days, as used for ages and account lengths.
YEAR_DAYS = 365.2425
MONTH_DAYS = 30.436875


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_us(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed seconds, fractions kept."""
    return elapsed_us(start, end) / F.lit(float(SECOND_US))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed, floored on exact time: 23 hours is 0 and minus one hour is -1."""
    return F.floor(elapsed_us(start, end) / F.lit(float(DAY_US))).cast("long")


def floor_date_units(start: str | Column, end: str | Column, unit_days: float) -> Column:
    """Whole average-length units (years, months) between two dates, floored."""
    return F.floor(F.datediff(col(end), col(start)) / F.lit(unit_days)).cast("int")


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def part_of_day(hour: str | Column) -> Column:
    """[5,12) morning, [12,17) afternoon, [17,21) evening, otherwise night."""
    h = col(hour)
    return (F.when((h >= 5) & (h < 12), "morning")
            .when((h >= 12) & (h < 17), "afternoon")
            .when((h >= 17) & (h < 21), "evening")
            .otherwise("night"))


def band(value: str | Column, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Searched CASE: the first matching (predicate, label) wins; nulls fall to ``default``."""
    out = None
    for predicate, label in rules:
        out = F.when(predicate, label) if out is None else out.when(predicate, label)
    return F.lit(default) if out is None else out.otherwise(default)


def recode(c: str | Column, mapping: Mapping[str, Iterable[str]], keep_unmapped: bool = True) -> Column:
    """Many-to-one category mapping; unmapped values are kept or nulled."""
    pairs = []
    for target, sources in mapping.items():
        for source in sources:
            pairs += [F.lit(source), F.lit(target)]
    lookup = F.try_element_at(F.create_map(*pairs), col(c))
    return F.coalesce(lookup, col(c)) if keep_unmapped else lookup


def money(c: str | Column) -> Column:
    """A double amount as decimal(18,2), rounded half up, so sums are order-independent."""
    return F.round(col(c).cast("decimal(38,6)"), 2).cast("decimal(18,2)")


def hash_unit(seed: int | str, key: str | Column) -> Column:
    """Deterministic number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))


def hash_rank(seed: int | str, key: str | Column) -> Column:
    """The integer value of the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def safe_ln(c: str | Column) -> Column:
    """Natural log with zero or negative input (plus and minus infinity) mapped to 0."""
    x = col(c)
    return F.when(x > 0, F.ln(x)).otherwise(F.lit(0.0))
