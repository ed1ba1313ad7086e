"""Data-quality reports across the input tables: column profiles and duplicate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.profiling import column_profile as profile_one
from cartwheel.operators.profiling import duplicate_count
from cartwheel.sources.tables import SCHEMAS, Tables

PROFILED_TABLES = ["click_stream", "shoppers", "bookings", "styles", "mp_orders", "mp_order_items",
                   "mp_payments", "mp_reviews", "mp_products", "ad_responses", "households", "flight_fares"]


def column_profile(tables: Tables, names=PROFILED_TABLES) -> DataFrame:
    """Type, rows, nulls and null share of every column of every listed table."""
    out = None
    for name in names:
        one = profile_one(getattr(tables, name), name)
        out = one if out is None else out.unionByName(one)
    return out.drop("position")


def duplicate_report(households: DataFrame, fares: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows beyond the first per duplicate group, by full row or by identifying key."""
    checks = [
        duplicate_count(households, "households_without_id", [c for c in households.columns if c != "id"]),
        duplicate_count(fares, "flight_fares_without_index", [c for c in fares.columns if c != "row_index"]),
        duplicate_count(responses, "ad_responses_rows"),
        duplicate_count(responses, "ad_responses_auction_id", ["auction_id"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _duplicate_sql(check: str, table: str, columns) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return (f"select '{check}' as \"check\", sum(n) as n_rows, count(*) as n_groups, "
            f"sum(n) - count(*) as n_duplicates from (select count(*) as n from {table} group by {cols})")


DUPLICATE_REPORT_SQL = "\nunion all\n".join([
    _duplicate_sql("households_without_id", "households", [c for c in SCHEMAS["households"].names if c != "id"]),
    _duplicate_sql("flight_fares_without_index", "flight_fares",
                   [c for c in SCHEMAS["flight_fares"].names if c != "row_index"]),
    _duplicate_sql("ad_responses_rows", "ad_responses", SCHEMAS["ad_responses"].names),
    _duplicate_sql("ad_responses_auction_id", "ad_responses", ["auction_id"]),
])


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(Tables(spark, root))


def duplicate_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return duplicate_report(t.households, t.flight_fares, t.ad_responses)


COLUMN_PROFILE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{f.name}' as column_name, '{f.dataType.simpleString()}' as data_type, "
    f"count(*) as row_count, count(*) - count(\"{f.name}\") as null_count, "
    f"(count(*) - count(\"{f.name}\")) / count(*) as null_share, count(*) > count(\"{f.name}\") as any_null from {t}"
    for t in PROFILED_TABLES for f in SCHEMAS[t].fields)
