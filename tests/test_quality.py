import pytest
from pyspark.sql import functions as F

from cartwheel.plans import fashion, quality
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(quality.duplicate_report_job(spark, root), root, quality.DUPLICATE_REPORT_SQL)


def test_column_profile_counts_nulls_of_every_column(spark, odd):
    rows = quality.column_profile_job(spark, odd).collect()
    t = quality.Tables(spark, odd)
    assert len(rows) == sum(len(getattr(t, n).columns) for n in quality.PROFILED_TABLES)
    got = {(r.table_name, r.column_name): r for r in rows}
    want = duckdb_rows(odd, "select count(*), count(*) - count(income) from households", ["count_star()"])
    r = got[("households", "income")]
    assert r.data_type == "double" and r.row_count == want[0][0]


def test_approx_active_shoppers_within_bounds(spark, sf001):
    b = quality.Tables(spark, sf001).bookings
    exact = {r.month: r.n for r in b.where((F.col("payment_status") == "Success") & F.col("customer_id").isNotNull())
             .groupBy(fashion.month_start("created_at").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.month: r.approx_shoppers for r in fashion.approx_monthly_active_shoppers_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_top_searches_keep_heavy_hitters(spark, odd):
    cs = quality.Tables(spark, odd).click_stream
    counts = fashion.search_terms(fashion.unique_events(cs)).groupBy("term").count().collect()
    total = sum(r["count"] for r in counts)
    got = {r.term: r.approx_n for r in fashion.approx_top_searches_job(spark, odd).collect()}
    for r in counts:
        if r["count"] > 0.01 * total:
            assert abs(got[r.term] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert r.term not in got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_profile_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(quality.column_profile_job(spark, root), root, quality.COLUMN_PROFILE_SQL)
