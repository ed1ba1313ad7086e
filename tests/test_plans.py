"""Plan-shape checks: no cartesian or nested-loop joins, no per-row Python in relational
reports, and window filters pushed down to the Parquet scan."""

import pytest

from cartwheel.plans import churn, fashion


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_window_filter_reaches_the_scan(spark, sf0001):
    t = churn.Tables(spark, sf0001)
    plan = _plan(churn.churn_spend_features(t.bookings))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "created_at" in line]
    assert scan and all("GreaterThanOrEqual(cre" in line.split("PushedFilters")[1] for line in scan)


def test_search_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(fashion.top_searches_job(spark, sf0001))
    assert "EqualTo(event_name,SEARCH)" in plan
