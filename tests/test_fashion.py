import pytest

from cartwheel.functions.literals import metadata_field
from cartwheel.plans import fashion
from tests.oracle import assert_matches_sql

CASES = [
    (fashion.event_mix_job, fashion.EVENT_MIX_SQL),
    (fashion.like_for_like_counts_job, fashion.LIKE_FOR_LIKE_COUNTS_SQL),
    (fashion.top_searches_job, fashion.TOP_SEARCHES_SQL),
    (fashion.top_search_trend_job, fashion.TOP_SEARCH_TREND_SQL),
    (fashion.event_reach_job, fashion.EVENT_REACH_SQL),
    (fashion.checkout_rate_by_gender_job, fashion.CHECKOUT_RATE_BY_GENDER_SQL),
    (fashion.shopper_enrichment_job, fashion.SHOPPER_ENRICHMENT_SQL),
    (fashion.catalogue_mix_job, fashion.CATALOGUE_MIX_SQL),
    (fashion.monthly_active_buyers_job, fashion.MONTHLY_ACTIVE_BUYERS_SQL),
    (fashion.payment_breakdown_job, fashion.PAYMENT_BREAKDOWN_SQL),
    (fashion.promo_performance_job, fashion.PROMO_PERFORMANCE_SQL),
    (fashion.product_extremes_job, fashion.PRODUCT_EXTREMES_SQL),
    (fashion.lead_time_distribution_job, fashion.LEAD_TIME_DISTRIBUTION_SQL),
    (fashion.order_seasonality_job, fashion.ORDER_SEASONALITY_SQL),
    (fashion.promo_seasonality_job, fashion.PROMO_SEASONALITY_SQL),
    (fashion.keyword_affinity_job, fashion.KEYWORD_AFFINITY_SQL),
    (fashion.successful_booking_lines_job, fashion.SUCCESSFUL_BOOKING_LINES_SQL),
    (fashion.sales_by_region_job, fashion.SALES_BY_REGION_SQL),
    (fashion.booking_funnel_job, fashion.BOOKING_FUNNEL_SQL),
    (fashion.cohort_retention_job, fashion.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fashion_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_booking_lines_match_sql_and_list_lengths(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(fashion.booking_lines_explode_job(spark, root), root, fashion.BOOKING_LINES_EXPLODE_SQL)


def test_unparsable_lists_are_quarantined(spark):
    # made-up product lists: a valid one, a bare None quantity, an empty list and broken text
    rows = [("a", "[{'product_id': 1, 'quantity': 2, 'item_price': 10}]"),
            ("b", "[{'product_id': 2, 'quantity': None, 'item_price': 5}, {'product_id': 3, 'quantity': 1, 'item_price': 7}]"),
            ("c", "[]"), ("d", "not a list")]
    df = spark.createDataFrame(rows, "booking_id string, product_metadata string").selectExpr(
        "booking_id", "cast(1 as bigint) as customer_id", "'s' as session_id",
        "cast(null as timestamp_ntz) as created_at", "'Success' as payment_status",
        "cast(null as string) as promo_code", "product_metadata")
    lines, bad = fashion.booking_lines(df)
    got = sorted((r.booking_id, r.position, r.quantity, r.line_amount) for r in lines.collect())
    assert got == [("a", 1, 2, 20), ("b", 1, None, None), ("b", 2, 1, 7)]
    assert [r.booking_id for r in bad.collect()] == ["d"]


def test_checkout_rate_by_device_matches_sql(spark, odd):
    assert_matches_sql(fashion.checkout_rate_by_device_job(spark, odd), odd, fashion.CHECKOUT_RATE_BY_DEVICE_SQL)


@pytest.mark.parametrize("job,sql", [(fashion.demographics_distribution_job, fashion.DEMOGRAPHICS_DISTRIBUTION_SQL),
                                     (fashion.keyword_affinity_by_segment_job, fashion.KEYWORD_AFFINITY_BY_SEGMENT_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_segment_reports_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_first_order_only_hides_a_failed_first_attempt(spark):
    import datetime as dt
    # made-up bookings: shopper 1 fails then succeeds in March; shopper 2 succeeds
    rows = [("a", 1, dt.datetime(2021, 3, 1), "Failed", None), ("b", 1, dt.datetime(2021, 3, 2), "Success", "X"),
            ("c", 2, dt.datetime(2021, 3, 5), "Success", None)]
    df = spark.createDataFrame(rows, "booking_id string, customer_id long, created_at timestamp_ntz, "
                                     "payment_status string, promo_code string")
    assert fashion.monthly_active_buyers(df).first().active_buyers == 2
    assert fashion.monthly_active_buyers(df, first_order_only=True).first().active_buyers == 1


def test_search_terms_are_kept_as_typed(spark):
    # made-up search terms with the names of constants, quotes, commas and escapes inside
    terms = ["a, None, b", "True", "it's: None,", 'say "None", ok', "caf\xa0None", "back\\xa0slash", "N", "None " * 3000]
    rows = [(str({"search_keywords": t, "other": None}), t) for t in terms]
    df = spark.createDataFrame(rows, "event_metadata string, term string")
    for r in df.select("term", metadata_field("event_metadata", "search_keywords").alias("found")).collect():
        assert r.found == r.term


def test_payment_shares_count_bookings_without_a_method(spark):
    # made-up bookings: one of four successful ones has no payment method
    rows = [("a", "x", "Success"), ("b", "x", "Success"), ("c", "y", "Success"), ("d", None, "Success"), ("e", "x", None)]
    df = spark.createDataFrame(rows, "booking_id string, payment_method string, payment_status string")
    got = {(r.breakdown, r.value): r.share for r in fashion.payment_breakdown(df).collect()}
    assert got == {("method", "x"): 0.5, ("method", "y"): 0.25, ("status", "Success"): 0.8}
