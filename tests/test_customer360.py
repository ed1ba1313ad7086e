import pytest

from cartwheel.plans import customer360 as c360
from tests.oracle import assert_matches_sql

CASES = [
    (c360.facts_from, c360.ORDER_FACTS_SQL),
    (c360.customers_by_location_job, c360.CUSTOMERS_BY_LOCATION_SQL),
    (c360.purchase_lifecycle_job, c360.PURCHASE_LIFECYCLE_SQL),
    (c360.basket_and_weight_job, c360.BASKET_AND_WEIGHT_SQL),
    (c360.time_preferences_job, c360.TIME_PREFERENCES_SQL),
    (c360.order_value_profile_job, c360.ORDER_VALUE_PROFILE_SQL),
    (c360.category_profile_job, c360.CATEGORY_PROFILE_SQL),
    (c360.review_profile_job, c360.REVIEW_PROFILE_SQL),
    (c360.score_growth_job, c360.SCORE_GROWTH_SQL),
    (c360.payment_mix_job, c360.PAYMENT_MIX_SQL),
    (c360.category_ranking_job, c360.CATEGORY_RANKING_SQL),
    (c360.review_response_time_job, c360.REVIEW_RESPONSE_TIME_SQL),
    (c360.category_growth_job, c360.CATEGORY_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer360_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_profile_has_33_columns_and_one_row_per_person(spark, sf001):
    facts = c360.facts_from(spark, sf001)
    prof = c360.customer_360(facts)
    assert len(prof.columns) == 33
    assert prof.count() == facts.select("customer_unique_id").distinct().count()


@pytest.mark.parametrize("job,sql", [(c360.customers_by_city_job, c360.CUSTOMERS_BY_CITY_SQL),
                                     (c360.category_ranking_by_state_job, c360.CATEGORY_RANKING_BY_STATE_SQL)])
def test_location_variants_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_review_polarity_matches_sql(spark, odd):
    assert_matches_sql(c360.review_polarity_job(spark, odd), odd, c360.REVIEW_POLARITY_SQL)


def test_max_pick_reports_the_largest_month(spark):
    import datetime as dt
    # made-up order facts: one buyer with months 2, 2 and 9
    rows = [(f"o{i}", "u", dt.datetime(2018, m, 3, 10), m) for i, m in enumerate([2, 2, 9])]
    df = spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, month int")
    for c, v in [("customer_state", "SP"), ("customer_city", "x"), ("items_in_order", 1), ("product_category", "a"),
                 ("product_weight_g", 1.0), ("payment_type", "p"), ("review_score", 5), ("has_title_and_message", False),
                 ("order_value", 1.0), ("year", 2018), ("weekday", 0), ("part_of_day", "morning")]:
        from pyspark.sql import functions as F
        df = df.withColumn(c, F.lit(v))
    assert c360.customer_profile(df).first().modus_month_buy == 2
    assert c360.customer_profile(df, pick="max").first().modus_month_buy == 9
