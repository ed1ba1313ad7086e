import datetime as dt
import math

import pytest
from pyspark.sql import Row

from cartwheel.plans import churn
from tests.oracle import assert_matches_sql

CASES = [
    (churn.churn_session_features_job, churn.CHURN_SESSION_FEATURES_SQL),
    (churn.churn_event_counts_job, churn.CHURN_EVENT_COUNTS_SQL),
    (churn.churn_spend_features_job, churn.CHURN_SPEND_FEATURES_SQL),
    (churn.churn_favourites_job, churn.CHURN_FAVOURITES_SQL),
    (churn.churn_order_count_job, churn.CHURN_ORDER_COUNT_SQL),
    (churn.churn_recency_job, churn.CHURN_RECENCY_SQL),
    (churn.churn_distinct_products_job, churn.CHURN_DISTINCT_PRODUCTS_SQL),
    (churn.churn_customer_snapshot_job, churn.CHURN_CUSTOMER_SNAPSHOT_SQL),
    (churn.churn_labels_job, churn.CHURN_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_churn_window_features_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_period_windows_follow_rounded_month_steps():
    ws = churn.period_windows("2022-01-01", "2022-07-01", 3)
    assert ws == [(dt.date(2022, 1, 1), dt.date(2022, 3, 1)), (dt.date(2022, 3, 1), dt.date(2022, 5, 1)),
                  (dt.date(2022, 5, 1), dt.date(2022, 7, 1))]
    assert churn.add_months(dt.date(2022, 1, 31), 1) == dt.date(2022, 2, 28)


def test_labels_need_a_success_in_every_window(spark):
    # made-up bookings: shopper 1 buys in both windows and returns, shopper 2 skips a window,
    # shopper 3 buys in both windows and then only fails
    def b(bid, cust, ts, status="Success"):
        return Row(booking_id=bid, customer_id=cust, created_at=ts, payment_status=status)
    rows = [b("a", 1, dt.datetime(2022, 1, 5)), b("b", 1, dt.datetime(2022, 2, 5)), b("c", 1, dt.datetime(2022, 3, 2)),
            b("d", 2, dt.datetime(2022, 1, 5)),
            b("e", 3, dt.datetime(2022, 1, 9)), b("f", 3, dt.datetime(2022, 2, 9)),
            b("g", 3, dt.datetime(2022, 3, 9), "Failed"), b("g", 3, dt.datetime(2022, 3, 9), "Failed")]
    df = spark.createDataFrame(rows, "booking_id string, customer_id long, created_at timestamp_ntz, payment_status string")
    got = {r.customer_id: r.churn for r in churn.churn_labels(df, "2022-01-01", "2022-03-01", parts=2).collect()}
    assert got == {1: 0, 3: 1}


def test_order_count_takes_one_booking_per_time_and_is_null_without_success(spark):
    # made-up bookings: shopper 1 has two orders, one of them paid at the second attempt of the same
    # moment; shopper 2 only failed
    at = dt.datetime(2022, 6, 5)
    rows = [("a", 1, at, "x", "Success"), ("a", 1, at, "x", "Success"), ("b", 1, at, "x", "Failed"),
            ("c", 1, dt.datetime(2022, 6, 6), "x", "Success"), ("d", 2, at, "x", "Failed"), ("e", None, at, "x", "Success"),
            ("f", 3, dt.datetime(2022, 7, 1), "x", "Success")]
    df = spark.createDataFrame(rows, "booking_id string, customer_id long, created_at timestamp_ntz, "
                                     "payment_method string, payment_status string")
    assert {r.customer_id: r.tot_order for r in churn.churn_order_count(df).collect()} == {1: 2, 2: None}


def test_multi_period_features_cover_each_window(spark, sf001):
    t = churn.Tables(spark, sf001)
    wide = churn.multi_period_features(t.bookings, t.click_stream, t.styles, "2022-01-01", "2022-07-01", 3)
    assert {"tot_session_Q1", "tot_session_Q2", "tot_session_Q3"} <= set(wide.columns)
    one = churn.churn_session_features(t.bookings, t.click_stream, "2022-03-01", "2022-05-01").collect()
    q2 = {r.customer_id: r.tot_session_Q2 for r in wide.collect() if r.tot_session_Q2 is not None}
    assert q2 == {r.customer_id: r.tot_session for r in one}


def test_window_feature_row_agrees_with_the_single_feature_queries(spark, sf001):
    t = churn.Tables(spark, sf001)
    wide = {r.customer_id: r for r in churn.churn_window_features(t.bookings, t.click_stream, t.styles).collect()}
    for r in churn.churn_session_features(t.bookings, t.click_stream).collect():
        assert wide[r.customer_id].tot_session == r.tot_session
        assert abs(wide[r.customer_id].tot_time_spent - r.tot_time_spent) < 1e-6
    for r in churn.churn_order_count(t.bookings).collect():
        assert wide[r.customer_id].tot_order == r.tot_order
    for r in churn.churn_recency(t.bookings).collect():
        assert wide[r.customer_id].recency == r.recency
    for r in churn.churn_favourites(t.bookings, t.click_stream).collect():
        assert (wide[r.customer_id].fav_payment_method, wide[r.customer_id].fav_traffic_source) == \
            (r.fav_payment_method, r.fav_traffic_source)


def test_one_pass_training_set_equals_separate_splits(spark, sf001):
    from pyspark.sql import functions as F
    t = churn.Tables(spark, sf001)
    tr = churn.churn_dataset(t, churn.monthly_snapshots(churn.TRAIN_SNAPSHOTS)).withColumn("split", F.lit("train"))
    te = churn.churn_dataset(t, churn.monthly_snapshots(churn.TEST_SNAPSHOTS), drop_unsourced=True) \
        .withColumn("split", F.lit("test"))
    want = tr.unionByName(te)
    got = churn.training_set(t)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_snapshot_customers_match_single_snapshots(spark, odd):
    t = churn.Tables(spark, odd)
    stacked = churn.snapshot_customers(t.shoppers, ["2022-01-01", "2022-07-01"])
    one = churn.customer_snapshot(t.shoppers, "2022-01-01")
    assert stacked.where("snapshot = '2022-01-01'").drop("snapshot").exceptAll(one).count() == 0
    assert stacked.where("snapshot = '2022-01-01'").count() == one.count()


def test_information_value_of_made_up_features(spark):
    rows = [("x", 1.0000001, 0), ("x", 1.0000002, 0), ("y", 1.0, 1), (None, 2.0, 0), (None, None, 1), ("y", -0.0, 1), ("x", 0.0, 0)]
    found = {r["feature"]: (r["n_values"], r["iv"]) for r in churn.feature_screening(
        spark.createDataFrame(rows, "t string, v double, churn int"), ["t", "v"]).collect()}
    good, bad = 4, 3
    expected_t = (1 / good - 1 / bad) * math.log((1 / good) / (1 / bad))  # only the missing value has both labels
    expected_v = ((2 / good - 1 / bad) * math.log((2 / good) / (1 / bad))
                  + (1 / good - 1 / bad) * math.log((1 / good) / (1 / bad)))
    assert found["t"] == (3, pytest.approx(expected_t)) and found["v"] == (4, pytest.approx(expected_v))


def test_screening_covers_every_labelled_shopper(spark, sf0001):
    tables = churn.Tables(spark, sf0001)
    starts = churn.TRAIN_SNAPSHOTS[:2]
    rows = churn.screening_rows(tables, starts).collect()
    expected = sum(churn.churn_labels(tables.bookings, s, churn.add_months(churn.as_date(s), 1)).count() for s in starts)
    assert len(rows) == expected and all(r["tot_session"] is not None for r in rows)
    assert len(churn.SCREENED) == 36
