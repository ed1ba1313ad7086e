"""Churn features, labels and training sets for the fashion store.

Every feature is computed for a list of time windows at once. Rows are tagged with the
windows they fall in (a window is ``(snapshot, period, start, end)``, half-open), and each
feature is one aggregation keyed by ``(snapshot, period, customer_id)``. A single window, the
several consecutive windows of one snapshot, and the stacked monthly snapshots of a training
set therefore all share one plan, instead of one pass per window.

Events are scanned, deduplicated and reduced per (window, session) once, before they meet the
session-to-shopper pairs taken from bookings, so a crawler session holding a large share of
the events costs one partially aggregated group, not a fan-out. Bookings feed several small
aggregations; only the sums and counts deduplicate them, and every scan carries the window
filter down to Parquet.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (MONTH_DAYS, YEAR_DAYS, elapsed_seconds, floor_date_units,
                                             floor_days)
from cartwheel.functions.literals import booking_items
from cartwheel.operators.relational import group_mode, keep_first
from cartwheel.operators.stats import woe_table
from cartwheel.plans.fashion import EVENT_NAMES, explode_items, is_success
from cartwheel.session import result_dir
from cartwheel.sources.tables import Tables

KEYS = ["snapshot", "period"]
DEFAULT_START, DEFAULT_END = dt.date(2022, 6, 1), dt.date(2022, 7, 1)
# Training and test snapshots by the first day of their feature month; the label is read from
# the month after it.
TRAIN_SNAPSHOTS = ["2022-06-01", "2022-05-01", "2022-03-01", "2022-02-01", "2022-04-01",
                   "2021-12-01", "2021-11-01"]
TEST_SNAPSHOTS = ["2022-01-01", "2021-10-01"]
BACKTEST_SNAPSHOTS = ["2021-09-01", "2021-08-01", "2021-07-01"]
SCORING_SNAPSHOT = "2022-07-01"


# --- window arithmetic (parameters only, evaluated on the driver) ---------------------------

def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift with the day clamped to the month's end."""
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def next_month_start(d: dt.date) -> dt.date:
    return add_months(dt.date(d.year, d.month, 1), 1)


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def period_windows(start, end, parts: int = 1) -> list[tuple[dt.date, dt.date]]:
    """``parts`` consecutive windows of round(round(days / 30) / parts) months from ``start``."""
    start, end = as_date(start), as_date(end)
    months = round((end - start).days / 30)
    step = round(months / parts)
    return [(add_months(start, i * step), add_months(start, (i + 1) * step)) for i in range(parts)]


def snapshot_windows(snapshots: Sequence[tuple], parts: int = 1) -> list[tuple[str, int, dt.date, dt.date]]:
    """(snapshot, period, start, end) for every period of every (start, end) snapshot."""
    out = []
    for start, end in snapshots:
        for i, (ws, we) in enumerate(period_windows(start, end, parts)):
            out.append((as_date(end).isoformat(), i + 1, ws, we))
    return out


def monthly_snapshots(starts: Sequence[str], months: int = 1) -> list[tuple[dt.date, dt.date]]:
    """Snapshots whose feature range is the ``months`` months from each listed start; the
    label is read from the month that follows."""
    return [(as_date(s), add_months(as_date(s), months)) for s in starts]


# --- tagging rows with windows ---------------------------------------------------------------

def _window_array(windows) -> Column:
    return F.array(*[F.struct(F.lit(s).alias("snapshot"), F.lit(p).alias("period"),
                              F.lit(ws).cast("timestamp_ntz").alias("ws"),
                              F.lit(we).cast("timestamp_ntz").alias("we"))
                     for s, p, ws, we in windows])


def tag_windows(df: DataFrame, ts: str, windows) -> DataFrame:
    """Rows of ``df`` once per window containing ``ts``, with ``snapshot`` and ``period``.

    A range filter on the overall span comes first so that the Parquet scan skips row
    groups outside every window.
    """
    lo = min(w[2] for w in windows)
    hi = max(w[3] for w in windows)
    t = F.col(ts)
    within = df.where((t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz")))
    hits = F.filter(_window_array(windows), lambda w: (t >= w["ws"]) & (t < w["we"]))
    return (within.select("*", F.explode(hits).alias("_w"))
            .select(*df.columns, F.col("_w.snapshot").alias("snapshot"), F.col("_w.period").alias("period")))


def window_bookings(bookings: DataFrame, windows) -> DataFrame:
    """Bookings with a customer, tagged with their windows. Repeated rows are kept here: the
    window filter reaches the Parquet scan, and only sums and counts need ``unique_in_window``."""
    return tag_windows(bookings.where(F.col("customer_id").isNotNull()), "created_at", windows)


def unique_in_window(wb: DataFrame) -> DataFrame:
    return wb.dropDuplicates(["booking_id", *KEYS])


def window_events(click_stream: DataFrame, windows) -> DataFrame:
    """Events tagged with their windows, one row per (event, window)."""
    ev = click_stream.select("event_id", "session_id", "event_name", "event_time", "traffic_source")
    return tag_windows(ev, "event_time", windows).dropDuplicates(["event_id", *KEYS])


def window_sessions(wb: DataFrame) -> DataFrame:
    """Distinct (window, customer, session) of bookings of any status."""
    return (wb.where(F.col("session_id").isNotNull())
            .select(*KEYS, "customer_id", "session_id").distinct())


def session_table(we: DataFrame) -> DataFrame:
    """Everything the features need from events, per (window, session), in one aggregation:
    span in exact seconds, a count per event name, and the source of the first event."""
    return we.groupBy(*KEYS, "session_id").agg(
        elapsed_seconds(F.min("event_time"), F.max("event_time")).alias("span"),
        *[F.count_if(F.col("event_name") == n).alias(f"tot_{n.lower()}") for n in EVENT_NAMES],
        F.min_by("traffic_source", F.struct("event_time", "event_id")).alias("src"))


def session_features(wb: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per shopper: tot_session, tot_time_spent, tot_<event> and fav_traffic_source, from the
    shopper's booking sessions joined to the per-session table (one aggregation)."""
    counts = [f"tot_{n.lower()}" for n in EVENT_NAMES]
    joined = window_sessions(wb).join(sessions, [*KEYS, "session_id"], "left")
    return joined.groupBy(*KEYS, "customer_id").agg(
        F.count(F.lit(1)).alias("tot_session"),
        F.sum(F.coalesce("span", F.lit(0.0))).alias("tot_time_spent"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        # two possible sources, so the mode's per-group state is tiny
        F.mode("src", deterministic=True).alias("fav_traffic_source"))


def booking_quantity(c: str = "product_metadata") -> Column:
    """Units in a booking: Σ item quantities, None skipped; null if the list is unparsable."""
    return F.aggregate(booking_items(c), F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(x["quantity"].cast("long"), F.lit(0).cast("long")))


def spend_features(wb: DataFrame) -> DataFrame:
    """Sums, means and sample deviations of amount, quantity, discount and fee over successes,
    plus the shopper's last successful booking time (``last``)."""
    ok = unique_in_window(wb.where(is_success())).select(
        *KEYS, "customer_id", "created_at", F.col("total_amount").alias("amount"),
        booking_quantity().alias("quantity"), "promo_amount", "shipment_fee", "promo_code",
        floor_days("created_at", "shipment_date_limit").alias("shipment_days"))
    aggs = []
    for x in ["amount", "quantity", "promo_amount", "shipment_fee"]:
        total = F.sum(x).cast("long") if x == "quantity" else F.sum(x)
        aggs += [total.alias(f"tot_{x}"), F.avg(x).alias(f"avg_{x}"), F.stddev_samp(x).alias(f"std_{x}")]
    aggs += [F.avg("shipment_days").alias("avg_shipment_time"),
             F.count("promo_code").alias("num_promo_code_used"),
             F.count_if(F.col("shipment_fee") == 0).alias("num_0_shipment_fee"),
             F.max("created_at").alias("last")]
    return ok.groupBy(*KEYS, "customer_id").agg(*aggs)


def window_top(wb: DataFrame) -> DataFrame:
    """Latest successful booking per window; a maximum needs no dedup, and the result has one
    row per requested window, so it is broadcast."""
    return F.broadcast(wb.where(is_success()).groupBy(*KEYS).agg(F.max("created_at").alias("top")))


def recency(wb: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """Days from the shopper's last success to the window's last success."""
    last = (spend if spend is not None else
            wb.where(is_success()).groupBy(*KEYS, "customer_id").agg(F.max("created_at").alias("last")))
    return last.join(window_top(wb), KEYS).select(*KEYS, "customer_id", floor_days("last", "top").alias("recency"))


def window_orders(wb: DataFrame) -> DataFrame:
    """Orders of any status: one booking per shopper and created_at, the one with the smallest booking_id."""
    return keep_first(wb.select(*KEYS, "customer_id", "created_at", "booking_id", "payment_method", "payment_status"),
                      [*KEYS, "customer_id", "created_at"], ["booking_id"])


def favourite_payment(wb: DataFrame) -> DataFrame:
    """Most used payment method over orders."""
    return group_mode(window_orders(wb), [*KEYS, "customer_id"], "payment_method", "fav_payment_method")


def order_count(wb: DataFrame) -> DataFrame:
    """Successful orders; null for shoppers whose orders all failed."""
    return (window_orders(wb).groupBy(*KEYS, "customer_id")
            .agg(F.nullif(F.count_if(is_success()), F.lit(0)).alias("tot_order")))


def distinct_products(wb: DataFrame, styles: DataFrame) -> DataFrame:
    """Distinct (colour, year, name) bought successfully; unknown or unnamed products ignored.
    A distinct count is unaffected by repeated rows, so no dedup pass is needed."""
    lines = explode_items(wb.where(is_success()), [*KEYS, "customer_id"])
    info = (styles.where(F.col("product_display_name").isNotNull())
            .select(F.col("id").cast("long").alias("product_id"), "base_colour", "year", "product_display_name"))
    return (lines.join(info, "product_id").groupBy(*KEYS, "customer_id")
            .agg(F.count_distinct(F.struct("base_colour", "year", "product_display_name"))
                 .alias("n_distinct_products")))


FEATURE_COLUMNS = (["tot_session", "tot_time_spent"] + [f"tot_{n.lower()}" for n in EVENT_NAMES]
                   + ["tot_amount", "avg_amount", "std_amount", "tot_quantity", "avg_quantity", "std_quantity",
                      "tot_promo_amount", "avg_promo_amount", "std_promo_amount", "tot_shipment_fee",
                      "avg_shipment_fee", "std_shipment_fee", "avg_shipment_time", "num_promo_code_used",
                      "num_0_shipment_fee", "fav_payment_method", "fav_traffic_source", "recency",
                      "n_distinct_products", "tot_order"])


def _base(wb: DataFrame) -> DataFrame:
    return wb.select(*KEYS, "customer_id").distinct()


def window_features(bookings: DataFrame, click_stream: DataFrame, styles: DataFrame, windows) -> DataFrame:
    """All per-window features keyed by (snapshot, period, customer_id); one row per shopper
    with a booking in the window. Events are scanned, deduplicated and aggregated once."""
    wb = window_bookings(bookings, windows)
    sessions = session_table(window_events(click_stream, windows))
    spend = spend_features(wb)
    k = [*KEYS, "customer_id"]
    out = (_base(wb).join(session_features(wb, sessions), k, "left")
           .join(spend.drop("last"), k, "left")
           .join(favourite_payment(wb), k, "left")
           .join(recency(wb, spend), k, "left")
           .join(distinct_products(wb, styles), k, "left")
           .join(order_count(wb), k, "left"))
    out = out.withColumn("tot_session", F.coalesce("tot_session", F.lit(0)).cast("long")) \
        .withColumn("tot_time_spent", F.coalesce("tot_time_spent", F.lit(0.0)))
    for n in EVENT_NAMES:
        c = f"tot_{n.lower()}"
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    return out.select(*k, *FEATURE_COLUMNS)


def _single(df: DataFrame) -> DataFrame:
    return df.drop(*KEYS)


def _one_window(start, end):
    return [(as_date(end).isoformat(), 1, as_date(start), as_date(end))]


def _window_session_features(bookings, click_stream, start, end) -> DataFrame:
    w = _one_window(start, end)
    wb = window_bookings(bookings, w)
    feats = session_features(wb, session_table(window_events(click_stream, w)))
    return _base(wb).join(feats, [*KEYS, "customer_id"], "left")


def churn_session_features(bookings, click_stream, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    f = _window_session_features(bookings, click_stream, start, end)
    return f.select("customer_id", F.coalesce("tot_session", F.lit(0)).cast("long").alias("tot_session"),
                    F.coalesce("tot_time_spent", F.lit(0.0)).alias("tot_time_spent"))


def churn_event_counts(bookings, click_stream, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per shopper: events of each of the nine types in their booking sessions within the window."""
    f = _window_session_features(bookings, click_stream, start, end)
    return f.select("customer_id", *[F.coalesce(f"tot_{n.lower()}", F.lit(0)).cast("long").alias(f"tot_{n.lower()}")
                                     for n in EVENT_NAMES])


def churn_spend_features(bookings, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _single(spend_features(window_bookings(bookings, _one_window(start, end))).drop("last"))


def churn_favourites(bookings, click_stream, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per shopper: most used payment method over orders and most common first-event source of sessions."""
    w = _one_window(start, end)
    wb = window_bookings(bookings, w)
    src = session_features(wb, session_table(window_events(click_stream, w))).select(
        *KEYS, "customer_id", "fav_traffic_source")
    k = [*KEYS, "customer_id"]
    out = _base(wb).join(favourite_payment(wb), k, "left").join(src, k, "left")
    return out.select("customer_id", "fav_payment_method", "fav_traffic_source")


def churn_recency(bookings, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _single(recency(window_bookings(bookings, _one_window(start, end))))


def churn_order_count(bookings, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _single(order_count(window_bookings(bookings, _one_window(start, end))))


def churn_distinct_products(bookings, styles, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _single(distinct_products(window_bookings(bookings, _one_window(start, end)), styles))


# --- shopper snapshot and labels -----------------------------------------------------------

def customer_snapshot(shoppers: DataFrame, end=DEFAULT_END) -> DataFrame:
    """Shoppers registered before ``end`` with age and account length on the day before."""
    end = as_date(end)
    d = F.lit(end - dt.timedelta(days=1))
    return (shoppers.where(F.col("first_join_date") < F.lit(end))
            .select("customer_id", "gender", "device_type", "home_location",
                    floor_date_units("birthdate", d, YEAR_DAYS).alias("age"),
                    floor_date_units("first_join_date", d, MONTH_DAYS).alias("account_length")))


def snapshot_customers(shoppers: DataFrame, ends: Sequence) -> DataFrame:
    """``customer_snapshot`` for several snapshot ends, stacked with a ``snapshot`` column, from
    one scan of the shoppers (each row is repeated once per snapshot it was registered before)."""
    snaps = F.array(*[F.struct(F.lit(as_date(e).isoformat()).alias("snapshot"), F.lit(as_date(e)).alias("end"),
                               F.lit(as_date(e) - dt.timedelta(days=1)).alias("d")) for e in ends])
    rows = shoppers.select("*", F.explode(snaps).alias("_s")).where(F.col("first_join_date") < F.col("_s.end"))
    return rows.select("customer_id", "gender", "device_type", "home_location",
                       floor_date_units("birthdate", F.col("_s.d"), YEAR_DAYS).alias("age"),
                       floor_date_units("first_join_date", F.col("_s.d"), MONTH_DAYS).alias("account_length"),
                       F.col("_s.snapshot").alias("snapshot"))


def labels(bookings: DataFrame, snapshots: Sequence[tuple], parts: int = 1) -> DataFrame:
    """Per snapshot: shoppers with a success in every window; churn = no success next month."""
    windows = snapshot_windows(snapshots, parts)
    label_windows = [(as_date(e).isoformat(), 0, as_date(e), next_month_start(as_date(e)))
                     for _, e in snapshots]
    # eligibility and returns are "any success in a window": repeated rows need no dedup pass
    ok = bookings.where(F.col("customer_id").isNotNull() & is_success())
    tagged = tag_windows(ok.select("customer_id", "created_at"), "created_at", windows + label_windows)
    per = tagged.groupBy("snapshot", "customer_id").agg(
        F.count_distinct(F.when(F.col("period") > 0, F.col("period"))).alias("_windows"),
        F.max(F.col("period") == 0).alias("_returned"))
    return (per.where(F.col("_windows") == parts)
            .select("snapshot", "customer_id",
                    F.when(F.col("_returned"), 0).otherwise(1).cast("int").alias("churn")))


def churn_labels(bookings: DataFrame, start=DEFAULT_START, end=DEFAULT_END, parts: int = 1) -> DataFrame:
    return labels(bookings, [(start, end)], parts).drop("snapshot")


def multi_period_features(bookings, click_stream, styles, start=dt.date(2022, 1, 1), end=DEFAULT_END,
                          parts: int = 3) -> DataFrame:
    """Per shopper, the window features of each of ``parts`` windows side by side (``_Q<i>``)."""
    windows = snapshot_windows([(start, end)], parts)
    return pivot_periods(window_features(bookings, click_stream, styles, windows), parts).drop("snapshot")


def pivot_periods(features: DataFrame, parts: int) -> DataFrame:
    """Long (snapshot, period, customer) features to one row per (snapshot, customer)."""
    wide = features.groupBy("snapshot", "customer_id").pivot("period", list(range(1, parts + 1))).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in FEATURE_COLUMNS])
    return wide.select("snapshot", "customer_id", *[
        F.col(f"{p}_{c}").alias(f"{c}_Q{p}") for p in range(1, parts + 1) for c in FEATURE_COLUMNS])


def churn_dataset(tables: Tables, snapshots: Sequence[tuple], parts: int = 1,
                  drop_unsourced: bool = False, unsourced_flag: bool = False) -> DataFrame:
    """Eligible shoppers per snapshot with their period features, attributes and churn label.

    Numeric gaps become 0 and a missing traffic source becomes 'NONE'; with
    ``drop_unsourced`` rows without a first-period traffic source are dropped instead, and
    with ``unsourced_flag`` they are kept and marked in an ``_unsourced`` column.
    """
    windows = snapshot_windows(snapshots, parts)
    feats = pivot_periods(window_features(tables.bookings, tables.click_stream, tables.styles, windows), parts)
    attrs = snapshot_customers(tables.shoppers, [e for _, e in snapshots])
    lab = labels(tables.bookings, snapshots, parts)
    rows = lab.join(attrs, ["snapshot", "customer_id"], "left").join(feats, ["snapshot", "customer_id"], "left")
    if drop_unsourced:
        rows = rows.where(F.col("fav_traffic_source_Q1").isNotNull())
    if unsourced_flag:
        rows = rows.withColumn("_unsourced", F.col("fav_traffic_source_Q1").isNull())
    text = {f for f, t in rows.dtypes if t == "string"} - {"snapshot"}
    numeric = [c for c, t in rows.dtypes if t != "string" and c not in ("customer_id", "churn")]
    return rows.fillna(0, subset=numeric).fillna("NONE", subset=sorted(text))


def training_set(tables: Tables, train=TRAIN_SNAPSHOTS, test=TEST_SNAPSHOTS) -> DataFrame:
    """Stacked monthly snapshots with a ``split`` column: 'train' or 'test'. All snapshots come
    from one pass; test rows without a first-period traffic source are dropped."""
    snaps = monthly_snapshots(list(train) + list(test))
    test_keys = [as_date(e).isoformat() for _, e in monthly_snapshots(test)]
    rows = churn_dataset(tables, snaps, unsourced_flag=True)
    split = F.when(F.col("snapshot").isin(*test_keys), "test").otherwise("train")
    rows = rows.withColumn("split", split)
    return rows.where((F.col("split") == "train") | ~F.col("_unsourced")).drop("_unsourced")


SCREENED = ["gender", "device_type", "home_location", "age", "account_length", *FEATURE_COLUMNS]


def screening_rows(tables: Tables, starts=TRAIN_SNAPSHOTS) -> DataFrame:
    """Labelled shoppers of one-month windows with every feature as it is, gaps included."""
    snaps = monthly_snapshots(starts)
    feats = window_features(tables.bookings, tables.click_stream, tables.styles, snapshot_windows(snaps)).drop("period")
    attrs = snapshot_customers(tables.shoppers, [e for _, e in snaps])
    k = ["snapshot", "customer_id"]
    return labels(tables.bookings, snaps).join(attrs, k, "left").join(feats, k, "left")


def feature_screening(rows: DataFrame, features: Sequence[str] = SCREENED, target: str = "churn") -> DataFrame:
    """Information value of each feature against a 0/1 target, and its number of distinct values.

    Every value is a bin, and so is null; doubles are rounded to 6 decimals first.
    """
    kinds = dict(rows.dtypes)
    rounded = rows.select(target, *[(F.round(c, 6) + 0.0).alias(c) if kinds[c] == "double" else c for c in features])
    return woe_table(rounded, features, target).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("iv").alias("iv"))


# --- jobs over a folder of tables ----------------------------------------------------------

def churn_feature_screening_job(spark: SparkSession, root: str) -> DataFrame:
    """Information value of every churn feature over the training months."""
    path = f"{result_dir(spark, 'churn_screening_rows', root)}/rows"  # read several times
    screening_rows(Tables(spark, root)).write.parquet(path)
    return feature_screening(spark.read.parquet(path))


def churn_session_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_session_features(t.bookings, t.click_stream)


def churn_event_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_event_counts(t.bookings, t.click_stream)


def churn_spend_features_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_spend_features(Tables(spark, root).bookings)


def churn_favourites_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_favourites(t.bookings, t.click_stream)


def churn_recency_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_recency(Tables(spark, root).bookings)


def churn_order_count_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_order_count(Tables(spark, root).bookings)


def churn_distinct_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_distinct_products(t.bookings, t.styles)


def churn_customer_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_snapshot(Tables(spark, root).shoppers)


def churn_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_labels(Tables(spark, root).bookings)


def churn_multi_period_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return multi_period_features(t.bookings, t.click_stream, t.styles)


def churn_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    return training_set(Tables(spark, root))


# --- the single-window features stated in SQL over the same tables -------------------------

_SQL_WINDOW = """
with b as (select * from (select distinct on (booking_id) * from bookings) where customer_id is not null
           and created_at >= timestamp '2022-06-01' and created_at < timestamp '2022-07-01'),
e as (select * from (select distinct on (event_id) * from click_stream)
      where event_time >= timestamp '2022-06-01' and event_time < timestamp '2022-07-01'),
s as (select distinct customer_id, session_id from b where session_id is not null)
"""

CHURN_SESSION_FEATURES_SQL = _SQL_WINDOW + """,
sp as (select session_id, epoch_us(max(event_time) - min(event_time)) / 1e6 as span from e group by 1)
select customer_id, count(*) as tot_session, sum(coalesce(span, 0)) as tot_time_spent
from s left join sp using (session_id) group by 1
"""

CHURN_EVENT_COUNTS_SQL = _SQL_WINDOW + """,
c as (select session_id, """ + ", ".join(
    f"count(*) filter (where event_name = '{n}') as tot_{n.lower()}" for n in EVENT_NAMES) + """
      from e group by 1)
select customer_id, """ + ", ".join(f"coalesce(sum(tot_{n.lower()}), 0) as tot_{n.lower()}" for n in EVENT_NAMES) + """
from s left join c using (session_id) group by 1
"""

CHURN_SPEND_FEATURES_SQL = _SQL_WINDOW + """,
q as (select *, (select sum(coalesce(x.quantity, 0)) from (select unnest(from_json(replace(replace(
        product_metadata, '''', '"'), 'None', 'null'), '[{"product_id":"BIGINT","quantity":"INTEGER"}]'),
        recursive := true)) x) as quantity,
        floor(epoch_us(shipment_date_limit - created_at) / 86400000000.0) as shipment_days
      from b where payment_status = 'Success')
select customer_id, sum(total_amount) as tot_amount, avg(total_amount) as avg_amount,
       stddev_samp(total_amount) as std_amount, sum(quantity) as tot_quantity, avg(quantity) as avg_quantity,
       stddev_samp(quantity) as std_quantity, sum(promo_amount) as tot_promo_amount,
       avg(promo_amount) as avg_promo_amount, stddev_samp(promo_amount) as std_promo_amount,
       sum(shipment_fee) as tot_shipment_fee, avg(shipment_fee) as avg_shipment_fee,
       stddev_samp(shipment_fee) as std_shipment_fee, avg(shipment_days) as avg_shipment_time,
       count(promo_code) as num_promo_code_used, count(*) filter (where shipment_fee = 0) as num_0_shipment_fee
from q group by 1
"""

CHURN_FAVOURITES_SQL = _SQL_WINDOW + """,
o as (select customer_id, created_at, arg_min(payment_method, booking_id) as payment_method
      from b group by 1, 2),
pm as (select customer_id, arg_min(payment_method, (-n, payment_method)) as fav_payment_method
       from (select customer_id, payment_method, count(*) n from o where payment_method is not null group by 1, 2)
       group by 1),
ss as (select session_id, arg_min(traffic_source, (event_time, event_id)) as src from e group by 1),
ts as (select customer_id, arg_min(src, (-n, src)) as fav_traffic_source
       from (select customer_id, src, count(*) n from s join ss using (session_id) where src is not null
             group by 1, 2) group by 1)
select customer_id, fav_payment_method, fav_traffic_source
from (select distinct customer_id from b) left join pm using (customer_id) left join ts using (customer_id)
"""

CHURN_ORDER_COUNT_SQL = _SQL_WINDOW + """,
o as (select customer_id, created_at, arg_min(coalesce(payment_status, ''), booking_id) as status from b group by 1, 2)
select customer_id, nullif(count(*) filter (where status = 'Success'), 0) as tot_order from o group by 1
"""

CHURN_RECENCY_SQL = _SQL_WINDOW + """,
ok as (select * from b where payment_status = 'Success')
select customer_id, cast(floor(epoch_us((select max(created_at) from ok) - max(created_at)) / 86400000000.0)
       as bigint) as recency
from ok group by 1
"""

CHURN_DISTINCT_PRODUCTS_SQL = _SQL_WINDOW + """,
l as (select customer_id, unnest(from_json(replace(replace(product_metadata, '''', '"'), 'None', 'null'),
        '[{"product_id":"BIGINT","quantity":"INTEGER"}]'), recursive := true)
      from b where payment_status = 'Success')
select customer_id, count(distinct (st.base_colour, st.year, st.product_display_name)) as n_distinct_products
from l join styles st on st.id = l.product_id where st.product_display_name is not null group by 1
"""

CHURN_CUSTOMER_SNAPSHOT_SQL = """
select customer_id, gender, device_type, home_location,
       cast(floor(date_diff('day', birthdate, date '2022-06-30') / 365.2425) as integer) as age,
       cast(floor(date_diff('day', first_join_date, date '2022-06-30') / 30.436875) as integer) as account_length
from shoppers where first_join_date < date '2022-07-01'
"""

CHURN_LABELS_SQL = """
with b as (select * from (select distinct on (booking_id) * from bookings)
           where customer_id is not null and payment_status = 'Success')
select customer_id, cast(case when count(*) filter (where created_at >= timestamp '2022-07-01'
                         and created_at < timestamp '2022-08-01') > 0 then 0 else 1 end as integer) as churn
from b group by 1
having count(*) filter (where created_at >= timestamp '2022-06-01' and created_at < timestamp '2022-07-01') > 0
"""


def churn_window_features(bookings, click_stream, styles, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every one-window feature of a shopper in one row: the model input for one month."""
    return _single(window_features(bookings, click_stream, styles, _one_window(start, end)))


def churn_window_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_window_features(t.bookings, t.click_stream, t.styles)
