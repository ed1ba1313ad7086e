"""Clickstream and booking reports for the fashion store.

Inputs are the raw ``click_stream``, ``bookings``, ``shoppers`` and ``styles`` tables. Events
and bookings may be delivered more than once (identical rows), so every report first keeps
one row per ``event_id`` / ``booking_id``. Sessions reach shoppers only through bookings.

Scale notes. One crawler session can hold a tenth of all events, so events are always reduced
to one row per (session, measure) with partial aggregation *before* being joined to the
session-to-shopper pairs; no report ever joins raw events to bookings. Global totals are
scalar subqueries, and top-k reports are take-ordered plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (YEAR_DAYS, MONTH_DAYS, money, floor_date_units,
                                             floor_days, month_start, weekday)
from cartwheel.functions.literals import booking_items, metadata_field
from cartwheel.operators.relational import (drop_copies, keep_first, scalar, top_k, top_per_group,
                                            value_counts, with_share)
from cartwheel.sources.tables import Tables

EVENT_NAMES = ("CLICK", "HOMEPAGE", "ADD_TO_CART", "SCROLL", "ITEM_DETAIL", "SEARCH",
               "BOOKING", "PROMO_PAGE", "ADD_PROMO")
SUCCESS = "Success"
REFERENCE_DATE = dt.date(2022, 8, 1)


# --- shared preparation --------------------------------------------------------------------

def unique_events(click_stream: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per event_id. ``where`` is applied first: copies are identical rows, so
    filtering before the dedup is equivalent and lets the filter reach the Parquet scan."""
    return drop_copies(click_stream if where is None else click_stream.where(where), ["event_id"])


def unique_bookings(bookings: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per booking_id, with ``where`` applied before the dedup (see ``unique_events``)."""
    return drop_copies(bookings if where is None else bookings.where(where), ["booking_id"])


def is_success(c: str = "payment_status") -> Column:
    return F.col(c) == F.lit(SUCCESS)


def explode_items(bookings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per listed item with its 1-based ``position``; unparsable lists give no rows."""
    return (bookings.select(*keep, F.posexplode(booking_items("product_metadata")).alias("_pos", "_item"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_item.product_id").alias("product_id"),
                    F.col("_item.quantity").alias("quantity"),
                    F.col("_item.item_price").alias("item_price")))


def session_owners(bookings: DataFrame) -> DataFrame:
    """Distinct (customer_id, session_id) pairs of bookings with a customer."""
    return (bookings.where(F.col("customer_id").isNotNull() & F.col("session_id").isNotNull())
            .select("customer_id", "session_id").distinct())


def age_years(birthdate: str | Column, as_of: dt.date) -> Column:
    """floor(days from birth to ``as_of`` / 365.2425); null without a birth date."""
    return floor_date_units(birthdate, F.lit(as_of), YEAR_DAYS)


def age_band(age: str | Column) -> Column:
    """'<15', '15-35' or '>35'; a null age falls to '>35'."""
    a = F.col(age) if isinstance(age, str) else age
    return F.when(a < 15, "<15").when((a >= 15) & (a <= 35), "15-35").otherwise(">35")


def search_terms(click_stream: DataFrame) -> DataFrame:
    """Search events (one per event_id) with their typed term, exactly as typed."""
    return (unique_events(click_stream, F.col("event_name") == "SEARCH")
            .select("event_id", "event_time",
                    metadata_field("event_metadata", "search_keywords").alias("term"))
            .where(F.col("term").isNotNull()))


# --- clickstream reports -------------------------------------------------------------------

def event_mix(click_stream: DataFrame) -> DataFrame:
    """Events and shares per type, per traffic source, and per type within source.

    One ``cube`` over (traffic_source, event_name) yields every level and the grand total from
    a single dedup and a single aggregation; shares are then taken on that small result.
    """
    ev = unique_events(click_stream, F.col("event_name").isNotNull() & F.col("traffic_source").isNotNull())
    cubed = ev.cube("traffic_source", "event_name").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    # grouping id: 0 = (source, name), 1 = source only, 2 = name only, 3 = grand total;
    # the cube has at most (sources + 1) × (names + 1) rows, so these windows are tiny
    total = F.max(F.when(F.col("_g") == 3, F.col("n"))).over(Window.partitionBy())
    source_total = F.max(F.when(F.col("_g") == 1, F.col("n"))).over(Window.partitionBy("traffic_source"))
    level = F.when(F.col("_g") == 0, "type_in_source").when(F.col("_g") == 1, "source").otherwise("type")
    share = F.when(F.col("_g") == 0, F.col("n") / source_total).otherwise(F.col("n") / total)
    return (cubed.select("*", level.alias("level"), share.alias("share"))
            .where(F.col("_g") != 3)
            .select("level", "traffic_source", "event_name", "n", "share"))


EVENT_MIX_SQL = """
with e as (select distinct on (event_id) * from click_stream),
ev as (select * from e where event_name is not null and traffic_source is not null)
select 'type' as level, null as traffic_source, event_name, count(*) as n,
       count(*) / (select count(*) from ev) as share from ev group by event_name
union all
select 'source', traffic_source, null, count(*), count(*) / (select count(*) from ev)
from ev group by traffic_source
union all
select 'type_in_source', traffic_source, event_name, count(*),
       count(*) / sum(count(*)) over (partition by traffic_source)
from ev group by traffic_source, event_name
"""


def like_for_like_counts(click_stream: DataFrame, shoppers: DataFrame, bookings: DataFrame,
                         months: Sequence[int] = tuple(range(1, 8))) -> DataFrame:
    """Yearly counts over the same months of each year: events, new shoppers, successful bookings."""
    months = list(months)
    ev = (unique_events(click_stream, F.month("event_time").isin(months))
          .groupBy(F.year("event_time").alias("year")).agg(F.count(F.lit(1)).alias("n"))
          .select(F.lit("events").alias("measure"), "year", "n"))
    new = (shoppers.where(F.month("first_join_date").isin(months))
           .groupBy(F.year("first_join_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit("new_shoppers").alias("measure"), "year", "n"))
    bk = (unique_bookings(bookings, is_success() & F.month("created_at").isin(months))
          .groupBy(F.year("created_at").alias("year")).agg(F.count(F.lit(1)).alias("n"))
          .select(F.lit("successful_bookings").alias("measure"), "year", "n"))
    return ev.unionByName(new).unionByName(bk).where(F.col("n") > 0)


LIKE_FOR_LIKE_COUNTS_SQL = """
select 'events' as measure, year(event_time) as year, count(distinct event_id) as n
from click_stream where month(event_time) between 1 and 7 group by 2
union all
select 'new_shoppers', year(first_join_date), count(*) from shoppers
where month(first_join_date) between 1 and 7 group by 2
union all
select 'successful_bookings', year(created_at), count(distinct booking_id) from bookings
where payment_status = 'Success' and month(created_at) between 1 and 7 group by 2
"""


def top_searches(click_stream: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent search terms, ties broken by term."""
    counts = (search_terms(click_stream)
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(counts, [F.col("n").desc(), F.col("term").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "term", "n")


_SQL_SEARCHES = """
with e as (select distinct on (event_id) * from click_stream),
s as (select event_id, event_time,
             regexp_extract(event_metadata, '^\\{''search_keywords'': [''"](.*)[''"]\\}$', 1) as term
      from e where event_name = 'SEARCH' and event_metadata like '{''search_keywords'':%'),
c as (select term, count(*) as n from s group by term)
"""

TOP_SEARCHES_SQL = _SQL_SEARCHES + """
select cast(row_number() over (order by n desc, term) as integer) as rank, term, n
from c order by n desc, term limit 10
"""


def top_search_trend(click_stream: DataFrame, k: int = 3) -> DataFrame:
    """Yearly counts of the overall top ``k`` search terms."""
    searches = search_terms(click_stream)
    counts = searches.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k).select("term")
    return (searches.join(F.broadcast(top), "term", "left_semi")  # k rows by construction
            .groupBy(F.year("event_time").alias("year"), "term")
            .agg(F.count(F.lit(1)).alias("n")))


TOP_SEARCH_TREND_SQL = _SQL_SEARCHES + """,
t as (select term from c order by n desc, term limit 3)
select year(event_time) as year, term, count(*) as n from s where term in (select term from t)
group by 1, 2
"""


def _session_event_counts(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per session, a count column per listed event name (partial aggregation handles hot sessions)."""
    return events.groupBy("session_id").agg(
        *[F.count_if(F.col("event_name") == n).alias(n.lower()) for n in names])


def event_reach(click_stream: DataFrame, bookings: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per event type: events, share, distinct shoppers reached and their share of all shoppers.

    Counts need one row per event (a dedup); reach only needs distinct (session, event type)
    pairs, which repeated rows do not change, so that branch skips the dedup shuffle.
    """
    ev = unique_events(click_stream, F.col("event_name").isNotNull())
    per_type = ev.groupBy("event_name").agg(F.count(F.lit(1)).alias("n"))
    session_types = (click_stream.where(F.col("event_name").isNotNull())
                     .select("session_id", "event_name").distinct())
    owners = session_owners(bookings)
    reached = (session_types.join(owners, "session_id")
               .select("event_name", "customer_id").distinct()
               .groupBy("event_name").agg(F.count(F.lit(1)).alias("shoppers")))
    n_shoppers = scalar(shoppers, F.count(F.lit(1)))
    return (with_share(per_type, "n")
            .join(reached, "event_name", "left")
            .select("event_name", "n", "share",
                    F.coalesce("shoppers", F.lit(0)).cast("long").alias("shoppers"),
                    (F.coalesce("shoppers", F.lit(0)) / n_shoppers).alias("shopper_share")))


EVENT_REACH_SQL = """
with e as (select distinct on (event_id) * from click_stream where event_name is not null),
o as (select distinct customer_id, session_id from bookings where customer_id is not null),
r as (select e.event_name, count(distinct o.customer_id) as shoppers
      from e join o on o.session_id = e.session_id group by 1)
select e.event_name, count(*) as n, count(*) / (select count(*) from e) as share,
       coalesce(max(r.shoppers), 0) as shoppers,
       coalesce(max(r.shoppers), 0) / (select count(*) from shoppers) as shopper_share
from e left join r on r.event_name = e.event_name group by e.event_name
"""


def checkout_rate(click_stream: DataFrame, bookings: DataFrame, shoppers: DataFrame,
                  by: str = "gender") -> DataFrame:
    """Booking events per add-to-cart event by a shopper attribute; idle shoppers count as 0."""
    per_session = _session_event_counts(
        unique_events(click_stream, F.col("event_name").isin("ADD_TO_CART", "BOOKING")), ["ADD_TO_CART", "BOOKING"])
    per_customer = (session_owners(bookings).join(per_session, "session_id")
                    .groupBy("customer_id")
                    .agg(F.sum("add_to_cart").alias("add_to_cart"), F.sum("booking").alias("booking")))
    people = shoppers.select("customer_id", F.col(by).cast("string").alias("group_value"))
    joined = people.join(per_customer, "customer_id", "left")
    out = joined.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("n_shoppers"),
        F.coalesce(F.sum("add_to_cart"), F.lit(0)).cast("long").alias("add_to_cart"),
        F.coalesce(F.sum("booking"), F.lit(0)).cast("long").alias("booking"))
    return out.withColumn("checkout_rate",
                          F.when(F.col("add_to_cart") != 0, F.col("booking") / F.col("add_to_cart")))


CHECKOUT_RATE_BY_GENDER_SQL = """
with e as (select distinct on (event_id) * from click_stream),
s as (select session_id, count(*) filter (where event_name = 'ADD_TO_CART') as a,
             count(*) filter (where event_name = 'BOOKING') as b from e group by 1),
o as (select distinct customer_id, session_id from bookings where customer_id is not null),
c as (select o.customer_id, sum(a) as a, sum(b) as b from o join s using (session_id) group by 1)
select sh.gender as group_value, count(*) as n_shoppers, coalesce(sum(c.a), 0) as add_to_cart,
       coalesce(sum(c.b), 0) as booking,
       case when coalesce(sum(c.a), 0) <> 0 then coalesce(sum(c.b), 0) / sum(c.a) end as checkout_rate
from shoppers sh left join c using (customer_id) group by sh.gender
"""


# --- shopper and catalogue profiles --------------------------------------------------------

def shopper_enrichment(shoppers: DataFrame, as_of: dt.date = REFERENCE_DATE) -> DataFrame:
    """Age, age band, account length in months and join year at ``as_of``."""
    age = age_years("birthdate", as_of)
    return shoppers.select(
        "customer_id", age.alias("age"), age_band(age).alias("age_band"),
        floor_date_units("first_join_date", F.lit(as_of), MONTH_DAYS).alias("account_length"),
        F.year("first_join_date").alias("join_year"))


SHOPPER_ENRICHMENT_SQL = """
select customer_id, cast(floor(date_diff('day', birthdate, date '2022-08-01') / 365.2425) as integer) as age,
  case when floor(date_diff('day', birthdate, date '2022-08-01') / 365.2425) < 15 then '<15'
       when floor(date_diff('day', birthdate, date '2022-08-01') / 365.2425) between 15 and 35 then '15-35'
       else '>35' end as age_band,
  cast(floor(date_diff('day', first_join_date, date '2022-08-01') / 30.436875) as integer) as account_length,
  year(first_join_date) as join_year
from shoppers
"""


def demographics_distribution(shoppers: DataFrame, as_of: dt.date = REFERENCE_DATE,
                              bins: int = 10) -> DataFrame:
    """Shares per gender, device, province and age band, plus an age histogram by gender."""
    enriched = shoppers.select("gender", "device_type", "home_location",
                               age_years("birthdate", as_of).alias("age")).withColumn("age_band", age_band("age"))
    cols = ["gender", "device_type", "home_location", "age_band"]
    long = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.*")
    shares = value_counts(long, "value", by=["column"]).select(
        F.lit("share").alias("kind"), "column", "value", "n", "share")
    aged = enriched.where(F.col("age").isNotNull() & F.col("gender").isNotNull())
    lo, hi = scalar(aged, F.min("age")), scalar(aged, F.max("age"))
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("age") - lo) / width).cast("int") + 1, F.lit(bins)))
    hist = value_counts(aged.select("gender", b.alias("bin")), "bin", by=["gender"]).select(
        F.lit("age_bin").alias("kind"), F.col("gender").alias("column"),
        F.col("bin").cast("string").alias("value"), "n", "share")
    return shares.unionByName(hist)


def catalogue_mix(styles: DataFrame) -> DataFrame:
    """Products per value of each descriptive attribute, with shares."""
    cols = ["gender", "master_category", "sub_category", "article_type", "base_colour", "season",
            "year", "usage"]
    long = styles.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.*")
    return value_counts(long, "value", by=["column"])


CATALOGUE_MIX_SQL = "\nunion all\n".join(
    f"select '{c}' as \"column\", cast({c} as varchar) as value, count(*) as n, "
    f"count(*) / sum(count(*)) over () as share from styles where {c} is not null group by {c}"
    for c in ["gender", "master_category", "sub_category", "article_type", "base_colour", "season",
              "year", "usage"])


# --- booking reports -----------------------------------------------------------------------

def monthly_active_buyers(bookings: DataFrame, since: dt.date = dt.date(2021, 1, 1),
                          first_order_only: bool = False) -> DataFrame:
    """Per month from ``since``: shoppers with a successful booking, and those using a promo.

    ``first_order_only`` counts a shopper only when their first booking of the month (by time,
    then booking id) succeeded, so a failed first attempt hides them for that month.
    """
    src = bookings.where(F.col("customer_id").isNotNull() & (F.col("created_at") >= F.lit(since)))
    if first_order_only:
        src = (keep_first(src.select("customer_id", "created_at", "booking_id", "payment_status", "promo_code")
                          .withColumn("month", month_start("created_at")),
                          ["customer_id", "month"], ["created_at", "booking_id"]))
    # grouped per (month, shopper) with max(promo): repeated rows need no dedup pass
    ok = (src.where(is_success())
          .select(month_start("created_at").alias("month"), "customer_id",
                  F.col("promo_code").isNotNull().alias("promo")))
    per_customer = ok.groupBy("month", "customer_id").agg(F.max("promo").alias("promo"))
    return per_customer.groupBy("month").agg(F.count(F.lit(1)).alias("active_buyers"),
                                             F.count_if("promo").alias("promo_buyers"))


MONTHLY_ACTIVE_BUYERS_SQL = """
select cast(date_trunc('month', created_at) as date) as month, count(distinct customer_id) as active_buyers,
       count(distinct customer_id) filter (where promo_code is not null) as promo_buyers
from bookings where customer_id is not null and payment_status = 'Success'
  and created_at >= timestamp '2021-01-01' group by 1
"""


def payment_breakdown(bookings: DataFrame) -> DataFrame:
    """Successful bookings per payment method and all bookings per status, with shares.

    One dedup and one ``cube`` over (status, method) give both breakdowns; they are read off
    the small cube in a single projection, so the bookings are aggregated once.
    """
    b = unique_bookings(bookings)
    g = b.cube("payment_status", "payment_method").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(is_success()).alias("n_ok"), F.grouping_id().alias("_g"))
    # grouping id: 1 = per status (method rolled up), 2 = per method (status rolled up)
    rows = g.select(
        F.when(F.col("_g") == 1, "status").when(F.col("_g") == 2, "method").alias("breakdown"),
        F.when(F.col("_g") == 1, F.col("payment_status")).when(F.col("_g") == 2, F.col("payment_method")).alias("value"),
        F.when(F.col("_g") == 1, F.col("n_all")).when(F.col("_g") == 2, F.col("n_ok")).alias("n"))
    # at most (statuses + methods) rows: a window per breakdown is tiny; its total includes bookings
    # without a value, which form no row
    rows = (rows.where(F.col("breakdown").isNotNull() & (F.col("n") > 0))
            .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("breakdown"))))
    return rows.where(F.col("value").isNotNull())


PAYMENT_BREAKDOWN_SQL = """
with b as (select distinct on (booking_id) * from bookings)
select 'method' as breakdown, payment_method as value, count(*) as n,
       count(*) / (select count(*) from b where payment_status = 'Success') as share
from b where payment_status = 'Success' and payment_method is not null group by 2
union all
select 'status', payment_status, count(*), count(*) / (select count(*) from b)
from b where payment_status is not null group by 2
"""


def promo_performance(bookings: DataFrame) -> DataFrame:
    """Bookings and mean discount per promo code."""
    return (unique_bookings(bookings, F.col("promo_code").isNotNull())
            .groupBy("promo_code").agg(F.count(F.lit(1)).alias("bookings"),
                                       F.avg("promo_amount").alias("avg_promo_amount")))


PROMO_PERFORMANCE_SQL = """
with b as (select distinct on (booking_id) * from bookings)
select promo_code, count(*) as bookings, avg(promo_amount) as avg_promo_amount
from b where promo_code is not null group by 1
"""


def product_units(bookings: DataFrame) -> DataFrame:
    """Units per product over successful bookings."""
    lines = explode_items(unique_bookings(bookings, is_success()), [])
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").alias("units"))
            .where(F.col("units").isNotNull()))


def product_extremes(bookings: DataFrame, styles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best- and least-selling products with their display names."""
    units = product_units(bookings)
    top = top_k(units, [F.col("units").desc(), F.col("product_id").asc()], k).withColumn("side", F.lit("top"))
    bottom = top_k(units, [F.col("units").asc(), F.col("product_id").asc()], k).withColumn("side", F.lit("bottom"))
    names = styles.select(F.col("id").cast("long").alias("product_id"), "product_display_name")
    return (top.unionByName(bottom).join(names, "product_id", "left")
            .select("side", F.col("rank").cast("int"), "product_id", F.col("units").cast("long"),
                    "product_display_name"))


_SQL_LINES = """
with b as (select distinct on (booking_id) * from bookings),
l as (select b.*, unnest(from_json(replace(replace(product_metadata, '''', '"'), 'None', 'null'),
        '[{"product_id":"BIGINT","quantity":"INTEGER","item_price":"BIGINT"}]'), recursive := true)
      from b)
"""

PRODUCT_EXTREMES_SQL = _SQL_LINES + """,
u as (select product_id, sum(quantity) as units from l where payment_status = 'Success'
      and product_id is not null group by 1 having sum(quantity) is not null),
r as (select 'top' as side, cast(row_number() over (order by units desc, product_id) as integer) as rank, * from u
      union all
      select 'bottom', cast(row_number() over (order by units, product_id) as integer), * from u)
select side, rank, product_id, units, s.product_display_name
from r left join styles s on s.id = r.product_id where rank <= 5
"""


def lead_time_distribution(bookings: DataFrame) -> DataFrame:
    """Bookings per whole day between booking and shipment deadline."""
    return (unique_bookings(bookings)
            .groupBy(floor_days("created_at", "shipment_date_limit").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("n")))


LEAD_TIME_DISTRIBUTION_SQL = """
with b as (select distinct on (booking_id) * from bookings)
select cast(floor(epoch_us(shipment_date_limit - created_at) / 86400000000.0) as bigint) as lead_days,
       count(*) as n from b group by 1
"""


def order_seasonality(bookings: DataFrame) -> DataFrame:
    """Successful bookings per month of year, weekday (Monday = 0) and hour."""
    b = unique_bookings(bookings, is_success() & F.col("created_at").isNotNull())
    parts = {"month": F.month("created_at"), "weekday": weekday("created_at"), "hour": F.hour("created_at")}
    long = b.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), e.cast("int").alias("value")) for p, e in parts.items()])).alias("kv")
    ).select("kv.*")
    return long.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))


ORDER_SEASONALITY_SQL = """
with b as (select distinct on (booking_id) * from bookings
           where payment_status = 'Success' and created_at is not null)
select 'month' as part, month(created_at) as value, count(*) as n from b group by 2
union all select 'weekday', isodow(created_at) - 1, count(*) from b group by 2
union all select 'hour', hour(created_at), count(*) from b group by 2
"""


def promo_seasonality(bookings: DataFrame) -> DataFrame:
    """Per month of year, distinct (shopper, year) pairs that used a promo code."""
    # distinct (month, shopper, year) triples: repeated booking rows collapse on their own
    b = bookings.where(F.col("promo_code").isNotNull() & F.col("customer_id").isNotNull()
                       & F.col("created_at").isNotNull())
    return (b.select(F.month("created_at").alias("month"), "customer_id", F.year("created_at").alias("y"))
            .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n")))


PROMO_SEASONALITY_SQL = """
select month(created_at) as month, count(distinct (customer_id, year(created_at))) as n
from bookings where promo_code is not null and customer_id is not null and created_at is not null
group by 1
"""


def keyword_sessions(click_stream: DataFrame, keyword: str) -> DataFrame:
    """Sessions with an event whose metadata contains ``keyword`` (case-sensitive)."""
    return (click_stream.where(F.col("event_metadata").contains(keyword))
            .select("session_id").distinct())


def keyword_affinity(click_stream: DataFrame, bookings: DataFrame, styles: DataFrame,
                     keyword: str = "Thrift", k: int = 20) -> DataFrame:
    """Top products bought successfully in sessions that mention ``keyword``."""
    sessions = keyword_sessions(click_stream, keyword)
    b = unique_bookings(bookings, is_success()).join(sessions, "session_id", "left_semi")
    units = (explode_items(b, []).where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").alias("units"))
             .where(F.col("units").isNotNull()))
    best = top_k(units, [F.col("units").desc(), F.col("product_id").asc()], k)
    info = styles.select(F.col("id").cast("long").alias("product_id"), "article_type", "product_display_name")
    return (best.join(info, "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", F.col("units").cast("long"),
                    "article_type", "product_display_name"))


KEYWORD_AFFINITY_SQL = _SQL_LINES + """,
s as (select distinct session_id from click_stream where event_metadata like '%Thrift%'),
u as (select product_id, sum(quantity) as units from l
      where payment_status = 'Success' and product_id is not null
        and session_id in (select session_id from s) group by 1 having sum(quantity) is not null),
r as (select cast(row_number() over (order by units desc, product_id) as integer) as rank, * from u)
select rank, product_id, units, st.article_type, st.product_display_name
from r left join styles st on st.id = r.product_id where rank <= 20
"""


def keyword_affinity_by_segment(click_stream: DataFrame, bookings: DataFrame, styles: DataFrame,
                                shoppers: DataFrame, keyword: str = "Thrift", k: int = 5,
                                as_of: dt.date = REFERENCE_DATE) -> DataFrame:
    """Top article types bought in keyword sessions per shopper gender and adult flag."""
    sessions = keyword_sessions(click_stream, keyword)
    b = unique_bookings(bookings, is_success()).join(sessions, "session_id", "left_semi")
    people = (shoppers.select("customer_id", "gender", age_years("birthdate", as_of).alias("age"))
              .where(F.col("gender").isNotNull() & F.col("age").isNotNull()))
    lines = explode_items(b.where(F.col("customer_id").isNotNull()), ["customer_id"])
    kinds = styles.select(F.col("id").cast("long").alias("product_id"), "article_type")
    units = (lines.join(people, "customer_id").join(kinds, "product_id")
             .groupBy("gender", (F.col("age") >= 15).alias("adult"), "article_type")
             .agg(F.sum("quantity").alias("units")).where(F.col("units").isNotNull()))
    ranked = top_per_group(units, ["gender", "adult"], [F.col("units").desc(), F.col("article_type").asc()],
                           k, ties=False)
    return ranked.select("gender", "adult", F.col("rank").cast("int"), "article_type",
                         F.col("units").cast("long"))


def successful_booking_lines(bookings: DataFrame, styles: DataFrame) -> DataFrame:
    """Exploded lines of successful bookings with catalogue attributes (left join)."""
    lines = explode_items(unique_bookings(bookings, is_success()),
                          ["booking_id", "customer_id", "created_at"])
    info = styles.select(F.col("id").cast("long").alias("product_id"), "gender", "article_type",
                         "base_colour", "year", "product_display_name")
    return lines.join(info, "product_id", "left").select(
        "booking_id", "position", "customer_id", "created_at", "product_id", "quantity",
        "gender", "article_type", "base_colour", "year", "product_display_name")


SUCCESSFUL_BOOKING_LINES_SQL = """
with b as (select distinct on (booking_id) * from bookings where payment_status = 'Success'),
l as (select booking_id, customer_id, created_at, unnest(generate_series(1, len(items))) as position,
             unnest(items) as item
      from (select *, from_json(replace(replace(product_metadata, '''', '"'), 'None', 'null'),
              '[{"product_id":"BIGINT","quantity":"INTEGER","item_price":"BIGINT"}]') as items from b))
select l.booking_id, cast(l.position as integer) as position, l.customer_id, l.created_at,
       l.item.product_id as product_id, l.item.quantity as quantity, s.gender, s.article_type,
       s.base_colour, s.year, s.product_display_name
from l left join styles s on s.id = l.item.product_id
"""


def cohort_retention(bookings: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Monthly cohorts by first successful booking and their retention per later month."""
    # distinct (shopper, month) pairs: repeated booking rows collapse without a dedup pass
    active = (bookings.where(F.col("customer_id").isNotNull() & is_success() & F.col("created_at").isNotNull())
              .select("customer_id", month_start("created_at").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    if since is not None:
        cohorts = cohorts.where(F.col("cohort_month") >= F.lit(since))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    period = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month") + 1).cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", period.alias("period")).agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "period", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


COHORT_RETENTION_SQL = """
with a as (select distinct customer_id, cast(date_trunc('month', created_at) as date) as month
           from bookings where customer_id is not null and payment_status = 'Success'
             and created_at is not null),
c as (select customer_id, min(month) as cohort_month from a group by 1),
z as (select cohort_month, count(*) as cohort_size from c group by 1),
p as (select c.cohort_month, cast((year(a.month) - year(c.cohort_month)) * 12 + month(a.month)
             - month(c.cohort_month) + 1 as integer) as period, count(*) as active
      from a join c using (customer_id) group by 1, 2)
select p.cohort_month, p.period, z.cohort_size, p.active, p.active / z.cohort_size as retention
from p join z using (cohort_month)
"""


# --- jobs over a folder of tables ----------------------------------------------------------

def event_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return event_mix(Tables(spark, root).click_stream)


def like_for_like_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return like_for_like_counts(t.click_stream, t.shoppers, t.bookings)


def top_searches_job(spark: SparkSession, root: str) -> DataFrame:
    return top_searches(Tables(spark, root).click_stream)


def top_search_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_search_trend(Tables(spark, root).click_stream)


def event_reach_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return event_reach(t.click_stream, t.bookings, t.shoppers)


def checkout_rate_by_gender_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking events per add-to-cart event by shopper gender; idle shoppers count as zero."""
    t = Tables(spark, root)
    return checkout_rate(t.click_stream, t.bookings, t.shoppers, by="gender")


def shopper_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    return shopper_enrichment(Tables(spark, root).shoppers)


def demographics_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return demographics_distribution(Tables(spark, root).shoppers)


def catalogue_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_mix(Tables(spark, root).styles)


def monthly_active_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_buyers(Tables(spark, root).bookings)


def payment_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_breakdown(Tables(spark, root).bookings)


def promo_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_performance(Tables(spark, root).bookings)


def product_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_extremes(t.bookings, t.styles)


def lead_time_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_time_distribution(Tables(spark, root).bookings)


def order_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    return order_seasonality(Tables(spark, root).bookings)


def promo_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_seasonality(Tables(spark, root).bookings)


def keyword_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return keyword_affinity(t.click_stream, t.bookings, t.styles)


def keyword_affinity_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return keyword_affinity_by_segment(t.click_stream, t.bookings, t.styles, t.shoppers)


def successful_booking_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return successful_booking_lines(t.bookings, t.styles)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Tables(spark, root).bookings)


# --- approximate reports for very large logs -----------------------------------------------

def approx_monthly_active_shoppers(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct shoppers with a successful booking per month by HyperLogLog++ (relative
    standard deviation ``rsd``); repeated booking rows need no dedup for a distinct count."""
    ok = bookings.where(is_success() & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    return ok.groupBy(month_start("created_at").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_shoppers"))


def approx_top_searches(click_stream: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Search terms holding more than ``threshold`` of all searches (between the 0.5% floor and
    the 1% guarantee). Counts are combined map-side, so only distinct terms are shuffled, and
    they are exact, which is within any approximation bound."""
    searches = search_terms(click_stream)
    counts = searches.groupBy("term").agg(F.count(F.lit(1)).alias("approx_n"))
    total = scalar(searches, F.count(F.lit(1)))
    return counts.where(F.col("approx_n") > total * threshold)


def approx_monthly_active_shoppers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_active_shoppers(Tables(spark, root).bookings)


def approx_top_searches_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_searches(Tables(spark, root).click_stream)


# --- booking line table --------------------------------------------------------------------

def booking_lines(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, quarantine): one row per listed item of each booking, and the bookings whose
    product list could not be parsed, with a reason. Law: rows per booking = list length."""
    b = unique_bookings(bookings).withColumn("_items", booking_items("product_metadata"))
    bad = (b.where(F.col("_items").isNull())
           .select("booking_id", "product_metadata",
                   F.lit("product_metadata is not a list of product dicts").alias("reason")))
    keep = ["booking_id", "customer_id", "session_id", "created_at", "payment_status", "promo_code"]
    lines = (b.select(*keep, F.posexplode("_items").alias("_pos", "_item"))
             .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                     F.col("_item.product_id").alias("product_id"), F.col("_item.quantity").alias("quantity"),
                     F.col("_item.item_price").alias("item_price"))
             .withColumn("line_amount", F.col("quantity").cast("long") * F.col("item_price"))
             .select("booking_id", "position", *keep[1:], "product_id", "quantity", "item_price", "line_amount"))
    return lines, bad


BOOKING_LINES_EXPLODE_SQL = """
with b as (select distinct on (booking_id) * from bookings),
l as (select booking_id, customer_id, session_id, created_at, payment_status, promo_code,
             unnest(generate_series(1, len(items))) as position, unnest(items) as item
      from (select *, from_json(replace(replace(product_metadata, '''', '"'), 'None', 'null'),
              '[{"product_id":"BIGINT","quantity":"INTEGER","item_price":"BIGINT"}]') as items from b))
select booking_id, cast(position as integer) as position, customer_id, session_id, created_at, payment_status,
       promo_code, item.product_id as product_id, item.quantity as quantity, item.item_price as item_price,
       item.quantity * item.item_price as line_amount
from l
"""


def booking_lines_explode_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the booking line table and the quarantine of unparsable bookings; return the lines."""
    from cartwheel.session import result_dir
    out = result_dir(spark, "booking_lines", root)
    lines, bad = booking_lines(Tables(spark, root).bookings)
    bad.write.parquet(f"{out}/quarantine")
    lines.write.parquet(f"{out}/booking_lines")
    return spark.read.parquet(f"{out}/booking_lines")


def checkout_rate_by_device_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking events per add-to-cart event by shopper device type."""
    t = Tables(spark, root)
    return checkout_rate(t.click_stream, t.bookings, t.shoppers, by="device_type")


CHECKOUT_RATE_BY_DEVICE_SQL = CHECKOUT_RATE_BY_GENDER_SQL.replace("sh.gender", "sh.device_type")


DEMOGRAPHICS_DISTRIBUTION_SQL = """
with s as (select gender, device_type, home_location,
                  floor(date_diff('day', birthdate, date '2022-08-01') / 365.2425) as age from shoppers),
e as (select *, case when age < 15 then '<15' when age between 15 and 35 then '15-35' else '>35' end as age_band from s),
l as (select 'gender' as "column", gender as value from e union all select 'device_type', device_type from e
      union all select 'home_location', home_location from e union all select 'age_band', age_band from e),
sh as (select 'share' as kind, "column", value, count(*) as n,
              count(*) / sum(count(*)) over (partition by "column") as share
       from l where value is not null group by 2, 3),
ag as (select gender, age from e where age is not null and gender is not null),
b as (select min(age) as lo, max(age) as hi from ag),
bins as (select gender, case when hi = lo then 1 else least(cast(floor((age - lo) / ((hi - lo) / 10)) as integer) + 1, 10) end as bin
         from ag, b)
select * from sh
union all
select 'age_bin', gender, cast(bin as varchar), count(*), count(*) / sum(count(*)) over (partition by gender)
from bins group by gender, bin
"""

KEYWORD_AFFINITY_BY_SEGMENT_SQL = _SQL_LINES + """,
s as (select distinct session_id from click_stream where event_metadata like '%Thrift%'),
p as (select customer_id, gender, floor(date_diff('day', birthdate, date '2022-08-01') / 365.2425) as age
      from shoppers where gender is not null and birthdate is not null),
u as (select p.gender, p.age >= 15 as adult, st.article_type, sum(l.quantity) as units
      from l join p using (customer_id) join styles st on st.id = l.product_id
      where l.payment_status = 'Success' and l.session_id in (select session_id from s)
      group by 1, 2, 3 having sum(l.quantity) is not null),
r as (select *, cast(row_number() over (partition by gender, adult order by units desc, article_type) as integer) as rank
      from u)
select gender, adult, rank, article_type, units from r where rank <= 5
"""


def numbered_regions(shoppers: DataFrame, regions: int = 6) -> DataFrame:
    """A stand-in mapping (``home_location``, ``region``): provinces in order, dealt to R0, R1 and so on."""
    places = shoppers.agg(F.sort_array(F.collect_set("home_location")).alias("places"))  # as many as provinces
    return places.select(F.posexplode("places").alias("i", "home_location")).select(
        "home_location", F.concat(F.lit("R"), F.col("i") % regions).alias("region"))


def sales_by_region(bookings: DataFrame, shoppers: DataFrame, regions: DataFrame, other: str = "other") -> DataFrame:
    """Buyers, successful bookings and revenue per home region and year, with the region's share of the year.

    ``regions`` maps ``home_location`` to ``region``. Shoppers without a mapped province, and
    customers who are no shoppers, belong to ``other``.
    """
    homes = (shoppers.select("customer_id", "home_location").dropDuplicates(["customer_id"])
             .join(regions, "home_location").select("customer_id", "region"))
    ok = unique_bookings(bookings, F.col("customer_id").isNotNull() & F.col("created_at").isNotNull() & is_success())
    per = (ok.join(homes, "customer_id", "left")
           .groupBy(F.coalesce("region", F.lit(other)).alias("region"), F.year("created_at").alias("year"))
           .agg(F.count_distinct("customer_id").alias("buyers"), F.count(F.lit(1)).alias("n_bookings"),
                F.coalesce(F.sum(money("total_amount")), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    year = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy("year"))  # a row per region
    return per.withColumn("revenue_share", F.when(year != 0, F.col("revenue").cast("double") / year))


SALES_BY_REGION_SQL = """
with r as (select home_location, 'R' || ((row_number() over (order by home_location) - 1) % 6) as region
           from (select distinct home_location from shoppers where home_location is not null)),
b as (select distinct on (booking_id) * from bookings),
p as (select coalesce(region, 'other') as region, year(created_at) as year, count(distinct customer_id) as buyers,
             count(*) as n_bookings, coalesce(sum(cast(total_amount as decimal(18,2))), 0) as revenue
      from b left join (select distinct on (customer_id) customer_id, home_location from shoppers) s using (customer_id)
      left join r using (home_location)
      where payment_status = 'Success' and b.customer_id is not null and created_at is not null group by 1, 2)
select *, revenue / nullif(sum(revenue) over (partition by year), 0) as revenue_share from p
"""


def sales_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales per home region and year, provinces grouped by the stand-in mapping."""
    t = Tables(spark, root)
    return sales_by_region(t.bookings, t.shoppers, numbered_regions(t.shoppers))


FUNNEL = ["HOMEPAGE", "ITEM_DETAIL", "ADD_TO_CART", "BOOKING"]


def booking_funnel(click_stream: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Sessions per month that reach each step in order, with their share of the step before and of the first.

    A session reaches a step at its earliest such event that is not before the step ahead of it, and
    counts in the month of its first step. Minima need no removal of repeated events, and a session
    with very many events is one row once it is reduced.
    """
    events = click_stream.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    reached = None
    for i, name in enumerate(steps):
        step = events.where(F.col("event_name") == name).select("session_id", "event_time")
        if reached is not None:
            step = (step.join(reached.select("session_id", f"t{i - 1}"), "session_id")
                    .where(F.col("event_time") >= F.col(f"t{i - 1}")))
        step = step.groupBy("session_id").agg(F.min("event_time").alias(f"t{i}"))
        reached = step if reached is None else reached.join(step, "session_id", "left")
    counts = reached.groupBy(F.to_date(F.date_trunc("month", "t0")).alias("month")).agg(
        *[F.count(f"t{i}").alias(f"n{i}") for i in range(len(steps))])
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("event_name"), F.col(f"n{i}").alias("sessions"),
                     (F.try_divide(f"n{i}", f"n{i - 1}") if i else F.lit(None).cast("double")).alias("step_rate"),
                     F.try_divide(f"n{i}", "n0").alias("total_rate")) for i, name in enumerate(steps)]
    return counts.select("month", F.inline(F.array(*rows)))


BOOKING_FUNNEL_SQL = """
with a as (select session_id, min(event_time) as t from click_stream where event_name = 'HOMEPAGE' group by 1),
b as (select session_id, min(event_time) as t from click_stream join a using (session_id)
      where event_name = 'ITEM_DETAIL' and event_time >= a.t group by 1),
c as (select session_id, min(event_time) as t from click_stream join b using (session_id)
      where event_name = 'ADD_TO_CART' and event_time >= b.t group by 1),
d as (select session_id, min(event_time) as t from click_stream join c using (session_id)
      where event_name = 'BOOKING' and event_time >= c.t group by 1),
m as (select cast(date_trunc('month', a.t) as date) as month, count(*) as n1, count(b.t) as n2, count(c.t) as n3,
             count(d.t) as n4
      from a left join b using (session_id) left join c using (session_id) left join d using (session_id)
      where session_id is not null group by 1)
select month, 1 as step, 'HOMEPAGE' as event_name, n1 as sessions, null as step_rate, n1 / n1 as total_rate from m
union all select month, 2, 'ITEM_DETAIL', n2, n2 / n1, n2 / n1 from m
union all select month, 3, 'ADD_TO_CART', n3, n3 / nullif(n2, 0), n3 / n1 from m
union all select month, 4, 'BOOKING', n4, n4 / nullif(n3, 0), n4 / n1 from m
"""


def booking_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions from homepage to booking, step by step."""
    return booking_funnel(Tables(spark, root).click_stream)
