"""Customer 360 over the marketplace order export.

``order_facts`` reduces every child table (items, payments, reviews) to one row per order
*before* joining, so an order with many lines, payments and reviews never fans out. All
per-buyer profiles are then read off a single ``groupBy(customer_unique_id)`` over the facts;
the topical reports below select the columns they need from it and Catalyst prunes the rest.
Modes use ``mode(..., deterministic=True)``, whose per-group state is bounded here by the
small domains involved (months, weekdays, parts of day, payment types, categories).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_seconds, floor_days, part_of_day, weekday
from cartwheel.operators.ranking import with_quantiles
from cartwheel.operators.relational import drop_copies, keep_first, scalar, value_counts
from cartwheel.session import result_dir
from cartwheel.sources.tables import Tables

FACT_COLUMNS = ["order_id", "customer_unique_id", "customer_state", "customer_city",
                "order_purchase_timestamp", "items_in_order", "product_category",
                "product_weight_g", "payment_type", "review_score", "has_title_and_message",
                "total_price", "total_freight", "order_value", "year", "month", "weekday",
                "hour", "part_of_day"]


def order_facts(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                products: DataFrame) -> DataFrame:
    """One row per complete order: buyer, last item line, first payment, first review, category."""
    o = drop_copies(orders, ["order_id"]).select(
        "order_id", "customer_unique_id", "customer_state", "customer_city", "order_purchase_timestamp")
    last_item = keep_first(items.select("order_id", "order_item_id", "product_id", "price", "freight_value"),
                           ["order_id"], ["order_item_id"], descending=True)
    first_payment = keep_first(payments.select("order_id", "payment_sequential", "payment_type"),
                               ["order_id"], ["payment_sequential", "payment_type"])
    first_review = keep_first(
        reviews.select("order_id", "review_creation_date", "review_id", "review_score",
                       "review_comment_title", "review_comment_message"),
        ["order_id"], ["review_creation_date", "review_id"])
    prod = (products.where(F.col("product_category_name_english").isNotNull())
            .select("product_id", F.col("product_category_name_english").alias("product_category"),
                    "product_weight_g"))
    ts = F.col("order_purchase_timestamp")
    items_in_order = F.col("order_item_id")
    joined = (o.join(last_item, "order_id").join(first_payment, "order_id")
              .join(first_review, "order_id").join(prod, "product_id"))
    facts = joined.select(
        "order_id", "customer_unique_id", "customer_state", "customer_city", "order_purchase_timestamp",
        items_in_order.alias("items_in_order"), "product_category", "product_weight_g", "payment_type",
        "review_score",
        (F.col("review_comment_title").isNotNull() & F.col("review_comment_message").isNotNull())
        .alias("has_title_and_message"),
        (F.col("price") * items_in_order).alias("total_price"),
        (F.col("freight_value") * items_in_order).alias("total_freight"),
        (F.col("price") * items_in_order + F.col("freight_value") * items_in_order).alias("order_value"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), weekday(ts).alias("weekday"),
        F.hour(ts).alias("hour"), part_of_day(F.hour(ts)).alias("part_of_day"))
    return facts.dropna(how="any")


_SQL_FACTS = """
with o as (select distinct on (order_id) * from mp_orders),
i as (select * from (select *, row_number() over (partition by order_id order by order_item_id desc) rn
                     from mp_order_items) where rn = 1),
p as (select * from (select *, row_number() over (partition by order_id
                     order by payment_sequential, payment_type) rn from mp_payments) where rn = 1),
r as (select * from (select *, row_number() over (partition by order_id
                     order by review_creation_date, review_id) rn from mp_reviews) where rn = 1),
f0 as (
  select o.order_id, o.customer_unique_id, o.customer_state, o.customer_city, o.order_purchase_timestamp,
         i.order_item_id as items_in_order, pr.product_category_name_english as product_category,
         pr.product_weight_g, p.payment_type, r.review_score,
         (r.review_comment_title is not null and r.review_comment_message is not null) as has_title_and_message,
         i.price * i.order_item_id as total_price, i.freight_value * i.order_item_id as total_freight,
         i.price * i.order_item_id + i.freight_value * i.order_item_id as order_value,
         year(o.order_purchase_timestamp) as year, month(o.order_purchase_timestamp) as month,
         isodow(o.order_purchase_timestamp) - 1 as weekday, hour(o.order_purchase_timestamp) as hour,
         case when hour(o.order_purchase_timestamp) >= 5 and hour(o.order_purchase_timestamp) < 12 then 'morning'
              when hour(o.order_purchase_timestamp) >= 12 and hour(o.order_purchase_timestamp) < 17 then 'afternoon'
              when hour(o.order_purchase_timestamp) >= 17 and hour(o.order_purchase_timestamp) < 21 then 'evening'
              else 'night' end as part_of_day
  from o join i using (order_id) join p using (order_id) join r using (order_id)
  join mp_products pr on pr.product_id = i.product_id
  where pr.product_category_name_english is not null),
f as (select * from f0 where COLUMNS(*) is not null)
"""

ORDER_FACTS_SQL = _SQL_FACTS + "select * from f"


def customer_profile(facts: DataFrame, focus: str = "health_beauty", from_year: int = 2017,
                     to_year: int = 2018, pick: str = "mode") -> DataFrame:
    """The 33-column profile per buyer, from one aggregation over the order facts.

    Preferred month, weekday, part of day, payment type and category are true modes; with
    ``pick="max"`` they are the largest value instead (what a plain maximum would report).
    """
    def _mode(c: str) -> Column:
        return F.mode(F.col(c), deterministic=True) if pick == "mode" else F.max(c)

    latest = scalar(facts, F.max("order_purchase_timestamp"))
    first_order = F.min_by(F.struct("customer_state", "customer_city"),
                           F.struct("order_purchase_timestamp", "order_id"))
    n = F.count(F.lit(1))
    s_from = F.sum(F.when(F.col("year") == from_year, F.col("review_score")))
    s_to = F.sum(F.when(F.col("year") == to_year, F.col("review_score")))
    agg = facts.groupBy("customer_unique_id").agg(
        first_order.alias("_addr"),
        F.min("order_purchase_timestamp").alias("first_purchase_date"),
        F.max("order_purchase_timestamp").alias("last_purchase_date"),
        n.alias("total_order"),
        F.avg("items_in_order").alias("avg_item_ordered"),
        _mode("month").alias("modus_month_buy"), _mode("weekday").alias("modus_day_buy"),
        _mode("part_of_day").alias("modus_parts_of_day_buy"),
        F.avg("product_weight_g").alias("avg_weight_g"), F.stddev_samp("product_weight_g").alias("std_weight_g"),
        F.avg("order_value").alias("avg_value_per_order"),
        F.stddev_samp("order_value").alias("std_value_per_order"),
        _mode("payment_type").alias("preferred_payment_type"),
        F.count_distinct("product_category").alias("number_product_purchase_category"),
        _mode("product_category").alias("preferred_product_category"),
        F.sum(F.when(F.col("product_category") == focus, F.col("items_in_order"))).cast("long")
        .alias("health_beauty_total_order"),
        F.avg("review_score").alias("average_score"),
        F.nullif(F.count_if("has_title_and_message"), F.lit(0)).alias("total_order_in_review"),
        F.nullif(F.count_if(F.col("review_score") >= 4), F.lit(0)).alias("_pos"),
        F.nullif(F.count_if(F.col("review_score").between(1, 3)), F.lit(0)).alias("_neg"),
        s_from.cast("long").alias("s_from"), s_to.cast("long").alias("s_to"))
    delta = floor_days("first_purchase_date", "last_purchase_date")
    avg_days = F.col("delta_last_first") / F.col("total_order")
    growth = F.try_divide((F.col("s_to") - F.col("s_from")).cast("double"), F.col("s_from").cast("double"))
    avg_value = F.col("avg_value_per_order")
    out = (agg.withColumn("delta_last_first", delta)
           .withColumn("avg_days_1_order", avg_days)
           .withColumn("growth", growth))
    return out.select(
        "customer_unique_id",
        F.col("_addr.customer_state").alias("address_state"),
        F.col("_addr.customer_city").alias("address_city"),
        "first_purchase_date", "last_purchase_date", "total_order",
        F.when(F.col("total_order") <= 3, "few").otherwise("many").alias("order_frequency"),
        "delta_last_first", "avg_days_1_order",
        F.when((F.col("avg_days_1_order") >= 1) & (F.col("avg_days_1_order") <= 120), "active")
        .when(F.col("avg_days_1_order") > 120, "passive I").otherwise("passive II").alias("activity_status"),
        floor_days("last_purchase_date", latest).alias("recency_days"),
        "avg_item_ordered",
        F.when(F.col("avg_item_ordered") >= 5, "many").otherwise("few").alias("items_order_status"),
        "modus_month_buy", "modus_day_buy", "modus_parts_of_day_buy", "avg_weight_g", "std_weight_g",
        "avg_value_per_order",
        F.when(avg_value >= 2500, "expensive").when((avg_value > 1000) & (avg_value < 2500), "normal")
        .otherwise("cheap").alias("value_type"),
        "std_value_per_order", "preferred_payment_type", "number_product_purchase_category",
        "preferred_product_category", "health_beauty_total_order", "average_score",
        F.when((F.col("average_score") >= 4) & (F.col("average_score") <= 5), "satisfied")
        .otherwise("dissatisfied").alias("satisfaction_level"),
        "total_order_in_review",
        (F.col("total_order_in_review") / F.col("total_order")).alias("ratio_trx_reviewed"),
        "s_from", "s_to", "growth",
        F.col("growth").alias("growth_score_1y_%"),
        F.when(F.col("growth") > 0, "increase").when(F.col("growth") == 0, "no changes")
        .when(F.col("growth") < 0, "decrease").otherwise("no data").alias("growth_status"),
        (F.col("_pos") / F.col("total_order")).alias("ratio_positive_score"),
        (F.col("_neg") / F.col("total_order")).alias("ratio_negative_score"))


PROFILE_COLUMNS = [
    "customer_unique_id", "address_state", "address_city", "first_purchase_date", "last_purchase_date",
    "total_order", "order_frequency", "delta_last_first", "avg_days_1_order", "activity_status",
    "recency_days", "avg_item_ordered", "items_order_status", "modus_month_buy", "modus_day_buy",
    "modus_parts_of_day_buy", "avg_weight_g", "std_weight_g", "avg_value_per_order", "value_type",
    "std_value_per_order", "preferred_payment_type", "number_product_purchase_category",
    "preferred_product_category", "health_beauty_total_order", "average_score", "satisfaction_level",
    "total_order_in_review", "ratio_trx_reviewed", "growth_score_1y_%", "growth_status",
    "ratio_positive_score", "ratio_negative_score"]


def customer_360(facts: DataFrame, **kw) -> DataFrame:
    return customer_profile(facts, **kw).select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])


def purchase_lifecycle(facts: DataFrame) -> DataFrame:
    """Per buyer: order count and band, first and last purchase, span, days per order, activity status and recency."""
    return customer_profile(facts).select(
        "customer_unique_id", "total_order", "order_frequency", "first_purchase_date",
        "last_purchase_date", "delta_last_first", "avg_days_1_order", "activity_status", "recency_days")


def basket_and_weight(facts: DataFrame) -> DataFrame:
    """Per buyer: mean items per order with its band, and mean and sample deviation of product weight."""
    return customer_profile(facts).select("customer_unique_id", "avg_item_ordered", "items_order_status",
                                          "avg_weight_g", "std_weight_g")


def time_preferences(facts: DataFrame) -> DataFrame:
    """Per buyer: the most frequent purchase month, weekday and part of day (true modes, smallest on ties)."""
    return customer_profile(facts).select("customer_unique_id", "modus_month_buy", "modus_day_buy",
                                          "modus_parts_of_day_buy")


def order_value_profile(facts: DataFrame) -> DataFrame:
    """Per buyer: mean and spread of order value, a price band and the preferred payment type."""
    return customer_profile(facts).select("customer_unique_id", "avg_value_per_order", "std_value_per_order",
                                          "value_type", "preferred_payment_type")


def category_profile(facts: DataFrame, focus: str = "health_beauty") -> DataFrame:
    """Per buyer: distinct categories, preferred category and units of a focus category."""
    return customer_profile(facts, focus=focus).select(
        "customer_unique_id", "number_product_purchase_category", "preferred_product_category",
        "health_beauty_total_order")


def review_polarity(facts: DataFrame) -> DataFrame:
    """Among buyers with both positive (4-5) and negative (1-3) orders: how many lean each way
    (more positive than negative orders, more negative, or even)."""
    per = facts.groupBy("customer_unique_id").agg(
        F.count_if(F.col("review_score") >= 4).alias("pos"),
        F.count_if(F.col("review_score").between(1, 3)).alias("neg"))
    both = per.where((F.col("pos") > 0) & (F.col("neg") > 0))
    lean = F.when(F.col("pos") > F.col("neg"), "positive").when(F.col("neg") > F.col("pos"), "negative") \
        .otherwise("even")
    return value_counts(both.select(lean.alias("leaning")), "leaning", n="n_customers")


REVIEW_POLARITY_SQL = _SQL_FACTS + """,
pn as (select customer_unique_id, count(*) filter (where review_score >= 4) as pos,
             count(*) filter (where review_score between 1 and 3) as neg from f group by 1),
b as (select case when pos > neg then 'positive' when neg > pos then 'negative' else 'even' end as leaning
      from pn where pos > 0 and neg > 0)
select leaning, count(*) as n_customers, count(*) / (select count(*) from b) as share from b group by 1
"""


def review_polarity_job(spark: SparkSession, root: str) -> DataFrame:
    return review_polarity(facts_from(spark, root))


def review_profile(facts: DataFrame) -> DataFrame:
    """Per buyer: mean review score and band, commented orders and their share, positive and negative shares."""
    return customer_profile(facts).select(
        "customer_unique_id", "average_score", "satisfaction_level", "total_order_in_review",
        "ratio_trx_reviewed", "ratio_positive_score", "ratio_negative_score")


def score_growth(facts: DataFrame, from_year: int = 2017, to_year: int = 2018) -> DataFrame:
    """Per buyer: relative change of the yearly review-score sum between two years, and its status."""
    return customer_profile(facts, from_year=from_year, to_year=to_year).select(
        "customer_unique_id", "s_from", "s_to", "growth", "growth_status")


def customers_by_location(orders: DataFrame, level: str = "state") -> DataFrame:
    """Distinct buyers per state (or state and city) at the address of their first order."""
    o = drop_copies(orders, ["order_id"])
    first = o.groupBy("customer_unique_id").agg(
        F.min_by(F.struct("customer_state", "customer_city"),
                 F.struct("order_purchase_timestamp", "order_id")).alias("a"))
    if level == "city":
        keys = [F.col("a.customer_state").alias("customer_state"), F.col("a.customer_city").alias("customer_city")]
    else:
        keys = [F.col("a.customer_state").alias("customer_state"),
                F.lit(None).cast("string").alias("customer_city")]
    return first.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_customers"))


CUSTOMERS_BY_LOCATION_SQL = """
with o as (select distinct on (order_id) * from mp_orders),
f as (select customer_unique_id, arg_min(customer_state, (order_purchase_timestamp, order_id)) as customer_state
      from o group by 1)
select customer_state, null as customer_city, count(*) as n_customers from f group by 1
"""


def payment_mix(facts: DataFrame) -> DataFrame:
    """Orders and share per payment type over complete orders."""
    return value_counts(facts, "payment_type", n="n_orders")


def category_ranking(facts: DataFrame, by_state: bool = False) -> DataFrame:
    """Orders per category and year ranked within the year (and state)."""
    state = F.col("customer_state") if by_state else F.lit(None).cast("string")
    counts = facts.groupBy("year", state.alias("customer_state"), "product_category").agg(
        F.count(F.lit(1)).alias("n_orders"))
    w = Window.partitionBy("year", "customer_state").orderBy(F.col("n_orders").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def category_growth(facts: DataFrame, from_year: int = 2017, to_year: int = 2018) -> DataFrame:
    """Change in orders per category between two years, absent years counting as 0."""
    counts = (facts.where(F.col("year").isin(from_year, to_year))
              .groupBy("product_category").agg(F.count_if(F.col("year") == from_year).alias("n_from"),
                                               F.count_if(F.col("year") == to_year).alias("n_to")))
    return counts.withColumn("change", F.col("n_to") - F.col("n_from"))


_PROFILE_SQL = _SQL_FACTS + """,
lt as (select max(order_purchase_timestamp) as latest from f),
g as (select customer_unique_id, count(*) as total_order, min(order_purchase_timestamp) as first_purchase_date,
             max(order_purchase_timestamp) as last_purchase_date, avg(items_in_order) as avg_item_ordered,
             avg(product_weight_g) as avg_weight_g, stddev_samp(product_weight_g) as std_weight_g,
             avg(order_value) as avg_value_per_order, stddev_samp(order_value) as std_value_per_order,
             avg(review_score) as average_score,
             nullif(count(*) filter (where has_title_and_message), 0) as total_order_in_review,
             nullif(count(*) filter (where review_score >= 4), 0) as pos,
             nullif(count(*) filter (where review_score between 1 and 3), 0) as neg,
             sum(review_score) filter (where year = 2017) as s_from,
             sum(review_score) filter (where year = 2018) as s_to,
             count(distinct product_category) as number_product_purchase_category,
             sum(items_in_order) filter (where product_category = 'health_beauty') as health_beauty_total_order
      from f group by 1),
pm as (select customer_unique_id, arg_min(payment_type, (-n, payment_type)) as preferred_payment_type from
       (select customer_unique_id, payment_type, count(*) n from f group by 1, 2) group by 1),
pc as (select customer_unique_id, arg_min(product_category, (-n, product_category)) as preferred_product_category from
       (select customer_unique_id, product_category, count(*) n from f group by 1, 2) group by 1),
mm as (select customer_unique_id, arg_min(month, (-n, month)) as modus_month_buy from
       (select customer_unique_id, month, count(*) n from f group by 1, 2) group by 1),
md as (select customer_unique_id, arg_min(weekday, (-n, weekday)) as modus_day_buy from
       (select customer_unique_id, weekday, count(*) n from f group by 1, 2) group by 1),
mp as (select customer_unique_id, arg_min(part_of_day, (-n, part_of_day)) as modus_parts_of_day_buy from
       (select customer_unique_id, part_of_day, count(*) n from f group by 1, 2) group by 1),
x as (select g.*, cast(floor(epoch_us(last_purchase_date - first_purchase_date) / 86400000000.0) as bigint)
             as delta_last_first,
             cast(floor(epoch_us((select latest from lt) - last_purchase_date) / 86400000000.0) as bigint)
             as recency_days,
             case when s_from is null or s_to is null or s_from = 0 then null
                  else (s_to - s_from) / s_from end as growth
      from g)
"""

PURCHASE_LIFECYCLE_SQL = _PROFILE_SQL + """
select customer_unique_id, total_order, case when total_order <= 3 then 'few' else 'many' end as order_frequency,
       first_purchase_date, last_purchase_date, delta_last_first,
       delta_last_first / total_order as avg_days_1_order,
       case when delta_last_first / total_order between 1 and 120 then 'active'
            when delta_last_first / total_order > 120 then 'passive I' else 'passive II' end as activity_status,
       recency_days from x
"""

BASKET_AND_WEIGHT_SQL = _PROFILE_SQL + """
select customer_unique_id, avg_item_ordered, case when avg_item_ordered >= 5 then 'many' else 'few' end
       as items_order_status, avg_weight_g, std_weight_g from x
"""

TIME_PREFERENCES_SQL = _PROFILE_SQL + """
select customer_unique_id, modus_month_buy, modus_day_buy, modus_parts_of_day_buy
from x join mm using (customer_unique_id) join md using (customer_unique_id) join mp using (customer_unique_id)
"""

ORDER_VALUE_PROFILE_SQL = _PROFILE_SQL + """
select customer_unique_id, avg_value_per_order, std_value_per_order,
       case when avg_value_per_order >= 2500 then 'expensive'
            when avg_value_per_order > 1000 and avg_value_per_order < 2500 then 'normal' else 'cheap' end as value_type,
       preferred_payment_type from x join pm using (customer_unique_id)
"""

CATEGORY_PROFILE_SQL = _PROFILE_SQL + """
select customer_unique_id, number_product_purchase_category, preferred_product_category,
       health_beauty_total_order from x join pc using (customer_unique_id)
"""

REVIEW_PROFILE_SQL = _PROFILE_SQL + """
select customer_unique_id, average_score,
       case when average_score between 4 and 5 then 'satisfied' else 'dissatisfied' end as satisfaction_level,
       total_order_in_review, total_order_in_review / total_order as ratio_trx_reviewed,
       pos / total_order as ratio_positive_score, neg / total_order as ratio_negative_score from x
"""

SCORE_GROWTH_SQL = _PROFILE_SQL + """
select customer_unique_id, s_from, s_to, growth,
       case when growth > 0 then 'increase' when growth = 0 then 'no changes' when growth < 0 then 'decrease'
            else 'no data' end as growth_status from x
"""

PAYMENT_MIX_SQL = _SQL_FACTS + """
select payment_type, count(*) as n_orders, count(*) / (select count(*) from f) as share from f group by 1
"""

CATEGORY_RANKING_SQL = _SQL_FACTS + """
select year, null as customer_state, product_category, count(*) as n_orders,
       cast(rank() over (partition by year order by count(*) desc) as integer) as rank
from f group by year, product_category
"""

CATEGORY_GROWTH_SQL = _SQL_FACTS + """
select product_category, count(*) filter (where year = 2017) as n_from,
       count(*) filter (where year = 2018) as n_to,
       count(*) filter (where year = 2018) - count(*) filter (where year = 2017) as change
from f where year in (2017, 2018) group by 1
"""


# --- jobs over a folder of tables ----------------------------------------------------------

def facts_from(spark: SparkSession, root: str) -> DataFrame:
    """Build the order fact table once, write it below the shared folder and read it back.

    Every per-buyer report aggregates the facts and also needs a scalar over them (the latest
    purchase); reading a written table keeps the five child reductions and joins to one run.
    """
    t = Tables(spark, root)
    path = f"{result_dir(spark, 'order_facts', root)}/order_facts"
    order_facts(t.mp_orders, t.mp_order_items, t.mp_payments, t.mp_reviews, t.mp_products) \
        .write.parquet(path)
    return spark.read.parquet(path)


def order_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The order fact table, written below the shared folder."""
    return facts_from(spark, root)


def customer_360_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the 33-column profile per person, write it as a table and read it back."""
    path = f"{result_dir(spark, 'customer_360_profile', root)}/customer_360"
    customer_360(facts_from(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def customers_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_location(Tables(spark, root).mp_orders)


def purchase_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_lifecycle(facts_from(spark, root))


def basket_and_weight_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_and_weight(facts_from(spark, root))


def time_preferences_job(spark: SparkSession, root: str) -> DataFrame:
    return time_preferences(facts_from(spark, root))


def order_value_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_profile(facts_from(spark, root))


def category_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return category_profile(facts_from(spark, root))


def review_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return review_profile(facts_from(spark, root))


def score_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return score_growth(facts_from(spark, root))


def payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix(facts_from(spark, root))


def category_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return category_ranking(facts_from(spark, root))


def category_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return category_growth(facts_from(spark, root))


def customers_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per (state, city) at the address of their first order."""
    return customers_by_location(Tables(spark, root).mp_orders, level="city")


CUSTOMERS_BY_CITY_SQL = """
with o as (select distinct on (order_id) * from mp_orders),
f as (select customer_unique_id, arg_min((customer_state, customer_city), (order_purchase_timestamp, order_id)) as a
      from o group by 1)
select a[1] as customer_state, a[2] as customer_city, count(*) as n_customers from f group by 1, 2
"""


def category_ranking_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per category ranked within each (year, state)."""
    return category_ranking(facts_from(spark, root), by_state=True)


CATEGORY_RANKING_BY_STATE_SQL = _SQL_FACTS + """
select year, customer_state, product_category, count(*) as n_orders,
       cast(rank() over (partition by year, customer_state order by count(*) desc) as integer) as rank
from f group by year, customer_state, product_category
"""


def review_response_time(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Hours between a review and its answer per product category: mean, range and exact quantiles.

    The category is that of the order's last line; null where it is unknown. Repeated rows count once.
    """
    last = items.groupBy("order_id").agg(F.max_by("product_id", "order_item_id").alias("product_id"))
    names = products.select("product_id", F.col("product_category_name_english").alias("product_category")).distinct()
    hours = (reviews.distinct().join(last, "order_id", "left").join(names, "product_id", "left")
             .select("product_category", (elapsed_seconds("review_creation_date", "review_answer_timestamp") / 3600).alias("hours")))
    spread = hours.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("hours").alias("mean_hours"), F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"))
    quantiles = ["q1_hours", "median_hours", "q3_hours", "p90_hours"]
    return with_quantiles(spread, hours, ["product_category"], "hours", [0.25, 0.5, 0.75, 0.9], quantiles).select(
        "product_category", "n_reviews", "mean_hours", "min_hours", *quantiles, "max_hours")


REVIEW_RESPONSE_TIME_SQL = """
with l as (select order_id, arg_max(product_id, order_item_id) as product_id from mp_order_items group by 1),
h as (select product_category_name_english as product_category,
             epoch_us(review_answer_timestamp - review_creation_date) / 3.6e9 as hours
      from (select distinct * from mp_reviews) left join l using (order_id)
      left join (select distinct product_id, product_category_name_english from mp_products) using (product_id))
select product_category, count(*) as n_reviews, avg(hours) as mean_hours, min(hours) as min_hours,
       quantile_cont(hours, 0.25) as q1_hours, quantile_cont(hours, 0.5) as median_hours,
       quantile_cont(hours, 0.75) as q3_hours, quantile_cont(hours, 0.9) as p90_hours, max(hours) as max_hours
from h group by 1
"""


def review_response_time_job(spark: SparkSession, root: str) -> DataFrame:
    """How long answers to reviews take, per product category."""
    t = Tables(spark, root)
    return review_response_time(t.mp_reviews, t.mp_order_items, t.mp_products)
