"""Sales reports over an invoice star schema (orders, line items, customers, parts, nations).

Each report is a pure function of DataFrames plus a ``*_job(spark, root)`` that reads the
tables from a folder. Money is summed as decimal(18,2) so totals do not depend on the order
in which partitions are combined. Dimension tables of fixed size (nation) are broadcast;
everything else is left to adaptive execution, which only broadcasts a side after measuring it.
The ``*_SQL`` constants state each report in plain SQL over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money
from cartwheel.operators.relational import keep_group_max, scalar
from cartwheel.sources.tables import Tables

YEARS = tuple(range(1995, 2002))


def _lines_with_category(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                         line_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Line items with their order's columns and their part's category (inner joins)."""
    lines = lineitem.select("l_orderkey", "l_partkey", *line_cols)
    o = orders.select(F.col("o_orderkey"), *order_cols)
    p = part.select("p_partkey", F.col("p_type").alias("category"))
    return (lines.join(o, lines.l_orderkey == o.o_orderkey)
            .join(p, lines.l_partkey == p.p_partkey))


# --- order counts per customer -------------------------------------------------------------

def most_frequent_buyers(orders: DataFrame, customer: DataFrame, by: str = "count") -> DataFrame:
    """Customers whose order count equals the largest order count (ties kept).

    With ``by="amount"`` the measure is the customer's total order value (decimal) instead,
    i.e. the largest buyers by money rather than by number of orders.
    """
    measure = (F.count(F.lit(1)) if by == "count"
               else F.sum(money("o_totalprice")).cast("decimal(18,2)"))
    counts = (orders.where(F.col("o_custkey").isNotNull())
              .groupBy("o_custkey").agg(measure.alias("order_count")))
    top = counts.where(F.col("order_count") == scalar(counts, F.max("order_count")))
    names = customer.select("c_custkey", "c_name")
    return (top.join(names, top.o_custkey == names.c_custkey, "left")
            .select(top.o_custkey.alias("c_custkey"), "c_name", "order_count"))


MOST_FREQUENT_BUYERS_SQL = """
with counts as (select o_custkey, count(*) as order_count from orders
                where o_custkey is not null group by o_custkey)
select c.o_custkey as c_custkey, cu.c_name, c.order_count
from counts c left join customer cu on cu.c_custkey = c.o_custkey
where c.order_count = (select max(order_count) from counts)
"""


def multi_year_buyers(orders: DataFrame) -> DataFrame:
    """Customers with orders in two or more calendar years, and how many years."""
    return (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
            .groupBy("o_custkey").agg(F.count_distinct(F.year("o_orderdate")).alias("n_years"))
            .where(F.col("n_years") >= 2))


MULTI_YEAR_BUYERS_SQL = """
select o_custkey, count(distinct year(o_orderdate)) as n_years from orders
where o_custkey is not null and o_orderdate is not null
group by o_custkey having count(distinct year(o_orderdate)) >= 2
"""


def consecutive_month_buyers(orders: DataFrame, cross_year: bool = False) -> DataFrame:
    """Number of customers with orders in two adjacent calendar months.

    Months are reduced to distinct (customer, month) first, so the per-customer window sees
    at most one row per month however many orders a customer has.
    """
    months = (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
              .select("o_custkey",
                      (F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1).alias("mi"))
              .distinct())
    prev = F.lag("mi").over(Window.partitionBy("o_custkey").orderBy("mi"))
    adjacent = months.withColumn("prev", prev).where(F.col("prev") == F.col("mi") - 1)
    if not cross_year:
        adjacent = adjacent.where(F.pmod(F.col("mi"), F.lit(12)) != 0)  # January's predecessor is in another year
    return adjacent.agg(F.count_distinct("o_custkey").alias("n_customers"))


CONSECUTIVE_MONTH_BUYERS_SQL = """
with m as (select distinct o_custkey, year(o_orderdate) * 12 + month(o_orderdate) - 1 as mi
           from orders where o_custkey is not null and o_orderdate is not null)
select count(distinct a.o_custkey) as n_customers
from m a join m b on a.o_custkey = b.o_custkey and b.mi = a.mi + 1
where a.mi % 12 <> 11
"""


def inactive_in_year(customer: DataFrame, orders: DataFrame, year: int = 1998) -> DataFrame:
    """Customers with no order in ``year`` (anti-join)."""
    active = orders.where(F.col("o_custkey").isNotNull() & (F.year("o_orderdate") == year))
    return (customer.join(active, customer.c_custkey == active.o_custkey, "left_anti")
            .select("c_custkey", "c_name"))


INACTIVE_IN_YEAR_SQL = """
select c_custkey, c_name from customer c
where not exists (select 1 from orders o where o.o_custkey = c.c_custkey
                  and year(o.o_orderdate) = 1998)
"""


# --- category reports ----------------------------------------------------------------------

def best_category_by_country(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                             nation: DataFrame, part: DataFrame) -> DataFrame:
    """Per customer country, the category with the most lines and its percent share."""
    lines = _lines_with_category(lineitem, orders, part, [], ["o_custkey"])
    cust = customer.select("c_custkey", "c_nationkey")
    nat = F.broadcast(nation.select("n_nationkey", F.col("n_name").alias("country")))
    located = (lines.join(cust, lines.o_custkey == cust.c_custkey)
               .join(nat, cust.c_nationkey == nat.n_nationkey)
               .where(F.col("country").isNotNull() & F.col("category").isNotNull()))
    counts = located.groupBy("country", "category").agg(F.count(F.lit(1)).alias("line_count"))
    per_country = counts.groupBy("country").agg(F.sum("line_count").alias("country_lines"),
                                                 F.max("line_count").alias("line_count"))
    return (counts.join(per_country, ["country", "line_count"])
            .select("country", "category", "line_count", "country_lines",
                    F.round(F.lit(100.0) * F.col("line_count") / F.col("country_lines"), 2)
                    .alias("share_pct")))


BEST_CATEGORY_BY_COUNTRY_SQL = """
with c as (
  select n.n_name as country, p.p_type as category, count(*) as line_count
  from lineitem l join orders o on o.o_orderkey = l.l_orderkey
  join part p on p.p_partkey = l.l_partkey
  join customer cu on cu.c_custkey = o.o_custkey
  join nation n on n.n_nationkey = cu.c_nationkey
  where n.n_name is not null and p.p_type is not null
  group by 1, 2),
t as (select *, sum(line_count) over (partition by country) as country_lines,
             max(line_count) over (partition by country) as mx from c)
select country, category, line_count, country_lines,
       round(100.0 * line_count / country_lines, 2) as share_pct
from t where line_count = mx
"""


def best_category_by_year(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Per order year, the category with the most units (ties kept)."""
    lines = _lines_with_category(lineitem, orders, part, ["l_quantity"],
                                 [F.year("o_orderdate").alias("year")])
    units = (lines.where(F.col("year").isNotNull() & F.col("category").isNotNull()
                         & F.col("l_quantity").isNotNull())
             .groupBy("year", "category").agg(F.sum("l_quantity").alias("units")))
    return keep_group_max(units, ["year"], "units").select("year", "category", "units")


BEST_CATEGORY_BY_YEAR_SQL = """
with u as (
  select year(o.o_orderdate) as year, p.p_type as category, sum(l.l_quantity) as units
  from lineitem l join orders o on o.o_orderkey = l.l_orderkey
  join part p on p.p_partkey = l.l_partkey
  where o.o_orderdate is not null and p.p_type is not null and l.l_quantity is not null
  group by 1, 2)
select * from u where units = (select max(units) from u u2 where u2.year = u.year)
"""


def _focus_lines(lineitem, orders, part, prefix: str, line_cols, order_cols) -> DataFrame:
    focus_part = part.where(F.col("p_type").startswith(prefix))
    return _lines_with_category(lineitem, orders, focus_part, line_cols, order_cols)


def category_yoy_growth(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                        prefix: str = "PROMO", adjacent: bool = False) -> DataFrame:
    """Yearly units of a focus category and percent change from the previous year with sales."""
    lines = _focus_lines(lineitem, orders, part, prefix, ["l_quantity"],
                         [F.year("o_orderdate").alias("year")])
    units = (lines.where(F.col("year").isNotNull() & F.col("l_quantity").isNotNull())
             .groupBy("year").agg(F.sum("l_quantity").alias("units")))
    if adjacent:
        prev = units.select((F.col("year") + 1).alias("year"), F.col("units").alias("prev_units"))
        out = units.join(prev, "year", "left")
    else:
        # a handful of yearly rows: a global window is cheap here
        out = units.withColumn("prev_units", F.lag("units").over(Window.orderBy("year")))
    growth = F.when(F.col("prev_units") != 0,
                    F.lit(100.0) * (F.col("units") - F.col("prev_units")) / F.col("prev_units"))
    return out.select("year", "units", "prev_units", growth.alias("growth_pct"))


CATEGORY_YOY_GROWTH_SQL = """
with u as (
  select year(o.o_orderdate) as year, sum(l.l_quantity) as units
  from lineitem l join orders o on o.o_orderkey = l.l_orderkey
  join part p on p.p_partkey = l.l_partkey
  where p.p_type like 'PROMO%' and o.o_orderdate is not null and l.l_quantity is not null
  group by 1),
g as (select year, units, lag(units) over (order by year) as prev_units from u)
select year, units, prev_units,
       case when prev_units <> 0 then 100.0 * (units - prev_units) / prev_units end as growth_pct
from g
"""


ADJACENT_YEAR_GROWTH_SQL = CATEGORY_YOY_GROWTH_SQL.replace(
    "lag(units) over (order by year)", "(select p.units from u p where p.year = u.year - 1)")


def category_year_pivot(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                        prefix: str = "PROMO", years: Sequence[int] = YEARS) -> DataFrame:
    """One row of focus-category line counts, one column per listed year."""
    lines = _focus_lines(lineitem, orders, part, prefix, [],
                         [F.year("o_orderdate").alias("year")])
    return lines.agg(*[F.count_if(F.col("year") == y).alias(f"lines_{y}") for y in years])


CATEGORY_YEAR_PIVOT_SQL = "select " + ", ".join(
    f"count(*) filter (where year(o.o_orderdate) = {y}) as lines_{y}" for y in YEARS) + """
from lineitem l join orders o on o.o_orderkey = l.l_orderkey
join part p on p.p_partkey = l.l_partkey where p.p_type like 'PROMO%'
"""


def spend_by_customer_category(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Money spent by each customer on each category."""
    lines = _lines_with_category(lineitem, orders, part, ["l_extendedprice"], ["o_custkey"])
    return (lines.where(F.col("o_custkey").isNotNull() & F.col("category").isNotNull()
                        & F.col("l_extendedprice").isNotNull())
            .groupBy(F.col("o_custkey").alias("customer"), "category")
            .agg(F.sum(money("l_extendedprice")).cast("decimal(18,2)").alias("spend")))


SPEND_BY_CUSTOMER_CATEGORY_SQL = """
select o.o_custkey as customer, p.p_type as category,
       sum(cast(l.l_extendedprice as decimal(18,2))) as spend
from lineitem l join orders o on o.o_orderkey = l.l_orderkey
join part p on p.p_partkey = l.l_partkey
where o.o_custkey is not null and p.p_type is not null and l.l_extendedprice is not null
group by 1, 2
"""


def top_spender_by_country(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per country, the customer with the largest total order value (ties kept)."""
    o = orders.where(F.col("o_totalprice").isNotNull()).select("o_custkey", "o_totalprice")
    cust = customer.select("c_custkey", "c_nationkey")
    nat = F.broadcast(nation.select("n_nationkey", F.col("n_name").alias("country")))
    spend = (o.join(cust, o.o_custkey == cust.c_custkey)
             .join(nat, cust.c_nationkey == nat.n_nationkey)
             .where(F.col("country").isNotNull())
             .groupBy("country", "c_custkey")
             .agg(F.sum(money("o_totalprice")).cast("decimal(18,2)").alias("spend")))
    return keep_group_max(spend, ["country"], "spend").select("country", "c_custkey", "spend")


TOP_SPENDER_BY_COUNTRY_SQL = """
with s as (
  select n.n_name as country, cu.c_custkey, sum(cast(o.o_totalprice as decimal(18,2))) as spend
  from orders o join customer cu on cu.c_custkey = o.o_custkey
  join nation n on n.n_nationkey = cu.c_nationkey
  where o.o_totalprice is not null and n.n_name is not null group by 1, 2)
select * from s where spend = (select max(spend) from s s2 where s2.country = s.country)
"""


# --- revenue over time ---------------------------------------------------------------------

def trailing_months_revenue(orders: DataFrame, months: int = 6) -> DataFrame:
    """Monthly revenue and running total over the last ``months`` calendar months."""
    o = (orders.where(F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
         .select(F.trunc(F.to_date("o_orderdate"), "month").alias("month"), "o_totalprice"))
    latest = scalar(o, F.max("month"))
    recent = o.where((F.col("month") >= F.add_months(latest, -(months - 1))) & (F.col("month") <= latest))
    monthly = recent.groupBy("month").agg(F.sum(money("o_totalprice")).cast("decimal(18,2)").alias("revenue"))
    # at most ``months`` rows: a global running window is cheap
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative", F.sum("revenue").over(running).cast("decimal(18,2)"))


TRAILING_MONTHS_REVENUE_SQL = """
with o as (select cast(date_trunc('month', o_orderdate) as date) as month, o_totalprice from orders
           where o_orderdate is not null and o_totalprice is not null),
m as (select month, sum(cast(o_totalprice as decimal(18,2))) as revenue from o
      where month >= (select max(month) from o) - interval 5 month group by month)
select month, revenue, sum(revenue) over (order by month) as cumulative from m
"""


SEVEN_MONTH_REVENUE_SQL = TRAILING_MONTHS_REVENUE_SQL.replace("interval 5 month", "interval 6 month")


def quarterly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per calendar quarter, running total and percent change from the prior quarter."""
    q = (orders.where(F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
         .groupBy(F.year("o_orderdate").alias("year"), F.quarter("o_orderdate").alias("qn"))
         .agg(F.sum(money("o_totalprice")).cast("decimal(18,2)").alias("revenue")))
    # one row per quarter: a global window over a few dozen rows
    order = Window.orderBy("year", "qn")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("revenue").over(order)
    pct = F.when(prev != 0, F.lit(100.0) * (F.col("revenue") - prev).cast("double") / prev.cast("double"))
    return q.select("year", F.concat(F.lit("Q"), F.col("qn").cast("string")).alias("quarter"),
                    "revenue", F.sum("revenue").over(running).cast("decimal(18,2)").alias("running_total"),
                    pct.alias("pct_change"))


QUARTERLY_REVENUE_SQL = """
with q as (select year(o_orderdate) as year, quarter(o_orderdate) as qn,
                  sum(cast(o_totalprice as decimal(18,2))) as revenue
           from orders where o_orderdate is not null and o_totalprice is not null group by 1, 2)
select year, 'Q' || qn as quarter, revenue,
       sum(revenue) over (order by year, qn rows between unbounded preceding and current row) as running_total,
       case when lag(revenue) over (order by year, qn) <> 0 then
         100.0 * cast(revenue - lag(revenue) over (order by year, qn) as double)
         / cast(lag(revenue) over (order by year, qn) as double) end as pct_change
from q
"""


def rep_workload(orders: DataFrame, years: Sequence[int] = YEARS, reps: int = 10,
                 distinct_customers: bool = False) -> DataFrame:
    """Orders per stand-in representative (customer key mod ``reps``) and year, plus a Total row.

    With ``distinct_customers`` each cell counts distinct customers served instead of orders.
    """
    o = (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
         .select(F.pmod("o_custkey", F.lit(reps)).alias("rep"), F.year("o_orderdate").alias("y"), "o_custkey"))
    if distinct_customers:
        counts = [F.count_distinct(F.when(F.col("y") == y, F.col("o_custkey"))).alias(f"n_{y}") for y in years]
    else:
        counts = [F.count_if(F.col("y") == y).alias(f"n_{y}") for y in years]
    rolled = o.rollup("rep").agg(F.grouping("rep").alias("_total"), *counts)
    label = F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("rep").cast("string"))
    return rolled.select(F.col("rep").cast("long").alias("rep"), label.alias("label"),
                         *[f"n_{y}" for y in years])


REP_WORKLOAD_SQL = """
select rep, coalesce(cast(rep as varchar), 'Total') as label, """ + ", ".join(
    f"count(*) filter (where year(o_orderdate) = {y}) as n_{y}" for y in YEARS) + """
from (select o_custkey % 10 as rep, o_orderdate from orders
      where o_custkey is not null and o_orderdate is not null)
group by rollup(rep)
"""


def above_global_average(part: DataFrame) -> DataFrame:
    """Brands whose mean part size beats the mean size over all parts."""
    sized = part.where(F.col("p_size").isNotNull())
    global_avg = scalar(sized, F.avg("p_size"))
    return (sized.where(F.col("p_brand").isNotNull())
            .groupBy(F.col("p_brand").alias("brand")).agg(F.avg("p_size").alias("avg_size"))
            .where(F.col("avg_size") > global_avg)
            .withColumn("global_avg", global_avg))


ABOVE_GLOBAL_AVERAGE_SQL = """
select p_brand as brand, avg(p_size) as avg_size,
       (select avg(p_size) from part where p_size is not null) as global_avg
from part where p_size is not null and p_brand is not null group by p_brand
having avg(p_size) > (select avg(p_size) from part where p_size is not null)
"""


# --- jobs over a folder of tables ----------------------------------------------------------

def most_frequent_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return most_frequent_buyers(t.orders, t.customer)


def multi_year_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return multi_year_buyers(Tables(spark, root).orders)


def consecutive_month_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_month_buyers(Tables(spark, root).orders)


def inactive_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inactive_in_year(t.customer, t.orders)


def best_category_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_category_by_country(t.lineitem, t.orders, t.customer, t.nation, t.part)


def best_category_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_category_by_year(t.lineitem, t.orders, t.part)


def category_yoy_growth_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_yoy_growth(t.lineitem, t.orders, t.part)


def category_year_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_year_pivot(t.lineitem, t.orders, t.part)


def spend_by_customer_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spend_by_customer_category(t.lineitem, t.orders, t.part)


def top_spender_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_spender_by_country(t.orders, t.customer, t.nation)


def trailing_months_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return trailing_months_revenue(Tables(spark, root).orders)


def quarterly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_revenue(Tables(spark, root).orders)


def rep_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return rep_workload(Tables(spark, root).orders)


def above_global_average_job(spark: SparkSession, root: str) -> DataFrame:
    return above_global_average(Tables(spark, root).part)


def adjacent_year_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Units of the focus category against the calendar year before; empty after a year without sales."""
    t = Tables(spark, root)
    return category_yoy_growth(t.lineitem, t.orders, t.part, adjacent=True)


def seven_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and running total over the last seven calendar months."""
    return trailing_months_revenue(Tables(spark, root).orders, months=7)
