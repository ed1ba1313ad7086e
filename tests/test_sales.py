import pytest

from cartwheel.plans import sales
from tests.oracle import assert_matches_sql

CASES = [
    (sales.most_frequent_buyers_job, sales.MOST_FREQUENT_BUYERS_SQL),
    (sales.multi_year_buyers_job, sales.MULTI_YEAR_BUYERS_SQL),
    (sales.consecutive_month_buyers_job, sales.CONSECUTIVE_MONTH_BUYERS_SQL),
    (sales.inactive_in_year_job, sales.INACTIVE_IN_YEAR_SQL),
    (sales.best_category_by_country_job, sales.BEST_CATEGORY_BY_COUNTRY_SQL),
    (sales.best_category_by_year_job, sales.BEST_CATEGORY_BY_YEAR_SQL),
    (sales.category_yoy_growth_job, sales.CATEGORY_YOY_GROWTH_SQL),
    (sales.adjacent_year_growth_job, sales.ADJACENT_YEAR_GROWTH_SQL),
    (sales.seven_month_revenue_job, sales.SEVEN_MONTH_REVENUE_SQL),
    (sales.category_year_pivot_job, sales.CATEGORY_YEAR_PIVOT_SQL),
    (sales.spend_by_customer_category_job, sales.SPEND_BY_CUSTOMER_CATEGORY_SQL),
    (sales.top_spender_by_country_job, sales.TOP_SPENDER_BY_COUNTRY_SQL),
    (sales.trailing_months_revenue_job, sales.TRAILING_MONTHS_REVENUE_SQL),
    (sales.quarterly_revenue_job, sales.QUARTERLY_REVENUE_SQL),
    (sales.rep_workload_job, sales.REP_WORKLOAD_SQL),
    (sales.above_global_average_job, sales.ABOVE_GLOBAL_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sales_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_options_change_the_measure(spark, sf001):
    t = sales.Tables(spark, sf001)
    by_amount = sales.most_frequent_buyers(t.orders, t.customer, by="amount").collect()
    assert len(by_amount) >= 1
    orders_rows = sales.rep_workload(t.orders).where("label = 'Total'").first()
    customers_rows = sales.rep_workload(t.orders, distinct_customers=True).where("label = 'Total'").first()
    assert all(customers_rows[f"n_{y}"] <= orders_rows[f"n_{y}"] for y in sales.YEARS)
