import pytest

from ledgerline import jobs
from ledgerline.plans import analytics as A
from ledgerline.plans import approx

from oracle import assert_matches

REPORTS = [
    ("sales_by_category_month", A.SALES_BY_CATEGORY_MONTH_SQL),
    ("sales_by_country_year", A.SALES_BY_COUNTRY_YEAR_SQL),
    ("top_products_by_revenue", A.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_customers_per_country", A.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    ("customer_lifetime_value", A.CUSTOMER_LIFETIME_VALUE_SQL),
    ("monthly_cohort_retention", A.MONTHLY_COHORT_RETENTION_SQL),
    ("running_revenue_by_month", A.RUNNING_REVENUE_BY_MONTH_SQL),
    ("late_shipment_rate", A.LATE_SHIPMENT_RATE_SQL),
    ("customer_age_band_sales", A.CUSTOMER_AGE_BAND_SALES_SQL),
    ("demographic_sales_mix", A.DEMOGRAPHIC_SALES_MIX_SQL),
    ("product_line_margin", A.PRODUCT_LINE_MARGIN_SQL),
    ("maintenance_category_sales", A.MAINTENANCE_CATEGORY_SALES_SQL),
    ("repeat_purchase_interval", A.REPEAT_PURCHASE_INTERVAL_SQL),
    ("product_co_purchase_pairs", A.PRODUCT_CO_PURCHASE_PAIRS_SQL),
    ("customer_revenue_concentration", A.CUSTOMER_REVENUE_CONCENTRATION_SQL),
    ("new_vs_returning_customers", A.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("order_totals", A.ORDER_TOTALS_SQL),
    ("basket_size_distribution", A.BASKET_SIZE_DISTRIBUTION_SQL),
    ("ship_lead_time_stats", A.SHIP_LEAD_TIME_STATS_SQL),
    ("price_outliers", A.PRICE_OUTLIERS_SQL),
    ("daily_revenue_anomalies", A.DAILY_REVENUE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_statement(spark, sf001, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def test_pairs_of_large_orders_are_dealt_over_tasks(spark):
    rows = [(order, product) for order, n in (("a", 40), ("b", 25), ("c", 1), (None, 30)) for product in range(n)] + [("a", 3), ("b", None)]
    fact = spark.createDataFrame(rows, "order_number string, product_key long")
    pairs = {(r.product_a, r.product_b): (r.orders, r.support) for r in A.product_co_purchase_pairs(fact, dealt=4).collect()}
    assert pairs == {(a, b): (2, 2 / 3) for a in range(25) for b in range(a + 1, 25)}


def test_sketches_are_made_after_products_are_dealt(spark):
    fact = spark.range(3000).selectExpr("id % 300 as product_key", "id as customer_key")
    counts = approx.approx_distinct_customers_per_product(fact)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_approx_count_distinct") < plan.index("Exchange")
    assert {round(row["customers_estimate"]) for row in counts.collect()} == {10}


@pytest.mark.parametrize("report", [A.sales_by_country_year, A.customer_age_band_sales, A.demographic_sales_mix])
def test_lines_are_added_up_before_customers_are_looked_up(spark, report):
    fact = spark.sql("select 1L as customer_key, date'2024-01-01' as order_date, id as sales_amount from range(4)")
    customers = spark.sql("select 1L as customer_key, 'France' as country, date'1990-01-01' as birthdate, 'Male' as gender, 'Single' as marital_status")
    result = report(fact, customers)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(sales_amount")
    assert [(r["revenue"], r["lines"], r["customers"]) for r in result.collect()] == [(6, 4, 1)]


@pytest.mark.parametrize("report, expected", [
    (A.late_shipment_rate, ("Road", 2024, 4, 2, 0.5)), (A.product_line_margin, ("Road", 6, 20, -14)), (A.maintenance_category_sales, (True, 6, 4, 1))])
def test_lines_are_added_up_before_products_are_looked_up(spark, report, expected):
    fact = spark.sql("""select 1L as product_key, date'2024-01-01' as order_date, date'2024-01-05' as ship_date, id as sales_amount,
                               date_add(date'2024-01-03', cast(id as int)) as due_date, 1L as quantity from range(4)""")
    products = spark.sql("select 1L as product_key, 'Road' as product_line, 5L as cost, true as maintenance")
    result = report(fact, products)
    lines = result._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert sum("Aggregate" in line for line in lines[join:]) == 1
    assert [tuple(r) for r in result.collect()] == [expected]
