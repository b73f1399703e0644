"""Sales analytics over the gold star schema and the cleaned sales lines.

Each report is a DataFrame -> DataFrame plan on the published fact and
dimensions (fact rows count as published, repeated and multiplied rows
included).  Dimensions are joined through ``lookup_join`` so they are broadcast
only when small; per-key reductions aggregate map-side before shuffling; global
rankings use the range-partitioned numbering operator instead of a window over
the whole table; medians come from (group, value) counts, whose size is bounded
by the number of distinct values rather than by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.modeling import assign_surrogate_key, lookup_join

RUN_DATE = "2025-06-01"


def revenue(c: str = "sales_amount") -> Column:
    """Sum with NULL ignored, 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    right = dim.select(F.col(key).alias(f"__d_{key}"), *cols)
    return lookup_join(fact, right, key, f"__d_{key}").drop(f"__d_{key}")


def _per_customer(fact: DataFrame, *more: Column) -> DataFrame:
    """Revenue and lines per customer key, so that a join with the customers moves these few rows and not the fact."""
    return fact.groupBy("customer_key", *more).agg(F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def lower_median(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Per group, the smallest value whose cumulative share of rows reaches one half."""
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(*groups, value, F.sum("__n").over(w).alias("__cum"),
                        F.sum("__n").over(Window.partitionBy(*groups)).alias("__tot"))
    return (cum.where(F.col("__cum") * 2 >= F.col("__tot"))
               .groupBy(*groups).agg(F.min(value).alias(name)))


# -- star-schema reports ---------------------------------------------------

def sales_by_category_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly revenue, quantity, lines and orders per product category."""
    f = _with_dim(fact, dim_products, "product_key", ["category"])
    return (f.groupBy("category", month_start("order_date").alias("month"))
             .agg(revenue().alias("revenue"), revenue("quantity").alias("quantity"),
                  F.count(F.lit(1)).alias("lines"), F.countDistinct("order_number").alias("orders")))


def sales_by_country_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Yearly revenue and buying customers per customer country."""
    f = _with_dim(_per_customer(fact, F.year("order_date").alias("year")), dim_customers, "customer_key", ["country"])
    return (f.groupBy("country", "year")
             .agg(revenue("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                  F.countDistinct("customer_key").alias("customers")))


def top_products_by_revenue(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (ties: lower product key first)."""
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
               .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    top = per.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k)
    named = top.join(dim_products.select("product_key", "product_number", "product_name"), "product_key", "left")
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return named.select(F.row_number().over(w).alias("rank"), "product_key", "product_number",
                        "product_name", "revenue", "lines")


def top_customers_per_country(fact: DataFrame, dim_customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers in each country.

    The ranking window keeps only the top ``k`` per country on the map side
    before the shuffle, so a country holding most customers stays cheap.
    """
    per = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
               .agg(revenue().alias("revenue"), F.countDistinct("order_number").alias("orders")))
    per = _with_dim(per, dim_customers, "customer_key", ["country", "customer_id"])
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customer_key").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", "rank", "customer_key", "customer_id", "revenue", "orders")


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, revenue and average order value."""
    per = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
               .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                    F.countDistinct("order_number").alias("orders"), revenue().alias("revenue")))
    return per.withColumn("avg_order_value",
                          F.col("revenue").cast("double") / F.nullif(F.col("orders"), F.lit(0)).cast("double"))


def _month_index(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort buying again N calendar months later."""
    f = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    active = f.select("customer_key", month_start("order_date").alias("month")).distinct()
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(first, "customer_key")
                     .select("cohort", (_month_index("month") - _month_index("cohort")).cast("int").alias("month_offset"),
                             "customer_key"))
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    out = counts.join(F.broadcast(sizes), "cohort")
    return out.select("cohort", "month_offset", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention"))


def running_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue over every calendar month from the first to the last, with running total and 3-month average."""
    f = fact.where(F.col("order_date").isNotNull())
    monthly = f.groupBy(month_start("order_date").alias("month")).agg(revenue().alias("revenue"))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(monthly, "month", "left").select("month", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    order = Window.orderBy("month")
    return full.select(
        "month", "revenue",
        F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_revenue"),
        (F.sum("revenue").over(order.rowsBetween(-2, 0)) / F.lit(3.0)).alias("moving_avg_3"))


def late_shipment_rate(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Share of lines shipped after their due date, per product line and order year.

    Lines are counted per product first, so a join with the products moves these counts and not the fact.
    """
    f = fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull() & F.col("due_date").isNotNull())
    per = (f.groupBy("product_key", F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum((F.col("ship_date") > F.col("due_date")).cast("long")).alias("late_lines")))
    out = (_with_dim(per, dim_products, "product_key", ["product_line"]).groupBy("product_line", "year")
            .agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines")))
    return out.withColumn("late_rate", F.col("late_lines") / F.col("lines"))


AGE_BANDS = [(25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def age_band(birthdate: Column, as_of: str = RUN_DATE) -> Column:
    """Age band from whole years completed at ``as_of``; 'unknown' without a birth date."""
    ref = F.lit(as_of).cast("date")
    years = F.year(ref) - F.year(birthdate)
    before_birthday = (F.month(ref) < F.month(birthdate)) | (
        (F.month(ref) == F.month(birthdate)) & (F.dayofmonth(ref) < F.dayofmonth(birthdate)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    out = F.when(birthdate.isNull(), F.lit("unknown"))
    for bound, label in AGE_BANDS:
        out = out.when(age < bound, F.lit(label))
    return out.otherwise(F.lit("65_plus"))


def customer_age_band_sales(fact: DataFrame, dim_customers: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Revenue, lines and buying customers per customer age band at ``as_of``."""
    f = _with_dim(_per_customer(fact.where(F.col("customer_key").isNotNull())), dim_customers, "customer_key", ["birthdate"])
    return (f.groupBy(age_band(F.col("birthdate"), as_of).alias("band"))
             .agg(revenue("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                  F.countDistinct("customer_key").alias("customers")))


def demographic_sales_mix(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, lines and customers per (gender, marital status)."""
    f = _with_dim(_per_customer(fact.where(F.col("customer_key").isNotNull())), dim_customers, "customer_key",
                  ["gender", "marital_status"])
    return (f.groupBy("gender", "marital_status")
             .agg(revenue("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                  F.countDistinct("customer_key").alias("customers")))


def product_line_margin(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, cost of goods (current cost x quantity) and gross margin per product line."""
    complete = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
               .agg(F.sum("sales_amount").alias("revenue"), F.sum(F.when(complete, F.col("quantity"))).alias("__sold"),
                    F.sum(F.when(complete, F.col("sales_amount"))).alias("__mrev")))
    f = _with_dim(per, dim_products, "product_key", ["product_line", "cost"])
    out = (f.groupBy("product_line")
            .agg(revenue("revenue").alias("revenue"),
                 F.coalesce(F.sum(F.col("cost") * F.col("__sold")), F.lit(0)).alias("cost_total"),
                 F.coalesce(F.sum(F.when(F.col("cost").isNotNull(), F.col("__mrev"))), F.lit(0)).alias("__mrev")))
    return out.select("product_line", "revenue", F.col("cost_total").cast("long").alias("cost_total"),
                      (F.col("__mrev") - F.col("cost_total")).cast("long").alias("margin"))


def maintenance_category_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, lines and products split by the category maintenance flag."""
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
               .agg(F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    return (_with_dim(per, dim_products, "product_key", ["maintenance"]).groupBy("maintenance")
             .agg(revenue("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                  F.countDistinct("product_key").alias("products")))


def repeat_purchase_interval(fact: DataFrame) -> DataFrame:
    """Days between consecutive distinct purchase dates per customer."""
    dates = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                 .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = dates.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    out = (gaps.groupBy("customer_key")
               .agg(F.count(F.lit(1)).alias("purchase_dates"), F.avg("gap").alias("avg_gap_days"),
                    F.min("gap").cast("int").alias("min_gap_days"), F.max("gap").cast("int").alias("max_gap_days")))
    return out.where(F.col("purchase_dates") >= 2)


def product_co_purchase_pairs(fact: DataFrame, min_orders: int = 2, dealt: int = 1000) -> DataFrame:
    """Pairs of products bought in the same order, in at least ``min_orders`` orders, with support.

    Products found in fewer orders can't be in such a pair and are left out before orders are paired up.
    The pairs of an order grow with the square of its products.  So an order of more than ``dealt`` products
    is dealt over several tasks: each pairs up to about ``dealt`` of them, chosen by a hash, with all others.
    """
    baskets = (fact.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
                   .select("order_number", "product_key").distinct())
    common = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_orders)
    products = F.count(F.lit(1)).over(Window.partitionBy("order_number"))
    baskets = (baskets.join(common, "product_key", "left_semi")
                      .withColumn("__parts", F.ceil(products / F.lit(dealt)).cast("int")))
    part = F.pmod(F.hash("product_key"), F.col("__parts"))
    a = baskets.select("order_number", part.alias("__part"), F.col("product_key").alias("product_a"))
    b = baskets.select("order_number", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part"),
                       F.col("product_key").alias("product_b"))
    pairs = (a.join(b, ["order_number", "__part"]).where(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
              .where(F.col("orders") >= min_orders))
    all_orders = fact.agg(F.countDistinct("order_number")).first()[0]
    return pairs.select("product_a", "product_b", "orders",
                        (F.col("orders") / F.lit(all_orders).cast("double")).alias("support"))


def customer_revenue_concentration(fact: DataFrame, deciles: int = 10) -> DataFrame:
    """Share of revenue held by each tenth of customers ranked by revenue."""
    per = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
               .agg(revenue().alias("revenue"))
               .withColumn("__neg", -F.col("revenue")))
    ranked = assign_surrogate_key(per, ["__neg", "customer_key"], "__rank")
    n, total = per.agg(F.count(F.lit(1)), F.sum("revenue")).first()
    bucket = F.ceil(F.lit(deciles) * F.col("__rank") / F.lit(max(n, 1))).cast("int")
    out = (ranked.groupBy(bucket.alias("decile"))
                 .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("long").alias("revenue")))
    share = F.col("revenue") / F.lit(total).cast("double") if total else F.lit(None).cast("double")
    return out.select("decile", "customers", "revenue", share.alias("share"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month, first-time versus returning customers and their revenue."""
    f = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = (f.groupBy("customer_key", month_start("order_date").alias("month"))
            .agg(revenue().alias("rev")))
    first = f.groupBy("customer_key").agg(month_start(F.min("order_date")).alias("first_month"))
    t = per.join(first, "customer_key")
    is_new = F.col("month") == F.col("first_month")
    return (t.groupBy("month")
             .agg(F.sum(is_new.cast("long")).alias("new_customers"),
                  F.sum((~is_new).cast("long")).alias("returning_customers"),
                  F.coalesce(F.sum(F.when(is_new, F.col("rev"))), F.lit(0)).cast("long").alias("revenue_new"),
                  F.coalesce(F.sum(F.when(~is_new, F.col("rev"))), F.lit(0)).cast("long").alias("revenue_returning")))


# -- reports on cleaned sales lines ------------------------------------------

def order_totals(sales: DataFrame) -> DataFrame:
    """One summary row per sales order."""
    return (sales.groupBy("sls_ord_num")
                 .agg(F.count(F.lit(1)).alias("lines"), revenue("sls_quantity").alias("quantity"),
                      revenue("sls_sales").alias("revenue"), F.min("sls_order_dt").alias("order_date"),
                      F.max("sls_ship_dt").alias("last_ship_date"),
                      F.countDistinct("sls_cust_id").alias("customers")))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many orders have each (number of lines, total quantity)."""
    per = sales.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("lines"),
                                           revenue("sls_quantity").alias("items"))
    return per.groupBy("lines", "items").agg(F.count(F.lit(1)).alias("orders"))


def ship_lead_time_stats(sales: DataFrame) -> DataFrame:
    """Order-to-ship lead time in days per order year: lines, mean, min, max and lower median."""
    s = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
              .select(F.year("sls_order_dt").alias("year"),
                      F.datediff("sls_ship_dt", "sls_order_dt").alias("lead")))
    stats = s.groupBy("year").agg(F.count(F.lit(1)).alias("lines"), F.avg("lead").alias("avg_days"),
                                  F.min("lead").cast("int").alias("min_days"),
                                  F.max("lead").cast("int").alias("max_days"))
    med = lower_median(s, ["year"], "lead", "median_days")
    return stats.join(med, "year").select("year", "lines", "avg_days", "min_days", "max_days",
                                          F.col("median_days").cast("int").alias("median_days"))


def price_outliers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced above ``factor`` times or below 1/``factor`` of their product's lower median price."""
    s = sales.where(F.col("sls_prd_key").isNotNull() & (F.col("sls_price") > 0))
    med = lower_median(s, ["sls_prd_key"], "sls_price", "median_price").withColumnRenamed("sls_prd_key", "__mk")
    t = lookup_join(s, med, "sls_prd_key", "__mk").drop("__mk")
    out = t.where((F.col("sls_price") > factor * F.col("median_price")) |
                  (F.col("sls_price") < F.col("median_price") / factor))
    return (out.groupBy("sls_ord_num", "sls_prd_key", "sls_price")
               .agg(F.first("median_price").alias("median_price"), F.count(F.lit(1)).alias("lines")))


def daily_revenue_anomalies(sales: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue departs by more than ``threshold`` standard deviations from the previous days.

    Daily totals (one row per calendar day, so a small table) are filled with
    zero days and compared with the mean and population standard deviation of
    the preceding ``window_days`` days.
    """
    s = sales.where(F.col("sls_order_dt").isNotNull())
    daily = s.groupBy(F.col("sls_order_dt").alias("day")).agg(revenue("sls_sales").alias("revenue"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    prior = Window.orderBy("day").rowsBetween(-window_days, -1)
    stats = full.select("day", "revenue",
                        F.count(F.lit(1)).over(prior).alias("__n"),
                        F.avg("revenue").over(prior).alias("mean_28"),
                        F.stddev_pop("revenue").over(prior).alias("std_28"))
    stats = stats.where(F.col("__n") == window_days)
    z = F.when(F.col("std_28") != 0, (F.col("revenue") - F.col("mean_28")) / F.col("std_28"))
    out = stats.withColumn("z", z).where(F.abs(F.col("z")) > threshold)
    return out.select("day", "revenue", "mean_28", "std_28", "z")


# -- DuckDB statements of the reports (over the cleaned and the gold tables) -------------------


# DuckDB statement of sales_by_category_month.
SALES_BY_CATEGORY_MONTH_SQL = """
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
  count(*) AS lines, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2"""

# DuckDB statement of sales_by_country_year.
SALES_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2"""

# DuckDB statement of top_products_by_revenue.
TOP_PRODUCTS_BY_REVENUE_SQL = """WITH
per AS (SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, per.product_key) AS INTEGER) AS rank,
  per.product_key, p.product_number, p.product_name, revenue, lines
FROM per LEFT JOIN dim_products p ON per.product_key = p.product_key
ORDER BY revenue DESC, per.product_key LIMIT 10"""

# DuckDB statement of top_customers_per_country.
TOP_CUSTOMERS_PER_COUNTRY_SQL = """WITH
per AS (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
          count(DISTINCT order_number) AS orders
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1),
ranked AS (SELECT c.country, CAST(row_number() OVER (PARTITION BY c.country
             ORDER BY per.revenue DESC, per.customer_key) AS INTEGER) AS rank,
           per.customer_key, c.customer_id, per.revenue, per.orders
           FROM per LEFT JOIN dim_customers c ON per.customer_key = c.customer_key)
SELECT * FROM ranked WHERE rank <= 5"""

# DuckDB statement of customer_lifetime_value.
CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_number) AS orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  coalesce(sum(sales_amount), 0) / count(DISTINCT order_number) AS avg_order_value
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1"""

# DuckDB statement of monthly_cohort_retention.
MONTHLY_COHORT_RETENTION_SQL = """WITH
act AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
        FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_key, min(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
counts AS (SELECT cohort, CAST((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)) AS INTEGER)
             AS month_offset, count(*) AS active
           FROM act JOIN first USING (customer_key) GROUP BY 1, 2)
SELECT counts.cohort, month_offset, cohort_size, active, active / cohort_size AS retention
FROM counts JOIN sizes USING (cohort)"""

# DuckDB statement of running_revenue_by_month.
RUNNING_REVENUE_BY_MONTH_SQL = """WITH
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
              CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM monthly),
full_months AS (SELECT m.month, coalesce(x.revenue, 0) AS revenue FROM months m LEFT JOIN monthly x USING (month))
SELECT month, revenue,
  CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_revenue,
  sum(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS moving_avg_3
FROM full_months"""

# DuckDB statement of late_shipment_rate.
LATE_SHIPMENT_RATE_SQL = """
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
  CAST(sum(CASE WHEN f.ship_date > f.due_date THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
  sum(CASE WHEN f.ship_date > f.due_date THEN 1 ELSE 0 END) / count(*) AS late_rate
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL AND f.due_date IS NOT NULL
GROUP BY 1, 2"""

# DuckDB statement of customer_age_band_sales.
CUSTOMER_AGE_BAND_SALES_SQL = """WITH
aged AS (SELECT f.*, CASE WHEN c.birthdate IS NULL THEN NULL ELSE
           date_diff('year', c.birthdate, DATE '2025-06-01')
           - CASE WHEN strftime(c.birthdate, '%m%d') > '0601' THEN 1 ELSE 0 END END AS age
         FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
         WHERE f.customer_key IS NOT NULL)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34'
  WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS band,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
  count(DISTINCT customer_key) AS customers
FROM aged GROUP BY 1"""

# DuckDB statement of demographic_sales_mix.
DEMOGRAPHIC_SALES_MIX_SQL = """
SELECT c.gender, c.marital_status, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  count(*) AS lines, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL GROUP BY 1, 2"""

# DuckDB statement of product_line_margin.
PRODUCT_LINE_MARGIN_SQL = """WITH
t AS (SELECT f.*, p.product_line, p.cost,
        (f.sales_amount IS NOT NULL AND p.cost IS NOT NULL AND f.quantity IS NOT NULL) AS complete
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.product_key IS NOT NULL)
SELECT product_line, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CASE WHEN complete THEN cost * quantity END), 0) AS BIGINT) AS cost_total,
  CAST(coalesce(sum(CASE WHEN complete THEN sales_amount END), 0)
     - coalesce(sum(CASE WHEN complete THEN cost * quantity END), 0) AS BIGINT) AS margin
FROM t GROUP BY 1"""

# DuckDB statement of maintenance_category_sales.
MAINTENANCE_CATEGORY_SALES_SQL = """
SELECT p.maintenance, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
  count(DISTINCT f.product_key) AS products
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.product_key IS NOT NULL GROUP BY 1"""

# DuckDB statement of repeat_purchase_interval.
REPEAT_PURCHASE_INTERVAL_SQL = """WITH
d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, date_diff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date),
        order_date) AS gap FROM d)
SELECT customer_key, count(*) AS purchase_dates, avg(gap) AS avg_gap_days,
  CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""

# DuckDB statement of product_co_purchase_pairs.
PRODUCT_CO_PURCHASE_PAIRS_SQL = """WITH
b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders,
  orders / (SELECT count(DISTINCT order_number) FROM fact_sales) AS support FROM p"""

# DuckDB statement of customer_revenue_concentration.
CUSTOMER_REVENUE_CONCENTRATION_SQL = """WITH
per AS (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_key) AS rk, count(*) OVER () AS n,
        sum(revenue) OVER () AS total FROM per)
SELECT CAST(ceil(10 * rk / n) AS INTEGER) AS decile, count(*) AS customers,
  CAST(sum(revenue) AS BIGINT) AS revenue,
  CASE WHEN max(total) != 0 THEN sum(revenue) / max(total) END AS share
FROM r GROUP BY 1"""

# DuckDB statement of new_vs_returning_customers.
NEW_VS_RETURNING_CUSTOMERS_SQL = """WITH
f AS (SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
per AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
          coalesce(sum(sales_amount), 0) AS rev FROM f GROUP BY 1, 2),
first AS (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month FROM f GROUP BY 1)
SELECT month, CAST(sum(CASE WHEN month = first_month THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
  CAST(sum(CASE WHEN month != first_month THEN 1 ELSE 0 END) AS BIGINT) AS returning_customers,
  CAST(coalesce(sum(CASE WHEN month = first_month THEN rev END), 0) AS BIGINT) AS revenue_new,
  CAST(coalesce(sum(CASE WHEN month != first_month THEN rev END), 0) AS BIGINT) AS revenue_returning
FROM per JOIN first USING (customer_key) GROUP BY 1"""

# DuckDB statement of order_totals.
ORDER_TOTALS_SQL = """
SELECT sls_ord_num, count(*) AS lines, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, min(sls_order_dt) AS order_date,
  max(sls_ship_dt) AS last_ship_date, count(DISTINCT sls_cust_id) AS customers
FROM s_sales GROUP BY 1"""

# DuckDB statement of basket_size_distribution.
BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT lines, items, count(*) AS orders FROM (
  SELECT sls_ord_num, count(*) AS lines, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS items
  FROM s_sales GROUP BY 1) GROUP BY 1, 2"""

# DuckDB statement of ship_lead_time_stats.
SHIP_LEAD_TIME_STATS_SQL = """
SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, count(*) AS lines,
  avg(date_diff('day', sls_order_dt, sls_ship_dt)) AS avg_days,
  CAST(min(date_diff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS min_days,
  CAST(max(date_diff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS max_days,
  CAST(quantile_disc(date_diff('day', sls_order_dt, sls_ship_dt), 0.5) AS INTEGER) AS median_days
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1"""

# DuckDB statement of price_outliers.
PRICE_OUTLIERS_SQL = """WITH
s AS (SELECT * FROM s_sales WHERE sls_prd_key IS NOT NULL AND sls_price > 0),
m AS (SELECT sls_prd_key, quantile_disc(sls_price, 0.5) AS median_price FROM s GROUP BY 1)
SELECT sls_ord_num, sls_prd_key, sls_price, any_value(median_price) AS median_price, count(*) AS lines
FROM s JOIN m USING (sls_prd_key)
WHERE sls_price > 3 * median_price OR sls_price < median_price / 3
GROUP BY 1, 2, 3"""

# DuckDB statement of daily_revenue_anomalies.
DAILY_REVENUE_ANOMALIES_SQL = """WITH
daily AS (SELECT sls_order_dt AS day, coalesce(sum(sls_sales), 0) AS revenue FROM s_sales
          WHERE sls_order_dt IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
f AS (SELECT d.day, CAST(coalesce(x.revenue, 0) AS BIGINT) AS revenue FROM days d LEFT JOIN daily x USING (day)),
st AS (SELECT day, revenue,
         count(*) OVER w AS n, avg(revenue) OVER w AS mean_28, stddev_pop(revenue) OVER w AS std_28
       FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, revenue, mean_28, std_28, (revenue - mean_28) / std_28 AS z
FROM st WHERE n = 28 AND std_28 != 0 AND abs((revenue - mean_28) / std_28) > 3"""
