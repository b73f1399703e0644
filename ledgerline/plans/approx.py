"""One-pass sketches over sales: distinct customers, quantiles and heavy hitters.

These reports trade exactness for a single aggregation pass with bounded
memory per group: HyperLogLog++ for distinct counts and the Greenwald-Khanna
based ``percentile_approx`` for quantiles, both built into Spark.  Where groups
are few, sketches are merged map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++: 1% gives errors well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_product(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customer keys per product key present in the fact.

    A sketch takes some 13 KB, however few customers it has seen.  So the lines
    are dealt by product first, and a task holds sketches of its own products
    only, not one of every product in its part of the fact.
    """
    f = fact.where(F.col("product_key").isNotNull()).select("product_key", "customer_key").repartition("product_key")
    return (f.groupBy("product_key")
             .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_estimate")))


def approx_monthly_active_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    s = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return (s.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
             .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("active_estimate")))


def approx_sales_amount_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned line amounts per order year (NULL year is a group)."""
    s = sales.where(F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy(F.year("sls_order_dt").alias("year")).agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select("year", "lines", *[F.col("__q")[i].cast("long").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_products(raw_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``share`` of all sales lines with a non-NULL key.

    Counting per key is one aggregation combined map-side, so its shuffle
    carries at most one row per key and partition; the total is added up from
    these counts within the same query.  The counts are exact, well inside the
    error a sketch would be allowed.
    """
    s = raw_sales.where(F.col("sls_prd_key").isNotNull())
    per = s.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines"))
    total = per.agg(F.sum("lines")).scalar()
    return (per.where(F.col("lines") >= share * total)
               .select("sls_prd_key", F.col("lines").cast("double").alias("lines_estimate")))
