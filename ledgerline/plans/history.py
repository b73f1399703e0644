"""Type-2 history of products and customers, point-in-time lookups and the literal dimensions.

Product versions are already type-2 rows; customers get one version per
distinct creation date.  ``sales_point_in_time_product`` resolves each sale to
the version valid on its order date through an as-of join against a timeline
of non-overlapping validity segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C
from ledgerline.operators.modeling import as_of_join, assign_surrogate_key, latest_per_key, lookup_join, validity_timeline
from ledgerline.plans import gold
from ledgerline.plans.silver import product_versions, silver_customers


def product_history_scd2(raw_products: DataFrame) -> DataFrame:
    """Every product version with validity range, version number and current flag."""
    versions = product_versions(raw_products)
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(),
                                              F.col("prd_id").asc_nulls_first())
    return versions.select(
        "prd_id", F.col("prd_key").alias("raw_key"), C.product_number("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("valid_from"), F.col("prd_end_dt").alias("valid_to"),
        F.row_number().over(w).alias("version_no"), F.col("prd_end_dt").isNull().alias("is_current"))


def customer_history_scd2(raw_customers: DataFrame) -> DataFrame:
    """One cleaned version per (customer id, creation date) with its validity range."""
    dated = raw_customers.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    one = latest_per_key(dated, ["cst_id", "cst_create_date"], "cst_key")
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    nxt = F.lead("cst_create_date").over(w)
    return one.select(
        "cst_id", F.col("cst_create_date").alias("valid_from"), F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"), "cst_key",
        C.trim_text("cst_firstname").alias("first_name"), C.trim_text("cst_lastname").alias("last_name"),
        C.decode_codes("cst_marital_status", C.MARITAL_STATUS).alias("marital_status"),
        C.decode_codes("cst_gndr", C.CRM_GENDER).alias("gender"))


def sales_point_in_time_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date (latest start, then highest id).

    The versions are first folded into a per-product timeline of
    non-overlapping segments, each naming its winning version; every sales
    line then matches at most one segment in a single as-of join, so the sales
    table is read once and never aggregated.
    """
    timeline = validity_timeline(products, "prd_key", "prd_start_dt", "prd_end_dt",
                                 rank=["prd_start_dt", "prd_id"], payload=["prd_id", "prd_cost"])
    out = as_of_join(sales, timeline, "sls_prd_key", "sls_order_dt", "prd_key", ["prd_id", "prd_cost"])
    return out.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
                      F.col("sls_order_dt").alias("order_date"), "prd_id", F.col("prd_cost").alias("cost"))


def dim_customers_literal(customers: DataFrame) -> DataFrame:
    """Customer dimension as produced when both ERP silver tables are empty."""
    rows = customers.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.lit(None).cast("string").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"), F.lit(None).cast("date").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    keyed = assign_surrogate_key(rows, ["customer_id"], "customer_key")
    return keyed.select("customer_key", *rows.columns)


def dim_products_literal(literal_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension over versions ordered by raw end date."""
    return gold.dim_products(literal_products, categories)


# DuckDB statement of sales_point_in_time_product.
SALES_POINT_IN_TIME_PRODUCT_SQL = """WITH
best AS (SELECT s.sls_prd_key, s.sls_order_dt, arg_max(p.prd_id, (p.prd_start_dt, p.prd_id)) AS prd_id,
           arg_max(p.prd_cost, (p.prd_start_dt, p.prd_id)) AS cost
         FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM s_sales) s JOIN s_products p
           ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
          AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
         GROUP BY 1, 2)
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
  b.prd_id, b.cost
FROM s_sales s LEFT JOIN best b ON s.sls_prd_key = b.sls_prd_key AND s.sls_order_dt = b.sls_order_dt"""


def sales_customer_version(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each sales line with the customer's attributes as of its order date (type-2 lookup).

    The customer history is already a set of non-overlapping validity ranges
    per id, so the lookup is one as-of join; lines without a dated version
    keep NULL attributes.
    """
    versions = customer_history_scd2(raw_customers).select(
        F.col("cst_id").alias("__cid"), F.col("valid_from").alias("__from"),
        F.date_add(F.col("valid_to"), 1).alias("__to"), "valid_from", "marital_status", "gender")
    out = as_of_join(sales, versions, "sls_cust_id", "sls_order_dt", "__cid",
                     ["valid_from", "marital_status", "gender"])

    return out.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"),
                      F.col("sls_order_dt").alias("order_date"), F.col("valid_from").alias("version_from"),
                      "marital_status", "gender")


def customer_version_rows(raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Every version of every customer with ERP attributes, without the surrogate key.

    A customer without any dated row has one version that is valid at all times.
    If several ERP rows match a version's customer number, one of them is used.
    """
    undated = silver_customers(raw_customers).where("cst_create_date is null").select(
        "cst_id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        "cst_key", F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"))
    versions = customer_history_scd2(raw_customers).unionByName(undated)
    person = demographics.groupBy(F.col("cid").alias("__demo")).agg(F.max(F.struct("bdate", "gen")).alias("__person"))
    place = locations.groupBy(F.col("cid").alias("__loc")).agg(F.max("cntry").alias("country"))
    found = lookup_join(lookup_join(versions, person, "cst_key", "__demo"), place, "cst_key", "__loc")
    found = found.withColumn("gen", F.col("__person.gen"))
    return found.select(F.col("cst_id").alias("customer_id"), "valid_from", "valid_to", "is_current", F.col("cst_key").alias("customer_number"),
                        "first_name", "last_name", "country", "marital_status", C.prefer_source("gender", "gen").alias("gender"),
                        F.col("__person.bdate").alias("birthdate"))


def customer_version_dimension(raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a key for each version, 1..N by customer id and start."""
    rows = customer_version_rows(raw_customers, demographics, locations)
    return assign_surrogate_key(rows, ["customer_id", "valid_from"], "customer_key").select("customer_key", *rows.columns)


def fact_by_customer_version(sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every cleaned sales line with the key of the customer version valid on its order date, NULL if there is none."""
    ranges = dimension.select(F.col("customer_id").alias("__cid"), F.coalesce("valid_from", F.lit("0001-01-01").cast("date")).alias("__from"),
                              F.date_add("valid_to", 1).alias("__to"), "customer_key")
    out = as_of_join(sales, ranges, "sls_cust_id", "sls_order_dt", "__cid", ["customer_key"])
    return out.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), "customer_key",
                      F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"), F.col("sls_due_dt").alias("due_date"),
                      F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
