"""Gold star schema: customer and product dimensions around the sales fact.

Dimensions carry gap-free surrogate keys that hold for one load, so they are
materialised before the fact resolves its keys against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import prefer_source
from ledgerline.operators.modeling import assign_surrogate_key, current_rows, lookup_join

# The same fact as ``fact_sales`` gives, as a query for a view.
FACT_VIEW_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price
FROM {sales} s
LEFT JOIN {customers} c ON s.sls_cust_id = c.customer_id
LEFT JOIN {products} p ON s.sls_prd_key = p.product_number"""


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows without the key: CRM customers with ERP demographics and location.

    Every matching ERP row gives its own row; customers without a match keep NULLs.
    """
    demo = demographics.select(F.col("cid").alias("__demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    joined = lookup_join(lookup_join(customers, demo, "cst_key", "__demo_cid"), loc, "cst_key", "__loc_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  fallback_checkpoint: str | None = None, materialize=None) -> DataFrame:
    """Ten-column customer dimension, keyed 1..N in customer id order."""
    rows = customer_rows(customers, demographics, locations)
    keyed = assign_surrogate_key(rows, ["customer_id"], "customer_key",
                                 tie_break=["customer_number", "country", "birthdate", "gender"],
                                 fallback_checkpoint=fallback_checkpoint, materialize=materialize)
    return keyed.select("customer_key", *rows.columns)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes (every matching category row)."""
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    current = current_rows(products, "prd_end_dt")
    joined = lookup_join(current, cats, "cat_id", "__cat_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame, fallback_checkpoint: str | None = None,
                 materialize=None) -> DataFrame:
    """Eleven-column dimension of current products, keyed 1..N by start date, then product number."""
    rows = product_rows(products, categories)
    keyed = assign_surrogate_key(rows, ["start_date", "product_number"], "product_key",
                                 tie_break=["product_id", "category", "subcategory", "maintenance"],
                                 fallback_checkpoint=fallback_checkpoint, materialize=materialize)
    return keyed.select("product_key", *rows.columns)


def fact_sales(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame, keep=(), ids: bool = False) -> DataFrame:
    """Every cleaned sales line with both surrogate keys; orphans keep a NULL key.

    Each dimension is pruned to its natural and surrogate key before the join.
    ``keep`` names columns of ``sales`` passed through unchanged.  ``ids`` adds
    the customer and product id of the matched dimension rows.
    """
    cust = dim_customers.select("customer_id", "customer_key")
    prod = dim_products.select("product_number", "product_key", *(["product_id"] if ids else []))
    with_cust = lookup_join(sales, cust, "sls_cust_id", "customer_id")
    with_prod = lookup_join(with_cust, prod, "sls_prd_key", "product_number")
    matched = [F.when(F.col("customer_key").isNotNull(), F.col("sls_cust_id")).alias("customer_id"), "product_id"] if ids else []
    return with_prod.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *keep, *matched)
