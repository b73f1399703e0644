"""Customers and products that arrive after their sales: new dimension rows, and keys for the sales that wait for them.

The fact is stored by order month and keeps the ids that each line was sold
under.  So lines without a key can be matched later, and only the months that
hold such lines are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.modeling import assign_surrogate_key, lookup_join
from ledgerline.plans import gold, merge
from ledgerline.schemas import GOLD
from ledgerline.sources.storage import Warehouse

SOLD_AS = ("sls_cust_id", "sls_prd_key")


def fact_folder(wh: Warehouse) -> str:
    return wh.path("gold", "fact_sales_by_month")


def _write_months(rows: DataFrame, folder: str, how: str) -> None:
    rows = rows.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    rows.write.mode(how).option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(folder)


def append_to_fact(wh: Warehouse, sales: DataFrame) -> None:
    """Add cleaned sales lines to the fact by month, with the keys that the stored dimensions have now."""
    dims = wh.table("gold", "dim_customers"), wh.table("gold", "dim_products")
    _write_months(gold.fact_sales(sales, *dims, keep=SOLD_AS), fact_folder(wh), "append")


def extend_dimensions(wh: Warehouse, records: DataFrame) -> None:
    """Append dimension rows for landed customers and products that have none, with keys above all existing ones."""
    silver = {feed: wh.table("silver", feed) for feed in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    customers = merge.upsert_customers(silver["crm_cust_info"], records)
    products = merge.merge_product_versions(wh.table("bronze", "crm_prd_info"), records, materialize=wh.scratch)
    additions = (
        ("dim_customers", "customer_key", "customer_id", ["customer_id", "customer_number", "country", "birthdate", "gender"],
         gold.customer_rows(customers, silver["erp_cust_az12"], silver["erp_loc_a101"])),
        ("dim_products", "product_key", "product_number", ["start_date", "product_number", "product_id", "category", "subcategory", "maintenance"],
         gold.product_rows(products, silver["erp_px_cat_g1v2"])))
    for table, key, natural, order, rows in additions:
        stored = wh.table("gold", table)
        known = stored.select(F.col(natural).alias("__known")).distinct()
        missing = rows.join(known, F.col(natural).eqNullSafe(F.col("__known")), "left_anti")
        highest = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        keyed = assign_surrogate_key(missing, order, "__nth", materialize=wh.scratch).withColumn(key, F.col("__nth") + highest)
        # Stored first, as the table is read to find out what it lacks.
        wh.append_rows(wh.scratch(keyed.select(GOLD[table].names)), "gold", table, GOLD[table])


def resolve_waiting_rows(wh: Warehouse) -> list[str | None]:
    """Give fact rows without a key the keys of dimension rows that match by now; returns the months written again.

    A row that several dimension rows match becomes several rows, as in the full
    load.  Rows that have their keys don't change.  It doesn't matter when the
    dimension rows came, so a run that breaks off can be repeated.
    """
    folder = fact_folder(wh)
    customers = wh.table("gold", "dim_customers").select(F.col("customer_key").alias("__customer"), "customer_id")
    products = wh.table("gold", "dim_products").select(F.col("product_key").alias("__product"), "product_number")
    fact = wh.spark.read.parquet(folder)
    no_customer = F.when(F.col("customer_key").isNull(), F.col("sls_cust_id"))
    no_product = F.when(F.col("product_key").isNull(), F.col("sls_prd_key"))
    waiting = fact.where("customer_key is null or product_key is null").withColumns({"__c": no_customer, "__p": no_product})
    found = (waiting.join(customers, F.col("__c") == F.col("customer_id"), "left_semi").select("order_month")
                    .unionByName(waiting.join(products, F.col("__p") == F.col("product_number"), "left_semi").select("order_month")))
    months = [row["order_month"] for row in found.distinct().collect()]
    if not months:
        return []
    touched = F.col("order_month").isin([m for m in months if m is not None])
    if None in months:
        touched |= F.col("order_month").isNull()
    rows = fact.where(touched).withColumns({"__c": no_customer, "__p": no_product})
    matched = lookup_join(lookup_join(rows, customers, "__c", "customer_id"), products, "__p", "product_number")
    keyed = matched.withColumns({"customer_key": F.coalesce("customer_key", "__customer"), "product_key": F.coalesce("product_key", "__product")})
    _write_months(wh.scratch(keyed.select(*GOLD["fact_sales"].names, *SOLD_AS)), folder, "overwrite")
    return months


def fact_with_natural_keys(wh: Warehouse) -> DataFrame:
    """The fact by month with the customer id and product number of its dimension rows, NULL where none matches."""
    fact = wh.spark.read.parquet(fact_folder(wh))
    return fact.select(*GOLD["fact_sales"].names, F.when(F.col("customer_key").isNotNull(), F.col("sls_cust_id")).alias("customer_id"),
                       F.when(F.col("product_key").isNotNull(), F.col("sls_prd_key")).alias("product_number"))
