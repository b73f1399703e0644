"""Removal of inactive customers' personal data from a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C
from ledgerline.plans.load import publish_gold
from ledgerline.schemas import BRONZE, SILVER
from ledgerline.sources.storage import Warehouse

# How the customer key is read from an ERP table's ``cid``, by layer.
ERP_KEYS = {
    ("bronze", "erp_cust_az12"): lambda c: C.strip_prefix(c, "NAS"),
    ("bronze", "erp_loc_a101"): lambda c: C.remove_separator(c, "-"),
    ("silver", "erp_cust_az12"): F.col,
    ("silver", "erp_loc_a101"): F.col,
}


def inactive_customers(customers: DataFrame, sales: DataFrame, since: str) -> DataFrame:
    """``cst_id`` of cleaned customers who neither registered nor ordered on or after ``since``."""
    recent: Column = F.lit(since).cast("date")
    active = (customers.where(F.col("cst_create_date") >= recent).select("cst_id")
                       .unionByName(sales.where(F.col("sls_order_dt") >= recent).select(F.col("sls_cust_id").alias("cst_id"))))
    return customers.select("cst_id").join(active, "cst_id", "left_anti")


def customer_keys(raw_customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``cst_key`` of every raw row of ``ids``, but for keys that another customer has too."""
    known = raw_customers.where("cst_id is not null and cst_key is not null").select("cst_id", "cst_key").distinct()
    others = known.join(ids, "cst_id", "left_anti").select("cst_key")
    return known.join(ids, "cst_id", "left_semi").select("cst_key").distinct().join(others, "cst_key", "left_anti")


def purge_inactive_customers(wh: Warehouse, since: str) -> DataFrame:
    """Remove inactive customers from bronze, silver and gold; their sales stay without a customer.

    Returns ``removed`` and ``anonymised`` rows per layer and table.  Each table
    is replaced only once its new rows are stored, so a run that breaks off loses
    nothing.  The customer tables come last: they tell who is inactive, so a
    repeat completes the removal.  In the end, all folders that ``wh`` has
    written and that still hold removed customers are deleted; nobody may read
    the warehouse then.  Folders that other applications have left behind stay.
    """
    schemas = {"bronze": BRONZE, "silver": SILVER}
    ids = wh.scratch(inactive_customers(wh.table("silver", "crm_cust_info"), wh.table("silver", "crm_sales_details"), since))
    keys = wh.scratch(customer_keys(wh.table("bronze", "crm_cust_info"), ids))
    report = []

    def replace(layer: str, table: str, rows: DataFrame) -> None:
        before = wh.table(layer, table).count()
        report.append((layer, table, before - wh.full_refresh(rows, layer, table, schemas[layer][table]), 0))

    for (layer, table), key in ERP_KEYS.items():
        replace(layer, table, wh.table(layer, table).join(keys, key("cid") == F.col("cst_key"), "left_anti"))
    for layer in schemas:
        sales = wh.table(layer, "crm_sales_details").join(ids, F.col("sls_cust_id") == F.col("cst_id"), "left")
        anonymised = sales.where("cst_id is not null").count()
        blank = sales.withColumn("sls_cust_id", F.when(F.col("cst_id").isNull(), F.col("sls_cust_id")))
        wh.full_refresh(blank, layer, "crm_sales_details", schemas[layer]["crm_sales_details"])
        report.append((layer, "crm_sales_details", 0, anonymised))
    unnumbered = keys.select(F.col("cst_key").alias("__key"))
    for layer in schemas:
        rows = wh.table(layer, "crm_cust_info").join(ids, "cst_id", "left_anti")
        replace(layer, "crm_cust_info", rows.join(unnumbered, F.col("cst_id").isNull() & (F.col("cst_key") == F.col("__key")), "left_anti"))
    publish_gold(wh)
    wh.clean_up()
    return wh.spark.createDataFrame(report, "layer string, table_name string, removed bigint, anonymised bigint")
