"""Silver tables: the cleaned copies of the six bronze feeds.

Each function is a pure DataFrame -> DataFrame step.  Only ``silver_customers``
and ``silver_products`` shuffle (per-key reduction and per-key versioning);
the other four are single projections that stay inside one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C
from ledgerline.operators.modeling import close_validity, drop_null_keys, latest_per_key
from ledgerline.sources.storage import stamp_load_time

RUN_DATE = "2025-06-01"


def silver_customers(raw: DataFrame, load_time=None) -> DataFrame:
    """One latest row per customer id, trimmed names, decoded marital status and gender."""
    latest = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date")
    out = latest.select(
        "cst_id", "cst_key",
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode_codes("cst_gndr", C.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date")
    return stamp_load_time(out, load_time)


def product_versions(raw: DataFrame, literal_order: bool = False, materialize=None) -> DataFrame:
    """Recompute each version's end from the next version of the same raw key.

    Versions are ordered by start date, then ``prd_id``.  ``literal_order``
    orders them by the raw end date instead (NULL first), which reproduces the
    historical load in which an old version could stay current.
    """
    if literal_order:
        order = [F.col("prd_end_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    else:
        order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    return close_validity(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", order, materialize=materialize)


def silver_products(raw: DataFrame, literal_order: bool = False, load_time=None, keep=(), materialize=None) -> DataFrame:
    """Every product version with recomputed validity, split key, cost default and decoded line.

    ``keep`` names extra input columns passed through unchanged (as in every
    row-preserving step below).  The sorted versions are stored by
    ``materialize``, or else in the checkpoint folder.
    """
    versions = product_versions(raw, literal_order, materialize)
    cat_id, number = C.split_composite_key("prd_key")
    out = versions.select(
        "prd_id", cat_id.alias("cat_id"), number.alias("prd_key"), "prd_nm",
        C.cast_with_default("prd_cost", 0, "prd_cost").alias("prd_cost"),
        C.decode_codes("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt", "prd_end_dt", *keep)
    return stamp_load_time(out, load_time)


def silver_sales(raw: DataFrame, load_time=None, keep=()) -> DataFrame:
    """Parse the three dates and repair amount and price; one select so both repairs read raw values."""
    out = raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"), *keep)
    return stamp_load_time(out, load_time)


def silver_demographics(raw: DataFrame, run_date: str = RUN_DATE, load_time=None, keep=()) -> DataFrame:
    """Strip the NAS key prefix, blank future birth dates, map gender spellings."""
    out = raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_date("bdate", run_date).alias("bdate"),
        C.map_synonyms("gen", C.ERP_GENDER).alias("gen"), *keep)
    return stamp_load_time(out, load_time)


def silver_locations(raw: DataFrame, load_time=None, keep=()) -> DataFrame:
    """Remove hyphens from the key and normalise country spellings."""
    out = raw.select(C.remove_separator("cid", "-").alias("cid"),
                     C.normalize_country("cntry").alias("cntry"), *keep)
    return stamp_load_time(out, load_time)


def silver_categories(raw: DataFrame, load_time=None, keep=()) -> DataFrame:
    """Copy the category lookup with a boolean maintenance flag."""
    out = raw.select("id", "cat", "subcat", C.cast_flag("maintenance").alias("maintenance"), *keep)
    return stamp_load_time(out, load_time)


# Silver steps in load order: (bronze feed, builder).
SILVER_STEPS = (
    ("crm_cust_info", silver_customers),
    ("crm_prd_info", silver_products),
    ("crm_sales_details", silver_sales),
    ("erp_cust_az12", silver_demographics),
    ("erp_loc_a101", silver_locations),
    ("erp_px_cat_g1v2", silver_categories),
)
