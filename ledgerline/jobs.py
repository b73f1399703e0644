"""Runnable jobs: each takes a Spark session and the folder holding the feed tables.

Every job reads the stored feed tables (``<source_dir>/<table>.parquet``),
runs the library's plans on them and returns a DataFrame.  Jobs that need a
warehouse keep it under the session's warehouse folder
(``spark.sql.warehouse.dir``).  Each load has a folder and tables of its own, so
loads that run at the same time, in one application or several, never touch each
other.  Within an application, reports share one load of a source folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.load import load_warehouse
from ledgerline.sources.feeds import read_feed_tables
from ledgerline.sources.feeds import table_scan as scan_table
from ledgerline.sources.storage import Warehouse

RUN_DATE = "2025-06-01"

_LOADED: dict[tuple[str, str], Warehouse] = {}
_LOADING = threading.Lock()


def _slug(source_dir: str) -> str:
    path = os.path.abspath(source_dir.rstrip("/"))
    base = re.sub(r"[^a-z0-9]+", "_", os.path.basename(path).lower()).strip("_") or "src"
    return f"{base}_{hashlib.sha1(path.encode()).hexdigest()[:8]}"


def warehouse_for(spark: SparkSession, source_dir: str, purpose: str = "load") -> Warehouse:
    """A fresh warehouse for data of ``source_dir``."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    slug = f"{_slug(source_dir)}_{purpose}_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, f"{base}/ledgerline/{slug}", prefix=f"ll_{slug}_", run_date=RUN_DATE)


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse holding one full load of ``source_dir``; loaded once per application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    with _LOADING:
        if key not in _LOADED:
            wh = warehouse_for(spark, source_dir)
            load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
            _LOADED[key] = wh
        return _LOADED[key]


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One stored feed table as delivered."""
    return scan_table(spark, source_dir, name)


# -- silver ------------------------------------------------------------------

def _silver_job(spark: SparkSession, source_dir: str, feed: str, df: DataFrame) -> DataFrame:
    from ledgerline.schemas import SILVER
    wh = warehouse_for(spark, source_dir)
    wh.full_refresh(df, "silver", feed, SILVER[feed])
    return wh.table("silver", feed)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the CRM customer feed and replace the stored silver table; returns the stored rows."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "crm_cust_info", silver.silver_customers(raw(spark, source_dir, "crm_cust_info")))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions (ordered by start) and replace the stored silver table."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "crm_prd_info", silver.silver_products(raw(spark, source_dir, "crm_prd_info")))


def silver_products_literal_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product cleaning with versions ordered by raw end date, as the historical load did."""
    from ledgerline.plans import silver
    return silver.silver_products(raw(spark, source_dir, "crm_prd_info"), literal_order=True)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse sales dates, repair amounts and prices, and replace the stored silver table."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "crm_sales_details",
                       silver.silver_sales(raw(spark, source_dir, "crm_sales_details")))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics and replace the stored silver table."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "erp_cust_az12",
                       silver.silver_demographics(raw(spark, source_dir, "erp_cust_az12"), RUN_DATE))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP customer locations and replace the stored silver table."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "erp_loc_a101", silver.silver_locations(raw(spark, source_dir, "erp_loc_a101")))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the category lookup with a boolean flag and replace the stored silver table."""
    from ledgerline.plans import silver
    return _silver_job(spark, source_dir, "erp_px_cat_g1v2",
                       silver.silver_categories(raw(spark, source_dir, "erp_px_cat_g1v2")))


# -- gold --------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored customer dimension of one full load."""
    return loaded_warehouse(spark, source_dir).table("gold", "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored product dimension of one full load."""
    return loaded_warehouse(spark, source_dir).table("gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sales fact of one full load."""
    return loaded_warehouse(spark, source_dir).table("gold", "fact_sales")


def gold_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact_sales, dim_customers, dim_products) of one full load."""
    wh = loaded_warehouse(spark, source_dir)
    return wh.table("gold", "fact_sales"), wh.table("gold", "dim_customers"), wh.table("gold", "dim_products")


def cleaned_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines computed from the stored sales feed (no table write)."""
    from ledgerline.plans import silver
    return silver.silver_sales(raw(spark, source_dir, "crm_sales_details"))


# -- analytics ---------------------------------------------------------------

def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, quantity, lines and orders per product category."""
    from ledgerline.plans import analytics
    fact, _, prod = gold_tables(spark, source_dir)
    return analytics.sales_by_category_month(fact, prod)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue and buying customers per customer country."""
    from ledgerline.plans import analytics
    fact, cust, _ = gold_tables(spark, source_dir)
    return analytics.sales_by_country_year(fact, cust)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    from ledgerline.plans import analytics
    fact, _, prod = gold_tables(spark, source_dir)
    return analytics.top_products_by_revenue(fact, prod)


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue customers in each country."""
    from ledgerline.plans import analytics
    fact, cust, _ = gold_tables(spark, source_dir)
    return analytics.top_customers_per_country(fact, cust)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, orders, revenue and average order value per customer."""
    from ledgerline.plans import analytics
    return analytics.customer_lifetime_value(gold_tables(spark, source_dir)[0])


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of first-order-month cohorts by months since the first order."""
    from ledgerline.plans import analytics
    return analytics.monthly_cohort_retention(gold_tables(spark, source_dir)[0])


def running_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with running total and three-month moving average."""
    from ledgerline.plans import analytics
    return analytics.running_revenue_by_month(gold_tables(spark, source_dir)[0])


def late_shipment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines shipped after their due date per product line and year."""
    from ledgerline.plans import analytics
    fact, _, prod = gold_tables(spark, source_dir)
    return analytics.late_shipment_rate(fact, prod)


def customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and buying customers per age band at the run date."""
    from ledgerline.plans import analytics
    fact, cust, _ = gold_tables(spark, source_dir)
    return analytics.customer_age_band_sales(fact, cust, RUN_DATE)


def demographic_sales_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and customers per gender and marital status."""
    from ledgerline.plans import analytics
    fact, cust, _ = gold_tables(spark, source_dir)
    return analytics.demographic_sales_mix(fact, cust)


def product_line_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost of goods and margin per product line."""
    from ledgerline.plans import analytics
    fact, _, prod = gold_tables(spark, source_dir)
    return analytics.product_line_margin(fact, prod)


def maintenance_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and products per maintenance flag."""
    from ledgerline.plans import analytics
    fact, _, prod = gold_tables(spark, source_dir)
    return analytics.maintenance_category_sales(fact, prod)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive purchase dates per customer."""
    from ledgerline.plans import analytics
    return analytics.repeat_purchase_interval(gold_tables(spark, source_dir)[0])


def product_co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    from ledgerline.plans import analytics
    return analytics.product_co_purchase_pairs(gold_tables(spark, source_dir)[0])


def customer_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share per customer decile."""
    from ledgerline.plans import analytics
    return analytics.customer_revenue_concentration(gold_tables(spark, source_dir)[0])


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """New versus returning customers and revenue per month."""
    from ledgerline.plans import analytics
    return analytics.new_vs_returning_customers(gold_tables(spark, source_dir)[0])


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per sales order."""
    from ledgerline.plans import analytics
    return analytics.order_totals(cleaned_sales(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per (lines, items)."""
    from ledgerline.plans import analytics
    return analytics.basket_size_distribution(cleaned_sales(spark, source_dir))


def ship_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-ship lead time statistics per order year."""
    from ledgerline.plans import analytics
    return analytics.ship_lead_time_stats(cleaned_sales(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines priced far from their product's median price."""
    from ledgerline.plans import analytics
    return analytics.price_outliers(cleaned_sales(spark, source_dir))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue departs sharply from the previous four weeks."""
    from ledgerline.plans import analytics
    return analytics.daily_revenue_anomalies(cleaned_sales(spark, source_dir))


# -- data quality ------------------------------------------------------------

def feed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six stored feed tables as delivered."""
    from ledgerline.schemas import FEEDS
    return {f: raw(spark, source_dir, f) for f in FEEDS}


class _Cleaned(dict):
    """Silver tables by feed, each read and computed when it is first asked for."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self.read = lambda feed: raw(spark, source_dir, feed)

    def __missing__(self, feed: str) -> DataFrame:
        from ledgerline.plans import silver
        self[feed] = dict(silver.SILVER_STEPS)[feed](self.read(feed))
        return self[feed]


def cleaned(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six silver tables computed from the stored feeds (no table write)."""
    return _Cleaned(spark, source_dir)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the six raw feeds."""
    from ledgerline.plans import quality
    return quality.column_profile(feed_tables(spark, source_dir))


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with an unknown customer or product."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.orphan_sales(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"])


def duplicate_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids arriving more than once."""
    from ledgerline.plans import quality
    return quality.duplicate_customer_versions(raw(spark, source_dir, "crm_cust_info"))


def exact_duplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines delivered more than once with identical values."""
    from ledgerline.plans import quality
    return quality.exact_duplicate_sales(raw(spark, source_dir, "crm_sales_details"))


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable raw sales dates by column and defect."""
    from ledgerline.plans import quality
    return quality.invalid_sales_dates(raw(spark, source_dir, "crm_sales_details"))


def sales_amount_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repairs by kind with raw and cleaned amount totals."""
    from ledgerline.plans import quality
    return quality.sales_amount_repairs(raw(spark, source_dir, "crm_sales_details"))


def product_validity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent raw product version ranges."""
    from ledgerline.plans import quality
    return quality.product_validity_violations(raw(spark, source_dir, "crm_prd_info"))


def country_value_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country spellings with their normalised value and count."""
    from ledgerline.plans import quality
    return quality.country_value_mapping(raw(spark, source_dir, "erp_loc_a101"))


def customer_location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose location rows disagree on the country."""
    from ledgerline.plans import quality
    return quality.customer_location_conflicts(cleaned(spark, source_dir)["erp_loc_a101"])


def future_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic rows with a birth date after the run date."""
    from ledgerline.plans import quality
    return quality.future_birthdates(raw(spark, source_dir, "erp_cust_az12"), RUN_DATE)


def cleaning_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed values per silver column of the row-preserving tables."""
    from ledgerline.plans import quality
    return quality.cleaning_change_summary(feed_tables(spark, source_dir), RUN_DATE)


def warehouse_invariant_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the structural promises of one load."""
    from ledgerline.plans import quality
    wh = loaded_warehouse(spark, source_dir)
    return quality.warehouse_invariant_checks(
        wh.table("silver", "crm_cust_info"), wh.table("bronze", "crm_prd_info"), wh.table("silver", "crm_prd_info"),
        wh.table("silver", "crm_sales_details"), wh.table("gold", "dim_customers"), wh.table("gold", "dim_products"),
        wh.table("gold", "fact_sales"))


def category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category codes of products against the category lookup."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.category_coverage(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def product_key_match_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why sales product keys find no product."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.product_key_match_diagnosis(s["crm_sales_details"], s["crm_prd_info"])


def erp_key_match_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why cleaned ERP keys find no CRM customer."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.erp_key_match_diagnosis(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def gender_source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM versus ERP gender per joined customer row."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.gender_source_agreement(s["crm_cust_info"], s["erp_cust_az12"])


def conformed_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP rows matching each CRM customer and its dimension row count."""
    from ledgerline.plans import quality
    s = cleaned(spark, source_dir)
    return quality.conformed_customer_keys(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def fact_row_inflation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales groups multiplied in the fact by repeated dimension keys."""
    from ledgerline.plans import quality
    wh = loaded_warehouse(spark, source_dir)
    return quality.fact_row_inflation_check(wh.table("silver", "crm_sales_details"),
                                            wh.table("gold", "dim_customers"), wh.table("gold", "dim_products"))


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read from each bronze table against rows written to its silver table, from the writes."""
    from ledgerline.schemas import FEEDS
    from pyspark.sql import functions as F
    wh = loaded_warehouse(spark, source_dir)
    if not all(("silver", f) in wh.written for f in FEEDS):
        from ledgerline.plans.load import load_silver
        load_silver(wh, RUN_DATE)
    if not all(("bronze", f) in wh.written for f in FEEDS):
        from ledgerline.plans.load import load_bronze
        load_bronze(wh, read_feed_tables(spark, source_dir))
    rows = [(f, wh.written[("bronze", f)], wh.written[("silver", f)]) for f in FEEDS]
    df = spark.createDataFrame(rows, "feed string, rows_in bigint, rows_out bigint")
    return df.withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))


# -- history -----------------------------------------------------------------

def product_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 product history with version numbers and current flags."""
    from ledgerline.plans import history
    return history.product_history_scd2(raw(spark, source_dir, "crm_prd_info"))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer history from all dated CRM rows."""
    from ledgerline.plans import history
    return history.customer_history_scd2(raw(spark, source_dir, "crm_cust_info"))


def sales_point_in_time_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product version valid on its order date."""
    from ledgerline.plans import history
    s = cleaned(spark, source_dir)
    return history.sales_point_in_time_product(s["crm_sales_details"], s["crm_prd_info"])


def dim_customers_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension as produced when the ERP silver tables are left empty."""
    from ledgerline.plans import history
    return history.dim_customers_literal(cleaned(spark, source_dir)["crm_cust_info"])


def dim_products_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension over versions ordered by raw end date."""
    from ledgerline.plans import history, silver
    t = feed_tables(spark, source_dir)
    return history.dim_products_literal(silver.silver_products(t["crm_prd_info"], literal_order=True),
                                        silver.silver_categories(t["erp_px_cat_g1v2"]))


# -- landed records ----------------------------------------------------------

def landing_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored landed CSV records."""
    return raw(spark, source_dir, "landing_records")


def load_bronze_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse landed records into six bronze tables and a quarantine; rows loaded and rejected per feed."""
    from ledgerline.plans.load import load_bronze_from_landing
    wh = warehouse_for(spark, source_dir, "landing")
    return load_bronze_from_landing(wh, landing_records(spark, source_dir))


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected landed record with its reason, written to a quarantine table."""
    from ledgerline.schemas import QUARANTINE
    from ledgerline.sources import landing
    wh = warehouse_for(spark, source_dir, "quarantine")
    wh.full_refresh(landing.quarantine(landing_records(spark, source_dir)), "bronze", "quarantine", QUARANTINE)
    return wh.table("bronze", "quarantine")


def parse_feed_records_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed sales records parsed by position into the bronze sales schema; malformed records left out."""
    from ledgerline.schemas import BRONZE
    from ledgerline.sources import landing
    parsed = landing.parse_feed(landing.first_deliveries(landing_records(spark, source_dir)), "crm_sales_details")
    cols = [f.name for f in BRONZE["crm_sales_details"].fields]
    return parsed.where("reason IS NULL").select("file_name", "line_no", *cols)


def parse_feed_records_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of each landed feed with names from its header and detected types."""
    from ledgerline.sources import landing
    return landing.infer_feed_columns(landing_records(spark, source_dir))


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late landed records arrive relative to their file's day."""
    from ledgerline.sources import landing
    return landing.late_record_report(landing_records(spark, source_dir))


def upsert_customers_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge landed customer records into the stored silver customers; returns the merged rows with source."""
    from ledgerline.plans import merge, silver
    from ledgerline.schemas import SILVER
    wh = warehouse_for(spark, source_dir, "upsert_customers")
    wh.full_refresh(silver.silver_customers(raw(spark, source_dir, "crm_cust_info")), "silver", "crm_cust_info",
                    SILVER["crm_cust_info"])
    merged = merge.upsert_customers(wh.table("silver", "crm_cust_info"), landing_records(spark, source_dir))
    wh.full_refresh(merged.drop("source").withColumn("dwh_create_date", _now()), "silver", "crm_cust_info",
                    SILVER["crm_cust_info"])
    return merged


def upsert_sales_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge landed sales lines into the stored silver sales; returns the merged table."""
    from ledgerline.plans import merge, silver
    from ledgerline.schemas import SILVER
    wh = warehouse_for(spark, source_dir, "upsert_sales")
    wh.full_refresh(silver.silver_sales(raw(spark, source_dir, "crm_sales_details")), "silver",
                    "crm_sales_details", SILVER["crm_sales_details"])
    merged = merge.upsert_sales(wh.table("silver", "crm_sales_details"), landing_records(spark, source_dir), materialize=wh.scratch)
    wh.full_refresh(merged.withColumn("dwh_create_date", _now()), "silver", "crm_sales_details",
                    SILVER["crm_sales_details"])
    return wh.table("silver", "crm_sales_details").drop("dwh_create_date")


def merge_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add landed product versions to the history and store the recomputed silver products."""
    from ledgerline.plans import merge
    from ledgerline.schemas import SILVER
    wh = warehouse_for(spark, source_dir, "merge_products")
    merged = merge.merge_product_versions(raw(spark, source_dir, "crm_prd_info"), landing_records(spark, source_dir))
    wh.full_refresh(merged.drop("source").withColumn("dwh_create_date", _now()), "silver", "crm_prd_info",
                    SILVER["crm_prd_info"])
    return merged


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of newly landed sales lines, appended to a stored fact without renumbering the dimensions."""
    from ledgerline.plans import merge
    from ledgerline.schemas import GOLD
    wh = warehouse_for(spark, source_dir, "fact_append")
    load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    new_rows = merge.incremental_fact_rows(landing_records(spark, source_dir), wh.table("gold", "dim_customers"),
                                           wh.table("gold", "dim_products"))
    staged = f"{wh.root}/_appended_fact"
    new_rows.write.mode("overwrite").parquet(staged)
    appended = spark.read.parquet(staged)
    wh.append_rows(appended, "gold", "fact_sales", GOLD["fact_sales"])
    return appended


def refresh_warehouse_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """A loaded warehouse brought up to date with the landed records of all feeds; the fact with the ids behind its keys."""
    from ledgerline.plans import refresh
    wh = warehouse_for(spark, source_dir, "refresh")
    load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    refresh.refresh_from_landing(wh, landing_records(spark, source_dir))
    return refresh.fact_with_ids(wh)


def withdraw_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refreshed warehouse without the files that landed for 15 May 2025; the fact with the ids behind its keys."""
    from pyspark.sql import functions as F
    from ledgerline.plans import refresh
    from ledgerline.sources.landing import file_day
    wh = warehouse_for(spark, source_dir, "withdraw")
    load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    refresh.refresh_from_landing(wh, landing_records(spark, source_dir))
    refresh.withdraw_files(wh, file_day(F.col("file_name")).eqNullSafe(F.lit("2025-05-15").cast("date")))
    return refresh.fact_with_ids(wh)


def trace_landed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed record in a refresh, and which record took its place."""
    from ledgerline.plans import refresh, silver
    return refresh.trace_records(landing_records(spark, source_dir), silver.silver_customers(raw(spark, source_dir, "crm_cust_info")))


def resolve_late_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed customers and products added to the dimensions after their sales; the fact with the keys that waited for them."""
    from ledgerline.plans import late, merge, silver
    wh = warehouse_for(spark, source_dir, "late")
    load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    records = landing_records(spark, source_dir)
    late.append_to_fact(wh, wh.table("silver", "crm_sales_details"))
    late.append_to_fact(wh, silver.silver_sales(merge.landed_feed(records, "crm_sales_details")))
    late.extend_dimensions(wh, records)
    late.resolve_waiting_rows(wh)
    return late.fact_with_natural_keys(wh)


def run_layers_in_new_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each layer built by a Spark application of its own; rows of all tables and views, as a further one reads them."""
    from ledgerline import application
    wh = warehouse_for(spark, source_dir, "layers")
    counts = f"{wh.root}/_row_counts"
    application.run_in_turn(wh, {"bronze": {"source": source_dir}, "silver": {}, "gold": {}, "tables": {"output": counts}})
    return spark.read.parquet(counts)


def _now():
    from pyspark.sql import functions as F
    return F.current_timestamp()


# -- warehouse loads -------------------------------------------------------------

def audit_rows(wh: Warehouse) -> DataFrame:
    """The audit log of a warehouse."""
    from ledgerline.operators.audit import LOG_TABLE
    return wh.table("silver", LOG_TABLE)


def load_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from bronze with an audit entry per step; returns this run's audit rows."""
    from ledgerline.plans.load import load_bronze, load_silver
    wh = warehouse_for(spark, source_dir, "silver_layer")
    load_bronze(wh, read_feed_tables(spark, source_dir))
    load_silver(wh, RUN_DATE)
    return audit_rows(wh).select("step_name", "status", "rows_affected", "procedure_name", "message")


def publish_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both dimensions, then the fact over them; row counts per gold table, from the writes."""
    from ledgerline.plans.load import publish_gold
    wh = loaded_warehouse(spark, source_dir)
    counts = publish_gold(wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild from the six feeds through bronze and audited silver to gold; returns the stored fact."""
    wh = warehouse_for(spark, source_dir)
    fact = load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    _LOADED[(spark.sparkContext.applicationId, os.path.abspath(source_dir))] = wh
    return fact


def load_warehouse_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full rebuild from the six CSV feeds under ``landing_dir``; returns the stored fact."""
    from ledgerline.sources.feeds import read_csv_feeds
    return load_warehouse(warehouse_for(spark, landing_dir, "from_csv"), read_csv_feeds(spark, landing_dir), RUN_DATE)


def rerun_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full load twice on the same feeds; the audit log grouped by step and status."""
    from pyspark.sql import functions as F
    wh = warehouse_for(spark, source_dir, "rerun")
    feeds = read_feed_tables(spark, source_dir)
    load_warehouse(wh, feeds, RUN_DATE)
    load_warehouse(wh, feeds, RUN_DATE)
    return audit_rows(wh).groupBy("step_name", "status").agg(F.count(F.lit(1)).alias("entries"))


# -- streaming ---------------------------------------------------------------

def run_landing_ingest(spark: SparkSession, source_dir: str):
    """Ingest the landed records as a stream into a fresh warehouse; returns the finished ingestion."""
    from ledgerline.streaming.ingest import LandingIngest, landing_stream
    wh = warehouse_for(spark, source_dir, "stream")
    ingest = LandingIngest(wh)
    query = ingest.run(landing_stream(spark, source_dir, "landing_records.parquet"), f"{wh.root}/_stream_checkpoint")
    query.awaitTermination()
    return ingest


def stream_ingest_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed records into bronze exactly once; rows loaded and rejected per feed."""
    return run_landing_ingest(spark, source_dir).feed_counts()


def stream_dedup_landing_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivery and delivery count of every landed file line, from the stream."""
    return run_landing_ingest(spark, source_dir).deliveries()


def stream_quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed landed records routed once to the quarantine by the stream."""
    return run_landing_ingest(spark, source_dir).quarantined()


def stream_daily_landed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of newly landed sales lines per arrival day, redeliveries counted once."""
    return run_landing_ingest(spark, source_dir).daily_sales()


# -- sketches, identity and models ---------------------------------------------

def approx_distinct_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per product."""
    from ledgerline.plans import approx
    return approx.approx_distinct_customers_per_product(gold_tables(spark, source_dir)[0])


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    from ledgerline.plans import approx
    return approx.approx_monthly_active_customers(cleaned_sales(spark, source_dir))


def approx_sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per order year."""
    from ledgerline.plans import approx
    return approx.approx_sales_amount_quantiles(cleaned_sales(spark, source_dir))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least one percent of all sales lines."""
    from ledgerline.plans import approx
    return approx.heavy_hitter_products(raw(spark, source_dir, "crm_sales_details"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that probably denote one person, linked through names and dates."""
    from ledgerline.plans import identity
    s = cleaned(spark, source_dir)
    return identity.customer_identity_clusters(s["crm_cust_info"], s["erp_cust_az12"])


def merged_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person with the orders and revenue of all its customer ids; the mapping of ids is stored."""
    from ledgerline.plans import identity
    t = cleaned(spark, source_dir)
    clusters = identity.customer_identity_clusters(t["crm_cust_info"], t["erp_cust_az12"])
    wh = warehouse_for(spark, source_dir, "persons")
    wh.full_refresh(identity.persons_of_customers(t["crm_cust_info"], clusters), "silver", "customer_persons")
    return identity.merged_customer_records(t["crm_cust_info"], t["crm_sales_details"], wh.table("silver", "customer_persons"))


def fuzzy_customer_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose names differ only by typos, accents or spelling."""
    from ledgerline.plans import identity
    s = cleaned(spark, source_dir)
    return identity.fuzzy_customer_duplicates(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary segments of customers."""
    from ledgerline.plans import learning
    return learning.customer_segments(gold_tables(spark, source_dir)[0], as_of=RUN_DATE)


def predict_missing_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted gender for customers whose gender is unknown."""
    from ledgerline.plans import learning
    return learning.predict_missing_gender(gold_tables(spark, source_dir)[1])


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast per category for the three months after the run date."""
    from ledgerline.plans import learning
    fact, _, prod = gold_tables(spark, source_dir)
    return learning.forecast_revenue(learning.category_month_history(fact, prod), RUN_DATE, 3)


def sales_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the customer's attributes valid on its order date."""
    from ledgerline.plans import history
    return history.sales_customer_version(cleaned_sales(spark, source_dir), raw(spark, source_dir, "crm_cust_info"))


def customer_scd2_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a key per version; it is stored with a sales fact that carries these keys."""
    from ledgerline.plans import history
    s = cleaned(spark, source_dir)
    wh = warehouse_for(spark, source_dir, "customer_versions")
    dimension = history.customer_version_dimension(raw(spark, source_dir, "crm_cust_info"), s["erp_cust_az12"], s["erp_loc_a101"])
    wh.full_refresh(dimension, "gold", "dim_customer_versions")
    stored = wh.table("gold", "dim_customer_versions")
    wh.full_refresh(history.fact_by_customer_version(s["crm_sales_details"], stored), "gold", "fact_sales_by_customer_version")
    return stored


def predict_customer_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of a purchase within 90 days of the run date; the measured quality is stored beside it."""
    from ledgerline.plans import learning
    s = cleaned(spark, source_dir)
    wh = warehouse_for(spark, source_dir, "purchases")
    customers, days = wh.scratch(s["crm_cust_info"].select("cst_id")), wh.scratch(learning.order_days(s["crm_sales_details"]))
    wh.full_refresh(learning.purchase_prediction_quality(customers, days, "2025-03-01", wh.scratch), "gold", "purchase_prediction_quality")
    wh.full_refresh(learning.predict_customer_purchase(customers, days, RUN_DATE, wh.scratch), "gold", "purchase_predictions")
    return wh.table("gold", "purchase_predictions")


def purge_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove customers inactive for three years from a loaded warehouse; rows removed and anonymised per table."""
    from ledgerline.plans import privacy
    wh = warehouse_for(spark, source_dir, "purge")
    load_warehouse(wh, read_feed_tables(spark, source_dir), RUN_DATE)
    return privacy.purge_inactive_customers(wh, "2022-06-01")


def quarantine_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected landed records per feed, reason and file day."""
    from ledgerline.sources import landing
    return landing.quarantine_summary(landing_records(spark, source_dir))


# -- building blocks: each operator applied where the warehouse uses it ---------------

def _rule(spark: SparkSession, source_dir: str, table: str, rules: dict) -> DataFrame:
    """The whole ``table`` with, for each rule output name, the raw input column and its result."""
    from pyspark.sql import functions as F
    df = raw(spark, source_dir, table)
    cols = []
    for out, (column, fn) in rules.items():
        cols += [F.col(column).alias(f"{out}_raw"), fn(F.col(column)).alias(out)]
    return df.select(*cols)


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer first and last names with surrounding white space removed."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "crm_cust_info", {"first_name": ("cst_firstname", C.trim_text),
                                                      "last_name": ("cst_lastname", C.trim_text)})


def decode_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marital status and gender codes of the customer feed decoded to labels."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "crm_cust_info", {
        "marital_status": ("cst_marital_status", lambda c: C.decode_codes(c, C.MARITAL_STATUS)),
        "gender": ("cst_gndr", lambda c: C.decode_codes(c, C.CRM_GENDER))})


def map_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender spellings mapped to Male, Female or n/a."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_cust_az12", {"gender": ("gen", lambda c: C.map_synonyms(c, C.ERP_GENDER))})


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings of the location feed folded to one name each."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_loc_a101", {"country": ("cntry", C.normalize_country)})


def split_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys split into category id and product number."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "crm_prd_info", {"category_id": ("prd_key", C.category_id),
                                                     "product_number": ("prd_key", C.product_number)})


def strip_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic keys without their leading NAS."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_cust_az12", {"cid": ("cid", lambda c: C.strip_prefix(c, "NAS"))})


def remove_separator(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location keys without hyphens."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_loc_a101", {"cid": ("cid", lambda c: C.remove_separator(c, "-"))})


def cast_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product cost text as a 64-bit integer, NULL as 0; other text fails the job."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "crm_prd_info", {"cost": ("prd_cost", lambda c: C.cast_with_default(c, 0))})


def parse_int_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three yyyymmdd sales dates as calendar dates."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "crm_sales_details", {"order_date": ("sls_order_dt", C.parse_int_date),
                                                          "ship_date": ("sls_ship_dt", C.parse_int_date),
                                                          "due_date": ("sls_due_dt", C.parse_int_date)})


def null_future_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth dates with those after the run date blanked."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_cust_az12", {"birthdate": ("bdate", lambda c: C.null_future_date(c, RUN_DATE))})


def repair_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amounts recomputed from price and quantity where missing, not positive or inconsistent."""
    from ledgerline.functions import cleaning as C
    s = raw(spark, source_dir, "crm_sales_details")
    return s.select("sls_sales", "sls_quantity", "sls_price",
                    C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"))


def derive_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit prices derived from the raw amount and quantity where missing or not positive."""
    from ledgerline.functions import cleaning as C
    s = raw(spark, source_dir, "crm_sales_details")
    return s.select("sls_sales", "sls_quantity", "sls_price",
                    C.derive_price("sls_sales", "sls_quantity", "sls_price").alias("price"))


def prefer_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender from CRM, else from ERP demographics, else n/a, per joined customer row."""
    from pyspark.sql import functions as F
    from ledgerline.functions import cleaning as C
    from ledgerline.operators.modeling import lookup_join
    s = cleaned(spark, source_dir)
    demo = s["erp_cust_az12"].select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender"))
    t = lookup_join(s["crm_cust_info"].select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender")),
                    demo, "cst_key", "__cid")
    return t.select("cst_id", "crm_gender", "erp_gender", C.prefer_source("crm_gender", "erp_gender").alias("gender"))


def cast_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category maintenance flags as booleans."""
    from ledgerline.functions import cleaning as C
    return _rule(spark, source_dir, "erp_px_cat_g1v2", {"maintenance": ("maintenance", C.cast_flag)})


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines with the business column names of the fact."""
    from ledgerline.sources.storage import project_rename as rename
    mapping = {"sls_ord_num": "order_number", "sls_prd_key": "product_number", "sls_cust_id": "customer_id",
               "sls_order_dt": "order_date", "sls_ship_dt": "ship_date", "sls_due_dt": "due_date",
               "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"}
    return rename(cleaned_sales(spark, source_dir), mapping)


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer feed rows that carry a customer id."""
    from ledgerline.operators.modeling import drop_null_keys as drop
    return drop(raw(spark, source_dir, "crm_cust_info"), ["cst_id"])


def current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions that are still open."""
    from ledgerline.operators.modeling import current_rows as current
    return current(cleaned(spark, source_dir)["crm_prd_info"], "prd_end_dt").drop("dwh_create_date")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest whole raw row per customer id (NULL dates last)."""
    from ledgerline.operators.modeling import drop_null_keys as drop
    from ledgerline.operators.modeling import latest_per_key as latest
    return latest(drop(raw(spark, source_dir, "crm_cust_info"), ["cst_id"]), ["cst_id"], "cst_create_date")


def close_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with their end recomputed from the next version's start."""
    from ledgerline.plans.silver import product_versions
    return product_versions(raw(spark, source_dir, "crm_prd_info"))


def assign_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers numbered 1..N in customer id order."""
    from ledgerline.operators.modeling import assign_surrogate_key as number
    c = cleaned(spark, source_dir)["crm_cust_info"].drop("dwh_create_date")
    return number(c, ["cst_id"], "customer_key").select("customer_key", *c.columns)


def enrich_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with ERP demographics and location, every matching row kept."""
    from ledgerline.plans.gold import customer_rows
    s = cleaned(spark, source_dir)
    return customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def lookup_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products with category, subcategory and maintenance from the category lookup."""
    from ledgerline.plans.gold import product_rows
    s = cleaned(spark, source_dir)
    return product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def resolve_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines with customer and product surrogate keys of the stored dimensions."""
    from ledgerline.plans.gold import fact_sales as resolve
    wh = loaded_warehouse(spark, source_dir)
    return resolve(cleaned_sales(spark, source_dir), wh.table("gold", "dim_customers"), wh.table("gold", "dim_products"))


def count_written_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each table write of one full load reported, taken from the writes themselves."""
    wh = loaded_warehouse(spark, source_dir)
    rows = [(layer, table, n) for (layer, table), n in sorted(wh.written.items())]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and end rows the audit log holds for the silver loads of a warehouse."""
    from pyspark.sql import functions as F
    return audit_rows(loaded_warehouse(spark, source_dir)).where(
        F.col("step_name").isin("PROCEDURE_START", "PROCEDURE_END"))


def audit_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-step audit rows (rows written and seconds) of the silver loads of a warehouse."""
    from pyspark.sql import functions as F
    return audit_rows(loaded_warehouse(spark, source_dir)).where(F.col("step_name").startswith("load_silver_"))


# -- building blocks: storage ------------------------------------------------------

def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored silver customer table read back by its catalog name."""
    wh = loaded_warehouse(spark, source_dir)
    return spark.table(wh.name("silver", "crm_cust_info"))


def create_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables of each layer namespace of a full load, with their row counts."""
    from functools import reduce
    from pyspark.sql import functions as F
    from ledgerline.sources.storage import LAYERS
    wh = loaded_warehouse(spark, source_dir)
    wh.create_layers(LAYERS)
    parts = []
    for layer in LAYERS:
        for t in spark.catalog.listTables(wh.database(layer)):
            if t.isTemporary:
                continue
            parts.append(wh.table(layer, t.name).agg(F.count(F.lit(1)).alias("rows"))
                           .select(F.lit(wh.database(layer)).alias("namespace"), F.lit(t.name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def recreate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six bronze tables after being recreated: fixed schemas, no rows."""
    from functools import reduce
    from pyspark.sql import functions as F
    from ledgerline.schemas import BRONZE, FEEDS
    wh = warehouse_for(spark, source_dir, "recreate")
    from ledgerline.plans.load import load_bronze
    load_bronze(wh, read_feed_tables(spark, source_dir))
    for feed in FEEDS:
        wh.recreate_table("bronze", feed, BRONZE[feed])
    return reduce(DataFrame.unionByName, [
        wh.table("bronze", f).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit(f).alias("table_name"), F.lit(len(BRONZE[f].fields)).alias("columns"), "rows")
        for f in FEEDS])


def ensure_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A table created only when missing keeps its rows: the customer feed written once, then ensured again."""
    from ledgerline.schemas import BRONZE
    wh = warehouse_for(spark, source_dir, "ensure")
    wh.ensure_table("bronze", "crm_cust_info", BRONZE["crm_cust_info"], comment="customer master")
    wh.write_truncate(read_feed_tables(spark, source_dir, ["crm_cust_info"])["crm_cust_info"], "bronze", "crm_cust_info")
    wh.ensure_table("bronze", "crm_cust_info", BRONZE["crm_cust_info"], comment="customer master")
    return wh.table("bronze", "crm_cust_info")


def write_truncate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales feed loaded twice with replacing writes: the table holds it once."""
    from ledgerline.schemas import BRONZE
    wh = warehouse_for(spark, source_dir, "truncate")
    feed = read_feed_tables(spark, source_dir, ["crm_sales_details"])["crm_sales_details"]
    wh.write_truncate(feed, "bronze", "crm_sales_details", BRONZE["crm_sales_details"])
    wh.write_truncate(feed, "bronze", "crm_sales_details", BRONZE["crm_sales_details"])
    return wh.table("bronze", "crm_sales_details")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products replacing a silver table's contents through a staged write, twice."""
    from ledgerline.plans import silver
    from ledgerline.schemas import SILVER
    wh = warehouse_for(spark, source_dir, "refresh")
    for _ in range(2):
        wh.full_refresh(silver.silver_products(raw(spark, source_dir, "crm_prd_info")), "silver", "crm_prd_info",
                        SILVER["crm_prd_info"])
    return wh.table("silver", "crm_prd_info")


def stamp_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows stamped with the load time."""
    from ledgerline.sources.storage import stamp_load_time as stamp
    return stamp(raw(spark, source_dir, "erp_px_cat_g1v2"))


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category feed appended twice: old rows are kept, so every row appears twice."""
    from ledgerline.schemas import BRONZE
    wh = warehouse_for(spark, source_dir, "append")
    feed = read_feed_tables(spark, source_dir, ["erp_px_cat_g1v2"])["erp_px_cat_g1v2"]
    wh.append_rows(feed, "bronze", "erp_px_cat_g1v2", BRONZE["erp_px_cat_g1v2"])
    wh.append_rows(feed, "bronze", "erp_px_cat_g1v2", BRONZE["erp_px_cat_g1v2"])
    return wh.table("bronze", "erp_px_cat_g1v2")


def publish_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as a view over the stored dimensions and cleaned sales, read back by name."""
    from ledgerline.plans.load import fact_view
    wh = loaded_warehouse(spark, source_dir)
    wh.publish_view("gold", "fact_sales_view", fact_view(wh))
    return wh.table("gold", "fact_sales_view")


def write_if_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feed loaded into a new bronze table with the write-if-empty guard."""
    from ledgerline.schemas import BRONZE
    wh = warehouse_for(spark, source_dir, "if_empty")
    wh.write_if_empty(read_feed_tables(spark, source_dir, ["crm_cust_info"])["crm_cust_info"], "bronze",
                      "crm_cust_info", BRONZE["crm_cust_info"])
    return wh.table("bronze", "crm_cust_info")


_SILVER_ROWS = """
  SELECT 'crm_cust_info' AS feed, (SELECT count(*) FROM crm_cust_info) AS rows_in,
    (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS rows_out
  UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info)
  UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details),
    (SELECT count(*) FROM crm_sales_details)
  UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12)
  UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101)
  UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2)
"""

# DuckDB statement of load_row_counts: bronze rows in, silver rows out, rows dropped per feed.
LOAD_ROW_COUNTS_SQL = f"SELECT feed, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM ({_SILVER_ROWS})"

# DuckDB statement of rerun_warehouse_load: two audited loads give each step two log rows.
RERUN_WAREHOUSE_LOAD_SQL = """
SELECT step_name, status, CAST(2 AS BIGINT) AS entries FROM (VALUES
  ('PROCEDURE_START', 'RUNNING'), ('load_silver_crm_cust_info', 'COMPLETED'),
  ('load_silver_crm_prd_info', 'COMPLETED'), ('load_silver_crm_sales_details', 'COMPLETED'),
  ('load_silver_erp_cust_az12', 'COMPLETED'), ('load_silver_erp_loc_a101', 'COMPLETED'),
  ('load_silver_erp_px_cat_g1v2', 'COMPLETED'), ('PROCEDURE_END', 'COMPLETED')) AS t(step_name, status)"""


def _column_profile_sql() -> str:
    from ledgerline.plans.quality import column_profile_sql
    from ledgerline.schemas import BRONZE
    return column_profile_sql(BRONZE)


# DuckDB statement of column_profile over the six feeds (their stored types are the bronze types).
COLUMN_PROFILE_SQL = _column_profile_sql()
