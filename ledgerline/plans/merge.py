"""Incremental loads from landed records: upserts, version merges and fact appends.

Landed records are first reduced to their first delivery and parsed (see
``ledgerline.sources.landing``); accepted records are cleaned with the same
rules as the full load.  Each merge is a set of DataFrame operations (keyed
reductions, anti-joins, unions) whose result replaces the stored table through
a staged write, so a rerun with the same records leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C
from ledgerline.plans import gold, silver
from ledgerline.sources import landing

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                 "sls_sales", "sls_quantity", "sls_price"]


def landed_feed(records: DataFrame, feed: str) -> DataFrame:
    """Accepted records of one feed (first deliveries), typed, with record_id and arrived_at."""
    parsed = landing.parse_feed(landing.first_deliveries(records), feed)
    return parsed.where(F.col("reason").isNull()).drop("reason", "raw", "feed", "file_name", "line_no")


def upsert_customers(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Merge landed customer records into cleaned customers: one latest row per id, with its source.

    Candidates per id are the existing row and every landed row; the latest
    creation date wins (NULL last), then a landed row over the existing one,
    then the latest arrival and the highest record id.
    """
    landed = landed_feed(records, "crm_cust_info").where(F.col("cst_id").isNotNull())
    landed = landed.select(
        "cst_id", "cst_key", C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode_codes("cst_gndr", C.CRM_GENDER).alias("cst_gndr"), "cst_create_date",
        F.lit(1).alias("__landed"), "arrived_at", "record_id")
    old = existing.select(*CUSTOMER_COLUMNS, F.lit(0).alias("__landed"),
                          F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("record_id"))
    both = old.unionByName(landed)
    best = F.max(F.struct(F.col("cst_create_date").isNotNull().alias("__dated"), "cst_create_date", "__landed",
                          "arrived_at", "record_id", *CUSTOMER_COLUMNS[1:6])).alias("__b")
    out = both.groupBy("cst_id").agg(best)
    return out.select("cst_id", *[F.col(f"__b.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]],
                      F.when(F.col("__b.__landed") == 1, F.lit("landed")).otherwise(F.lit("existing")).alias("source"))


def _anti_join_null_safe(left: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` whose key columns (NULL equal to NULL) match no row of ``keys``."""
    right = keys.select(*[F.col(c).alias(f"__k_{c}") for c in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"__k_{c}"))
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


# Each landed key sets one of these bits, so they fit in a million numbers however many keys have landed.
KEY_BITS = 1 << 26


def split_by_keys(rows: DataFrame, keys: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key (NULL equal to NULL) may be among ``keys``, and rows whose key surely isn't.

    Both are found where the rows lie, without a shuffle: only the bits set by
    hashes of ``keys`` are sent to the tasks.
    """
    place = F.pmod(F.xxhash64(*cols), F.lit(KEY_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__place").bitwiseAND(F.lit(63)).cast("int"))
    words = keys.select(place.alias("__place")).groupBy(F.shiftright("__place", 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    found = (F.shiftright(place, 6) == F.col("__word")) & (F.getbit("__bits", place.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return rows.join(F.broadcast(words), found, "left_semi"), rows.join(F.broadcast(words), found, "left_anti")


def replace_keys(existing: DataFrame, landed: DataFrame, keys: list[str], materialize=None) -> DataFrame:
    """Existing rows, with those of a landed key (NULL equal to NULL) replaced by its latest landed row.

    ``landed`` has the columns of ``existing``, ``arrived_at`` and ``record_id``;
    the latest arrival counts, then the highest record id.  Existing rows of
    other keys stay, repeats included.  If ``materialize`` is given to store the
    latest landed rows, existing rows of other keys are not shuffled.
    """
    values = [c for c in existing.columns if c not in keys]
    latest = (landed.groupBy(*keys).agg(F.max(F.struct("arrived_at", "record_id", *values)).alias("__b"))
                    .select(*keys, *[F.col(f"__b.{c}").alias(c) for c in values]))
    if materialize is None:
        return _anti_join_null_safe(existing, latest, keys).unionByName(latest)
    latest = materialize(latest)
    candidates, others = split_by_keys(existing, latest, keys)
    return others.unionByName(_anti_join_null_safe(candidates, latest, keys)).unionByName(latest)


def upsert_sales(existing: DataFrame, records: DataFrame, materialize=None) -> DataFrame:
    """Merge landed sales lines keyed by order number and product key; see ``replace_keys``."""
    landed = silver.silver_sales(landed_feed(records, "crm_sales_details"), keep=["arrived_at", "record_id"])
    return replace_keys(existing.select(*SALES_COLUMNS), landed.drop("dwh_create_date"), ["sls_ord_num", "sls_prd_key"], materialize)


# Cleaning and key of the ERP feeds.
ERP_FEEDS = {"erp_cust_az12": (silver.silver_demographics, "cid"), "erp_loc_a101": (silver.silver_locations, "cid"),
             "erp_px_cat_g1v2": (silver.silver_categories, "id")}


def upsert_erp(existing: DataFrame, records: DataFrame, feed: str, materialize=None) -> DataFrame:
    """Merge landed rows of an ERP feed keyed by its cleaned id; see ``replace_keys``."""
    clean, key = ERP_FEEDS[feed]
    landed = clean(landed_feed(records, feed), keep=["arrived_at", "record_id"]).drop("dwh_create_date")
    return replace_keys(existing.drop("dwh_create_date"), landed, [key], materialize)


def merge_product_versions(raw_products: DataFrame, records: DataFrame, materialize=None) -> DataFrame:
    """Add landed product versions to the raw history and recompute every validity range."""
    landed = landed_feed(records, "crm_prd_info").drop("arrived_at", "record_id")
    both = (raw_products.select(*landed.columns).withColumn("source", F.lit("existing"))
            .unionByName(landed.withColumn("source", F.lit("landed"))))
    return silver.silver_products(both, keep=["source"], materialize=materialize).drop("dwh_create_date")


def incremental_fact_rows(records: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows of newly landed sales lines, keyed against the existing dimensions."""
    sales = silver.silver_sales(landed_feed(records, "crm_sales_details"))
    return gold.fact_sales(sales, dim_customers, dim_products)
