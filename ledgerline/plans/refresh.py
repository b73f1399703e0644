"""Keeping a loaded warehouse up to date from landed records, and taking landed files out again.

The warehouse remembers the first delivery of every record it has taken in
since its last full load.  Refreshing with the same records again therefore
changes nothing, in whatever order they come, and a file can be withdrawn later:
the layers are then rebuilt from the full load and the records that remain.
Surrogate keys are never renumbered.  A register, which only grows, holds the
keys that each customer and product id has ever had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.audit import AuditLog
from ledgerline.operators.modeling import assign_surrogate_key
from ledgerline.plans import gold, merge, silver
from ledgerline.schemas import APPLIED_RECORDS, BRONZE, FACT_WITH_IDS, FEEDS, GOLD, KEY_REGISTER, QUARANTINE, SILVER
from ledgerline.sources import landing
from ledgerline.sources.storage import Warehouse, stamp_load_time

# Per dimension: its register, natural id and key, and the columns that order several rows of an id.
KEYS = {
    "dim_customers": ("customer_keys", "customer_id", "customer_key", ["customer_number", "country", "birthdate", "gender"]),
    "dim_products": ("product_keys", "product_id", "product_key", ["start_date", "product_number", "category", "subcategory", "maintenance"]),
}


def attach_all(wh: Warehouse) -> None:
    """Register all stored tables; the memory of landed records and keys starts empty."""
    wh.attach("bronze", {**BRONZE, "applied_records": APPLIED_RECORDS, "quarantine": QUARANTINE})
    wh.attach("silver", SILVER)
    wh.attach("gold", {**GOLD, "customer_keys": KEY_REGISTER, "product_keys": KEY_REGISTER})


def refresh_from_landing(wh: Warehouse, records: DataFrame) -> None:
    """Merge newly landed records of all feeds into silver and gold, keeping surrogate keys."""
    attach_all(wh)
    known = wh.table("bronze", "applied_records")
    both = known.unionByName(records.select(*known.columns))
    _apply(wh, both, {feed: wh.table("silver", feed) for feed in FEEDS}, "refresh_warehouse_from_landing")


def withdraw_files(wh: Warehouse, withdrawn: Column) -> None:
    """Take landed files out of the warehouse again, restoring what their records had replaced.

    ``withdrawn`` is a condition on ``file_name``.  What a record has replaced is
    only in bronze, so silver is cleaned anew before the remaining records are
    merged.
    """
    attach_all(wh)
    raw = {feed: wh.table("bronze", feed) for feed in FEEDS}
    cleaned = {feed: step(raw[feed]) for feed, step in silver.SILVER_STEPS if feed not in ("crm_prd_info", "erp_cust_az12")}
    cleaned["erp_cust_az12"] = silver.silver_demographics(raw["erp_cust_az12"], wh.run_date)
    _apply(wh, wh.table("bronze", "applied_records").where(~withdrawn), cleaned, "withdraw_landed_files")


def _apply(wh: Warehouse, records: DataFrame, base: dict[str, DataFrame], procedure: str) -> None:
    """Rebuild silver as ``base`` with all ``records`` merged into it, then gold; both switch as a whole."""
    audit = AuditLog(wh, procedure)
    audit.start(wh.run_date)
    with audit.step("store_landed_records") as step:
        applied = wh.stage(landing.first_deliveries(records), "bronze", "applied_records", APPLIED_RECORDS)
        step["rows"] = wh.written[("bronze", "applied_records")]
    records = wh.spark.read.parquet(applied)
    rejected = wh.stage(landing.quarantine(records), "bronze", "quarantine", QUARANTINE)
    staged = {}
    for feed in FEEDS:
        with audit.step(f"merge_{feed}") as step:
            rows = stamp_load_time(_merged(wh, feed, base, records))
            staged[feed] = wh.stage(rows, "silver", feed, SILVER[feed])
            step["rows"] = wh.written[("silver", feed)]
    tables = {feed: wh.spark.read.parquet(folder) for feed, folder in staged.items()}
    with audit.step("publish_gold") as step:
        published = _stage_gold(wh, tables)
        step["rows"] = wh.written[("gold", "fact_sales")]
    # Records come last: a run that breaks off before is simply repeated.
    wh.switch("silver", staged)
    wh.switch("gold", published)
    wh.switch("bronze", {"applied_records": applied, "quarantine": rejected})
    audit.end()


def _merged(wh: Warehouse, feed: str, base: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    if feed == "crm_cust_info":
        return merge.upsert_customers(base[feed], records)
    if feed == "crm_prd_info":
        return merge.merge_product_versions(wh.table("bronze", feed), records, materialize=wh.scratch)
    if feed == "crm_sales_details":
        return merge.upsert_sales(base[feed], records, materialize=wh.scratch)
    return merge.upsert_erp(base[feed], records, feed, materialize=wh.scratch)


def _stage_gold(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, str]:
    rows = {"dim_customers": gold.customer_rows(tables["crm_cust_info"], tables["erp_cust_az12"], tables["erp_loc_a101"]),
            "dim_products": gold.product_rows(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])}
    staged = {}
    for dim, (register, id_column, key, order) in KEYS.items():
        known = wh.table("gold", register)
        if known.isEmpty():
            # The first refresh after a full load: its keys are the first ones.
            n = F.row_number().over(Window.partitionBy("id").orderBy("key"))
            known = wh.table("gold", dim).select(F.col(id_column).alias("id"), F.col(key).alias("key")).withColumn("n", n)
        keyed, new = keep_keys(wh, rows[dim], known.select("id", "n", "key"), id_column, order)
        staged[dim] = wh.stage(keyed.withColumnRenamed("key", key), "gold", dim, GOLD[dim])
        staged[register] = wh.stage(known.select("id", "n", "key").unionByName(new), "gold", register, KEY_REGISTER)
    dims = [wh.spark.read.parquet(staged[dim]) for dim in KEYS]
    staged["fact_sales"] = wh.stage(gold.fact_sales(tables["crm_sales_details"], *dims, ids=True), "gold", "fact_sales", FACT_WITH_IDS)
    return staged


def keep_keys(wh: Warehouse, rows: DataFrame, known: DataFrame, id_column: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Dimension rows with their ``key``, and register entries of the keys that are new.

    The n-th row of an id takes the n-th key that the id has ever had.  Further
    rows get keys above all known ones, without gaps.
    """
    nth = F.row_number().over(Window.partitionBy(id_column).orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    placed = rows.withColumn("__n", nth.cast("long"))
    match = F.col(id_column).eqNullSafe(F.col("id")) & (F.col("__n") == F.col("n"))
    # Stored, as both halves below read it.
    found = wh.scratch(placed.join(known, match, "left").drop("id", "n"))
    highest = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    numbered = assign_surrogate_key(found.where("key is null").drop("key"), [id_column, "__n"], "key", materialize=wh.scratch)
    new = numbered.withColumn("key", F.col("key") + highest)
    keyed = found.where("key is not null").unionByName(new)
    return keyed.drop("__n"), new.select(F.col(id_column).alias("id"), F.col("__n").alias("n"), "key")


def fact_with_ids(wh: Warehouse) -> DataFrame:
    """The published fact with the customer and product ids of its dimension rows, all from one load.

    A refresh stores them with the fact; after a full load they are looked up.
    """
    tables = wh.snapshot("gold")
    if "customer_id" in tables["fact_sales"].columns:
        return tables["fact_sales"].select(FACT_WITH_IDS.names)
    customers = tables["dim_customers"].select("customer_key", "customer_id")
    products = tables["dim_products"].select("product_key", "product_id")
    fact = tables["fact_sales"]
    return fact.join(customers, "customer_key", "left").join(products, "product_key", "left").select(*fact.columns, "customer_id", "product_id")


def trace_records(records: DataFrame, customers: DataFrame) -> DataFrame:
    """What a refresh does with each landed record: ``outcome``, and the record that replaces it.

    ``customers`` are the cleaned customers before the refresh.  Outcomes, the
    first that applies: ``repeated``, ``header``, ``rejected``, ``no_key``,
    ``superseded`` and ``loaded``.  Keys and the choice among rows of a key are
    those of the merges; product versions are all kept.
    """
    first = landing.first_deliveries(records)
    rank = ["__dated", "__date", "__landed", "arrived_at", "record_id"]

    def keyed(rows: DataFrame, feed: str, *keys: str, date: str | None = None, landed: int = 1) -> DataFrame:
        day = F.col(date) if date else F.lit(None).cast("date")
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        return rows.select(F.lit(feed).alias("feed"), F.struct(texts[0].alias("a"), texts[1].alias("b")).alias("__key"),
                           day.isNotNull().alias("__dated"), day.alias("__date"), F.lit(landed).alias("__landed"), "arrived_at", "record_id")

    accepted = {feed: merge.landed_feed(first, feed) for feed in FEEDS}
    candidates = [keyed(accepted["crm_cust_info"].where("cst_id is not null"), "crm_cust_info", "cst_id", date="cst_create_date"),
                  keyed(accepted["crm_sales_details"], "crm_sales_details", "sls_ord_num", "sls_prd_key")]
    for feed, (clean, key) in merge.ERP_FEEDS.items():
        candidates.append(keyed(clean(accepted[feed], keep=["arrived_at", "record_id"]), feed, key))
    landed = reduce(DataFrame.unionByName, candidates)
    unlanded = customers.select("cst_id", "cst_create_date", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("record_id"))
    existing = keyed(unlanded, "crm_cust_info", "cst_id", date="cst_create_date", landed=0)
    kept = landed.unionByName(existing).groupBy("feed", "__key").agg(F.max(F.struct(*rank)).alias("__kept"))
    lost = (landed.join(kept, ["feed", "__key"]).where(~F.col("record_id").eqNullSafe(F.col("__kept.record_id")))
                  .select("record_id", F.lit("superseded").alias("__fate"), F.col("__kept.record_id").alias("superseded_by")))
    none = F.lit(None).cast("long").alias("superseded_by")
    bad = landing.quarantine(first).select("record_id", F.lit("rejected").alias("__fate"), none)
    keyless = accepted["crm_cust_info"].where("cst_id is null").select("record_id", F.lit("no_key").alias("__fate"), none)
    fates = first.select("record_id", F.lit(True).alias("__first")).join(lost.unionByName(bad).unionByName(keyless), "record_id", "left")
    outcome = (F.when(F.col("__first").isNull(), "repeated").when(F.col("line_no") == 1, "header")
                .otherwise(F.coalesce("__fate", F.lit("loaded"))))
    return records.join(fates, "record_id", "left").select("record_id", "feed", "file_name", "line_no", outcome.alias("outcome"), "superseded_by")
