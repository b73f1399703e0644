"""The warehouse load: bronze, audited silver and the gold star schema.

``load_warehouse`` runs all three layers, or any one of them reading the
previous layer's stored tables.  A rerun replaces every table's contents and
extends the audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.operators.audit import AuditLog
from ledgerline.plans import gold, silver
from ledgerline.schemas import BRONZE, FEEDS, GOLD, SILVER
from ledgerline.session import run_concurrently
from ledgerline.sources.storage import LAYERS, Warehouse


def load_bronze(wh: Warehouse, feeds: dict[str, DataFrame]) -> dict[str, int]:
    """Recreate the six bronze tables and load each feed; returns rows written per feed.

    The customer feed is loaded with write-if-empty, the others replace contents.
    Columns that a feed has besides those of its schema are kept.
    """
    wh.create_layers(["bronze"])

    def load_one(feed: str) -> int:
        schema = BRONZE[feed]
        for extra in feeds[feed].schema.fields:
            if extra.name not in BRONZE[feed].names:
                schema = T.StructType([*schema.fields, extra])
        wh.recreate_table("bronze", feed, schema, truncate=(feed == "crm_cust_info"))
        if feed == "crm_cust_info":
            return wh.write_if_empty(feeds[feed], "bronze", feed, schema)
        return wh.write_truncate(feeds[feed], "bronze", feed, schema)

    counts = dict(zip(FEEDS, run_concurrently(load_one, FEEDS)))
    if "applied_records" in wh.folders("bronze"):
        wh.switch("bronze", {"applied_records": None})
    return counts


def _build_silver(wh: Warehouse, feed: str, raw: DataFrame, run_date: str) -> DataFrame:
    if feed == "erp_cust_az12":
        return silver.silver_demographics(raw, run_date)
    if feed == "crm_prd_info":
        return silver.silver_products(raw, materialize=wh.scratch)
    return dict(silver.SILVER_STEPS)[feed](raw)


def load_silver(wh: Warehouse, run_date: str | None = None,
                bronze: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Rebuild the six silver tables from bronze in fixed order, auditing each step.

    ``bronze`` may supply the raw tables instead of the stored bronze layer.
    On error the failing step is logged FAILED and the error re-raised; the
    steps before it stay written and the later ones are skipped.
    """
    run_date = run_date or wh.run_date
    wh.create_layers(["silver"])
    audit = AuditLog(wh)
    audit.start(run_date)
    counts = {}
    for feed, _ in silver.SILVER_STEPS:
        with audit.step(f"load_silver_{feed}") as step:
            raw = bronze[feed] if bronze is not None else wh.table("bronze", feed)
            counts[feed] = wh.full_refresh(_build_silver(wh, feed, raw, run_date), "silver", feed, SILVER[feed])
            step.update(rows=counts[feed], fingerprint=wh.fingerprints[("silver", feed)])
    audit.end()
    return counts


def stage_gold(wh: Warehouse) -> dict[str, str]:
    """Build both dimensions from the stored silver tables, then the fact over them, beside the published ones.

    Returns the folder of each new table; ``wh.switch`` publishes them.
    """
    wh.create_layers(["gold"])

    def customers() -> str:
        dim = gold.dim_customers(wh.table("silver", "crm_cust_info"), wh.table("silver", "erp_cust_az12"),
                                 wh.table("silver", "erp_loc_a101"), materialize=wh.scratch)
        return wh.stage(dim, "gold", "dim_customers", GOLD["dim_customers"])

    def products() -> str:
        dim = gold.dim_products(wh.table("silver", "crm_prd_info"), wh.table("silver", "erp_px_cat_g1v2"),
                                materialize=wh.scratch)
        return wh.stage(dim, "gold", "dim_products", GOLD["dim_products"])

    # The two dimensions are independent; both are written before the fact reads them.
    cust, prod = run_concurrently(lambda build: build(), [customers, products])
    fact = gold.fact_sales(wh.table("silver", "crm_sales_details"), wh.spark.read.parquet(cust), wh.spark.read.parquet(prod))
    return {"dim_customers": cust, "dim_products": prod, "fact_sales": wh.stage(fact, "gold", "fact_sales", GOLD["fact_sales"])}


# A full load numbers the dimensions anew, so registers of earlier keys end with it.
NEW_KEYS = {"customer_keys": None, "product_keys": None}


def publish_gold(wh: Warehouse) -> dict[str, int]:
    """Rebuild the star schema from the stored silver tables and switch its three tables together; returns their rows."""
    folders = stage_gold(wh)
    wh.switch("gold", folders | NEW_KEYS)
    return {table: wh.written[("gold", table)] for table in folders}


def load_if_sound(wh: Warehouse, feeds: dict[str, DataFrame], run_date: str | None = None) -> bool:
    """A full load that replaces the published star schema only if it passes; returns whether it did.

    It passes if no table of silver and gold is empty.  Otherwise the published
    gold tables stay as they were, and the audit log gets a FAILED row that names
    the empty tables.
    """
    load_bronze(wh, feeds)
    load_silver(wh, run_date)
    folders = stage_gold(wh)
    empty = [f"{layer}.{table}" for layer, tables in (("silver", SILVER), ("gold", GOLD)) for table in tables if not wh.written[(layer, table)]]
    if empty:
        AuditLog(wh).failed("publish_gold", ValueError(f"not published, as these tables are empty: {', '.join(empty)}"))
        return False
    wh.switch("gold", folders | NEW_KEYS)
    return True


def publish_gold_views(wh: Warehouse) -> None:
    """Offer the star schema as lasting views.

    Surrogate keys must outlive a query, so the dimensions' rows are stored under
    ``<name>_rows``.  The fact is a view of the stored sales lines and both.
    """
    wh.create_layers(["gold"])
    dimensions = {
        "dim_customers": gold.dim_customers(wh.table("silver", "crm_cust_info"), wh.table("silver", "erp_cust_az12"),
                                            wh.table("silver", "erp_loc_a101"), materialize=wh.scratch),
        "dim_products": gold.dim_products(wh.table("silver", "crm_prd_info"), wh.table("silver", "erp_px_cat_g1v2"),
                                          materialize=wh.scratch)}
    wh.switch("gold", {f"{name}_rows": wh.stage(df, "gold", f"{name}_rows", GOLD[name]) for name, df in dimensions.items()})
    for name in dimensions:
        wh.publish_view("gold", name, f"SELECT * FROM {wh.name('gold', f'{name}_rows')}")
    wh.publish_view("gold", "fact_sales", fact_view(wh))


def fact_view(wh: Warehouse) -> str:
    """The query of the sales fact over the stored sales lines and dimensions of ``wh``."""
    return gold.FACT_VIEW_SQL.format(sales=wh.name("silver", "crm_sales_details"), customers=wh.name("gold", "dim_customers"),
                                     products=wh.name("gold", "dim_products"))


def load_warehouse(wh: Warehouse, feeds: dict[str, DataFrame] | None = None,
                   run_date: str | None = None, layers=LAYERS) -> DataFrame:
    """Full rebuild, or the named layers only; returns the stored sales fact."""
    wh.create_layers(LAYERS)
    if "bronze" in layers:
        if feeds is None:
            raise ValueError("the bronze layer needs the six feeds")
        load_bronze(wh, feeds)
    if "silver" in layers:
        wh.attach("bronze", BRONZE)
        load_silver(wh, run_date)
    if "gold" in layers:
        wh.attach("silver", SILVER)
        publish_gold(wh)
    return wh.table("gold", "fact_sales")


def load_bronze_from_landing(wh: Warehouse, records: DataFrame) -> DataFrame:
    """Parse landed CSV records into the six bronze tables, rejecting malformed records into a quarantine.

    The first delivery of every file line is stored once (``landed_records``),
    so the per-feed parses read it instead of deduplicating again.  Returns one
    row per feed present: rows loaded and rows rejected.
    """
    from pyspark.sql import functions as F

    from ledgerline.schemas import QUARANTINE
    from ledgerline.sources import landing

    wh.create_layers(["bronze"])
    first = landing.first_deliveries(records)
    # Partitioned by feed, so each feed's parse below reads only that feed's records.
    cols = [c for c in first.columns if c != "feed"] + ["feed"]
    first = first.select(*cols)
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name('bronze', 'landed_records')}")
    wh.ensure_table("bronze", "landed_records", first.schema, partitioned_by=("feed",))
    first.write.insertInto(wh.name("bronze", "landed_records"), overwrite=True)
    stored = wh.fresh("bronze", "landed_records")
    def load_one(feed: str) -> int:
        rows = landing.accepted_rows(landing.parse_feed(stored, feed), feed)
        wh.recreate_table("bronze", feed, BRONZE[feed], truncate=(feed == "crm_cust_info"))
        if feed == "crm_cust_info":
            return wh.write_if_empty(rows, "bronze", feed, BRONZE[feed])
        return wh.write_truncate(rows, "bronze", feed, BRONZE[feed])

    loaded = dict(zip(FEEDS, run_concurrently(load_one, FEEDS)))
    rejected = [landing.rejected_records(landing.parse_feed(stored, feed)) for feed in FEEDS]
    from functools import reduce
    wh.full_refresh(reduce(DataFrame.unionByName, rejected), "bronze", "quarantine", QUARANTINE)
    present = stored.select("feed").distinct()
    bad = wh.table("bronze", "quarantine").groupBy("feed").agg(F.count(F.lit(1)).alias("rows_rejected"))
    spark = wh.spark
    good = spark.createDataFrame(list(loaded.items()), "feed string, rows_loaded bigint")
    return (present.join(good, "feed", "left").join(bad, "feed", "left")
                   .select("feed", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                           F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected")))
