"""Refreshing a loaded warehouse from landed records, withdrawing files, and late dimension rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import gold, late, merge, refresh, silver
from ledgerline.plans.load import load_warehouse
from ledgerline.sources.landing import file_day

KEYS = ("customer_key", "product_key")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A warehouse after its full load, and the keys of its customers."""
    wh = jobs.warehouse_for(spark, sf0001, "refresh_test")
    load_warehouse(wh, jobs.read_feed_tables(spark, sf0001), jobs.RUN_DATE)
    return wh


def customer_keys(wh):
    return {r.customer_key: r.customer_id for r in wh.snapshot("gold")["dim_customers"].select("customer_key", "customer_id").collect()}


def test_refresh_and_withdrawal(spark, sf0001, loaded):
    wh, records = loaded, jobs.landing_records(spark, sf0001)
    wrong = file_day(F.col("file_name")).eqNullSafe(F.lit("2025-05-15").cast("date"))
    before = customer_keys(wh)
    refresh.refresh_from_landing(wh, records.where(~wrong))
    without = refresh.fact_with_ids(wh)
    refresh.refresh_from_landing(wh, records)
    everything, after = refresh.fact_with_ids(wh), customer_keys(wh)
    assert all(before.get(key, i) == i for key, i in after.items()) and len(after) > len(before)
    assert min(set(after) - set(before)) > max(before)

    cleaned = jobs.cleaned(spark, sf0001)
    for feed in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert same(wh.table("silver", feed).drop("dwh_create_date"), merge.upsert_erp(cleaned[feed], records, feed))
    assert same(wh.table("silver", "crm_sales_details").drop("dwh_create_date"), merge.upsert_sales(cleaned["crm_sales_details"], records))

    refresh.refresh_from_landing(wh, records)
    assert same(refresh.fact_with_ids(wh), everything)
    refresh.withdraw_files(wh, wrong)
    assert same(refresh.fact_with_ids(wh).drop(*KEYS), without.drop(*KEYS))
    assert all(after.get(key, i) == i for key, i in customer_keys(wh).items())
    assert wh.table("bronze", "applied_records").where(wrong).isEmpty() and wh.table("bronze", "quarantine").where(wrong).isEmpty()


def test_every_record_has_one_outcome(spark, sf0001):
    records = jobs.landing_records(spark, sf0001)
    traced = jobs.trace_landed_records(spark, sf0001).collect()
    assert len(traced) == records.count() == len({r.record_id for r in traced})
    loaded, rejected = {}, {}
    for r in traced:
        if r.outcome in ("no_key", "superseded", "loaded"):
            loaded[r.feed] = loaded.get(r.feed, 0) + 1
        elif r.outcome == "rejected":
            rejected[r.feed] = rejected.get(r.feed, 0) + 1
        assert r.superseded_by is None or r.outcome == "superseded"
    for r in jobs.load_bronze_feeds(spark, sf0001).collect():
        assert (r.rows_loaded, r.rows_rejected) == (loaded.get(r.feed, 0), rejected.get(r.feed, 0))


def test_sales_get_the_keys_they_waited_for(spark, sf0001):
    wh, records = jobs.warehouse_for(spark, sf0001, "late_test"), jobs.landing_records(spark, sf0001)
    load_warehouse(wh, jobs.read_feed_tables(spark, sf0001), jobs.RUN_DATE)
    landed = silver.silver_sales(merge.landed_feed(records, "crm_sales_details"))
    stored = wh.table("silver", "crm_sales_details")
    late.append_to_fact(wh, stored)
    late.append_to_fact(wh, landed)
    files = lambda: {r[0] for r in spark.read.parquet(late.fact_folder(wh)).select(F.input_file_name()).distinct().collect()}
    old = files()
    late.extend_dimensions(wh, records)
    months = late.resolve_waiting_rows(wh)
    assert all(any(f"order_month={m}/" in f for m in months) for f in old - files()) and old & files()
    anew = gold.fact_sales(stored.unionByName(landed), wh.fresh("gold", "dim_customers"), wh.fresh("gold", "dim_products"))
    assert same(late.fact_with_natural_keys(wh).drop("customer_id", "product_number"), anew)
    late.extend_dimensions(wh, records)
    assert late.resolve_waiting_rows(wh) == []
