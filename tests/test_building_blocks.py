from ledgerline import jobs


def test_storage_blocks(spark, sf001):
    feed = jobs.raw(spark, sf001, "crm_sales_details").count()
    assert jobs.write_truncate(spark, sf001).count() == feed
    cats = jobs.raw(spark, sf001, "erp_px_cat_g1v2").count()
    assert jobs.append_rows(spark, sf001).count() == 2 * cats
    assert jobs.full_refresh(spark, sf001).count() == jobs.raw(spark, sf001, "crm_prd_info").count()
    customers = jobs.raw(spark, sf001, "crm_cust_info").count()
    assert jobs.ensure_table(spark, sf001).count() == customers
    assert jobs.write_if_empty(spark, sf001).count() == customers
    assert {r.rows for r in jobs.recreate_table(spark, sf001).collect()} == {0}
    assert jobs.stamp_load_time(spark, sf001).where("dwh_create_date IS NULL").count() == 0


def test_model_blocks(spark, sf001):
    fact = jobs.fact_sales(spark, sf001)
    assert jobs.publish_view(spark, sf001).exceptAll(fact).count() == 0
    assert jobs.resolve_surrogate_keys(spark, sf001).exceptAll(fact).count() == 0
    keys = [r.customer_key for r in jobs.assign_surrogate_key(spark, sf001).collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    latest = jobs.latest_per_key(spark, sf001)
    assert latest.count() == latest.select("cst_id").distinct().count()
    assert jobs.current_rows(spark, sf001).where("prd_end_dt IS NOT NULL").count() == 0
    assert jobs.enrich_from_sources(spark, sf001).count() == jobs.dim_customers(spark, sf001).count()
    assert jobs.lookup_attributes(spark, sf001).count() == jobs.dim_products(spark, sf001).count()
    written = {(r.layer, r.table_name): r.rows_written for r in jobs.count_written_rows(spark, sf001).collect()}
    assert written[("gold", "fact_sales")] == fact.count()
    steps = jobs.audit_step(spark, sf001).count()
    assert steps >= 6 and steps % 6 == 0
    assert jobs.audit_run(spark, sf001).count() * 3 == steps
    layers = {r.table_name for r in jobs.create_layers(spark, sf001).collect()}
    assert {"fact_sales", "dim_customers", "crm_sales_details", "procedure_logs"} <= layers
    assert jobs.table_scan(spark, sf001).count() == jobs.silver_customers(spark, sf001).count()
    names = jobs.project_rename(spark, sf001).columns
    assert names[:3] == ["order_number", "product_number", "customer_id"]
    pref = jobs.prefer_source(spark, sf001)
    assert pref.where("gender IS NULL").count() == 0
