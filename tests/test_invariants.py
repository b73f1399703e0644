from ledgerline import jobs
from ledgerline.plans import gold, silver
from ledgerline.plans.load import load_warehouse
from ledgerline.sources.feeds import read_feed_tables

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plans_stay_in_the_jvm(spark, sf001):
    t = jobs.feed_tables(spark, sf001)
    plans = [silver.silver_customers(t["crm_cust_info"]), silver.silver_products(t["crm_prd_info"]),
             silver.silver_sales(t["crm_sales_details"]), silver.silver_demographics(t["erp_cust_az12"]),
             silver.silver_locations(t["erp_loc_a101"]), silver.silver_categories(t["erp_px_cat_g1v2"]),
             gold.fact_sales(jobs.cleaned_sales(spark, sf001), jobs.dim_customers(spark, sf001),
                             jobs.dim_products(spark, sf001))]
    for df in plans:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_build_moves_no_sales_rows_when_dimensions_are_small(spark, sf001):
    fact = gold.fact_sales(jobs.cleaned_sales(spark, sf001), jobs.dim_customers(spark, sf001),
                           jobs.dim_products(spark, sf001))
    plan = _plan(fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rerun_replaces_data_and_extends_log(spark, sf001):
    feeds = read_feed_tables(spark, sf001)
    wh = jobs.warehouse_for(spark, sf001, "rerun_test")
    load_warehouse(wh, feeds, "2025-06-01")
    first = {t: wh.table(layer, t).drop("dwh_create_date").collect()
             for layer, t in [("bronze", "crm_sales_details"), ("silver", "crm_prd_info"), ("gold", "fact_sales"),
                              ("gold", "dim_customers")]}
    load_warehouse(wh, feeds, "2025-06-01")
    for (layer, t) in [("bronze", "crm_sales_details"), ("silver", "crm_prd_info"), ("gold", "fact_sales"),
                       ("gold", "dim_customers")]:
        again = wh.table(layer, t).drop("dwh_create_date").collect()
        assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, first[t]), key=repr)
    assert jobs.audit_rows(wh).count() == 16


def test_fact_rows_match_sales_when_dimension_keys_are_unique(spark, sf001):
    sales = jobs.cleaned_sales(spark, sf001)
    dims_c = jobs.dim_customers(spark, sf001).dropDuplicates(["customer_id"])
    dims_p = jobs.dim_products(spark, sf001).dropDuplicates(["product_number"])
    assert gold.fact_sales(sales, dims_c, dims_p).count() == sales.count()


def test_history_ranges_do_not_overlap(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    for df, key, start, end in [(jobs.customer_history_scd2(spark, odd), "cst_id", "valid_from", "valid_to"),
                                (jobs.product_history_scd2(spark, odd), "raw_key", "valid_from", "valid_to")]:
        w = Window.partitionBy(key).orderBy(start)
        nxt = df.where(F.col(start).isNotNull()).withColumn("__next", F.lead(start).over(w))
        distinct_starts = nxt.where(F.col("__next") != F.col(start))
        assert distinct_starts.where(F.col(end).isNull() | (F.col(end) >= F.col("__next"))).count() == 0
        # One open version per key holds where every start is known; a NULL start has no known successor.
        current = (df.where(F.col(key).isNotNull()).groupBy(key)
                     .agg(F.sum(F.col(end).isNull().cast("int")).alias("n"),
                          F.sum(F.col(start).isNull().cast("int")).alias("unknown_starts")))
        assert current.where((F.col("unknown_starts") == 0) & (F.col("n") != 1)).count() == 0
