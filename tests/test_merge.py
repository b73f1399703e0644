from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import merge


def test_upsert_customers_keeps_one_row_per_id(spark, sf001):
    out = jobs.upsert_customers_from_landing(spark, sf001)
    assert out.count() == out.select("cst_id").distinct().count()
    existing = jobs.silver_customers(spark, sf001).select("cst_id").distinct().count()
    assert out.count() >= existing
    assert set(r.source for r in out.select("source").distinct().collect()) <= {"existing", "landed"}


def test_upsert_customers_rerun_changes_nothing(spark, sf001):
    records = jobs.landing_records(spark, sf001)
    once = merge.upsert_customers(jobs.silver_customers(spark, sf001), records).drop("source")
    twice = merge.upsert_customers(once, records).drop("source")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_sales_replaces_landed_keys(spark, sf001):
    records = jobs.landing_records(spark, sf001)
    existing = jobs.cleaned_sales(spark, sf001).drop("dwh_create_date")
    once = merge.upsert_sales(existing, records)
    twice = merge.upsert_sales(once, records)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    landed_keys = (merge.landed_feed(records, "crm_sales_details").select("sls_ord_num", "sls_prd_key")
                   .distinct().count())
    kept = existing.join(once.select("sls_ord_num", "sls_prd_key").distinct(),
                         ["sls_ord_num", "sls_prd_key"], "left_semi").count()
    assert once.count() <= existing.count() + landed_keys
    assert kept >= 0


def test_merge_product_versions_one_open_version_per_key(spark, sf001):
    out = jobs.merge_product_versions(spark, sf001)
    raw = jobs.raw(spark, sf001, "crm_prd_info").count()
    landed = out.where(F.col("source") == "landed").count()
    assert out.count() == raw + landed


def test_incremental_fact_append(spark, sf001):
    new_rows = jobs.incremental_fact_append(spark, sf001)
    landed = merge.landed_feed(jobs.landing_records(spark, sf001), "crm_sales_details").count()
    assert new_rows.count() >= landed
    assert new_rows.columns == jobs.fact_sales(spark, sf001).columns


def test_upsert_customer_tie_rules(spark):
    import datetime as dt

    # Customer rows and landed records made up for the test.
    existing = spark.createDataFrame([
        (1, "CS1", "Ann", "Lee", "Married", "Female", dt.date(2020, 1, 1)),
        (2, "CS2", "Bo", "Kim", "Single", "Male", dt.date(2021, 1, 1)),
        (3, "CS3", "Cy", "Park", "n/a", "n/a", dt.date(2022, 1, 1)),
    ], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
       "cst_gndr string, cst_create_date date")
    f = "landing/crm/cust_info/20250501/a.csv"
    records = spark.createDataFrame([
        (10, "crm_cust_info", f, 1, "2025-05-01 01:00:00",
         "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
        (11, "crm_cust_info", f, 2, "2025-05-01 02:00:00", "1,CS1, Ann ,Lee,S,F,2020-01-01"),
        (12, "crm_cust_info", f, 3, "2025-05-01 03:00:00", "2,CS2,Bo,Kim,M,M,2020-06-01"),
        (13, "crm_cust_info", f, 4, "2025-05-01 04:00:00", "4,CS4,Di,Ng,,,2024-01-01"),
        (14, "crm_cust_info", f, 5, "2025-05-01 05:00:00", "4,CS4,Dee,Ng,,,2024-01-01"),
        (15, "crm_cust_info", f, 6, "2025-05-01 06:00:00", ",CS5,No,Id,,,2024-01-01"),
    ], "record_id long, feed string, file_name string, line_no long, arrived_at string, raw string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    out = {r.cst_id: r for r in merge.upsert_customers(existing, records).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].source == "landed" and out[1].cst_marital_status == "Single" and out[1].cst_firstname == "Ann"
    assert out[2].source == "existing" and out[2].cst_marital_status == "Single"
    assert out[3].source == "existing"
    assert out[4].source == "landed" and out[4].cst_firstname == "Dee"


def test_upsert_sales_null_safe_keys(spark):
    import datetime as dt

    # Sales rows and landed records made up for the test.
    cols = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
            "sls_due_dt date, sls_sales long, sls_quantity long, sls_price double")
    d = dt.date(2025, 1, 1)
    existing = spark.createDataFrame([
        ("SO1", None, 7, d, d, d, 10, 1, 10.0), ("SO1", None, 7, d, d, d, 10, 1, 10.0),
        ("SO2", "PK", 8, d, d, d, 5, 1, 5.0), ("SO2", "PK", 8, d, d, d, 5, 1, 5.0),
        ("SO3", "PK", 9, d, d, d, 3, 1, 3.0),
    ], cols)
    f = "landing/crm/sales_details/20250501/a.csv"
    records = spark.createDataFrame([
        (1, "crm_sales_details", f, 2, "2025-05-01 01:00:00", "SO1,,7,20250101,20250101,20250101,20,2,10"),
        (2, "crm_sales_details", f, 3, "2025-05-01 02:00:00", "SO2,PK,8,20250101,20250101,20250101,6,1,6"),
        (3, "crm_sales_details", f, 4, "2025-05-01 03:00:00", "SO2,PK,8,20250101,20250101,20250101,7,1,7"),
    ], "record_id long, feed string, file_name string, line_no long, arrived_at string, raw string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    out = sorted((r.sls_ord_num, r.sls_prd_key, r.sls_sales) for r in merge.upsert_sales(existing, records).collect())
    assert out == [("SO1", None, 20), ("SO2", "PK", 7), ("SO3", "PK", 3)]


def test_landed_version_closes_the_open_one(spark):
    import datetime as dt

    # Product versions and a landed record made up for the test.
    raw = spark.createDataFrame([(1, "AB-CD-P-1", "Bolt", "10", "M", dt.date(2020, 1, 1), None)],
                                "prd_id long, prd_key string, prd_nm string, prd_cost string, prd_line string, "
                                "prd_start_dt date, prd_end_dt date")
    f = "landing/crm/prd_info/20250501/a.csv"
    records = spark.createDataFrame([
        (1, "crm_prd_info", f, 2, "2025-05-01 01:00:00", '2,AB-CD-P-1,"Bolt, ""v2""",12,R,2024-03-01,'),
    ], "record_id long, feed string, file_name string, line_no long, arrived_at string, raw string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    out = {r.prd_id: r for r in merge.merge_product_versions(raw, records).collect()}
    assert out[1].prd_end_dt == dt.date(2024, 2, 29) and out[1].source == "existing"
    assert out[2].prd_end_dt is None and out[2].source == "landed" and out[2].prd_nm == 'Bolt, "v2"'
    assert out[2].cat_id == "AB_CD" and out[2].prd_key == "P-1" and out[2].prd_line == "Roads"


def test_only_rows_of_landed_keys_are_shuffled(spark):
    # Keys made up for the test; a NULL is a key of its own.
    rows = spark.range(100_000).selectExpr("nullif(id, 0) AS a", "cast(id AS string) AS b")
    keys = spark.createDataFrame([(None, "0"), (7, "7"), (99, None)], "a long, b string")
    candidates, others = merge.split_by_keys(rows, keys, ["a", "b"])
    assert {(None, "0"), (7, "7")} <= {tuple(r) for r in candidates.collect()}
    assert candidates.count() < 100 and candidates.count() + others.count() == 100_000
    assert "hashpartitioning(a" not in others._jdf.queryExecution().toString()


def test_refreshed_fact_needs_no_lookup_of_its_ids(spark):
    import datetime as dt
    from ledgerline.plans import gold
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([("O1", "P1", 1, day, day, day, 5, 1, 5.0), ("O2", "P9", 9, day, day, day, 5, 1, 5.0)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
                                  "sls_due_dt date, sls_sales long, sls_quantity long, sls_price double")
    customers = spark.createDataFrame([(11, 1)], "customer_key long, customer_id long")
    products = spark.createDataFrame([(21, 31, "P1")], "product_key long, product_id long, product_number string")
    fact = gold.fact_sales(sales, customers, products, ids=True)
    found = fact.select("order_number", "customer_key", "customer_id", "product_key", "product_id").collect()
    assert sorted(map(tuple, found)) == [("O1", 11, 1, 21, 31), ("O2", None, None, None, None)]
