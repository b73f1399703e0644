"""Cleaned and gold tables of a few made-up rows, with the expected rows written out."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from ledgerline import jobs
from ledgerline.plans import gold, history, silver
from ledgerline.plans.load import load_warehouse
from ledgerline.schemas import BRONZE, SILVER

D = dt.date


def feed(spark, name, rows):
    return spark.createDataFrame(rows, BRONZE[name])


def cleaned(spark):
    customers = feed(spark, "crm_cust_info", [
        (7, "CS7", " Ann ", "Lee\t", " m ", "F", D(2020, 1, 1)), (7, "CS7", "Ann", "Old", "S", "F", D(2019, 1, 1)),
        (3, "CS3", "Bo", None, "x", None, None), (None, "CS9", "No", "Id", "M", "M", D(2020, 1, 1))])
    products = feed(spark, "crm_prd_info", [
        (1, "PA-GR-FR-1", "Frame", "010", "m ", D(2020, 1, 1), D(2019, 1, 1)), (2, "PA-GR-FR-1", "Frame 2", None, "R", D(2021, 5, 1), None),
        (3, "XX-YY-AB-2", "Other", "5", None, D(2020, 1, 1), None)])
    sales = feed(spark, "crm_sales_details", [
        ("SO1", "FR-1", 7, 20210102, 0, -1, 99, 2, 10), ("SO2", "AB-2", 8, 202101, 20210103, None, 30, 3, None), ("SO3", None, None, None, None, None, None, 1, -4)])
    demographics = feed(spark, "erp_cust_az12", [("NASCS7", D(2030, 1, 1), "Male"), ("CS3", D(1980, 2, 3), " f")])
    locations = feed(spark, "erp_loc_a101", [("CS-7", " usa"), ("CS-3", "DE"), ("CS-9", " ")])
    categories = feed(spark, "erp_px_cat_g1v2", [("PA_GR", "Parts", "Grips", "Yes")])
    return {
        "customers": silver.silver_customers(customers), "products": silver.silver_products(products), "sales": silver.silver_sales(sales),
        "demographics": silver.silver_demographics(demographics, "2025-06-01"), "locations": silver.silver_locations(locations), "categories": silver.silver_categories(categories)}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_cleaned_rows(spark):
    t = cleaned(spark)
    assert rows(t["customers"], "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr") == [
        (3, "Bo", None, "n/a", "n/a"), (7, "Ann", "Lee", "Married", "Female")]
    assert rows(t["products"], "prd_id", "cat_id", "prd_key", "prd_cost", "prd_end_dt") == [
        (1, "PA_GR", "FR-1", 10, D(2021, 4, 30)), (2, "PA_GR", "FR-1", 0, None), (3, "XX_YY", "AB-2", 5, None)]
    assert rows(t["sales"], "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_sales", "sls_price") == [
        ("SO1", D(2021, 1, 2), None, 20, 10.0), ("SO2", None, D(2021, 1, 3), 30, 10.0), ("SO3", None, None, 4, None)]
    assert rows(t["demographics"], "cid", "bdate", "gen") == [("CS3", D(1980, 2, 3), "Female"), ("CS7", None, "Male")]
    assert rows(t["locations"], "cid", "cntry") == [("CS3", "Germany"), ("CS7", "United States"), ("CS9", "n/a")]
    assert rows(t["categories"], "id", "maintenance") == [("PA_GR", True)]


def test_star_schema(spark):
    t = cleaned(spark)
    customers = gold.dim_customers(t["customers"], t["demographics"], t["locations"])
    products = gold.dim_products(t["products"], t["categories"])
    assert rows(customers, "customer_key", "customer_id", "country", "gender", "birthdate") == [
        (1, 3, "Germany", "Female", D(1980, 2, 3)), (2, 7, "United States", "Female", None)]
    assert rows(products, "product_key", "product_id", "product_number", "category") == [(1, 3, "AB-2", None), (2, 2, "FR-1", "Parts")]
    assert rows(gold.fact_sales(t["sales"], customers, products), "order_number", "product_key", "customer_key") == [
        ("SO1", 2, 2), ("SO2", 1, None), ("SO3", None, None)]


def test_customer_history(spark):
    versions = feed(spark, "crm_cust_info", [(7, "CS7", "Ann", "Lee", "S", "F", D(2019, 1, 1)), (7, "CS7", "Ann", "Lee", "M", "F", D(2020, 1, 1)), (7, "CS7", "Ann", "Lee", "M", "F", None)])
    assert rows(history.customer_history_scd2(versions), "valid_from", "valid_to", "marital_status", "is_current") == [
        (D(2019, 1, 1), D(2019, 12, 31), "Single", False), (D(2020, 1, 1), None, "Married", True)]


def test_loads_at_the_same_time_do_not_meet(spark, sf0001):
    """Several loads of one source at once, as separate applications would run them."""
    def load(_):
        wh = jobs.warehouse_for(spark, sf0001)
        return load_warehouse(wh, jobs.read_feed_tables(spark, sf0001)).count()

    with ThreadPoolExecutor(3) as pool:
        assert len(set(pool.map(load, range(3)))) == 1


def test_readers_finish_while_a_table_is_replaced(spark, sf0001):
    wh = jobs.warehouse_for(spark, sf0001)
    wh.full_refresh(spark.range(5).withColumnRenamed("id", "n"), "silver", "numbers")
    old = wh.table("silver", "numbers")
    wh.full_refresh(spark.range(7).withColumnRenamed("id", "n"), "silver", "numbers")
    assert (old.count(), wh.table("silver", "numbers").count()) == (5, 7)


def test_gold_from_stored_silver_in_another_catalog(spark, sf0001):
    first = jobs.warehouse_for(spark, sf0001)
    fact = load_warehouse(first, jobs.read_feed_tables(spark, sf0001)).count()
    second = type(first)(spark, first.root, prefix=f"again_{first.prefix}", run_date=first.run_date)
    assert load_warehouse(second, layers=("gold",)).count() == fact
    assert set(SILVER) == {t.name for t in spark.catalog.listTables(second.database("silver"))} - {"procedure_logs"}
