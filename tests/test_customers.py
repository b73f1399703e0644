"""Customer versions, purchase predictions and the removal of inactive customers."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import history, privacy, silver
from ledgerline.plans.load import load_warehouse
from ledgerline.schemas import BRONZE

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def made_up_feeds(spark):
    """Anna is active, Bo isn't, Cy has no dates but an order in 2024; Bo and Anna share the key CS0."""
    data = {
        "crm_cust_info": [(1, "CS1", "Anna", "Lee", "S", None, D(2019, 1, 1)), (1, "CS1", "Anna", "Lee", "M", None, D(2023, 1, 1)), (1, "CS0", "Anna", "Lee", "M", None, D(2018, 1, 1)),
                          (2, "CS2", "Bo", "Ray", "S", "M", D(2019, 5, 1)), (2, "CS0", "Bo", "Ray", "S", "M", D(2019, 4, 1)), (None, "CS2", "Bo", None, None, None, None), (3, "CS3", "Cy", "Fox", "S", "M", None)],
        "crm_prd_info": [(1, "PA-GR-FR-1", "Frame", "10", "M", D(2018, 1, 1), None)],
        "crm_sales_details": [("A", "FR-1", 1, 20200101, None, None, 10, 1, 10), ("B", "FR-1", 1, 20240101, None, None, 10, 1, 10), ("C", "FR-1", 2, 20200101, None, None, 10, 1, 10),
                              ("D", "FR-1", 3, 20240101, None, None, 10, 1, 10), ("E", "FR-1", 1, 0, None, None, 10, 1, 10), ("F", "FR-1", 2, 20100101, None, None, 10, 1, 10), ("G", "FR-1", None, 20200101, None, None, 10, 1, 10)],
        "erp_cust_az12": [("NASCS1", D(1980, 1, 1), "F"), ("NASCS2", D(1970, 1, 1), "M"), ("CS0", D(1960, 1, 1), "M"), (None, None, "F")],
        "erp_loc_a101": [("CS-1", "DE"), ("CS-2", "US"), (None, "FR")],
        "erp_px_cat_g1v2": [("PA_GR", "Parts", "Grips", "Yes")],
    }
    return {name: spark.createDataFrame(values, BRONZE[name]) for name, values in data.items()}


def test_customer_versions(spark):
    feeds = made_up_feeds(spark)
    dimension = history.customer_version_dimension(feeds["crm_cust_info"], silver.silver_demographics(feeds["erp_cust_az12"]), silver.silver_locations(feeds["erp_loc_a101"]))
    assert rows(dimension, "customer_key", "customer_id", "valid_from", "valid_to", "is_current", "country", "gender") == [
        (1, 1, D(2018, 1, 1), D(2018, 12, 31), False, None, "Male"), (2, 1, D(2019, 1, 1), D(2022, 12, 31), False, "Germany", "Female"),
        (3, 1, D(2023, 1, 1), None, True, "Germany", "Female"), (4, 2, D(2019, 4, 1), D(2019, 4, 30), False, None, "Male"),
        (5, 2, D(2019, 5, 1), None, True, "United States", "Male"), (6, 3, None, None, True, None, "Male")]
    fact = history.fact_by_customer_version(silver.silver_sales(feeds["crm_sales_details"]), dimension)
    assert rows(fact, "order_number", "customer_key") == [("A", 2), ("B", 3), ("C", 5), ("D", 6), ("E", None), ("F", None), ("G", None)]


def test_inactive_customers_are_removed(spark, sf0001):
    wh = jobs.warehouse_for(spark, sf0001, "purge_test")
    load_warehouse(wh, made_up_feeds(spark))
    report = rows(privacy.purge_inactive_customers(wh, "2022-06-01"), "layer", "table_name", "removed", "anonymised")
    assert report == [("bronze", "crm_cust_info", 3, 0), ("bronze", "crm_sales_details", 0, 2), ("bronze", "erp_cust_az12", 1, 0), ("bronze", "erp_loc_a101", 1, 0),
                      ("silver", "crm_cust_info", 1, 0), ("silver", "crm_sales_details", 0, 2), ("silver", "erp_cust_az12", 1, 0), ("silver", "erp_loc_a101", 1, 0)]
    assert rows(wh.table("gold", "dim_customers"), "customer_id") == [(1,), (3,)]
    assert wh.table("gold", "fact_sales").agg(F.sum("sales_amount")).first()[0] == 70
    anew = silver.silver_customers(wh.table("bronze", "crm_cust_info"))
    assert rows(anew.drop("dwh_create_date"), "*") == rows(wh.table("silver", "crm_cust_info").drop("dwh_create_date"), "*")
    assert {(r.removed, r.anonymised) for r in privacy.purge_inactive_customers(wh, "2022-06-01").collect()} == {(0, 0)}
