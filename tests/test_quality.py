import pytest

from ledgerline import jobs
from ledgerline.plans import history as H
from ledgerline.plans import quality as Q

from oracle import assert_matches

DIAGNOSTICS = [
    ("orphan_sales", Q.ORPHAN_SALES_SQL),
    ("exact_duplicate_sales", Q.EXACT_DUPLICATE_SALES_SQL),
    ("invalid_sales_dates", Q.INVALID_SALES_DATES_SQL),
    ("duplicate_customer_versions", Q.DUPLICATE_CUSTOMER_VERSIONS_SQL),
    ("customer_location_conflicts", Q.CUSTOMER_LOCATION_CONFLICTS_SQL),
    ("future_birthdates", Q.FUTURE_BIRTHDATES_SQL),
    ("gender_source_agreement", Q.GENDER_SOURCE_AGREEMENT_SQL),
    ("conformed_customer_keys", Q.CONFORMED_CUSTOMER_KEYS_SQL),
    ("erp_key_match_diagnosis", Q.ERP_KEY_MATCH_DIAGNOSIS_SQL),
    ("product_validity_violations", Q.PRODUCT_VALIDITY_VIOLATIONS_SQL),
    ("category_coverage", Q.CATEGORY_COVERAGE_SQL),
    ("product_key_match_diagnosis", Q.PRODUCT_KEY_MATCH_DIAGNOSIS_SQL),
    ("fact_row_inflation_check", Q.FACT_ROW_INFLATION_CHECK_SQL),
    ("sales_point_in_time_product", H.SALES_POINT_IN_TIME_PRODUCT_SQL),
]


@pytest.mark.parametrize("name,sql", DIAGNOSTICS, ids=[d[0] for d in DIAGNOSTICS])
def test_diagnostic_matches_statement(spark, sf001, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", DIAGNOSTICS, ids=[d[0] for d in DIAGNOSTICS])
def test_diagnostic_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def test_column_profile_matches_statement(spark, sf001):
    tables = jobs.feed_tables(spark, sf001)
    sql = Q.column_profile_sql({name: df.schema for name, df in tables.items()})
    assert_matches(jobs.column_profile(spark, sf001), sf001, sql)


def test_warehouse_invariants(spark, sf001):
    rows = {r.check_name: r for r in jobs.warehouse_invariant_checks(spark, sf001).collect()}
    assert set(rows) == {"customer_id_unique", "one_open_version", "customer_key_gapless",
                         "product_key_gapless", "fact_rows_match_sales", "end_after_start"}
    for name in ("customer_id_unique", "one_open_version", "customer_key_gapless", "product_key_gapless"):
        assert rows[name].violations == 0 and rows[name].passed
    fact = jobs.fact_sales(spark, sf001).count()
    sales = jobs.cleaned_sales(spark, sf001).count()
    assert rows["fact_rows_match_sales"].violations == fact - sales


def test_load_row_counts(spark, sf001):
    rows = {r.feed: r for r in jobs.load_row_counts(spark, sf001).collect()}
    feeds = jobs.feed_tables(spark, sf001)
    for feed, df in feeds.items():
        assert rows[feed].rows_in == df.count()
        assert rows[feed].rows_dropped == rows[feed].rows_in - rows[feed].rows_out
        if feed != "crm_cust_info":
            assert rows[feed].rows_dropped == 0
    assert rows["crm_cust_info"].rows_out == jobs.silver_customers(spark, sf001).count()


def test_cleaning_change_summary_counts(spark, sf001):
    out = {(r.table_name, r.column_name): r for r in jobs.cleaning_change_summary(spark, sf001).collect()}
    sales = jobs.raw(spark, sf001, "crm_sales_details")
    n = sales.count()
    assert out[("crm_sales_details", "sls_ord_num")].changed == 0
    assert out[("crm_sales_details", "sls_order_dt")].changed == sales.where("sls_order_dt IS NOT NULL").count()
    assert out[("crm_sales_details", "sls_order_dt")].rows == n
    assert out[("erp_px_cat_g1v2", "maintenance")].changed == \
        jobs.raw(spark, sf001, "erp_px_cat_g1v2").where("maintenance IS NOT NULL").count()


@pytest.mark.parametrize("name", ["load_row_counts", "rerun_warehouse_load", "column_profile"])
def test_load_reports_match_statements(spark, sf001, name):
    assert_matches(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, f"{name.upper()}_SQL"))


def test_repeated_rows_are_found_by_hashes_first(spark):
    # Rows made up for the test: two pairs of copies, and rows that differ only in which column is NULL.
    one, other, third = ("O1", "P1", 1, None, 5, 5, 5, 1, 5), ("O1", "P1", 1, 5, None, 5, 5, 1, 5), ("O1", "P1", 1, 5, 5, None, 5, 1, 5)
    rows = spark.createDataFrame([one, one, other, third, third, third], "sls_ord_num string, sls_prd_key string, " + ", ".join(f"{c} long" for c in Q.SALES_COLUMNS[2:]))
    found = Q.exact_duplicate_sales(rows)
    assert {tuple(r) for r in found.collect()} == {(*one, 2), (*third, 3)}
    assert "hashpartitioning(__hash" in found._jdf.queryExecution().toString()
