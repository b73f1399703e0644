import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.sources import landing

# Records made up for the test: quoting, doubled quotes, a quoted line break and broken rows.
RECORDS = [
    (1, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 1, "2025-05-01 01:00:00", "\ufeffCID,CNTRY"),
    (2, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 2, "2025-05-01 01:00:00", 'CS-1,"Aus\n(region)"'),
    (3, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 3, "2025-05-01 01:00:00", 'CS-2,"say ""hi"", ok"'),
    (4, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 4, "2025-05-01 01:00:00", 'CS-3,"unterminated'),
    (5, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 5, "2025-05-01 01:00:00", ""),
    (6, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 6, "2025-05-01 01:00:00", "CS-4,DE,extra"),
    (7, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 7, "2025-05-01 01:00:00", ",US"),
    (8, "erp_loc_a101", "landing/erp/loc_a101/20250501/a.csv", 8, "2025-05-01 01:00:00", "CS-5,"),
    (9, "erp_cust_az12", "landing/erp/cust_az12/20250501/a.csv", 2, "2025-05-03 01:00:00", "NASCS1,2023-02-30,M"),
    (10, "erp_cust_az12", "landing/erp/cust_az12/20250501/a.csv", 3, "2025-05-01 01:00:00", "NASCS1,1980-02-28,M"),
    (11, "erp_cust_az12", "landing/erp/cust_az12/20250501/a.csv", 3, "2025-05-04 01:00:00", "NASCS1,1980-02-28,M"),
    (12, "crm_sales_details", "landing/crm/sales_details/20250501/a.csv", 2, "2025-05-01 01:00:00",
     "SO1,PK-1,7,20250101,20250102,20250103,99999999999999999999,1,10"),
    (13, "crm_sales_details", "landing/crm/sales_details/20250501/a.csv", 3, "2025-05-01 01:00:00",
     "SO1,PK-2,-7,20250101,20250102,20250103,10,1,10"),
]


@pytest.fixture(scope="module")
def records(spark):
    df = spark.createDataFrame(RECORDS, "record_id long, feed string, file_name string, line_no long, "
                                        "arrived_at string, raw string")
    return df.withColumn("arrived_at", F.to_timestamp("arrived_at"))


def test_fields_and_reasons(records):
    parsed = landing.parse_all(records)
    loc = {r.line_no: r for r in parsed["erp_loc_a101"].collect()}
    assert loc[2].reason is None and loc[2].cntry == "Aus\n(region)"
    assert loc[3].reason is None and loc[3].cntry == 'say "hi", ok'
    assert loc[4].reason == "unclosed_quote"
    assert loc[5].reason == "empty"
    assert loc[6].reason == "field_count"
    assert loc[7].reason is None and loc[7].cid is None and loc[7].cntry == "US"
    assert loc[8].reason is None and loc[8].cntry is None
    assert 1 not in loc
    demo = {r.line_no: r for r in parsed["erp_cust_az12"].collect()}
    assert demo[2].reason == "bad_value"
    assert demo[3].reason is None and demo[3].record_id == 10
    sales = {r.line_no: r for r in parsed["crm_sales_details"].collect()}
    assert sales[2].reason == "bad_value"
    assert sales[3].reason is None and sales[3].sls_cust_id == -7


def test_first_delivery_and_late_report(records):
    first = {(r.file_name, r.line_no): r for r in landing.first_deliveries(records).collect()}
    assert first[("landing/erp/cust_az12/20250501/a.csv", 3)].deliveries == 2
    late = {r.feed: r for r in landing.late_record_report(records).collect()}
    assert late["erp_cust_az12"].redelivered == 1
    assert late["erp_cust_az12"].late_records == 2
    assert late["erp_cust_az12"].max_delay_hours == pytest.approx(73.0)


def test_inferred_columns(records):
    cols = {(r.feed, r.column_name): r for r in landing.infer_feed_columns(records).collect()}
    assert ("erp_loc_a101", "CID") in cols
    assert cols[("erp_loc_a101", "CID")].ordinal == 1
    assert cols[("erp_loc_a101", "CNTRY")].non_null == 3


def test_bronze_counts_match_quarantine(spark, sf001):
    counts = {r.feed: r for r in jobs.load_bronze_feeds(spark, sf001).collect()}
    bad = jobs.quarantine_bad_records(spark, sf001)
    per_feed = {r.feed: r["count"] for r in bad.groupBy("feed").count().collect()}
    for feed, r in counts.items():
        assert r.rows_rejected == per_feed.get(feed, 0)
    typed = jobs.parse_feed_records_typed(spark, sf001)
    assert typed.count() == counts["crm_sales_details"].rows_loaded
    assert bad.select("file_name", "line_no").distinct().count() == bad.count()


def test_late_report_matches_statement(spark, sf001):
    got = {r.feed: (r.records, r.late_records, r.redelivered, round(r.max_delay_hours, 6))
           for r in jobs.late_record_report(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      SELECT feed, count(*), count(*) FILTER (WHERE d > 24), count(*) - count(DISTINCT (file_name, line_no)),
        round(max(d), 6)
      FROM (SELECT feed, file_name, line_no,
              epoch(arrived_at - strptime(split_part(file_name, '/', 4), '%Y%m%d')::TIMESTAMPTZ) / 3600.0 AS d
            FROM read_parquet('{sf001}/landing_records.parquet')) GROUP BY 1""").fetchall()
    assert got == {r[0]: tuple(r[1:]) for r in rows}


def test_strict_parse_raises_on_malformed(records):
    parsed = landing.parse_all(records)["erp_loc_a101"]
    with pytest.raises(Exception):
        landing.accepted_rows(parsed, "erp_loc_a101", strict=True).collect()
    assert len(landing.accepted_rows(parsed, "erp_loc_a101").collect()) == 4


def test_quarantine_summary_matches_quarantine(spark, sf001):
    summary = jobs.quarantine_reason_summary(spark, sf001)
    total = summary.agg({"rejected": "sum"}).first()[0]
    assert total == jobs.quarantine_bad_records(spark, sf001).count()
    assert summary.where("share_of_day <= 0 OR share_of_day > 1").count() == 0


def test_quarantine_sorts_the_records_once_for_all_feeds(spark):
    records = spark.range(10).selectExpr("id as record_id", "'crm_cust_info' as feed", "'f' as file_name", "id % 7 as line_no", "current_timestamp() as arrived_at", "'x' as raw")
    plan = landing.quarantine(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
