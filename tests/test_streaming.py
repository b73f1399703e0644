import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.sources import landing


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_stream_equals_batch(spark, sf001):
    ingest = jobs.run_landing_ingest(spark, sf001)
    assert _rows(ingest.feed_counts(), ["feed"]) == _rows(jobs.load_bronze_feeds(spark, sf001), ["feed"])
    batch_q = jobs.quarantine_bad_records(spark, sf001)
    assert _rows(ingest.quarantined(), ["file_name", "line_no"]) == _rows(batch_q, ["file_name", "line_no"])
    first = landing.first_deliveries(jobs.landing_records(spark, sf001)).drop("raw")
    assert _rows(ingest.deliveries(), ["file_name", "line_no"]) == _rows(first, ["file_name", "line_no"])


def test_stream_daily_revenue_counts_each_line_once(spark, sf001):
    daily = jobs.stream_daily_landed_revenue(spark, sf001)
    total = daily.agg({"lines": "sum"}).first()[0]
    loaded = {r.feed: r.rows_loaded for r in jobs.load_bronze_feeds(spark, sf001).collect()}
    assert total == loaded["crm_sales_details"]
    typed = jobs.parse_feed_records_typed(spark, sf001)
    assert daily.agg({"revenue": "sum"}).first()[0] == typed.agg({"sls_sales": "sum"}).first()[0]
