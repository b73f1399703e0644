import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE
from ledgerline.sources import feeds


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Location values made up for the test: commas, quotes, a line break, padding and non-ASCII text.
    rows = [("CS-1", "United States"), ("CS-2", ' "quoted", with comma '), ("CS-3", "Australia\n(region)"),
            ("CS-4", "  padded  "), ("CS-5", None), ("CS-6", "Österreich")]
    df = spark.createDataFrame(rows, BRONZE["erp_loc_a101"])
    path = str(tmp_path / "erp_loc_a101.csv")
    feeds.write_csv_feed(df, path)
    back = feeds.csv_load_multiline(spark, path, BRONZE["erp_loc_a101"])
    assert sorted(back.collect(), key=lambda r: r.cid) == sorted(df.collect(), key=lambda r: r.cid)


def test_typed_and_inferred_reads(spark, tmp_path):
    rows = [("SO1", "PK-1", 7, 20250101, 20250102, 20250103, 10, 1, 10),
            ("SO2", "PK-2", None, 0, -1, 2025010, None, 0, None)]
    df = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    path = str(tmp_path / "sales.csv")
    feeds.write_csv_feed(df, path)
    typed = feeds.csv_load_typed(spark, path, BRONZE["crm_sales_details"])
    assert sorted(typed.collect()) == sorted(df.collect())
    inferred = feeds.csv_load_inferred(spark, path)
    assert dict(inferred.dtypes)["sls_cust_id"] == "bigint"
    assert inferred.count() == 2


def test_strict_typed_read_fails_on_text_in_number(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("cid,bdate,gen\nNASCS1,not-a-date,M\n")
    with pytest.raises(Exception):
        feeds.csv_load_typed(spark, str(path), BRONZE["erp_cust_az12"]).collect()
    lenient = feeds.csv_load_typed(spark, str(path), BRONZE["erp_cust_az12"], strict=False)
    assert lenient.collect() == []
    good = tmp_path / "good.csv"
    good.write_text("cid,bdate,gen\nNASCS1,1980-02-28,M\n")
    assert feeds.csv_load_typed(spark, str(good), BRONZE["erp_cust_az12"]).first().bdate == dt.date(1980, 2, 28)


def test_csv_feeds_load_to_the_same_fact(spark, sf0001, tmp_path):
    from ledgerline import jobs
    from ledgerline.plans.load import load_warehouse
    from ledgerline.sources.storage import Warehouse

    landing = str(tmp_path / "landing")
    for feed, df in feeds.read_feed_tables(spark, sf0001).items():
        feeds.write_csv_feed(df, f"{landing}/{feeds.FEED_FOLDERS[feed]}/{feed}.csv")
    wh = Warehouse(spark, str(tmp_path / "warehouse"), prefix="csvload_")
    from_csv = load_warehouse(wh, feeds.read_csv_feeds(spark, landing), "2025-06-01")
    # CSV has no empty text apart from NULL, so the same load from the tables with empty texts as NULL.
    nulled = {}
    for feed, df in feeds.read_feed_tables(spark, sf0001).items():
        nulled[feed] = df.select([F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                                  if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    wh2 = Warehouse(spark, str(tmp_path / "warehouse2"), prefix="tableload_")
    expected = load_warehouse(wh2, nulled, "2025-06-01")
    assert from_csv.count() == jobs.fact_sales(spark, sf0001).count()
    assert from_csv.exceptAll(expected).count() == 0
    assert expected.exceptAll(from_csv).count() == 0
