"""What the warehouse promises its readers: whole loads, lasting views, fingerprints, and a clean-up that harms nothing."""

import datetime as dt
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from ledgerline import application, jobs
from ledgerline.operators.modeling import close_validity
from ledgerline.plans import changes, silver
from ledgerline.schemas import BRONZE, GOLD
from ledgerline.session import folder_size
from ledgerline.sources import feeds


def test_tables_of_a_layer_switch_together(spark, sf0001):
    wh = jobs.warehouse_for(spark, sf0001, "switch_test")
    numbers = lambda n: spark.range(n)
    wh.switch("gold", {t: wh.stage(numbers(3), "gold", t) for t in ("a", "b")})
    reader = wh.snapshot("gold")
    staged = {t: wh.stage(numbers(5), "gold", t) for t in ("a", "b")}
    assert {t: df.count() for t, df in wh.snapshot("gold").items()} == {"a": 3, "b": 3}
    wh.switch("gold", staged | {"c": None})
    assert {t: df.count() for t, df in reader.items()} == {"a": 3, "b": 3}
    assert {t: df.count() for t, df in wh.snapshot("gold").items()} == {"a": 5, "b": 5}
    kept = folder_size(spark, staged["a"]) + folder_size(spark, staged["b"])
    wh.scratch(numbers(100))
    assert wh.clean_up() > 0 and wh.clean_up() == 0
    assert wh.table("gold", "a").count() == wh.snapshot("gold")["b"].count() == 5
    assert folder_size(spark, f"{wh.root}/gold") == kept


def test_views_follow_their_tables(spark, sf0001):
    wh = jobs.warehouse_for(spark, sf0001, "view_test")
    wh.full_refresh(spark.range(2), "silver", "numbers")
    wh.publish_view("gold", "doubled", f"SELECT id * 2 AS twice FROM {wh.name('silver', 'numbers')}")
    wh.full_refresh(spark.range(4), "silver", "numbers")
    assert sorted(r.twice for r in wh.table("gold", "doubled").collect()) == [0, 2, 4, 6]


def test_layers_find_each_other_by_the_folder_alone(spark, sf0001, tmp_path):
    """Each task gets namespaces that no other has used, as in an application of its own."""
    root = jobs.warehouse_for(spark, sf0001, "layers_test").root
    wh = {task: jobs.Warehouse(spark, root, prefix=f"layers_test_{task}_") for task in ("bronze", "silver", "gold", "tables")}
    for task in ("bronze", "silver", "gold", "gold"):
        application.run_task(wh[task], task, source=sf0001)
    application.run_task(wh["tables"], "tables", output=str(tmp_path / "counts"))
    counts = {r.table_name: r.row_count for r in spark.read.parquet(str(tmp_path / "counts")).where("layer = 'gold'").collect()}
    fact, customers, products = jobs.gold_tables(spark, sf0001)
    assert counts == {"fact_sales": fact.count(), "dim_customers": customers.count(), "dim_products": products.count()}
    view = wh["tables"].table("gold", "fact_sales")
    assert view.exceptAll(fact).count() == 0 and fact.exceptAll(view).count() == 0


def test_fingerprints_tell_contents_apart(spark, sf0001):
    wh = jobs.warehouse_for(spark, sf0001, "fingerprint_test")

    def fingerprint(rows):
        wh.stage(spark.createDataFrame(rows, "a string, b string, dwh_create_date string"), "silver", "t")
        return wh.fingerprints["silver", "t"]

    rows = [("x", None, "1"), ("y", "", "1"), ("y", "", "1")]
    assert fingerprint(rows) == fingerprint([("y", "", "2"), ("x", None, "3"), ("y", "", "4")])
    others = [[(None, "x", "1"), *rows[1:]], [("x", "", "1"), *rows[1:]], rows[:2], [*rows, rows[0]], [rows[0], rows[0], rows[1]], []]
    assert len({fingerprint(r) for r in [rows, *others]}) == 7


def test_changes_turn_old_rows_into_new_ones(spark):
    schema = "k string, v string"
    old = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None), ("c", "3"), (None, "4"), ("d", "5")], schema)
    new = spark.createDataFrame([("a", "1"), ("b", ""), ("c", "3"), (None, "4"), (None, "4"), ("e", "6")], schema)
    found = changes.row_changes(old, new)
    assert sorted(map(tuple, changes.apply_changes(old, found).collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    report = {r.row_key: tuple(r)[1:] for r in changes.changed_keys(old, new, found, "k").collect()}
    assert report == {"a": ("changed", 2, 1), "b": ("changed", 1, 1), None: ("changed", 1, 2), "d": ("deleted", 1, 0), "e": ("inserted", 0, 1)}
    assert changes.row_changes(old, old).isEmpty()


def test_many_changes_are_applied_without_sorting(spark):
    schema = "k string, v string"
    old = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None), ("c", "3"), (None, "4")], schema)
    new = spark.createDataFrame([("a", "1"), ("b", ""), ("c", "3"), (None, "4"), (None, "4")], schema)
    applied = changes.apply_changes(old, changes.row_changes(old, new), few=0)
    assert sorted(map(tuple, applied.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    assert "Join" not in applied._jdf.queryExecution().toString()


def test_versions_of_a_frequent_key_are_spread(spark):
    """Half of the rows have one key, others none; compared with a plain look at the next row."""
    start = dt.date(2020, 1, 1)
    rows = [("hot" if i % 2 else (None, "a", "b", "c")[i // 2 % 4], i, start + dt.timedelta(days=i * 7919 % 1000) if i % 11 else None) for i in range(2000)]
    table = spark.createDataFrame([(*r, None) for r in rows], "k string, i long, s date, e date")
    order = [F.col("s").asc_nulls_first(), F.col("i").asc_nulls_first()]
    closed = close_validity(table, ["k"], "s", "e", order, num_partitions=6)
    found = {r.i: r.e for r in closed.collect()}
    ranked = sorted(rows, key=lambda r: (r[0] or "", r[2] or dt.date.min, r[1]))
    for row, after in zip(ranked, [*ranked[1:], (0, 0, None)]):
        assert found[row[1]] == (after[2] - dt.timedelta(days=1) if after[0] == row[0] and after[2] else None)


def test_versions_in_the_order_of_their_raw_ends(spark):
    """Written-out rows: ordered by raw end, an old version follows the open one and stays current."""
    day = dt.date
    rows = [(1, "AC-HE-HL-1", "Helmet", "12", "S", day(2012, 1, 1), day(2012, 12, 31)), (2, "AC-HE-HL-1", "Helmet", "13", "S", day(2013, 1, 1), None)]
    raw = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    ends = lambda df: {r.prd_id: r.prd_end_dt for r in df.collect()}
    assert ends(silver.silver_products(raw)) == {1: day(2012, 12, 31), 2: None}
    assert ends(silver.silver_products(raw, literal_order=True)) == {1: None, 2: day(2011, 12, 31)}
    from ledgerline.plans.gold import dim_products
    categories = spark.createDataFrame([("AC_HE", "Accessories", "Helmets", True)], "id string, cat string, subcat string, maintenance boolean")
    current = dim_products(silver.silver_products(raw, literal_order=True), categories).collect()
    assert [tuple(r) for r in current] == [(1, 1, "HL-1", "Helmet", "AC_HE", "Accessories", "Helmets", True, 12, "Other Sales", day(2012, 1, 1))]
    assert len(GOLD["dim_products"]) == len(current[0])


def test_csv_texts_of_every_feed_arrive_unchanged(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "a\rb", ' "x", ', "\t", '"', "\\", "plain"]
    orders = spark.createDataFrame([(t, t[::-1], i, *[None] * 6) for i, t in enumerate(texts)], BRONZE["crm_sales_details"])
    for files in (1, 3):
        folder = str(tmp_path / f"{files}")
        for feed in BRONZE:
            rows = orders.repartition(files) if feed == "crm_sales_details" else spark.createDataFrame([], BRONZE[feed])
            feeds.write_csv_feed(rows, f"{folder}/{feeds.FEED_FOLDERS[feed]}/{feed}.csv")
        found = feeds.read_csv_feeds(spark, folder)["crm_sales_details"].collect()
        assert sorted((r.sls_cust_id, r.sls_ord_num, r.sls_prd_key) for r in found) == [(i, t, t[::-1]) for i, t in enumerate(texts)]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "locations.csv"
    path.write_text('﻿NOTE, CNTRY ,Cid\nn1,"Germany\n(east)",CS-1\n,,CS-2\n')
    rows, names = feeds.csv_load_by_header(spark, str(path), BRONZE["erp_loc_a101"])
    assert names == ["note", "cntry", "cid"]
    assert [tuple(r) for r in rows.collect()] == [("CS-1", "Germany\n(east)", "n1"), ("CS-2", None, None)]
    lacking = tmp_path / "short.csv"
    lacking.write_text("cid\nCS-1\n")
    assert feeds.csv_load_by_header(spark, str(lacking), BRONZE["erp_loc_a101"])[0].collect() == [("CS-1", None)]
    twice = tmp_path / "twice.csv"
    twice.write_text("cid,CID\na,b\n")
    with pytest.raises(ValueError, match="cid"):
        feeds.csv_load_by_header(spark, str(twice), BRONZE["erp_loc_a101"])
    bad = tmp_path / "bad.csv"
    bad.write_text("bdate,cid\nsoon,a\n")
    with pytest.raises(Exception):
        feeds.csv_load_by_header(spark, str(bad), BRONZE["erp_cust_az12"])[0].collect()


@pytest.mark.parametrize("failing", [None, "bronze"])
def test_next_application_gets_ready_while_one_works(monkeypatch, failing):
    events = []

    class Process:
        """Stands for an application; writing to it gives the word to begin."""

        def __init__(self, task):
            self.task, self.stdin, self.returncode = task, self, int(task == failing)
            events.append(f"start {task}")

        def write(self, line):
            events.append(f"begin {self.task}")

        def flush(self):
            pass

        def communicate(self):
            events.append(f"end {self.task}")
            return None, ""

    monkeypatch.setattr(application, "_launch", lambda wh, task, paths: Process(task))
    with pytest.raises(RuntimeError, match="bronze") if failing else nullcontext():
        application.run_in_turn(None, {"bronze": {}, "silver": {}})
    done = ["start bronze", "begin bronze", "start silver", "end bronze"]
    assert events == done + (["end silver"] if failing else ["begin silver", "end silver"])
