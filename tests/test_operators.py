import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C
from ledgerline.operators import modeling as M


def test_surrogate_keys_are_gap_free_at_any_partition_count(spark):
    df = spark.range(0, 997).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    for parts in (1, 3, 8, 23):
        keyed = M.assign_surrogate_key(df, ["k"], "sk", tie_break=["v"], num_partitions=parts)
        rows = sorted((r.sk, r.k, r.v) for r in keyed.collect())
        assert [r[0] for r in rows] == list(range(1, 998))
        assert [(r[1], r[2]) for r in rows] == sorted((r[1], r[2]) for r in rows)


def test_surrogate_key_plan_keeps_many_partitions(spark):
    df = spark.range(0, 10000).withColumn("k", F.col("id") % 101)
    keyed = M.assign_surrogate_key(df, ["k"], "sk", num_partitions=8)
    assert keyed.rdd.getNumPartitions() > 1
    lines = keyed._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-partition counts (one row per partition) may be gathered in one partition.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "count(1)" in lines[i + 1]


def test_latest_per_key_prefers_dated_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, dt.date(2020, 1, 1), "b"), (2, None, "c"),
                                (3, dt.date(2021, 1, 1), "d"), (3, dt.date(2021, 1, 1), "e")],
                               "id long, d date, x string")
    got = {r.id: r.x for r in M.latest_per_key(df, ["id"], "d").collect()}
    assert got == {1: "b", 2: "c", 3: "e"}


def test_lookup_join_keeps_unmatched_and_repeats(spark):
    # A hot key holding most rows, NULL keys, unmatched keys and a repeated lookup key.
    left = spark.createDataFrame([(1,)] * 60 + [(None,)] * 5 + [(2,), (3,), (4,), (9,)], "k long")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c2"), (5, "e")], "rk long, val string")
    out = M.lookup_join(left, right, "k", "rk")
    got = sorted((r.k if r.k is not None else -1, r.val or "") for r in out.collect())
    expected = sorted([(1, "a")] * 60 + [(-1, "")] * 5 + [(2, "b"), (3, "c"), (3, "c2"), (4, ""), (9, "")])
    assert got == expected


def test_validity_timeline_picks_latest_start_then_id(spark):
    versions = spark.createDataFrame([
        ("P", 1, dt.date(2020, 1, 1), dt.date(2020, 12, 31), 10),
        ("P", 2, dt.date(2020, 6, 1), None, 20),
        ("P", 3, dt.date(2020, 6, 1), dt.date(2020, 6, 30), 30),
        ("Q", 4, dt.date(2021, 1, 1), dt.date(2020, 1, 1), 40),
    ], "key string, id long, s date, e date, cost long")
    sales = spark.createDataFrame([("P", dt.date(2019, 12, 31)), ("P", dt.date(2020, 3, 1)),
                                   ("P", dt.date(2020, 6, 15)), ("P", dt.date(2020, 7, 1)),
                                   ("P", dt.date(2030, 1, 1)), ("Q", dt.date(2021, 6, 1)), (None, dt.date(2020, 3, 1)),
                                   ("P", None)], "k string, d date")
    tl = M.validity_timeline(versions, "key", "s", "e", rank=["s", "id"], payload=["id", "cost"])
    out = M.as_of_join(sales, tl, "k", "d", "key", ["id", "cost"])
    got = sorted(((r.k or "", str(r.d), r.id) for r in out.collect()))

    def brute(k, d):
        cands = [v for v in versions.collect() if k is not None and d is not None and v.key == k and v.s <= d
                 and (v.e is None or v.e >= d)]
        return max(cands, key=lambda v: (v.s, v.id)).id if cands else None

    expected = sorted(((r.k or "", str(r.d), brute(r.k, r.d)) for r in sales.collect()))
    assert got == expected


def test_cleaning_rules_edge_cases(spark):
    rows = [(20, 2, 10), (None, 2, 10), (-20, 2, 10), (25, 2, 10), (25, 2, None), (20, 2, -10), (30, 2, -10),
            (20, 2, 0), (20, 0, None), (20, 0, 10), (None, 2, None), (-20, 2, None), (20, -2, 10), (20, None, 10)]
    df = spark.createDataFrame(rows, "s long, q long, p long")
    out = df.select(C.repair_amount("s", "q", "p").alias("s2"), C.derive_price("s", "q", "p").alias("p2")).collect()
    expected = [(20, 10.0), (20, 10.0), (20, 10.0), (20, 10.0), (25, 12.5), (20, 10.0), (20, 15.0), (0, 10.0),
                (20, None), (0, 10.0), (None, None), (None, -10.0), (20, 10.0), (20, 10.0)]
    assert [(r.s2, r.p2) for r in out] == expected


def test_text_rules(spark):
    df = spark.createDataFrame([(" m ", "Female", " usa", "NASCU1", "AB-CD-XY-1", "CU-00-1", " yes "),
                                ("Married", " f", "de", "nasCU1", "AB-CD", None, "No"),
                                (None, None, "  ", "NASNAS1", None, None, None),
                                ("s", "male", " france ", " CS1", "x", "-", "NO")],
                               "ms string, g string, c string, cid string, k string, sep string, flag string")
    out = df.select(C.decode_codes("ms", C.MARITAL_STATUS).alias("ms"), C.decode_codes("g", C.CRM_GENDER).alias("g"),
                    C.map_synonyms("g", C.ERP_GENDER).alias("eg"), C.normalize_country("c").alias("c"),
                    C.strip_prefix("cid", "NAS").alias("cid"), C.category_id("k").alias("cat"),
                    C.product_number("k").alias("num"), C.remove_separator("sep").alias("sep"),
                    C.cast_flag("flag").alias("flag")).collect()
    assert [tuple(r) for r in out] == [
        ("Married", "n/a", "Female", "United States", "CU1", "AB_CD", "XY-1", "CU001", True),
        ("n/a", "Female", "Female", "Germany", "nasCU1", "AB_CD", "", None, False),
        ("n/a", "n/a", "n/a", "n/a", "NAS1", None, None, None, None),
        ("Single", "n/a", "Male", "france", " CS1", "x", "", "", False),
    ]


def test_strict_rules_fail_the_job(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "c string").select(C.cast_with_default("c")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([(20230230,)], "d long").select(C.parse_int_date("d")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("maybe",)], "f string").select(C.cast_flag("f")).collect()
    ok = spark.createDataFrame([(20240229,), (0,), (-1,), (2023011,), (None,), (20230230,)], "d long")
    assert [r[0] for r in ok.select(C.parse_int_date("d", on_invalid="null")).collect()] == \
        [dt.date(2024, 2, 29), None, None, None, None, None]
    assert [r[0] for r in spark.createDataFrame([("0012",), (None,)], "c string")
            .select(C.cast_with_default("c")).collect()] == [12, 0]
