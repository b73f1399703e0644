import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import approx


def test_distinct_estimates_within_bounds(spark, sf001):
    fact = jobs.fact_sales(spark, sf001)
    exact = {r.product_key: r.n for r in fact.where("product_key IS NOT NULL").groupBy("product_key")
             .agg(F.countDistinct("customer_key").alias("n")).collect()}
    est = {r.product_key: r.customers_estimate for r in jobs.approx_distinct_customers_per_product(spark, sf001).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - n) / n if n else est[k] for k, n in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    sales = jobs.cleaned_sales(spark, sf001).where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
    exact_m = {r.m: r.n for r in sales.groupBy(F.trunc("sls_order_dt", "month").alias("m"))
               .agg(F.countDistinct("sls_cust_id").alias("n")).collect()}
    for r in jobs.approx_monthly_active_customers(spark, sf001).collect():
        assert abs(r.active_estimate - exact_m[r.month]) <= 0.05 * exact_m[r.month]


def test_quantiles_within_rank_error(spark, sf001):
    sales = jobs.cleaned_sales(spark, sf001).where("sls_sales IS NOT NULL")
    groups = {}
    for r in sales.select(F.year("sls_order_dt").alias("y"), "sls_sales").collect():
        groups.setdefault(r.y, []).append(r.sls_sales)
    for r in jobs.approx_sales_amount_quantiles(spark, sf001).collect():
        values = sorted(groups[r.year])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_exact_counts(spark, sf001):
    raw = jobs.raw(spark, sf001, "crm_sales_details").where("sls_prd_key IS NOT NULL")
    n = raw.count()
    counts = {r.sls_prd_key: r["count"] for r in raw.groupBy("sls_prd_key").count().collect()}
    got = {r.sls_prd_key: r.lines_estimate for r in jobs.heavy_hitter_products(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def _brute_force_clusters(customers, births):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(s):
        if s is None:
            return None
        return " ".join(s.strip(" \t\r\n ").split()).lower() if s.strip(" \t\r\n ") else ""

    rows = [(c.cst_id, norm(c.cst_firstname), norm(c.cst_lastname), c.cst_create_date, c.cst_key) for c in customers]
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    by_key = {}
    for cid, f, l_, d, key in rows:
        if d is not None:
            by_key.setdefault(("c", f, l_, d), []).append(cid)
        for b in births.get(key, ()):
            by_key.setdefault(("b", f, l_, b), []).append(cid)
    for ids in by_key.values():
        for x in ids[1:]:
            union(ids[0], x)
    comps = {}
    for cid, *_ in rows:
        comps.setdefault(find(cid), set()).add(cid)
    return {cid: (min(ids), len(ids)) for ids in comps.values() if len(ids) >= 2 for cid in ids}


def test_identity_clusters_match_union_find(spark, sf001):
    s = jobs.cleaned(spark, sf001)
    births = {}
    for r in s["erp_cust_az12"].where("bdate IS NOT NULL AND cid IS NOT NULL").collect():
        births.setdefault(r.cid, set()).add(r.bdate)
    expected = _brute_force_clusters(s["crm_cust_info"].collect(), births)
    got = {r.cst_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, sf001).collect()}
    assert got == expected


def test_segments_cover_every_customer(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    fact = jobs.fact_sales(spark, sf001)
    assert seg.count() == fact.where("customer_key IS NOT NULL").select("customer_key").distinct().count()
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    ordered = [means[k] for k in sorted(means)]
    assert ordered == sorted(ordered)


@pytest.mark.parametrize("share", [0.01])
def test_heavy_hitters_function(spark, share):
    df = spark.createDataFrame([("A",)] * 50 + [("B",)] * 2 + [(None,)] * 10 + [(f"K{i}",) for i in range(48)],
                               "sls_prd_key string")
    got = {r.sls_prd_key for r in approx.heavy_hitter_products(df, 0.02).collect()}
    assert got == {"A", "B"}


def test_long_quoted_fields_parse_unchanged(spark):
    """A made-up record with a megabyte of text and many doubled quotes."""
    from ledgerline.sources import landing
    values = ["a" * 1_000_000 + ",\n", '"' * 100_000, "", "plain"]
    raw = ",".join('"' + v.replace('"', '""') + '"' if v and v != "plain" else v for v in values)
    row = spark.createDataFrame([(raw,)], "raw string").select(landing.split_fields(landing.F.col("raw")).alias("f"), landing.F.col("raw").rlike(landing.WELL_FORMED).alias("ok")).first()
    assert row.ok and row.f == [v or None for v in values]
