"""Comparison of Spark results with DuckDB statements over the same Parquet tables.

Statements may also read the cleaned tables (``s_sales`` and so on) and the gold
tables, as the library makes them.
"""

import datetime as dt
import decimal
import functools
import glob
import math
import os
import re

import duckdb

from ledgerline import jobs


CLEANED = {"s_customers": "crm_cust_info", "s_products": "crm_prd_info", "s_sales": "crm_sales_details",
           "s_demographics": "erp_cust_az12", "s_locations": "erp_loc_a101", "s_categories": "erp_px_cat_g1v2"}
GOLD = ("fact_sales", "dim_customers", "dim_products")


@functools.cache
def made_tables(spark, source_dir: str):
    cleaned, gold = jobs.cleaned(spark, source_dir), jobs.gold_tables(spark, source_dir)
    made = {name: cleaned[feed] for name, feed in CLEANED.items()} | dict(zip(GOLD, gold))
    return {name: df.toArrow() for name, df in made.items()}


def duck(spark, source_dir: str, sql: str):
    con = duckdb.connect()
    if re.search(rf"\b({'|'.join([*CLEANED, *GOLD])})\b", sql):
        for name, table in made_tables(spark, source_dir).items():
            con.register(name, table)
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def assert_matches(df, source_dir, sql, ignore=()):
    cols, expected = duck(df.sparkSession, source_dir, sql)
    keep = [c for c in cols if c not in ignore]
    assert [c for c in df.columns if c not in ignore] == keep, (df.columns, cols)
    idx = [cols.index(c) for c in keep]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = rows(df, keep)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:5]
