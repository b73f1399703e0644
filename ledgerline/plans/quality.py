"""Data-quality diagnostics of the raw feeds, the cleaning rules and one warehouse load.

These reports explain what the cleaning does and where the feeds disagree:
profiles, duplicates, broken dates, repaired amounts, inconsistent product
versions, key mismatches between CRM and ERP, and structural checks of the
published star schema.  Lookups of key sets go through ``lookup_join`` so a
hot key or a large key set never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import cleaning as C
from ledgerline.operators.modeling import lookup_join
from ledgerline.plans.merge import split_by_keys
from ledgerline.plans.silver import product_versions

RUN_DATE = "2025-06-01"


def _count() -> Column:
    return F.count(F.lit(1))


def _matches(df: DataFrame, key: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``df[key]`` equal some value of ``keys[key_col]``."""
    right = keys.select(F.col(key_col).alias("__k")).where(F.col("__k").isNotNull()).distinct() \
                .withColumn(flag, F.lit(True))
    out = lookup_join(df, right, key, "__k").drop("__k")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# -- profiles --------------------------------------------------------------------

def _render(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _basic_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank texts, minimum and maximum of every column, in one pass without distinct counts."""
    aggs = [_count().alias("rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        blank = (C.trim_text(c) == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(False)
        aggs += [F.sum(c.isNull().cast("long")).alias(f"n__{f.name}"),
                 F.sum(blank.cast("long")).alias(f"b__{f.name}"),
                 _render(F.min(c), f.dataType).alias(f"lo__{f.name}"),
                 _render(F.max(c), f.dataType).alias(f"hi__{f.name}")]
    items = [F.struct(F.lit(f.name).alias("column_name"),
                      F.coalesce(F.col(f"n__{f.name}"), F.lit(0)).cast("long").alias("nulls"),
                      F.coalesce(F.col(f"b__{f.name}"), F.lit(0)).cast("long").alias("blanks"),
                      F.col(f"lo__{f.name}").alias("min_value"),
                      F.col(f"hi__{f.name}").alias("max_value")) for f in df.schema.fields]
    return (df.agg(*aggs).select(F.lit(table_name).alias("table_name"), "rows", F.explode(F.array(*items)).alias("p"))
              .select("table_name", "p.column_name", "rows", "p.nulls", "p.blanks", "p.min_value", "p.max_value"))


def _values(df: DataFrame, table_name: str) -> DataFrame:
    """Every non-NULL value as (table, column, exact text); text is one-to-one with the value for these types."""
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("v"))
                                for f in df.schema.fields]))
    return df.select(F.lit(table_name).alias("table_name"), cells.alias("p")).select("table_name", "p.column_name", "p.v")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, distinct values, min and max as text."""
    return column_profile({table_name: df})


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every given table.

    Distinct counts come from one unpivot of all cells into (table, column,
    value) followed by a distinct and a count per column: two aggregations
    with map-side combining instead of one expanded copy of every row per
    column.
    """
    basic = reduce(DataFrame.unionByName, [_basic_profile(df, name) for name, df in tables.items()])
    cells = reduce(DataFrame.unionByName, [_values(df, name) for name, df in tables.items()])
    distinct = (cells.where(F.col("v").isNotNull()).distinct()
                     .groupBy("table_name", "column_name").agg(_count().alias("distinct_values")))
    out = basic.join(distinct, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name", "rows", "nulls", "blanks",
                      F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                      "min_value", "max_value")


# -- sales lines -----------------------------------------------------------------

def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose customer or product is unknown to the cleaned master data."""
    s = _matches(sales, "sls_cust_id", customers, "cst_id", "__has_c")
    s = _matches(s, "sls_prd_key", products, "prd_key", "__has_p")
    reason = F.explode(F.array_compact(F.array(
        F.when(~F.col("__has_c"), F.lit("customer")), F.when(~F.col("__has_p"), F.lit("product")))))
    flagged = s.where(~F.col("__has_c") | ~F.col("__has_p")).select(
        reason.alias("reason"), "sls_ord_num", "sls_prd_key", "sls_cust_id")
    return flagged.groupBy("reason", "sls_ord_num", "sls_prd_key", "sls_cust_id").agg(_count().alias("lines"))


SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def exact_duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Whole sales rows delivered more than once (NULL equal to NULL), with their number of copies.

    Row hashes are counted first, so that tasks needn't hold all rows whole.
    Only rows whose hash may come twice are then compared by their values.
    """
    hashed = raw_sales.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias("__hash"))
    repeated = hashed.groupBy("__hash").agg(_count().alias("__n")).where(F.col("__n") > 1)
    candidates, _ = split_by_keys(hashed, repeated, ["__hash"])
    return (candidates.groupBy(*SALES_COLUMNS).agg(_count().alias("copies"))
                      .where(F.col("copies") > 1))


def invalid_sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Unusable raw sales dates per column and kind of defect."""
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), C.int_date_defect(c).alias("defect"))
                                for c in cols]))
    flat = raw_sales.select(pairs.alias("p")).select("p.column_name", "p.defect").where(F.col("defect").isNotNull())
    return flat.groupBy("column_name", "defect").agg(_count().alias("rows"))


def sales_amount_repairs(raw_sales: DataFrame) -> DataFrame:
    """How the sales cleaning changed amounts and prices, by kind of repair."""
    clean = C.repair_amount("sls_sales", "sls_quantity", "sls_price")
    amount_changed = ~clean.eqNullSafe(F.col("sls_sales"))
    price_derived = F.col("sls_price").isNull() | (F.col("sls_price") <= 0)
    kind = (F.when(amount_changed & price_derived, F.lit("both"))
             .when(amount_changed, F.lit("amount_recomputed"))
             .when(price_derived, F.lit("price_derived"))
             .otherwise(F.lit("none")))
    t = raw_sales.select(kind.alias("repair"), F.col("sls_sales").alias("raw"), clean.alias("clean"))
    return t.groupBy("repair").agg(_count().alias("rows"),
                                   F.coalesce(F.sum("raw"), F.lit(0)).cast("long").alias("raw_amount_total"),
                                   F.coalesce(F.sum("clean"), F.lit(0)).cast("long").alias("clean_amount_total"))


# -- customers -------------------------------------------------------------------

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date"]


def duplicate_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """CRM ids arriving more than once: rows, exact repeats, dated rows, latest date, and a tie flag."""
    rows = raw_customers.where(F.col("cst_id").isNotNull())
    distinct = rows.groupBy(*CUSTOMER_COLUMNS).agg(_count().alias("__n"))
    per = distinct.groupBy("cst_id").agg(
        F.sum("__n").alias("rows"), _count().alias("__distinct"),
        F.sum(F.when(F.col("cst_create_date").isNotNull(), F.col("__n")).otherwise(0)).alias("dated_rows"),
        F.max("cst_create_date").alias("latest_date"))
    latest = per.select(F.col("cst_id").alias("__lid"), "latest_date")
    at_latest = (lookup_join(distinct, latest, "cst_id", "__lid")
                         .where(F.col("cst_create_date") == F.col("latest_date"))
                         .groupBy("cst_id").agg(_count().alias("__at_latest")))
    out = per.where(F.col("rows") > 1).join(at_latest, "cst_id", "left")
    tied = F.when(F.col("latest_date").isNull(), F.col("__distinct") > 1) \
            .otherwise(F.coalesce(F.col("__at_latest"), F.lit(0)) >= 2)
    return out.select("cst_id", F.col("rows").cast("long").alias("rows"),
                      (F.col("rows") - F.col("__distinct")).cast("long").alias("exact_repeats"),
                      F.col("dated_rows").cast("long").alias("dated_rows"), "latest_date", tied.alias("tied"))


def country_value_mapping(raw_locations: DataFrame) -> DataFrame:
    """Every raw country spelling (NULL included) with its normalised value and row count."""
    return (raw_locations.groupBy(F.col("cntry").alias("raw_value")).agg(_count().alias("rows"))
                         .select("raw_value", C.normalize_country("raw_value").alias("clean_value"), "rows"))


def customer_location_conflicts(locations: DataFrame) -> DataFrame:
    """Cleaned customer keys whose location rows disagree on the country."""
    per = locations.groupBy("cid").agg(F.array_sort(F.collect_set("cntry")).alias("countries"),
                                       _count().alias("rows"))
    return per.where(F.size("countries") >= 2)


def future_birthdates(raw_demographics: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """Demographic rows with a birth date after the run date, which cleaning blanks."""
    future = raw_demographics.where(F.col("bdate") > F.lit(run_date).cast("date"))
    return (future.groupBy("cid", "bdate").agg(_count().alias("rows"))
                  .select("cid", C.strip_prefix("cid", "NAS").alias("clean_cid"), "bdate", "rows"))


def gender_source_agreement(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cross-tabulation of CRM and ERP gender per joined customer row, with the dimension's choice."""
    demo = demographics.select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender"))
    joined = lookup_join(customers.select(F.col("cst_key"), F.col("cst_gndr").alias("crm_gender")),
                         demo, "cst_key", "__cid")
    return (joined.groupBy("crm_gender", "erp_gender").agg(_count().alias("pairs"))
                  .select("crm_gender", "erp_gender", C.prefer_source("crm_gender", "erp_gender").alias("final_gender"),
                          "pairs"))


def conformed_customer_keys(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per customer: matching demographic and location rows and the resulting dimension rows."""
    d = demographics.groupBy(F.col("cid").alias("__d")).agg(_count().alias("demographic_rows"))
    lo = locations.groupBy(F.col("cid").alias("__l")).agg(_count().alias("location_rows"))
    t = lookup_join(customers.select("cst_id", "cst_key"), d, "cst_key", "__d")
    t = lookup_join(t, lo, "cst_key", "__l")
    dr = F.coalesce("demographic_rows", F.lit(0)).cast("long")
    lr = F.coalesce("location_rows", F.lit(0)).cast("long")
    return t.select("cst_id", "cst_key", dr.alias("demographic_rows"), lr.alias("location_rows"),
                    (F.greatest(dr, F.lit(1)) * F.greatest(lr, F.lit(1))).alias("fact_multiplier"))


def erp_key_match_diagnosis(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Why cleaned ERP keys find no CRM customer: 'fixable' by normalising the key, or 'unknown'."""
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        counts = df.groupBy("cid").agg(_count().alias("rows"))
        t = _matches(counts, "cid", customers, "cst_key", "__exact").where(~F.col("__exact"))
        n = F.regexp_replace(F.replace(F.upper(C.trim_text("cid")), F.lit("-"), F.lit("")), "^(NAS)+", "")
        t = t.withColumn("__n", n)
        upper_keys = customers.select(F.upper("cst_key").alias("__uk"))
        t = _matches(t, "__n", upper_keys, "__uk", "__fix")
        return t.select(F.lit(feed).alias("feed"), "cid",
                        F.when(F.col("__fix"), F.lit("fixable")).otherwise(F.lit("unknown")).alias("reason"),
                        F.col("rows").cast("long").alias("rows"))
    return per_feed(demographics, "erp_cust_az12").unionByName(per_feed(locations, "erp_loc_a101"))


# -- products --------------------------------------------------------------------

def product_validity_violations(raw_products: DataFrame) -> DataFrame:
    """Versions of a raw product key whose ranges are inverted, overlap, leave gaps or stay open."""
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(),
                                              F.col("prd_id").asc_nulls_first())
    t = raw_products.select("prd_key", "prd_id", "prd_start_dt", "prd_end_dt",
                            F.lead("prd_start_dt").over(w).alias("__next"),
                            F.lead(F.lit(1)).over(w).isNull().alias("__last"))
    start, end, nxt, last = F.col("prd_start_dt"), F.col("prd_end_dt"), F.col("__next"), F.col("__last")
    problems = F.array_compact(F.array(
        F.when(end < start, F.lit("inverted")),
        F.when(~last & (end >= nxt), F.lit("overlap")),
        F.when(~last & (end < F.date_sub(nxt, 1)), F.lit("gap")),
        F.when(~last & end.isNull(), F.lit("open_not_last")),
        F.when(last & end.isNotNull(), F.lit("closed_last"))))
    return t.select("prd_key", "prd_id", F.explode(problems).alias("problem")).distinct()


def category_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product category codes against the category lookup, in both directions."""
    p = products.groupBy(F.col("cat_id").alias("code")).agg(F.countDistinct("prd_key").alias("products"),
                                                             F.lit(0).cast("long").alias("lookup_rows"))
    c = categories.groupBy(F.col("id").alias("code")).agg(F.lit(0).cast("long").alias("products"),
                                                          _count().alias("lookup_rows"))
    t = p.unionByName(c).groupBy("code").agg(F.sum("products").cast("long").alias("products"),
                                             F.sum("lookup_rows").cast("long").alias("lookup_rows"))
    status = (F.when((F.col("products") > 0) & (F.col("lookup_rows") > 0), F.lit("matched"))
               .when(F.col("lookup_rows") == 0, F.lit("missing_in_lookup"))
               .otherwise(F.lit("unused")))
    return t.select("code", "products", "lookup_rows", status.alias("status"))


def product_key_match_diagnosis(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Why sales product keys find no product: 'case', 'white_space' or 'unknown'."""
    counts = sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(_count().alias("lines"))
    t = _matches(counts, "sls_prd_key", products, "prd_key", "__exact").where(~F.col("__exact"))
    t = _matches(t.withColumn("__u", F.upper("sls_prd_key")), "__u",
                 products.select(F.upper("prd_key").alias("__pu")), "__pu", "__case")
    t = _matches(t.withColumn("__t", C.trim_text("sls_prd_key")), "__t",
                 products.select(C.trim_text("prd_key").alias("__pt")), "__pt", "__ws")
    reason = (F.when(F.col("__case"), F.lit("case")).when(F.col("__ws"), F.lit("white_space"))
               .otherwise(F.lit("unknown")))
    return t.select("sls_prd_key", reason.alias("reason"), F.col("lines").cast("long").alias("lines"))


# -- cleaning and load checks ----------------------------------------------------

def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def cleaning_change_summary(raw: dict[str, DataFrame], run_date: str = RUN_DATE) -> DataFrame:
    """Per silver column of the row-preserving tables, how many values the cleaning changed.

    Each cleaning step runs with the raw columns carried along, so raw and
    cleaned values are compared within the same row; values are compared as
    text (dates yyyy-MM-dd, whole doubles without a fraction), NULL-safe.
    """
    from ledgerline.plans import silver as S

    specs = {
        "crm_prd_info": lambda d, k: S.silver_products(d, keep=k),
        "crm_sales_details": lambda d, k: S.silver_sales(d, keep=k),
        "erp_cust_az12": lambda d, k: S.silver_demographics(d, run_date, keep=k),
        "erp_loc_a101": lambda d, k: S.silver_locations(d, keep=k),
        "erp_px_cat_g1v2": lambda d, k: S.silver_categories(d, keep=k),
    }
    parts = []
    for table, build in specs.items():
        df = raw[table]
        carried = [f"__r_{c}" for c in df.columns]
        packed = df.select("*", *[F.col(c).alias(f"__r_{c}") for c in df.columns])
        cleaned = build(packed, carried)
        clean_fields = [f for f in cleaned.schema.fields
                        if f.name not in carried and f.name != "dwh_create_date"]
        view = cleaned.select(*[F.col(f.name).alias(f"__c_{f.name}") for f in clean_fields], *carried)
        parts.append(_changes_typed(view, df.schema, T.StructType(clean_fields), table))
    return reduce(DataFrame.unionByName, parts)


def _changes_typed(view: DataFrame, raw_schema: T.StructType, clean_schema: T.StructType,
                   table_name: str) -> DataFrame:
    raw_types = {f.name: f.dataType for f in raw_schema.fields}
    shared = [f for f in clean_schema.fields if f.name in raw_types]
    aggs = [_count().alias("rows")]
    for f in shared:
        diff = ~_as_text(F.col(f"__c_{f.name}"), f.dataType).eqNullSafe(
            _as_text(F.col(f"__r_{f.name}"), raw_types[f.name]))
        aggs.append(F.sum(diff.cast("long")).alias(f"ch__{f.name}"))
    wide = view.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"),
                      F.coalesce(F.col(f"ch__{f.name}"), F.lit(0)).alias("changed")) for f in shared]
    return (wide.select(F.lit(table_name).alias("table_name"), "rows", F.explode(F.array(*items)).alias("p"))
                .select("table_name", "p.column_name", "rows", F.col("p.changed").cast("long").alias("changed")))


def warehouse_invariant_checks(silver_customers: DataFrame, raw_products: DataFrame, silver_products: DataFrame,
                               silver_sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                               fact: DataFrame) -> DataFrame:
    """Violation counts of the structural promises of one load.

    Each check is one aggregation returning a single number.  The open-version
    check groups versions by their raw key, so it recomputes the validity
    ranges from the raw product feed with the same plan as silver.
    """
    spark = fact.sparkSession
    dup_ids = (silver_customers.groupBy("cst_id").agg(_count().alias("n"))
                               .where(F.col("n") > 1).count())
    open_bad = (product_versions(raw_products).groupBy("prd_key")
                .agg(F.sum(F.col("prd_end_dt").isNull().cast("long")).alias("o"))
                .where(F.col("o") != 1).count())

    def key_gaps(dim: DataFrame, key: str) -> int:
        n = dim.count()
        present = dim.where(F.col(key).between(1, n)).agg(F.countDistinct(key)).first()[0]
        return n - int(present or 0)

    checks = [
        ("customer_id_unique", dup_ids),
        ("one_open_version", open_bad),
        ("customer_key_gapless", key_gaps(dim_customers, "customer_key")),
        ("product_key_gapless", key_gaps(dim_products, "product_key")),
        ("fact_rows_match_sales", fact.count() - silver_sales.count()),
        ("end_after_start", silver_products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).count()),
    ]
    out = spark.createDataFrame([(n, int(v)) for n, v in checks], "check_name string, violations bigint")
    return out.withColumn("passed", F.col("violations") == 0)


def fact_row_inflation_check(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales-line groups whose fact rows are multiplied by repeated dimension keys.

    The fact joins each line to every dimension row sharing its natural key, so
    a group's fact rows are its sales rows times the number of matching rows in
    each dimension (at least one); only dimension key counts are needed.
    """
    groups = sales.groupBy(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
                           F.col("sls_cust_id").alias("customer_id")).agg(_count().alias("sales_rows"))
    mc = dim_customers.groupBy(F.col("customer_id").alias("__c")).agg(_count().alias("__mc")).where(F.col("__mc") > 1)
    mp = dim_products.groupBy(F.col("product_number").alias("__p")).agg(_count().alias("__mp")).where(F.col("__mp") > 1)
    t = lookup_join(groups, mc, "customer_id", "__c")
    t = lookup_join(t, mp, "product_number", "__p")
    fact_rows = F.col("sales_rows") * F.coalesce("__mc", F.lit(1)) * F.coalesce("__mp", F.lit(1))
    return (t.select("order_number", "product_number", "customer_id", F.col("sales_rows").cast("long").alias("sales_rows"),
                     fact_rows.cast("long").alias("fact_rows"))
             .where(F.col("fact_rows") > F.col("sales_rows")))


# -- DuckDB statements of the diagnostics (over the cleaned and the gold tables) -----------------


_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(160)"

# DuckDB statement of orphan_sales.
ORPHAN_SALES_SQL = """WITH
f AS (SELECT s.*,
        (sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id)) AS no_c,
        (sls_prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = s.sls_prd_key)) AS no_p
      FROM s_sales s)
SELECT reason, sls_ord_num, sls_prd_key, sls_cust_id, count(*) AS lines FROM (
  SELECT 'customer' AS reason, * FROM f WHERE no_c
  UNION ALL SELECT 'product' AS reason, * FROM f WHERE no_p) GROUP BY 1, 2, 3, 4"""

# DuckDB statement of exact_duplicate_sales.
EXACT_DUPLICATE_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""

# DuckDB statement of invalid_sales_dates.
INVALID_SALES_DATES_SQL = """
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS d FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details),
k AS (SELECT column_name, CASE WHEN d IS NULL THEN 'null' WHEN d <= 0 THEN 'not_positive'
        WHEN d NOT BETWEEN 10000000 AND 99999999 THEN 'wrong_length'
        WHEN try_strptime(CAST(d AS VARCHAR), '%Y%m%d') IS NULL THEN 'impossible' END AS defect FROM v)
SELECT column_name, defect, count(*) AS rows FROM k WHERE defect IS NOT NULL GROUP BY 1, 2"""


# DuckDB statement of duplicate_customer_versions.
DUPLICATE_CUSTOMER_VERSIONS_SQL = """
WITH d AS (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
             count(*) AS n FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY ALL),
p AS (SELECT cst_id, sum(n) AS rows, count(*) AS distinct_rows,
        sum(CASE WHEN cst_create_date IS NOT NULL THEN n ELSE 0 END) AS dated_rows,
        max(cst_create_date) AS latest_date FROM d GROUP BY 1),
l AS (SELECT d.cst_id, count(*) AS at_latest FROM d JOIN p ON d.cst_id = p.cst_id
      AND d.cst_create_date = p.latest_date GROUP BY 1)
SELECT p.cst_id, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS exact_repeats,
  CAST(dated_rows AS BIGINT) AS dated_rows, latest_date,
  CASE WHEN latest_date IS NULL THEN distinct_rows > 1 ELSE coalesce(at_latest, 0) >= 2 END AS tied
FROM p LEFT JOIN l ON p.cst_id = l.cst_id WHERE rows > 1"""


# DuckDB statement of customer_location_conflicts.
CUSTOMER_LOCATION_CONFLICTS_SQL = """
SELECT cid, list_sort(list_distinct(list(cntry))) AS countries, count(*) AS rows
FROM s_locations GROUP BY cid HAVING count(DISTINCT cntry) >= 2"""

# DuckDB statement of future_birthdates.
FUTURE_BIRTHDATES_SQL = """
SELECT cid, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS clean_cid, bdate,
  count(*) AS rows
FROM erp_cust_az12 WHERE bdate > DATE '2025-06-01' GROUP BY cid, bdate"""

# DuckDB statement of gender_source_agreement.
GENDER_SOURCE_AGREEMENT_SQL = """
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
  CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS final_gender,
  count(*) AS pairs
FROM s_customers c LEFT JOIN s_demographics d ON c.cst_key = d.cid GROUP BY 1, 2, 3"""

# DuckDB statement of conformed_customer_keys.
CONFORMED_CUSTOMER_KEYS_SQL = """
SELECT c.cst_id, c.cst_key,
  (SELECT count(*) FROM s_demographics d WHERE d.cid = c.cst_key) AS demographic_rows,
  (SELECT count(*) FROM s_locations l WHERE l.cid = c.cst_key) AS location_rows,
  greatest((SELECT count(*) FROM s_demographics d WHERE d.cid = c.cst_key), 1)
  * greatest((SELECT count(*) FROM s_locations l WHERE l.cid = c.cst_key), 1) AS fact_multiplier
FROM s_customers c"""

# DuckDB statement of erp_key_match_diagnosis.
ERP_KEY_MATCH_DIAGNOSIS_SQL = f"""WITH
k AS (SELECT 'erp_cust_az12' AS feed, cid, count(*) AS rows FROM s_demographics GROUP BY 2
      UNION ALL SELECT 'erp_loc_a101', cid, count(*) FROM s_locations GROUP BY 2),
u AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_key = k.cid))
SELECT feed, cid,
  CASE WHEN EXISTS (SELECT 1 FROM s_customers c WHERE upper(c.cst_key) =
    regexp_replace(replace(upper(trim(u.cid, {_WS})), '-', ''), '^(NAS)+', ''))
  THEN 'fixable' ELSE 'unknown' END AS reason, rows
FROM u"""

# DuckDB statement of product_validity_violations.
PRODUCT_VALIDITY_VIOLATIONS_SQL = """
WITH t AS (SELECT prd_key, prd_id, prd_start_dt AS s, prd_end_dt AS e,
  lead(prd_start_dt) OVER w AS nxt, lead(1) OVER w IS NULL AS last
  FROM crm_prd_info WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST))
SELECT DISTINCT prd_key, prd_id, problem FROM (
  SELECT prd_key, prd_id, 'inverted' AS problem FROM t WHERE e < s
  UNION ALL SELECT prd_key, prd_id, 'overlap' FROM t WHERE NOT last AND e >= nxt
  UNION ALL SELECT prd_key, prd_id, 'gap' FROM t WHERE NOT last AND e < nxt - INTERVAL 1 DAY
  UNION ALL SELECT prd_key, prd_id, 'open_not_last' FROM t WHERE NOT last AND e IS NULL
  UNION ALL SELECT prd_key, prd_id, 'closed_last' FROM t WHERE last AND e IS NOT NULL)"""

# DuckDB statement of category_coverage.
CATEGORY_COVERAGE_SQL = """WITH
u AS (SELECT cat_id AS code, count(DISTINCT prd_key) AS products, 0 AS lookup_rows FROM s_products GROUP BY 1
      UNION ALL SELECT id, 0, count(*) FROM s_categories GROUP BY 1),
t AS (SELECT code, CAST(sum(products) AS BIGINT) AS products, CAST(sum(lookup_rows) AS BIGINT) AS lookup_rows
      FROM u GROUP BY 1)
SELECT code, products, lookup_rows,
  CASE WHEN products > 0 AND lookup_rows > 0 THEN 'matched' WHEN lookup_rows = 0 THEN 'missing_in_lookup'
       ELSE 'unused' END AS status FROM t"""

# DuckDB statement of product_key_match_diagnosis.
PRODUCT_KEY_MATCH_DIAGNOSIS_SQL = f"""WITH
k AS (SELECT sls_prd_key, count(*) AS lines FROM s_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1),
u AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = k.sls_prd_key))
SELECT sls_prd_key,
  CASE WHEN EXISTS (SELECT 1 FROM s_products p WHERE upper(p.prd_key) = upper(u.sls_prd_key)) THEN 'case'
       WHEN EXISTS (SELECT 1 FROM s_products p WHERE trim(p.prd_key, {_WS}) = trim(u.sls_prd_key, {_WS}))
         THEN 'white_space'
       ELSE 'unknown' END AS reason, lines
FROM u"""

# DuckDB statement of fact_row_inflation_check.
FACT_ROW_INFLATION_CHECK_SQL = """WITH
g AS (SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
        count(*) AS sales_rows FROM s_sales GROUP BY ALL),
mc AS (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY 1),
mp AS (SELECT product_number, count(*) AS n FROM dim_products GROUP BY 1),
t AS (SELECT g.*, sales_rows * coalesce(mc.n, 1) * coalesce(mp.n, 1) AS fact_rows FROM g
      LEFT JOIN mc ON g.customer_id = mc.customer_id LEFT JOIN mp ON g.product_number = mp.product_number)
SELECT order_number, product_number, customer_id, sales_rows, CAST(fact_rows AS BIGINT) AS fact_rows
FROM t WHERE fact_rows > sales_rows"""


def column_profile_sql(schemas: dict[str, T.StructType]) -> str:
    """DuckDB statement of column_profile for tables of the given schemas."""
    parts = []
    for table, schema in schemas.items():
        for f in schema.fields:
            c = f'"{f.name}"'
            blank = (f"count(*) FILTER (WHERE trim({c}, {_WS}) = '')" if isinstance(f.dataType, T.StringType)
                     else "0")
            render = (lambda x: f"strftime({x}, '%Y-%m-%d')") if isinstance(f.dataType, T.DateType) \
                else (lambda x: f"CAST({x} AS VARCHAR)")
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
                f"count(DISTINCT {c}) AS distinct_values, {render(f'min({c})')} AS min_value, "
                f"{render(f'max({c})')} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)
