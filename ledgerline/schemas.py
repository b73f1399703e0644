"""Fixed schemas of the warehouse layers.

Bronze holds the feeds as typed raw text and numbers, silver the cleaned
tables (each stamped with ``dwh_create_date``), gold the star schema, and the
audit log one row per load event.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D, TS, B, DBL, I = (T.StringType(), T.LongType(), T.DateType(), T.TimestampType(),
                          T.BooleanType(), T.DoubleType(), T.IntegerType())

FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details",
         "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")

BRONZE = {
    "crm_cust_info": _schema(("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
                             ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", S),
                            ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D)),
    "crm_sales_details": _schema(("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
                                 ("sls_order_dt", L), ("sls_ship_dt", L), ("sls_due_dt", L),
                                 ("sls_sales", L), ("sls_quantity", L), ("sls_price", L)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

_STAMP = ("dwh_create_date", TS)

SILVER = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"].fields], _STAMP),
    "crm_prd_info": _schema(("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", L),
                            ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), _STAMP),
    "crm_sales_details": _schema(("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
                                 ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
                                 ("sls_sales", L), ("sls_quantity", L), ("sls_price", DBL), _STAMP),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), _STAMP),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), _STAMP),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", B), _STAMP),
}

GOLD = {
    "dim_customers": _schema(("customer_key", L), ("customer_id", L), ("customer_number", S),
                             ("first_name", S), ("last_name", S), ("country", S), ("marital_status", S),
                             ("gender", S), ("birthdate", D), ("create_date", D)),
    "dim_products": _schema(("product_key", L), ("product_id", L), ("product_number", S),
                            ("product_name", S), ("category_id", S), ("category", S), ("subcategory", S),
                            ("maintenance", B), ("cost", L), ("product_line", S), ("start_date", D)),
    "fact_sales": _schema(("order_number", S), ("product_key", L), ("customer_key", L),
                          ("order_date", D), ("ship_date", D), ("due_date", D),
                          ("sales_amount", L), ("quantity", L), ("price", DBL)),
}

# The fact as a refresh stores it: the ids behind its keys lie beside the columns of the published table.
FACT_WITH_IDS = T.StructType([*GOLD["fact_sales"].fields, T.StructField("customer_id", L), T.StructField("product_id", L)])

PROCEDURE_LOGS = _schema(("log_id", S), ("execution_ts", TS), ("procedure_name", S), ("step_name", S),
                         ("status", S), ("rows_affected", L), ("message", S), ("error", S),
                         ("stack_trace", S), ("fingerprint", S))

QUARANTINE = _schema(("record_id", L), ("feed", S), ("file_name", S), ("line_no", L),
                     ("reason", S), ("raw", S))

# First deliveries of the landed records that a warehouse has taken in since its last full load.
APPLIED_RECORDS = _schema(("record_id", L), ("feed", S), ("file_name", S), ("line_no", L), ("arrived_at", TS), ("raw", S))

# Surrogate keys ever given to a customer or product id: the key of its n-th dimension row.
KEY_REGISTER = _schema(("id", L), ("n", L), ("key", L))


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
