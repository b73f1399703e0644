"""Readers of the six raw feeds.

Feeds arrive either as comma-separated files with a header row (the CSV
readers below) or as tables already stored in Parquet.  Both are brought to
the fixed bronze schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE, FEEDS
from ledgerline.session import run_concurrently

# Folder of each feed's CSV file under a landing folder.
FEED_FOLDERS = {
    "crm_cust_info": "crm", "crm_prd_info": "crm", "crm_sales_details": "crm",
    "erp_cust_az12": "erp", "erp_loc_a101": "erp", "erp_px_cat_g1v2": "erp",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` to ``schema``: columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_feed_tables(spark: SparkSession, source_dir: str, feeds=FEEDS) -> dict[str, DataFrame]:
    """The six feeds stored as Parquet tables, each conformed to its bronze schema."""
    return {f: conform(table_scan(spark, source_dir, f), BRONZE[f]) for f in feeds}


def csv_load_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV file with a header row and detected column types (integers widened to 64 bits)."""
    df = spark.read.csv(path, header=True, inferSchema=True, sep=sep, escape='"')
    return df.select([F.col(f"`{f.name}`").cast("long").alias(f.name)
                      if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                      else F.col(f"`{f.name}`") for f in df.schema.fields])


def csv_load_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   multiline: bool = False, strict: bool = True) -> DataFrame:
    """Read a CSV file by position into ``schema``, ignoring header names.

    With ``strict`` a malformed row fails the job when the data is read;
    otherwise malformed rows are dropped.  Spark parses only the columns a
    query uses, so a bare ``count()`` does not validate rows; loads validate
    on the write, which reads every column.
    """
    return spark.read.csv(path, schema=schema, header=True, sep=sep, escape='"', quote='"',
                          multiLine=multiline, mode="FAILFAST" if strict else "DROPMALFORMED",
                          enforceSchema=True)


def csv_load_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV read that allows line breaks inside quoted fields."""
    return csv_load_typed(spark, path, schema, multiline=True)


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a record of a CSV file may go on over several lines.

    A quoted line break leaves an odd number of quotes on the line before it, so
    without such a line every record ends where its line does.
    """
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    return bool(spark.read.text(path).agg(F.max(odd)).first()[0])


def read_csv_feeds(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The six feeds as CSV files ``<landing_dir>/<crm|erp>/<feed>.csv``, typed by position.

    A feed may be one file or a folder of several.  Files with line breaks inside
    quotes are read by one task each, all others are split over many tasks.
    """
    def read(feed: str) -> DataFrame:
        path = f"{landing_dir.rstrip('/')}/{FEED_FOLDERS[feed]}/{feed}.csv"
        return csv_load_typed(spark, path, BRONZE[feed], multiline=spans_lines(spark, path))

    return dict(zip(FEEDS, run_concurrently(read, FEEDS)))


def csv_load_by_header(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Read a CSV file whose columns may stand in any order, by its header; returns the rows and the header's names.

    Case, outer white space and a byte-order mark in names don't matter.  A column
    of ``schema`` that the header lacks is NULL; one that ``schema`` lacks is kept
    as text at the end.  A name that comes twice, files with different headers
    and malformed rows fail the load.
    """
    multiline = spans_lines(spark, path)
    header = spark.read.csv(path, escape='"', multiLine=multiline).first()
    names = [(name or "").lstrip("\ufeff").strip().lower() for name in header]
    twice = sorted({name for name in names if names.count(name) > 1})
    if twice:
        raise ValueError(f"{path} names columns twice: {', '.join(twice)}")
    types = {f.name: f.dataType for f in schema.fields}
    found = T.StructType([T.StructField(raw or "", types.get(name, T.StringType())) for raw, name in zip(header, names)])
    rows = spark.read.csv(path, schema=found, header=True, escape='"', multiLine=multiline, mode="FAILFAST", enforceSchema=False).toDF(*names)
    known = [(F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return rows.select(*known, *[name for name in names if name not in types]), names


def layout_report(wh, headers: dict[str, list[str]]) -> DataFrame:
    """Columns of each feed that its header and the bronze schema share, that are new or missing, and how many values they have.

    ``headers`` has the names in each file; values are counted in the stored
    bronze tables.
    """
    rows = []
    for feed, names in headers.items():
        columns = [*BRONZE[feed].names, *[name for name in names if name not in BRONZE[feed].names]]
        filled = wh.table("bronze", feed).agg(*[F.count(c).alias(c) for c in columns]).first()
        for c in columns:
            status = "missing" if c not in names else "known" if c in BRONZE[feed].names else "added"
            rows.append((feed, c, status, names.index(c) + 1 if c in names else None, filled[c]))
    return wh.spark.createDataFrame(rows, "feed string, column_name string, status string, position int, filled bigint")


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write a feed as one CSV file folder with a header, keeping surrounding spaces."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd").csv(path))
