"""Landed CSV records: delivery deduplication, parsing and validation.

A landed record is one line of a feed file (``landing/<system>/<feed>/<day>/<file>.csv``)
with its position and arrival time.  The same (file, line) may be delivered
twice; the earliest delivery counts.  Records are split into fields with
Spark's regular-expression functions (comma separated, ``"`` quoting, doubled
quotes inside quotes, quoted line breaks), validated against the feed's bronze
schema and converted to typed rows.  Nothing leaves the JVM: every step is a
built-in expression, so parsing scales with the number of records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE, FEEDS

# One CSV field: a quoted field (doubled quotes inside) or an unquoted run without commas or quotes.
# Repeats are possessive, so fields of any length are read in one pass without recursion.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A whole well-formed record: fields separated by commas, nothing else.
WELL_FORMED = rf'\A(?:{FIELD})(?:,(?:{FIELD}))*+\z'
LONG_TEXT = r'\A-?[0-9]+\z'
DATE_TEXT = r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
BOM = "\ufeff"  # byte-order mark that may open a header line

REASONS = ("empty", "unclosed_quote", "field_count", "bad_value")


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the earliest delivery (ties: lowest record_id) and the delivery count.

    A single aggregation, combined map-side, so a file delivered many times
    reaches the shuffle as one row per input partition.
    """
    first = F.min(F.struct("arrived_at", "record_id", "feed", "raw")).alias("__first")
    out = records.groupBy("file_name", "line_no").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return out.select("__first.record_id", "__first.feed", "file_name", "line_no", "__first.arrived_at",
                      "__first.raw", "deliveries")


def split_fields(raw: Column) -> Column:
    """Fields of a well-formed record: unquoted, empty fields NULL."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(f",({FIELD})"), F.lit(1))

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(x), F.lit(""))

    return F.transform(parts, unquote)


def is_long_text(c: Column) -> Column:
    """Optional minus and digits, within 64 bits."""
    return c.rlike(LONG_TEXT) & c.try_cast("long").isNotNull()


def is_date_text(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd."""
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _value_ok(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return c.isNull() | is_long_text(c)
    if isinstance(dtype, T.DateType):
        return c.isNull() | is_date_text(c)
    return F.lit(True)


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return c.try_cast("long")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(c, "yyyy-MM-dd")
    return c


def _with_fields(records: DataFrame) -> DataFrame:
    """Records with their ``__fields``, NULL unless well formed.

    The fields are unpacked from an array of one element: a filter on what is
    made of them then can't be moved before it, where it would split every
    record again for each column.
    """
    fields = F.when(F.col("raw").rlike(WELL_FORMED), split_fields(F.col("raw")))
    return records.select("*", F.explode(F.array(fields)).alias("__fields"))


def _reason(schema: T.StructType) -> Column:
    """Why a record with ``__fields`` doesn't fit ``schema``; NULL if it does."""
    raw, fields = F.col("raw"), F.col("__fields")
    values_ok = reduce(lambda a, b: a & b,
                       [_value_ok(F.try_element_at(fields, F.lit(i + 1)), f.dataType) for i, f in enumerate(schema.fields)])
    return (F.when(raw.isNull() | (raw == F.lit("")), F.lit("empty"))
             .when(fields.isNull(), F.lit("unclosed_quote"))
             .when(F.size(fields) != len(schema.fields), F.lit("field_count"))
             .when(~values_ok, F.lit("bad_value")))


def parse_feed(records: DataFrame, feed: str, schema: T.StructType | None = None) -> DataFrame:
    """Data records of one feed with their rejection ``reason`` (NULL when accepted) and typed columns.

    Header lines (line 1 of a file) are skipped.  Reasons, the first that
    applies: 'empty', 'unclosed_quote', 'field_count', 'bad_value'.
    """
    schema = schema or BRONZE[feed]
    data = records.where((F.col("feed") == feed) & (F.col("line_no") != 1))
    typed = [_typed(F.try_element_at("__fields", F.lit(i + 1)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return _with_fields(data).select("record_id", "feed", "file_name", "line_no", "arrived_at", "raw",
                                     _reason(schema).alias("reason"), *typed)


def accepted_rows(parsed: DataFrame, feed: str, strict: bool = False) -> DataFrame:
    """Typed bronze rows of the accepted records; with ``strict`` a rejected record fails the job."""
    cols = [f.name for f in BRONZE[feed].fields]
    if strict:
        guard = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit(f"malformed {feed} record "), F.col("file_name"), F.lit(":"),
                                              F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                                              F.lit(")"))))
        parsed = parsed.withColumn("__guard", guard).where(F.col("__guard").isNull())
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(*cols)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Rejected records with their reason, as stored in the quarantine."""
    return parsed.where(F.col("reason").isNotNull()).select("record_id", "feed", "file_name", "line_no",
                                                            "reason", "raw")


def parse_all(records: DataFrame, feeds=FEEDS) -> dict[str, DataFrame]:
    """Parsed data records per feed, from the first delivery of each file line."""
    first = first_deliveries(records)
    return {feed: parse_feed(first, feed) for feed in feeds}


def quarantine(records: DataFrame, feeds=FEEDS) -> DataFrame:
    """Every rejected record of the given feeds (first deliveries only) with its reason.

    All feeds are checked in one pass, so a task sorts its records once and not
    once for each feed.
    """
    data = first_deliveries(records).where(F.col("feed").isin(*feeds) & (F.col("line_no") != 1))
    reason = F.coalesce(*[F.when(F.col("feed") == feed, _reason(BRONZE[feed])) for feed in feeds])
    return rejected_records(_with_fields(data).withColumn("reason", reason))


def feed_counts(records: DataFrame, feeds=FEEDS) -> DataFrame:
    """Per feed present: accepted and rejected data records (first deliveries, headers excluded)."""
    first = first_deliveries(records)
    parsed = reduce(DataFrame.unionByName,
                    [parse_feed(first, f).select("feed", "reason") for f in feeds])
    return (parsed.groupBy("feed")
                  .agg(F.sum(F.col("reason").isNull().cast("long")).alias("rows_loaded"),
                       F.sum(F.col("reason").isNotNull().cast("long")).alias("rows_rejected")))


def infer_feed_columns(records: DataFrame) -> DataFrame:
    """Per feed and header column: ordinal, detected type and count of non-empty values.

    Column names come from the feed's header line (byte-order mark removed).
    Types are decided from every well-formed data record whose field count
    equals the header's: bigint if all non-empty values are 64-bit integers,
    else date if all are yyyy-MM-dd dates, else string.
    """
    first = first_deliveries(records)
    headers = (first.where(F.col("line_no") == 1)
                    .select("feed", "file_name", F.regexp_replace("raw", "^" + BOM, "").alias("__h"))
                    .where(F.col("__h").rlike(WELL_FORMED))
                    .groupBy("feed").agg(F.min(F.struct("file_name", "__h")).alias("__m"))
                    .select("feed", split_fields(F.col("__m.__h")).alias("__names")))
    names = headers.select("feed", F.posexplode("__names").alias("__pos", "column_name"))
    widths = headers.select("feed", F.size("__names").alias("__width"))
    data = (first.where((F.col("line_no") != 1) & F.col("raw").isNotNull() & (F.col("raw") != "")
                        & F.col("raw").rlike(WELL_FORMED))
                 .select("feed", split_fields(F.col("raw")).alias("__f")))
    data = data.join(F.broadcast(widths), "feed").where(F.size("__f") == F.col("__width"))
    values = data.select("feed", F.posexplode("__f").alias("__pos", "__v"))
    stats = (values.groupBy("feed", "__pos")
                   .agg(F.count("__v").alias("non_null"),
                        F.bool_and(F.col("__v").isNull() | is_long_text(F.col("__v"))).alias("__long"),
                        F.bool_and(F.col("__v").isNull() | is_date_text(F.col("__v"))).alias("__date")))
    out = names.join(stats, ["feed", "__pos"], "left")
    has_values = F.coalesce(F.col("non_null"), F.lit(0)) > 0
    dtype = (F.when(has_values & F.col("__long"), F.lit("bigint"))
              .when(has_values & F.col("__date"), F.lit("date"))
              .otherwise(F.lit("string")))
    return out.select("feed", "column_name", (F.col("__pos") + 1).cast("int").alias("ordinal"),
                      dtype.alias("data_type"), F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"))


def file_day(file_name: Column) -> Column:
    """Day folder of a landed file path, as a date."""
    return F.to_date(F.try_element_at(F.split(file_name, "/"), F.lit(-2)), "yyyyMMdd")


def late_record_report(records: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per feed: records, late records (more than ``late_hours`` after the file's day), redeliveries, max delay."""
    day_micros = F.unix_date(file_day(F.col("file_name"))).cast("long") * F.lit(86_400_000_000)
    delay_hours = (F.unix_micros("arrived_at") - day_micros) / F.lit(3_600_000_000.0)
    t = records.select("feed", "file_name", "line_no", delay_hours.alias("__d"))
    return (t.groupBy("feed")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.sum((F.col("__d") > late_hours).cast("long")).alias("late_records"),
                  (F.count(F.lit(1)) - F.countDistinct("file_name", "line_no")).alias("redelivered"),
                  F.max("__d").alias("max_delay_hours")))


def quarantine_summary(records: DataFrame, feeds=FEEDS) -> DataFrame:
    """Rejected landed records per feed, reason and file day, with the share of that feed-day's records."""
    first = first_deliveries(records)
    parsed = reduce(DataFrame.unionByName,
                    [parse_feed(first, f).select("feed", "file_name", "reason") for f in feeds])
    day = file_day(F.col("file_name"))
    per_day = parsed.groupBy("feed", day.alias("file_day")).agg(F.count(F.lit(1)).alias("__records"))
    bad = (parsed.where(F.col("reason").isNotNull())
                 .groupBy("feed", day.alias("file_day"), "reason").agg(F.count(F.lit(1)).alias("rejected")))
    out = bad.join(per_day, ["feed", "file_day"])
    return out.select("feed", "file_day", "reason", "rejected",
                      (F.col("rejected") / F.col("__records")).alias("share_of_day"))
