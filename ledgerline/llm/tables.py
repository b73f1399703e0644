"""Reading the corpus tables, and keeping intermediate rows where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and go on from there.

    What follows reads the stored rows, so several uses don't repeat the work,
    and an executor that is lost takes nothing with it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Words of a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; they stay once, and ``right`` adds its other columns."""
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    matches = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    if how == "left_semi":
        return left.join(renamed, matches, how)
    return left.join(renamed, matches, how).drop(*[f"_right_{k}" for k in keys])


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All rows, or about ``rows`` of them if there are more, chosen by a hash of ``key``.

    Whether a row is taken depends on its key and the size of the table alone.
    """
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 12) < int(share * 2**52))
