"""What differs between two versions of a table, and bringing a copy up to date from it.

Rows have no reliable key, and repeats count, so a table is treated as a bag of
whole rows: each different row with its number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import Warehouse


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose number of copies differs, with ``copies``: how many more ``new`` has, negative if fewer.

    NULL equals NULL, and differs from an empty text.  Copies are added up within
    tasks first, so a row repeated many times isn't shuffled as often.
    """
    both = old.withColumn("copies", F.lit(-1)).unionByName(new.withColumn("copies", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def _repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every different row as often as its ``copies`` add up to."""
    copies = rows.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return copies.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)


def apply_changes(old: DataFrame, changes: DataFrame, few: int = 50_000) -> DataFrame:
    """The new rows, from the old ones and ``row_changes``, which should be stored.

    Up to ``few`` changes are sent to the old rows, and those without a change
    pass through unshuffled.  More are added up with all old rows, which are
    then shuffled once and not sorted.
    """
    once = F.lit(1).cast("long")
    if changes.count() > few:
        return _repeated(old.withColumn("copies", once).unionByName(changes), old.columns)
    touched = F.broadcast(changes.select(F.struct(*old.columns).alias("__touched")))
    marked = old.withColumn("__row", F.struct(*old.columns))
    same = marked.join(touched, F.col("__row") == F.col("__touched"), "left_anti").drop("__row")
    changed = marked.join(touched, F.col("__row") == F.col("__touched"), "left_semi").drop("__row")
    return same.unionByName(_repeated(changed.withColumn("copies", once).unionByName(changes), old.columns))


def changed_keys(old: DataFrame, new: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with changed rows: ``row_key`` as text, ``change``, and its rows before and after."""
    sides = old.select(key, F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        new.select(key, F.lit(0).alias("before"), F.lit(1).alias("after")))
    counts = sides.groupBy(key).agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    touched = changes.select(F.col(key).alias("__key")).distinct()
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "deleted").otherwise("changed")
    return (counts.join(touched, F.col(key).eqNullSafe(F.col("__key")), "left_semi")
                  .select(F.col(key).cast("string").alias("row_key"), change.alias("change"), "rows_before", "rows_after"))


def record_changes(wh: Warehouse, old: DataFrame, new: DataFrame, feed: str, key: str) -> DataFrame:
    """Store the changed rows of a feed in full as ``<feed>_changes``, and report them by key."""
    wh.full_refresh(row_changes(old, new), "bronze", f"{feed}_changes")
    return changed_keys(old, new, wh.table("bronze", f"{feed}_changes"), key).select(F.lit(feed).alias("feed"), "*")


def bring_up_to_date(wh: Warehouse, feed: str, table: str) -> int:
    """Apply the stored changes of a feed to a copy of its old rows, ``table``; returns the rows it then has."""
    return wh.full_refresh(apply_changes(wh.table("bronze", table), wh.table("bronze", f"{feed}_changes")), "bronze", table)
