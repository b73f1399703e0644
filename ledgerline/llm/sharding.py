"""Sharding by rendezvous hashing: each record goes to the shard that scores highest for its key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

SHARDS = 16
#: Numbering within a shard runs in so many independent slices.
SLICES = 4096


def choose_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key: the one with the highest ``-weight / ln(u)``, u being a hash of key and shard in (0, 1).

    A shard's score depends on the key, its number and its weight alone, so a
    shard that is added takes records only for itself, and one that is removed
    hands out only its own.  Shards get records in proportion to their weights.
    A null key is a key like any other.
    """
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items()) if w > 0])

    def score(shard: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + F.lit(0.5)) * F.lit(2.0**-52)
        return F.struct((-shard["weight"] / F.log(unit)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Mapping[int, float], slices: int = SLICES) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the record's number in its shard, without gaps from 0.

    Columns of these names are replaced.  No shard is sorted in one task: the
    key's hash deals a shard's records into ``slices``; their sizes, at most
    shards times slices numbers, give each slice its first slot.  Records that
    share a key stay on one shard and get slots in the order of their other
    columns.  An empty table gives an empty table.
    """
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(slices))
    placed = rows.drop("shard", "slot").withColumns({"shard": choose_shard(F.col(key), weights), "_slice": part})
    counts = placed.groupBy("shard", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    order = [F.col(key), *(F.col(c) for c, kind in rows.dtypes if c not in (key, "shard", "slot") and "map" not in kind and "variant" not in kind)]
    number = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(*order))
    return placed.withColumn("_number", number).join(F.broadcast(first), ["shard", "_slice"]).withColumn("slot", F.col("_first") + F.col("_number") - 1).drop("_slice", "_number", "_first")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16 equal ones, its slot there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(documents, "doc_id", dict.fromkeys(range(SHARDS), 1.0))
    grown = choose_shard(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))
