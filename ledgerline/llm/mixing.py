"""Mixing sources to target weights: exact word budgets, cut in a random but repeatable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import SPACE, WORD, keep, null_safe_join, read_table, word_count

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often it may repeat a document.
SHARE, REPEATS = 1.5, 2
#: Bits of the random key that name a range of it.
RANGE_BITS = 12


def source_targets(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the ``source`` and ``size`` of ``rows``.

    Sources share ``share`` times all words by weight.  No target exceeds
    ``repeats`` times its source; what that frees goes to the others by weight.
    Sources fill up in the order of size over weight, so the level at which the
    others stop follows from running sums over the sources, one row for each.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int")))
    full = ranked.withColumn("_full", F.col("source_size") * F.lit(float(repeats)))
    order = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source"))
    all_rows = Window.partitionBy()
    budget = F.sum("source_size").over(all_rows) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("_full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = full.withColumn("_level", level)
    stop = F.max(F.when(F.col("_full") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(all_rows)
    target = F.least(F.col("_full"), F.coalesce(stop * F.col("_weight"), F.col("_full")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(rows: DataFrame, key: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS, seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each.

    ``rows`` need a ``size`` in words and a ``source``; result columns replace
    columns of their names.  A hash of ``key`` and ``seed`` puts each source in
    random order.  Whole passes over the source come first, then a last one is
    cut at the exact budget, within a document if need be.  The hash's top bits
    name its range; sums by range, at most 4,096 for each source, and running
    sums within a range give every document the words before it, so a source of
    any size is spread over many tasks.  A document without words takes none.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    rows = rows.drop("source_size", "target", "taken").withColumns({"_order": order, "_range": F.shiftrightunsigned(order, 64 - RANGE_BITS)})
    sums = rows.groupBy("source", "_range").agg(F.sum("size").alias("size"))
    within = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = sums.withColumn("_first", F.coalesce(F.sum("size").over(within), F.lit(0))).drop("size")
    ranges = null_safe_join(first, source_targets(sums, weights, share, repeats), ["source"])
    running = Window.partitionBy("source", "_range").orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    placed = null_safe_join(summed, ranges, ["source", "_range"])
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long") - F.col("_first") - F.col("_before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.withColumn("taken", taken.cast("long")).drop("_order", "_range", "_first", "_before")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: documents repeated or cut as ``mix_sources`` says, with all columns of ``documents``, whatever their names.

    A document comes once for each whole pass that takes it.  The one at which
    a source's budget ends keeps its first words up to there, and ``n_chars``
    follows.  Documents without words take no part of a budget and come once.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mixed = mix_sources(sized, "doc_id", **options)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.ceil(F.col("taken") / F.col("size")))
    each = mixed.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    cut, row = words < F.col("size"), F.col("row")
    head = F.array_join(F.slice(F.split(row["text"], rf"(?<={WORD[:-1]})(?={SPACE[:-1]})"), 1, words.cast("int")), "")
    texts = each.withColumn("_text", F.when(cut, head).otherwise(row["text"]))
    changed = {"text": F.col("_text"), "n_chars": F.when(cut, F.length("_text")).otherwise(row["n_chars"])}
    return texts.select([changed.get(name, row[name]).alias(name) for name in documents.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in a mix of all sources at weights 5, 2 and 1."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(keep(documents), "doc_id").select("doc_id", "size", "source_size", "target", "taken")
