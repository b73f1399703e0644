"""Quality rules by document, and verdicts on hosts whose documents fail them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, null_safe_join, read_table
from ledgerline.llm.text_stats import text_counts

MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Further signs of poor text, which count against a host only: symbols per letter, repeated lines per word, mean length of words.
MAX_SYMBOLS, MAX_DUP_LINES, WORD_LENGTHS = 0.1, 0.03, (2.0, 14.0)
#: A host is rejected if so large a share of its documents is expected to fail.
MAX_FAILING = 0.6
#: Up to so many rejected hosts go to every task; beyond that, documents are dealt by host.
BROADCAST_HOSTS = 50_000


def fails_base(n: Column) -> Column:
    """Too few words, or mostly repeated ones."""
    return (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > 100 * MAX_REPEATED * n["n_words"])


def fails_any(n: Column) -> Column:
    mean = n["word_chars"] / F.greatest(n["n_words"], F.lit(1))
    return fails_base(n) | (n["n_symbols"] > MAX_SYMBOLS * n["word_chars"]) | (n["n_dup_lines"] > MAX_DUP_LINES * n["n_words"]) | ~mean.between(*WORD_LENGTHS)


def judge_hosts(failures: DataFrame) -> DataFrame:
    """``host``, ``rate`` and ``host_failed`` from rows of ``host`` and ``failed``.

    A host's share of failing documents is shrunk towards that of all hosts, by
    a beta prior whose strength comes from how much the hosts' shares differ
    beyond chance.  So a few bad pages don't condemn a small host.  A null host
    stands for unknown ones and is never rejected.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    share = F.col("bad") / F.col("n")
    known = hosts.where("host is not null").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("hosts"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("chance")).first()
    mean = min(max((known["bad"] or 0) / max(known["n"] or 0, 1), 1e-3), 1 - 1e-3)
    beyond = max(known["spread"] - mean * (1 - mean) * (known["chance"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / beyond - 1, 2.0)
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", rate.alias("rate"), (F.col("host").isNotNull() & (rate > MAX_FAILING)).alias("host_failed"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, the five counts, ``base_failed``, ``host_rate`` and ``kept`` for each row of ``documents``.

    ``source`` names the host.  A document stays if it passes the base rules and
    its host isn't rejected.  Null and empty texts fail for want of words.
    """
    counted = keep(documents.select("doc_id", F.col("source").alias("host"), text_counts(F.col("text")).alias("n")))
    hosts = judge_hosts(counted.select("host", fails_any(F.col("n")).alias("failed")))
    judged = null_safe_join(counted, hosts, ["host"])
    failed = fails_base(F.col("n"))
    return judged.select("doc_id", "n.*", failed.alias("base_failed"), F.col("rate").alias("host_rate"), (~failed & ~F.col("host_failed")).alias("kept"))


def drop_poor_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``documents``; verdicts as in ``judge_documents``."""
    counts = text_counts(F.col("text"))
    hosts = judge_hosts(documents.select(F.col("source").alias("host"), counts.alias("n")).select("host", fails_any(F.col("n")).alias("failed")))
    rejected = keep(hosts.where("host_failed").select(F.col("host").alias("source")))
    if rejected.count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    judged = documents.select("source", counts.alias("n"), F.struct("*").alias("row"))
    return judged.where(~fails_base(F.col("n"))).join(rejected, "source", "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return judge_documents(read_table(spark, folder, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
