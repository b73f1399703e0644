"""Exact deduplication of texts as a stream with keyed state that never expires."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, null_safe_join, read_table
from ledgerline.session import checkpoint_dir, path_exists

#: State on disk. Many small stores share a task's machine, so none reserves space or memory ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
#: Digests of up to so many groups of copies go to every task, so that texts without a copy aren't shuffled.
BROADCAST_HITS = 500_000


def without_space(text: Column) -> Column:
    """The text without white space; null counts as empty. Two texts are equal if these are."""
    plain = F.coalesce(text, F.lit(""))
    for character in " \n\t\v\f\r":
        plain = F.replace(plain, F.lit(character), F.lit(""))
    return plain


def digest_text(plain: Column) -> Column:
    return F.coalesce(F.sha2(plain, 256), F.lit(""))


def remember(arrivals: DataFrame, store: str) -> None:
    """Run the stream ``arrivals`` to its end, keeping one entry for each ``digest`` in RocksDB.

    An entry holds the best arrival, the locator of the first one's content, and
    the number of arrivals.  The longest text is the best, then the smallest
    ``doc_id``.  There is no watermark, so a copy is recognised however late it
    comes; a later call with the same ``store`` goes on from there.  Spark sums
    within a task before it shuffles, so frequent texts don't meet in one task
    row by row.
    """
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("order"), "doc_id")).alias("best")
    first = F.min(F.struct("arrived", "delivery", "doc_id")).alias("first")
    seen = arrivals.groupBy("digest").agg(best, first, F.count("*").alias("size"))
    seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{store}/state").trigger(availableNow=True).start().awaitTermination()


def remembered(spark: SparkSession, store: str) -> DataFrame:
    """``digest``, ``keep_id``, ``group_size`` and ``locator`` (``delivery`` and ``doc_id``) of every entry of the state."""
    entries = spark.read.format("statestore").load(f"{store}/state")
    best, first, size = (F.col("value").getField(name) for name in entries.schema["value"].dataType.names)
    locator = F.struct(first["delivery"].alias("delivery"), first["doc_id"].alias("doc_id"))
    return entries.select(F.col("key.digest").alias("digest"), best["doc_id"].alias("keep_id"), size.alias("group_size"), locator.alias("locator"))


def mark_copies(documents: DataFrame, digest=digest_text, store: str | None = None, delivery: str | None = None) -> DataFrame:
    """One row for each document: ``doc_id``, ``text_sha256``, ``keep_id``, ``group_size``, ``kept``.

    ``documents`` need ``doc_id`` and ``text``; other columns aren't read.  Texts
    are equal if they are identical without white space; null and empty texts
    form one group.  Of each group the longest original text stays, then the
    smallest id.  An empty table gives an empty table.

    Texts and digests are written to the folder ``store`` on shared storage and
    streamed from there.  Calls with the same ``store`` also find copies of the
    documents of earlier calls, which count in ``group_size`` and may be the ones
    that stay.  Without one, each call has its own in the checkpoint folder.  A
    call that broke off can be repeated under the same ``delivery`` name: what it
    has stored isn't counted twice.

    A hit on a digest counts only after the full bytes have been compared with
    those that the entry's locator points to; a text that differs despite its
    digest raises an error.
    """
    spark = documents.sparkSession
    store = (store or f"{checkpoint_dir(spark).rstrip('/')}/copies-{uuid4().hex}").rstrip("/")
    delivery = f"d-{delivery or uuid4().hex}"
    written = f"{store}/texts/delivery={delivery}"
    plain = without_space(F.col("text"))
    arrivals = documents.select("doc_id", digest(plain).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.current_timestamp().alias("arrived"), plain.alias("plain"))
    if not path_exists(spark, f"{written}/_SUCCESS"):
        arrivals.write.mode("append").option("compression", "zstd").parquet(written)
    schema = arrivals.withColumn("delivery", F.lit("")).schema
    texts = spark.read.schema(schema).parquet(f"{store}/texts")
    session = spark.newSession()
    for name, value in {**STATE_STORE, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(name, value)
    remember(session.readStream.schema(schema).parquet(f"{store}/texts"), store)
    groups = keep(remembered(spark, store))
    arrived = texts.where(F.col("delivery") == delivery)
    compare_bytes(texts, delivery, groups)
    return arrived.select("doc_id", "digest").join(groups.drop("locator"), "digest").select(
        "doc_id", F.col("digest").alias("text_sha256"), "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def compare_bytes(texts: DataFrame, delivery: str, groups: DataFrame) -> None:
    """Raise an error if two different texts share a digest, one of them from ``delivery``.

    Only texts with a hit are compared.  Texts of earlier deliveries are those
    that the entries' locators point to, and no other delivery is read.  Tasks
    drop repeated texts before they shuffle, so of a frequent one each sends a
    single row.
    """
    arrived = texts.where(F.col("delivery") == delivery)
    hits = keep(groups.where("group_size > 1").select("digest", "locator").join(arrived.select("digest").distinct(), "digest", "left_semi"))
    if hits.count() <= BROADCAST_HITS:
        arrived = arrived.join(F.broadcast(hits), "digest", "left_semi")
    compared = arrived.select("digest", "plain")
    earlier = [row[0] for row in hits.select("locator.delivery").distinct().where(F.col("delivery") != delivery).collect()]
    if earlier:
        first = texts.where(F.col("delivery").isin(earlier)).join(hits, "digest").where(F.struct("delivery", "doc_id").eqNullSafe(F.col("locator")))
        compared = compared.union(first.select("digest", "plain"))
    shared = compared.distinct().groupBy("digest").count().where("count > 1").head()
    if shared:
        raise ValueError(f"a text shares a digest with a different one: {shared['digest']}")


def drop_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of exact copies, as ``mark_copies`` chooses it, with the columns of ``documents``."""
    kept = mark_copies(documents).where("kept").select("doc_id", F.col("text_sha256").alias("_digest")).distinct()
    known = documents.select("doc_id", digest_text(without_space(F.col("text"))).alias("_digest"), F.struct("*").alias("row"))
    return null_safe_join(known, kept, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one among its exact copies that stays."""
    return mark_copies(read_table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
