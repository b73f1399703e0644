"""From raw documents to packed training sequences, in stages that each store their result.

``run(spark, folder)`` reads ``folder/documents.parquet``.  Each stage gets what
the one before has kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.near_dedup import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import drop_poor_documents
from ledgerline.llm.tables import read_table
from ledgerline.session import checkpoint_dir, path_exists


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, and those of rejected hosts."""
    return drop_poor_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that share 80 % of their five-word shingles."""
    return drop_near_duplicates(docs, 80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut sources to their budgets."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and place them in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, results: str | None = None) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``.

    The results of all stages are stored under the folder ``results`` on shared
    storage.  A run that broke off can be repeated with the same folder: it goes
    on after the last stage that was stored completely.  Without one, each run
    starts afresh in a new folder beside the session's checkpoints.
    """
    results = (results or f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}").rstrip("/")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        # What a broken-off try has left is neither read nor deleted.
        tries = (f"{results}/{number}-{n}" for n in count())
        stored = next(t for t in tries if path_exists(spark, f"{t}/_SUCCESS") or not path_exists(spark, t))
        if not path_exists(spark, stored):
            stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
