"""Near-duplicate documents by MinHash: one permutation, banded buckets, stars of candidate links, exact confirmation."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import keep, null_safe_join, read_table
from ledgerline.llm.words import ODD, Block, blocks, scramble, windows
from ledgerline.operators.graph import connected_components

WORDS = 5
#: Percent of the union that two sets must share, unless the caller says otherwise.
SIMILARITY = 85
#: Bins of the permutation, and the chance with which two texts that are just similar enough may miss each other in all buckets.
BINS, MISSED = 256, 1e-5
SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.StringType()), T.StructField("buckets", T.ArrayType(T.LongType()))])
#: For every bin the order in which an empty one looks for a full one.
_LOOK = np.argsort(scramble(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; fewer than five words are one shingle, none are none."""
    hashes, bounds = block.hashes(lower=True), block.bounds.tolist()
    runs = windows(hashes, WORDS)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        else:
            sets.append(windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0])
    return sets


def bins_per_bucket(similarity: int) -> int:
    """How many bins a bucket joins: as many as ``MISSED`` allows, since more of them bring fewer false candidates."""
    return max((n for n in range(1, BINS) if (1 - (similarity / 100) ** n) ** (BINS // n) <= MISSED), default=1)


def bucket_keys(sets: list[np.ndarray], joined: int) -> np.ndarray:
    """Keys of the buckets of each set, which must not be empty: a row for each, with a key for every ``joined`` bins.

    The top bits of a hash choose its bin and the smallest hash of a bin stands
    for it.  An empty bin copies a full one, which it finds in an order of its
    own that is the same for all sets.
    """
    signs = np.empty((len(sets), BINS), np.uint64)
    for sign, hashes in zip(signs, sets, strict=True):
        bins = (hashes >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        full = np.zeros(BINS, bool)
        full[bins[first]] = True
        sign[bins[first]] = hashes[first]
        empty = np.flatnonzero(~full)
        if len(empty):
            order = _LOOK[empty]
            sign[empty] = sign[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    bands = BINS // joined
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
    for i in range(joined):
        keys = scramble(keys * ODD + signs[:, i : bands * joined : joined])
    return keys


def _sketch(texts: pa.Array, joined: int) -> pa.Array:
    sizes, ids, keys = [], [], []
    for block in blocks(texts):
        sets = shingle_sets(block)
        sizes += map(len, sets)
        ids += [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets]
        keys.append(bucket_keys([s for s in sets if len(s)], joined).view(np.int64).ravel())
    sizes = np.array(sizes, np.int64)
    ends = np.concatenate([[0], np.cumsum((sizes > 0) * (BINS // joined))]).astype(np.int32)
    buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids, pa.string()), buckets], ["n_shingles", "set_id", "buckets"])


def sketch(text: Column, similarity: int) -> Column:
    """Size, identity and buckets of each text's shingle set, for finding sets of this similarity."""
    joined = bins_per_bucket(similarity)

    @F.arrow_udf(SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        return _sketch(texts, joined)

    return sketched(text)


def _similar(texts: pa.Array, others: pa.Array, similarity: int) -> pa.Array:
    def sets(column: pa.Array) -> tuple[list[np.ndarray], list[int]]:
        each = column.dictionary_encode()
        return [s for b in blocks(each.dictionary) for s in shingle_sets(b)], each.indices.to_pylist()

    (a, i), (b, j) = sets(texts), sets(others)
    found = []
    for x, y in zip(i, j, strict=True):
        both = len(np.intersect1d(a[x], b[y], assume_unique=True))
        found.append(100 * both >= similarity * (len(a[x]) + len(b[y]) - both))
    return pa.array(found, pa.bool_())


def similar(text: Column, other: Column, similarity: int) -> Column:
    """Whether the full shingle sets share at least ``similarity`` percent of their union."""
    @F.arrow_udf(T.BooleanType())
    def compared(texts: pa.Array, others: pa.Array) -> pa.Array:
        return _similar(texts, others, similarity)

    return compared(text, other)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of ``id`` that share a bucket, as two stars: each id with the bucket's centres.

    One centre is the id that shares most buckets with others, hence the one
    least edited in a group of copies.  The other is a random one, another in
    each bucket, for ids that resemble each other more than the first centre.
    A bucket of n ids gives fewer than 2 n pairs.
    """
    rows = sets.select("id", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(rows.join(shared, "bucket"))
    weighed = members.join(members.groupBy("id").agg(F.sum("n").alias("weight")), "id")
    heaviest = F.max(F.struct("weight", F.bitwise_not("id").alias("order"), "id"))["id"]
    drawn = F.max(F.struct(F.xxhash64("bucket", "id").alias("order"), "id"))["id"]
    centres = weighed.groupBy("bucket").agg(F.array_distinct(F.array(heaviest, drawn)).alias("centres"))
    pairs = members.join(centres, "bucket").select("id", F.explode("centres").alias("centre")).where("id != centre")
    return pairs.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()


def confirm_links(links: DataFrame, documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The ``links`` between documents whose full sets are similar enough."""
    links = keep(links)
    wanted = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = keep(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    one, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return links.join(one, "a").join(other, "b").where(similar(F.col("text_a"), F.col("text_b"), similarity)).select("a", "b")


def group_documents(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    Two documents are linked if they share ``similarity`` percent of their
    shingles or more.  Texts with equal sets are one before anything is compared, so exact copies
    cost nothing further however many there are.  ``component_id`` is the
    smallest id that links lead to.  A null or empty text links with nothing,
    and its own id is its component.  ``doc_id`` names a document; rows that
    repeat one count as copies.  A document without an id links only with exact
    copies.
    """
    sketches = keep(documents.select("doc_id", sketch(F.col("text"), similarity).alias("s")).select("doc_id", "s.*"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "buckets")).alias("first")
    sets = keep(sketches.where("set_id is not null").groupBy("set_id").agg(first).select("set_id", F.col("first.doc_id").alias("id"), F.col("first.buckets").alias("buckets")))
    links = confirm_links(candidate_links(sets), documents, similarity)
    components = connected_components(links)
    of_set = sets.select("set_id", "id").join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    key: Column = F.coalesce("set_id", F.concat(F.lit("#"), F.col("doc_id").cast("string")))
    found = sketches.withColumn("set_id", key).join(of_set, "set_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group, that with the smallest id; the columns are those of ``documents``."""
    kept = group_documents(documents, similarity).where("kept").select("doc_id").distinct()
    return null_safe_join(documents, kept, ["doc_id"], "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one that stays."""
    return group_documents(read_table(spark, folder, "documents"), 85)
