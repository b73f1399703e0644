"""Vectors compressed to one byte for each of their parts, by codebooks learned from all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import null_safe_join, read_table
from ledgerline.session import checkpoint_dir

#: Vectors are cut into so many parts, each with a codebook of so many entries (256 at most), which is improved so often.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are rounded down to this fraction. Whole numbers keep all distances and sums exact.
STEPS = 256
#: Squared distances of larger components might not fit 64 bits.
LARGEST = 1 << 27
#: Errors of up to so many labels go to every task; beyond that, vectors are dealt by label.
BROADCAST_LABELS = 50_000
STATE = "vec_id long, label int, vector array<int>, codes binary, distances array<long>"


def whole_vectors(embeddings: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps, without vectors that can't be compared.

    Those are null ones, ones with null or non-finite components, and ones that
    aren't of the commonest length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    step = lambda x: F.when(F.abs(x) < LARGEST / STEPS, F.floor(x.cast("double") * STEPS)).otherwise(F.raise_error(F.lit("a component is too large to be compressed")))
    return rows.where(F.size("embedding") == length).select("vec_id", F.col("label").cast("int").alias("label"), F.transform("embedding", lambda x: step(x).cast("int")).alias("vector"))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry, the first of equally near ones, and its squared distance."""
    distances = (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)
    codes = distances.argmin(1)
    return codes, distances[np.arange(len(points)), codes]


def reassign(points: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` of one part of many vectors up to date after entries have moved.

    If a point's own entry stayed where it was, no other unmoved one can have
    come nearer.  So its stored distance is compared with the moved entries
    only.  Points whose entry moved look at all entries.
    """
    own = moved[codes]
    codes[own], distances[own] = nearest(points[own], entries)
    still, changed = np.flatnonzero(~own), np.flatnonzero(moved)
    if len(still) and len(changed):
        found, near = nearest(points[still], entries[changed])
        found = changed[found]
        better = (near < distances[still]) | ((near == distances[still]) & (found < codes[still]))
        codes[still[better]], distances[still[better]] = found[better], near[better]


def _matrix(lists: pa.Array, parts: int) -> np.ndarray:
    """Lists of equal length as numbers by row and part."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), parts, -1)


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), parts).astype(np.int64)


def _assign(codebooks: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts = len(codebooks)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _matrix(batch["vector"], parts)
            if moved is None:
                codes, distances = (np.stack(found, 1) for found in zip(*(nearest(points[:, p], codebooks[p]) for p in range(parts)), strict=True))
            else:
                codes, distances = _codes(batch["codes"], parts), _matrix(batch["distances"], parts)[:, :, 0]
                for p in range(parts):
                    reassign(points[:, p], codes[:, p], distances[:, p], codebooks[p], moved[p])
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(batch), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
            listed = pa.ListArray.from_arrays(np.arange(0, distances.size + 1, parts, dtype=np.int32), distances.ravel())
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["vector"], packed.cast(pa.binary()), listed], ["vec_id", "label", "vector", "codes", "distances"])

    return assign


def mean_entries(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry at the mean of its parts, rounded down; unused entries stay.

    Tasks add up their own vectors first, so at most a row for each task and
    entry is shuffled, and one for each entry reaches the driver.
    """
    parts, entries, width = codebooks.shape
    columns = ["part", "entry", "used", *(f"sum{i}" for i in range(width))]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in filter(len, batches):
            points, codes = _matrix(batch["vector"], parts), _codes(batch["codes"], parts)
            places = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, places, np.concatenate([np.ones((len(places), 1), np.int64), points.reshape(len(places), width)], 1))
        used = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([pa.array(c) for c in (used // max(entries, 1), used % max(entries, 1), *sums[used].T)], columns)

    totals = assigned.select("vector", "codes").mapInArrow(add_up, ", ".join(f"{c} long" for c in columns))
    moved = codebooks.copy()
    for row in totals.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns[2:])).collect():
        moved[row["part"], row["entry"]] = [row[c] // row["used"] for c in columns[3:]]
    return moved


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and component.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns
    aren't read.  The result has ``vec_id``, ``label``, ``vector`` (the numbers
    compressed, in steps of 1/256), ``codes`` (a byte for each part) and
    ``distances`` (the squared distance of each part from its entry).  Codebooks
    start with the parts of the vectors with the smallest ids; with fewer vectors
    than ``entries`` they are shorter.  Vectors that ``whole_vectors`` leaves out
    are missing from the result, repeated rows are compressed each, and an empty
    table gives an empty one.  Codes and distances are stored in the shared
    checkpoint folder after each round, for the next one to go on from.
    """
    spark = embeddings.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/codes-{uuid4().hex}"
    vectors = whole_vectors(embeddings, parts)
    first = [row["vector"] for row in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)

    def assigned(rows: DataFrame, moved: np.ndarray | None, name: int) -> DataFrame:
        rows.mapInArrow(_assign(codebooks, moved), STATE).write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    state = assigned(vectors, None, 0)
    for number in range(1, rounds + 1):
        before, codebooks = codebooks, mean_entries(state, codebooks)
        state = assigned(state, (before != codebooks).any(2), number)
    return state, codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    state, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = state.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), error.alias("error"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return null_safe_join(coded, labels, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
