"""Packing documents into sequences of fixed length, with a fixed number of open windows in each task."""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import keep, read_table
from ledgerline.session import checkpoint_dir

LENGTH, OPEN_WINDOWS = 2048, 64
#: Ends every document.
END = 1
#: A token of its own wherever it stands in a text.
MARKER = "<|endoftext|>"
#: Leftover windows of so many tasks are merged together.
MERGED_TASKS = 64
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, task int"


@lru_cache(maxsize=1)
def load_encoder(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a line for each token, with its bytes in base 64 and its id."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=1)
def load_tokenizer(ranks: str) -> Tokenizer:
    """The full tokenizer, from the JSON file beside its rank file."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json")


def encode(text: str, ranks: str) -> np.ndarray:
    """The ids that the full tokenizer gives.

    The rank file gives the same ones several times faster, but it knows no
    markers, and its encoder refuses white space of about a million characters.
    """
    if MARKER not in text:
        try:
            return load_encoder(ranks).encode_to_numpy(text, disallowed_special=())
        except ValueError:
            pass
    return np.array(load_tokenizer(ranks).encode(text, add_special_tokens=False).ids, np.uint32)


class Windows:
    """Open windows, at most ``most`` at a time; full and crowded-out ones are passed to ``close``.

    A piece goes to the window that it fills best.  If it fits nowhere and no
    further window may be opened, the fullest one is closed.
    """

    def __init__(self, length: int, most: int, close: Callable[[list], None]) -> None:
        self.length, self.most, self.close = length, most, close
        self.free: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}
        self.number = 0

    def place(self, size: int, piece) -> None:
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            if len(self.free) >= self.most:
                self.close(self.pieces.pop(self.free.pop(0)[1]))
            free, window, self.number = self.length, self.number, self.number + 1
            self.pieces[window] = []
        self.pieces[window].append((self.length - free, piece))
        if free > size:
            insort(self.free, (free - size, window))
        else:
            self.close(self.pieces.pop(window))


def _pack_task(batches: Iterable[pa.RecordBatch], ranks: str, length: int, most: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    rows, closed = [], 0

    def close(pieces: list, complete: bool = True) -> None:
        nonlocal closed
        rows.extend((*piece, (task << 32) + closed, offset, None if complete else task) for offset, piece in pieces)
        closed += 1

    def written() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 8
        rows.clear()
        kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2 + [pa.int32()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in PIECE.split(", ")])

    windows = Windows(length, most, close)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = np.append(encode(text.as_py() or "", ranks), END).astype("<u4")
            for start in range(0, len(ids), length):
                part = ids[start : start + length]
                windows.place(len(part), (doc_id.as_py(), start, len(part), len(ids), part.tobytes()))
            if len(rows) >= 4096:
                yield written()
    for pieces in windows.pieces.values():
        close(pieces, False)
    yield written()


def place_pieces(documents: DataFrame, ranks: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Documents as pieces in sequences: a row for each, with its token ids as little-endian 32-bit numbers.

    Each text is encoded whole, ``END`` follows it, and it is cut only where it
    exceeds ``length``.  A task holds no more than its open windows.  Pieces of
    windows still open at its end carry the task's number in ``task``, others
    null.  A null or empty text has just the end.
    """
    pack = partial(_pack_task, ranks=ranks, length=length, most=open_windows)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE)


def _merge(pieces: pa.Table, length: int) -> pa.Table:
    """Pack pieces anew, the longest first."""
    group, sequence, offset = pieces["group"][0].as_py(), np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    closed = 0

    def close(placed: list) -> None:
        nonlocal closed
        for at, row in placed:
            sequence[row], offset[row] = (1 << 62) + (group << 32) + closed, at
        closed += 1

    windows = Windows(length, len(pieces), close)
    sizes = pieces["length"].to_numpy()
    for row in np.lexsort((pieces["offset"].to_numpy(), pieces["sequence_id"].to_numpy(), -sizes)).tolist():
        windows.place(int(sizes[row]), row)
    for left in list(windows.pieces.values()):
        close(left)
    return pieces.select(["sequence_id", "offset"]).append_column("new_sequence", pa.array(sequence)).append_column("new_offset", pa.array(offset))


def merge_leftovers(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces``, with those of half-empty last windows moved together; ``pieces`` should be stored.

    Only lengths are gathered, from 64 tasks at a time with at most 64 windows each.
    """
    left = pieces.where("task is not null").select("sequence_id", "offset", "length", F.floor(F.col("task") / MERGED_TASKS).cast("long").alias("group"))
    moves = left.groupBy("group").applyInArrow(lambda pieces: _merge(pieces, length), "sequence_id long, offset long, new_sequence long, new_offset long")
    moved = pieces.where("task is not null").join(moves, ["sequence_id", "offset"]).withColumn("sequence_id", F.col("new_sequence")).withColumn("offset", F.col("new_offset"))
    return pieces.where("task is null").unionByName(moved.select(pieces.columns)).drop("task")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(documents: DataFrame, ranks: str | None = None, length: int = LENGTH) -> DataFrame:
    """The pieces of all documents with their ids, sequence and offset; see ``place_pieces``."""
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/pieces-{uuid4().hex}"
    place_pieces(documents, ranks or default_ranks(), length).write.option("compression", "zstd").parquet(folder)
    return merge_leftovers(spark.read.parquet(folder), length)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = place_pieces(read_table(spark, folder, "documents"), default_ranks()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return merge_leftovers(keep(pieces)).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
