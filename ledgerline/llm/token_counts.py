"""Token counts of whole texts; very long ones are encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.tables import read_table

#: Longer texts are encoded in chunks of so many characters, each of which shares so many with the next.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: Documents of more tokens are over the limit.
LIMIT = 4096
#: Stands for a space within tokens, and is put before every text.
MARK = "▁"


class Encoder:
    """A sentencepiece model of merges, with what is needed to join encodings of parts of a text."""

    def __init__(self, model: str) -> None:
        self.model = SentencePieceProcessor(model_file=model)
        ids = range(len(self.model))
        merged = [self.model.id_to_piece(i) for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        #: Neighbouring characters that occur within a token. Between any two others, a token always ends.
        self.joined = {piece[i : i + 2] for piece in merged for i in range(len(piece) - 1)}
        #: Characters of a text that each token covers. A character spelt in bytes counts with its first one.
        self.lengths = np.array([self._length(i) for i in ids])

    def _length(self, token: int) -> int:
        piece = self.model.id_to_piece(token)
        return int(int(piece[3:5], 16) & 0xC0 != 0x80) if self.model.is_byte(token) else len(piece)

    def ends(self, text: str) -> np.ndarray:
        """Where each token of ``text`` ends, in characters; the mark before the text doesn't count."""
        return np.cumsum(self.lengths[self.model.encode(text)]) - 1

    def always_ends(self, text: str, at: int) -> bool:
        """Whether a token ends at ``at`` in every text with these characters before and after it."""
        return text[at - 1 : at + 1].replace(" ", MARK) not in self.joined


def count_in_chunks(text: str, encoder: Encoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, as if it were encoded whole.

    Neighbouring chunks are joined where tokens of both end in their overlap, at
    a place that no token can cross in any text.  Merges on one side of it don't
    depend on the other, so neither the cut end of the one chunk nor the cut
    start of the other matters.  An overlap without such a place is doubled.  If
    the whole chunk has none, it is encoded anew at twice its length.
    """
    if len(text) <= chunk:
        return len(encoder.model.encode(text))
    counted, joint, start, end = 0, -1, 0, chunk
    ends = encoder.ends(text[:end])
    while end < len(text):
        place, shared = None, overlap
        while place is None and end - shared > max(joint, 0):
            later = end - shared
            inside = ends[np.searchsorted(ends, later, "right") : np.searchsorted(ends, end)]
            place = next((p for p in inside.tolist() if encoder.always_ends(text, p)), None)
            shared *= 2
        if place is None:
            end = min(2 * end - start, len(text))
            ends = encoder.ends(text[start:end]) + start
            continue
        following = min(end + chunk, len(text))
        later_ends = encoder.ends(text[later:following]) + later
        if place not in later_ends:
            raise RuntimeError(f"a token crosses character {place}, which the model rules out")
        counted += int(np.searchsorted(ends, place, "right") - np.searchsorted(ends, joint, "right"))
        joint, start, end, ends = place, later, following, later_ends
    return counted + len(ends) - int(np.searchsorted(ends, joint, "right"))


@lru_cache(maxsize=1)
def load_encoder(model: str) -> Encoder:
    return Encoder(model)


def token_counter(model: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Callable[[Column], Column]:
    """A function of a text column that gives the tokens of each text; a null one has none.

    Tokens are those of the model file ``model`` without begin or end tokens.
    The file must be readable under this path on every executor.  A task holds
    one encoded chunk at a time, whatever the length of a text.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = load_encoder(model)
        return pd.Series([count_in_chunks(text, encoder, chunk, overlap) if text else 0 for text in texts], dtype="int64")

    return count


def count_tokens(documents: DataFrame, model: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``documents``.

    It reads ``doc_id`` and ``text`` only, and repeated rows are counted each.
    Null and empty texts have no bytes and no tokens.  An empty table gives an
    empty table.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = documents.select("doc_id", size.alias("n_bytes"), token_counter(model)(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), default_model())
