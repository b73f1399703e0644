"""Counts that describe a text's form, for rules and models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import ODD, SPACE, Block, blocks, per_text, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_capitals", "n_digits", "n_marks", "n_distinct_words", "n_short_words")


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


#: First bytes of characters, so that each counts once however long it is in UTF-8.
FIRST = (np.arange(256) & 0xC0) != 0x80
SYMBOLS, CAPITALS, DIGITS, MARKS = map(_table, ("#*$%&|<>", string.ascii_uppercase, string.digits, string.punctuation))


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, n: int = 3) -> np.ndarray:
    """For each text, its words in runs of n words that occur in it twice or more, the first included."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    runs = windows(hashes, n)
    whole = text[: len(runs)] == text[n - 1 :][: len(runs)]
    keys = runs + text[: len(runs)] * ODD
    ordered = np.sort(keys[whole])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(hashes), bool)
    if len(twice):
        hit = whole & (twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
        for i in range(n):
            covered[i : i + len(hit)] |= hit
    return per_text(covered, bounds)


def distinct_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys, first = np.unique(hashes + text * ODD, return_index=True)
    return np.bincount(text[first].astype(np.int64), minlength=len(bounds) - 1)


def _lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def describe(block: Block, more: bool) -> dict[str, np.ndarray]:
    hashes, chars = block.hashes(), FIRST & ~SPACE
    lines = np.array([_lines(x) for x in block.texts()], np.int64).reshape(-1, 2)
    found = {"n_words": np.diff(block.bounds), "word_chars": block.count(chars), "n_symbols": block.count(SYMBOLS), "n_dup_lines": lines[:, 1], "n_repeat_words": repeated_words(hashes, block.bounds)}
    if more:
        found |= {"n_chars": block.count(FIRST), "n_lines": lines[:, 0], "n_capitals": block.count(CAPITALS), "n_digits": block.count(DIGITS), "n_marks": block.count(MARKS)}
        found |= {"n_distinct_words": distinct_words(hashes, block.bounds), "n_short_words": per_text(block.ends - block.starts <= 3, block.bounds)}
    return found


def text_counts(text: Column, more: bool = False) -> Column:
    """A struct of the first five of ``COUNTS``, or with ``more`` of all, over the whole text.

    Words are runs of characters other than ASCII white space.  A null or empty
    text has only zeros.
    """
    names = COUNTS if more else COUNTS[:5]

    @F.arrow_udf(", ".join(f"{c} long" for c in names))
    def count(texts: pa.Array) -> pa.Array:
        found = [describe(b, more) for b in blocks(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([x[c] for x in found]) if found else [], pa.int64()) for c in names], list(names))

    return count(text)
