"""Stretches of text that repeat the same few words again and again, and texts without the repeats."""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many words at least, and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4


class Run(NamedTuple):
    """Consecutive words with their smallest period; no neighbouring word continues it."""

    start: int
    length: int
    period: int


def sort_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence of numbers in order, and how many numbers each shares with the next.

    Suffixes are ranked by their first 1, 2, 4, ... numbers until all ranks
    differ.  The ranks of all these lengths then give the shared ones.
    """
    ranks, width = [np.unique(ids, return_inverse=True)[1] + 1], 1
    while ranks[-1].max() < len(ids):
        last = ranks[-1]
        following = np.concatenate([last[width:], np.zeros(min(width, len(ids)), last.dtype)])
        ranks.append(np.unique(last * (len(ids) + 1) + following, return_inverse=True)[1] + 1)
        width *= 2
    order = np.argsort(ranks[-1])
    here, there, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(ids) - 1, np.int64)
    for rank in reversed(ranks[:-1]):
        rank = np.append(rank, np.zeros(1, rank.dtype))
        alike = np.flatnonzero((rank[here] == rank[there]) & (rank[here] > 0))
        here[alike] += width // 2
        there[alike] += width // 2
        shared[alike] += width // 2
        width //= 2
    return order, shared


def neighbours(order: np.ndarray, shared: np.ndarray, least: int):
    """Pairs of positions that become neighbours as classes of suffixes unite, with the words they share.

    Classes unite in the order of decreasing common prefixes, down to ``least``
    words.  Each is a sorted list of positions; the smaller one's are inserted
    into the larger one, and a union-find structure tells where a position is.
    """
    parent, members = {}, {}

    def find(i: int) -> int:
        while parent.setdefault(i, i) != i:
            parent[i] = i = parent[parent[i]]
        return i

    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist(), strict=True):
        a, b = find(a), find(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        members[a] = large
        inserted = -1
        for position, following in zip(small, [*small[1:], math.inf], strict=True):
            at = bisect_left(large, position)
            # Two positions of the smaller class have met before, or one of them comes between others.
            if at and large[at - 1] != inserted:
                yield large[at - 1], position, common
            if at < len(large) and large[at] < following:
                yield position, large[at], common
            large.insert(at, position)
            inserted = position


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """All runs of at least ``min_words`` words and ``min_periods`` periods (two or more), by start and period.

    The start of a run and the position one period later share all its words but
    the last period's.  No position between them shares as many, or the period
    would be smaller; so they become neighbours once their classes unite.  With
    neighbours at a distance within their common prefix, it remains to check
    that the word before doesn't continue the run.
    """
    # A run shares at least this many words with itself one period later.
    least = max(min_words - min_words // min_periods, min_periods - 1)
    if len(words) < min_words or len(set(zip(*(words[i:] for i in range(least)), strict=False))) == len(words) - least + 1:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    runs = []
    for start, later, common in neighbours(*sort_suffixes(ids), least):
        period = later - start
        length = period + common
        if period <= common and length >= max(min_words, min_periods * period) and (start == 0 or words[start - 1] != words[later - 1]):
            runs.append(Run(start, length, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: of each run, the first period stays."""
    kept, done = [], 0
    for first, end in sorted((run.start + run.period, run.start + run.length) for run in runs):
        kept += words[done:first]
        done = max(done, end)
    return kept + words[done:]


def _runs_and_text(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = (text or "").encode().split()
        runs = find_runs(words)
        rows.append(([run._asdict() for run in runs], b" ".join(collapse(words, runs)).decode()))
    return pd.DataFrame(rows, columns=["runs", "text"])


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` for each row of ``documents``.

    ``runs`` lists start, length and period of every run in words, numbered from
    0, by start and period.  ``text`` has the words that no run repeats, joined
    by single spaces.  Words are separated by ASCII white space and compared
    exactly.  Null and empty texts have no runs and an empty text.  Repeated rows
    give repeated rows, an empty table an empty one; other columns aren't read.
    A task holds one text's suffixes at a time.
    """
    find = F.pandas_udf(_runs_and_text, "runs array<struct<start:long, length:long, period:long>>, text string")
    found = documents.select("doc_id", find("text").alias("found"))
    return found.select("doc_id", "found.runs", "found.text")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document: how many, the longest, and digests of all of them and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    ``exponent_milli`` is how often it repeats its period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    found = collapse_repeats(documents).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
