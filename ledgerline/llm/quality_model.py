"""Quality classifier: an additive model whose terms are lookup tables of one feature or a pair."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import hash_sample, keep, read_table
from ledgerline.llm.text_stats import text_counts

#: The model learns from about so many labelled documents at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES, SHRINK = 150, 0.1, 3, 5.0
#: A document counts as good from this score on.
GOOD = 0.3

_ratio = lambda a, b: F.col(f"n.{a}") / F.greatest(F.col(f"n.{b}"), F.lit(1))


def features() -> list[Column]:
    """What the model sees of a text: its size, and counts relative to it."""
    return [
        F.log1p(F.col("n.n_words")).alias("size"),
        _ratio("word_chars", "n_words").alias("word_length"),
        _ratio("n_symbols", "n_words").alias("symbols"),
        _ratio("n_marks", "n_chars").alias("marks"),
        _ratio("n_capitals", "word_chars").alias("capitals"),
        _ratio("n_digits", "word_chars").alias("digits"),
        _ratio("n_repeat_words", "n_words").alias("repeated"),
        _ratio("n_distinct_words", "n_words").alias("distinct"),
        _ratio("n_short_words", "n_words").alias("short_words"),
        _ratio("n_dup_lines", "n_lines").alias("repeated_lines"),
        F.log1p(_ratio("n_words", "n_lines")).alias("line_length"),
    ]


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and a table of additions for each term: one feature, or a pair in coarser bins."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]
    intercept: float

    def cells(self, x: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
        """The table cell of each row."""
        if len(term) == 1:
            return np.searchsorted(self.edges[term[0]], x[:, term[0]], "right")
        a, b = (np.searchsorted(self.coarse[i], x[:, i], "right") for i in term)
        return a * PAIR_BINS + b

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for term, table in self.tables.items():
            total += table[self.cells(x, term)]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _line_steps(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree with at most ``LEAVES`` leaves over the bins of one feature."""
    values, leaves = np.zeros(len(gradient)), [(0, len(gradient))]
    worth = lambda g, w: g * g / (w + SHRINK)

    def split(leaf: tuple[int, int]) -> tuple[float, int]:
        g, w = np.cumsum(gradient[slice(*leaf)]), np.cumsum(weight[slice(*leaf)])
        if len(g) < 2:
            return 0.0, leaf[0]
        gain = worth(g[:-1], w[:-1]) + worth(g[-1] - g[:-1], w[-1] - w[:-1]) - worth(g[-1], w[-1])
        return float(gain.max()), leaf[0] + int(gain.argmax()) + 1

    while len(leaves) < LEAVES:
        (gain, at), leaf = max((split(x), x) for x in leaves)
        if gain <= 1e-9:
            break
        leaves.remove(leaf)
        leaves += [(leaf[0], at), (at, leaf[1])]
    for a, b in leaves:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SHRINK)
    return values


def train_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost shallow trees on one feature after the other, in turns, then on the pairs that explain most of the rest.

    Each round adds a small step to each term's table, so what related features
    share is spread over them.  A pair's step has one leaf for each cell.
    """
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel([_edges(v, BINS) for v in x.T], [_edges(v, PAIR_BINS) for v in x.T], {}, float(np.log(share / (1 - share))))
    total = np.full(len(x), model.intercept)

    def boost(terms: list[tuple[int, ...]]) -> None:
        cells = {t: model.cells(x, t) for t in terms}
        model.tables.update({t: np.zeros(len(model.edges[t[0]]) + 1 if len(t) == 1 else PAIR_BINS**2) for t in terms})
        for _ in range(ROUNDS):
            for t in terms:
                p, size = 1 / (1 + np.exp(-total)), len(model.tables[t])
                gradient, weight = np.bincount(cells[t], y - p, size), np.bincount(cells[t], p * (1 - p), size)
                step = RATE * (_line_steps(gradient, weight) if len(t) == 1 else gradient / (weight + SHRINK))
                model.tables[t] += step
                total[:] += step[cells[t]]

    boost([(i,) for i in range(x.shape[1])])
    p = 1 / (1 + np.exp(-total))

    def explained(pair: tuple[int, ...]) -> float:
        cell = model.cells(x, pair)
        return float((np.bincount(cell, y - p) ** 2 / (np.bincount(cell, p * (1 - p)) + SHRINK)).sum())

    boost(sorted(combinations(range(x.shape[1]), 2), key=explained, reverse=True)[:PAIRS])
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for each row of ``documents``.

    The model sees counts over the whole text and nothing else of a document.  It
    is trained on about ``rows`` labelled documents outside the held-out fifth,
    chosen by a hash of their ids; rows without a label don't count.  Null
    and empty texts get a score like any other.  Without labels all scores are
    0.5.
    """
    counted = keep(documents.select("doc_id", text_counts(F.col("text"), more=True).alias("n")).select("doc_id", *features()))
    names = counted.columns[1:]
    known = labels.where("quality is not null").select("doc_id", "quality").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = hash_sample(known, "doc_id", rows).join(counted, "doc_id").orderBy("doc_id").select("quality", *names).toPandas()
    model = train_additive_model(sample[names].to_numpy(float), sample["quality"].to_numpy(float)) if len(sample) else None

    @F.arrow_udf(T.DoubleType())
    def score(*columns: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        return pa.array(model.score(x) if model else np.full(len(x), 0.5))

    scored = counted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(*names).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
