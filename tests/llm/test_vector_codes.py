"""Compressed vectors against a plain version that compares every part with every entry. All vectors are made up."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Code, error, error of the label and digest of the codebooks by vec_id."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda row: row[:2])
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in whole[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for _, v, _ in whole]

    for _ in range(rounds):
        near, used = assign(), defaultdict(list)
        for (_, v, _), found in zip(whole, near):
            for p, (_, k) in enumerate(found):
                used[p, k].append(cut(v, p))
        for (p, k), points in used.items():
            books[p][k] = [sum(c) // len(points) for c in zip(*points)]
    near, labels = assign(), Counter()
    for (_, _, label), found in zip(whole, near):
        labels[label] += sum(d for d, _ in found)
    digest = sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), labels[label], digest) for (i, _, label), found in zip(whole, near))


def test_embedding_codes_on_odd_rows(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    found = vector_codes.embedding_codes(spark, odd)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, 16, 64, 2)


def test_ties_nulls_and_repeated_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1 / 3]) for _ in range(4)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(300, None, 1), (301, [1.0, None, 0.0, 0.0], 1), (302, [math.nan, 0.0, 0.0, 0.0], 1), (303, [math.inf, 0.0, 0.0, 0.0], None), (7, rows[7][1], rows[7][2])]
    short = [(400, [], 1), (401, [0.5], 1)]
    table = spark.createDataFrame([(*row, 9, "x") for row in rows + short], "vec_id long, embedding array<double>, label int, codes int, vector string")
    state, books = vector_codes.compress_vectors(table, parts=2, entries=9, rounds=4)
    found = sorted((r.vec_id, r.codes.hex(), sum(r.distances)) for r in state.collect())
    expected = plain_codes(rows, 2, 9, 4)
    assert found == [row[:3] for row in expected]
    assert sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest() == expected[0][4]


def test_moved_entries_are_all_that_fixed_parts_need(spark):
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-3, 4, (2000, 2)), rng.integers(-3, 4, (12, 2))
    codes, distances = vector_codes.nearest(points, entries)
    for _ in range(20):
        moved = rng.random(12) < 0.3
        entries = np.where(moved[:, None], rng.integers(-3, 4, (12, 2)), entries)
        vector_codes.reassign(points, codes, distances, entries, moved)
        expected = vector_codes.nearest(points, entries)
        assert (codes == expected[0]).all() and (distances == expected[1]).all()


def test_small_empty_and_unfit_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 16, None), (2, [0.25] * 16, None)], "vec_id long, embedding array<float>, label int")
    state, books = vector_codes.compress_vectors(table)
    assert books.shape == (16, 2, 1) and {r.codes.hex() for r in state.collect()} == {"00" * 16, "01" * 16}
    state, books = vector_codes.compress_vectors(table.limit(0))
    assert state.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="16 equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 10, 1)], table.schema))
