"""Periodic runs against a comparison of the words with themselves at every distance. All texts are made up."""

import hashlib
import random

import pytest

from ledgerline.llm import periodic_runs


def every_run(words, min_words, min_periods):
    found = []
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if j > i and len(run) >= max(min_words, min_periods * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_those_of_all_distances(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(3000):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(50))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 7)
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        assert periodic_runs.find_runs(words, min_words, min_periods) == every_run(words, min_words, min_periods), words


def test_very_long_texts():
    assert periodic_runs.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs([b"x", *(b"%d" % (i % 1000) for i in range(200_000))]) == [(1, 200_000, 1000)]


def test_collapsed_texts_and_odd_rows(spark):
    texts = ["so " * 9 + "it goes", "a b " * 5 + "a c", "no repeats here", "", " \t\n", None, "ja ja " * 8]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, texts[0]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_runs int")
    found = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_repeats(documents).collect()}
    assert found == {
        0: ("so it goes", [(0, 9, 1)]), 1: ("a b c", [(0, 11, 2)]), 2: ("no repeats here", []), 3: ("", []), 4: ("", []), 5: ("", []),
        6: ("ja ja", [(0, 8, 1)]), 7: ("so it goes", [(0, 9, 1)])}
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(documents).collect()}
    assert tuple(summary[1])[1:6] == (1, 0, 11, 2, 5500)
    assert summary[1].runs_sha256 == hashlib.sha256(b"0,11,2\n").hexdigest()
    assert tuple(summary[5]) == (5, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert periodic_runs.summarise_runs(documents.limit(0)).count() == 0


def test_the_first_of_equally_long_runs_counts(spark):
    documents = spark.createDataFrame([(1, "a a a a a a x b b b b b b")], "doc_id long, text string")
    row = periodic_runs.summarise_runs(documents).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 6, 1, 6000)
