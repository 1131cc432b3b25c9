"""Periodic runs against a search over every lag, on word sequences made up for the test."""

from __future__ import annotations

import random

import numpy as np

from eventlens.llm import periodic_runs


def every_run(words):
    """All runs, by trying every lag at every word."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            shorter = any(all(words[k] == words[k - p] for k in range(start + p, j)) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng):
    words = []
    for _ in range(rng.randrange(6)):
        part = [f"w{rng.randrange(rng.choice([1, 2, 3, 9]))}" for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 8))[:rng.randrange(1, 40)]
    return words


def test_runs_of_many_texts_at_once():
    rng = random.Random(5)
    for _ in range(400):
        texts = [made_up(rng) for _ in range(rng.randrange(1, 5))]
        numbers = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
        bounds = np.cumsum([0, *map(len, texts)])
        got = list(zip(*(column.tolist() for column in periodic_runs.find_runs(words, bounds))))
        assert got == [(start + at, length, q) for at, text in zip(bounds.tolist(), texts) for start, length, q in every_run(text)]


def test_marked_documents(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "spam " * 5, "spam " * 6, "a\x1cb " * 9, "x " + "a b c " * 4 + "y", "a b " * 50_000,
             *(" ".join(made_up(rng)) for _ in range(200))]
    docs = spark.createDataFrame([(k % 100, text, "x", k) for k, text in enumerate(texts)],
                                 "doc_id long, text string, runs string, n long")
    rows = {row.n: row for row in periodic_runs.mark_runs(docs).collect()}
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 100_000, 2)] if k == 8 else every_run(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(run) for run in rows[k].runs] == runs
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows[0].doc_id == 0 and rows[4].runs == [] and rows[5].collapsed == "spam"
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0


def test_longest_run_prefers_the_first(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "b " + "c " * 6), (None, "z")], "doc_id long, text string")
    first, none = sorted(periodic_runs.run_digests(docs).collect(), key=lambda row: row.doc_id is None)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
