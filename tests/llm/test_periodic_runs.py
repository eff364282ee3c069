"""Runs of repeated words against a search that tries every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm.periodic_runs import MIN_PERIODS, MIN_WORDS, find_runs, periodic_runs


def every_run(words):
    """All runs, by comparing the words with themselves for each period."""
    runs = {}
    for p in range(1, len(words) // MIN_PERIODS + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(MIN_WORDS, MIN_PERIODS * p):
                    runs.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def odd_words(seed):
    """Made-up words with nested, neighbouring and cut repetitions."""
    r = random.Random(seed)
    words = []
    while len(words) < r.randint(1, 600):
        piece = [r.choice("abc"[: r.randint(1, 3)]) for _ in range(r.randint(1, 30))]
        if r.random() < 0.5:
            piece = piece * r.randint(2, 5) + [r.choice("xyz")] * r.randint(0, 2)
        words += piece * r.randint(1, 5)
        words += words[r.randint(0, len(words)) :][:40] if r.random() < 0.3 else []
    return words


def test_all_runs_are_found():
    for seed in range(300):
        words = odd_words(seed)
        ids = np.array([ord(w) for w in words])
        assert [tuple(r) for r in find_runs(ids).tolist()] == every_run(words), seed


def test_texts(spark):
    texts = [" ".join(odd_words(s)) for s in range(40)]
    texts += [None, "", " \t\n ", "ab " * 30, "é ü " * 24, "word " * 20000, "a b c d e f g h " * 3, "a b c d e f g h " * 2]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = rows.select("id", periodic_runs(F.col("text")).alias("r")).select("id", "r.*").collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in (texts[row.id] or "").encode().split()]
        runs = every_run(words) if len(set(words)) > 1 or len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs(F.col("text"))).collect() == []
