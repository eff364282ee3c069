"""Phrases against a plain count of everything."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardflow.llm import phrases
from cardflow.llm.phrases import collocations


def plain(docs, most=2000):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3):
                counts[lang].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= 10}
        scored = []
        for p, a in found.items():
            if len(p) == 1 or any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in found.items() if p != q):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def made_up(seed, n=120):
    """Made-up texts of few words, so that many phrases recur."""
    r = random.Random(seed)
    vocabulary = ["the", "The", "Été", "été", "x", " ", "new", "york", "city", "a-b", "ß", "日本"]
    texts = []
    for _ in range(n):
        words = [r.choice(vocabulary) + r.choice(["", "", "", ",", ".", "\n", "\r", "\t", ";"]) for _ in range(r.randint(0, 60))]
        texts.append((r.choice([" ", "  "]).join(words), r.choice(["en", "en", "fr", None])))
    return texts + [(None, "en"), ("", None), ("new york city " * 50, "en"), ("New York! " * 20, "und")] + [texts[0]] * 15


@pytest.mark.parametrize("size", [2, 3])
def test_bursting_spilling_and_cutting_lose_nothing(monkeypatch, size):
    for name, value in {"BURST": 20, "BURST_WORDS": 2, "MOST_PHRASES": 60, "MOST_WORDS": 15, "STRETCH": 7}.items():
        monkeypatch.setattr(phrases, name, value)
    counting, got, want = phrases._Counting(size, np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8)), Counter(), Counter()
    batches = []
    for text, lang in made_up(2):
        batches += counting.add((text or "").encode(), lang or "und")
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            w = piece.split()
            for k in {2: (1, 2), 3: (3,)}[size]:
                want.update((lang or "und", b" ".join(w[i : i + k]), k) for i in range(len(w) - k + 1))
            want[lang or "und", b"", 0] += len(w) * (size == 2)
    batches += counting.flush()
    assert len(batches) > 20
    for batch in batches:
        for row in batch.to_pylist():
            got[row["lang"], row["phrase"], row["size"]] += row["n"]
    assert +got == +want


def test_phrases_match_a_plain_count(spark):
    docs = made_up(1)
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    assert sorted(tuple(r) for r in collocations(frame).collect()) == plain(docs)
    assert sorted(tuple(r) for r in collocations(frame, 5).collect()) == plain(docs, 5)


def test_scores_beyond_64_bits(spark, monkeypatch):
    one = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 4 * 10**12), ("en", "b", 1, 5 * 10**12), ("en", "", 0, 9 * 10**12)], "lang string, phrase string, size int, n long")
    monkeypatch.setattr(phrases, "_count", lambda docs, size, pairs=None: one if size == 2 else one.limit(0))
    found = collocations(spark.createDataFrame([], "text string, lang string")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", 3 * 10**12, 4 * 10**12, 5 * 10**12, 9 * 10**12, 450000)]


def test_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
