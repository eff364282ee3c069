import random
import re
from collections import defaultdict

import numpy as np

from cardflow.llm import line_dedup
from cardflow.llm.line_dedup import LineIndex, drop_repeated_lines


def test_hash_is_minimal_and_perfect():
    rng = np.random.default_rng(11)
    keys = np.unique(rng.integers(0, 2**63, 5000, dtype=np.uint64))
    n = len(keys)
    prints, first, counts = rng.integers(0, 2**62, n), np.arange(n), rng.integers(2, 99, n)
    built = LineIndex.build(keys, prints, first, counts)
    assert sorted(built.positions(keys)) == list(range(n))
    row = type("Row", (), built.to_row())
    read = LineIndex.from_row(row)
    at = read.look_up(keys, prints)
    assert (read.first[at] == first).all() and (read.counts[at] == counts).all()
    others = rng.integers(2**63, 2**64, 5000, dtype=np.uint64)
    assert (read.look_up(others, rng.integers(0, 2**62, 5000)) == -1).all()


def by_hand(rows):
    """Text of each document without the lines that an earlier one holds."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    homes = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                homes[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or min(homes[key(x)]) == doc_id]
        out.append((doc_id or -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_matches_comparison_of_lines(spark, documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 7)
    rng = random.Random(12)
    pool = [f"A line number {i}" for i in range(40)] + ["short", "ééééééééé", "éééééééééé", "　wide space line", "", "  ", "\x1cten chars"]
    vary = lambda line: rng.choice(["", " ", "\t\x0b"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "\r"])
    rows = [(i, "\n".join(vary(rng.choice(pool)) for _ in range(rng.randrange(1, 9)))) for i in range(-40, 80)]
    rows += [(100, None), (101, ""), (102, "own line repeated\nown line repeated"), (103, "word " * 30000 + "\nA line number 1\n"), (None, "A line number 2"), (5, rows[45][1]), (5, rows[45][1])]
    docs = documents(rows).withColumnRenamed("lang", "kept").withColumnRenamed("source", "key")
    got = drop_repeated_lines(docs).collect()
    assert sorted((r.document.doc_id or -1, r.n_lines, r.n_dropped, r.kept) for r in got) == by_hand(rows)
    assert drop_repeated_lines(documents([])).count() == 0
    assert [r.kept for r in drop_repeated_lines(documents([(1, "alone in the table")])).collect()] == ["alone in the table"]
