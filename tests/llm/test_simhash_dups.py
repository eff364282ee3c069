import random

import numpy as np
import xxhash

from cardflow.llm import simhash_dups
from cardflow.llm.components import connected_components
from cardflow.llm.simhash_dups import drop_near_duplicates, gray_rank, near_duplicates, near_links, text_fingerprint


def groups(pairs, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_codes(rng, n):
    """Random codes, some with copies that have a few bits changed."""
    codes = {rng.getrandbits(64) for _ in range(n)}
    for c in list(codes)[: n // 2]:
        for _ in range(3):
            for _ in range(rng.randrange(5)):
                c ^= 1 << rng.randrange(64)
            codes.add(c)
    return sorted(codes)


def check_links(spark, codes):
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = near_links(spark.createDataFrame([(signed(c),) for c in codes] + [(None,)], "fingerprint long"))
    got = groups([(r.a % 2**64, r.b % 2**64) for r in links.collect()], codes)
    want = [(a, b) for i, a in enumerate(codes) for b in codes[:i] if (a ^ b).bit_count() <= 3]
    assert got == groups(want, codes)


def test_index_finds_all_near_codes(spark):
    check_links(spark, near_codes(random.Random(1), 300))


def test_large_buckets_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash_dups, "BUCKET_ROWS", 20)
    rng = random.Random(2)
    codes = sorted({rng.getrandbits(20) for _ in range(200)})
    check_links(spark, codes)


def test_gray_rank_orders_codes_one_bit_apart():
    codes = np.arange(1 << 10, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


def test_fingerprint_counts_every_shingle():
    words = "B a c\x0bB a c é A".replace("\x0b", "\t\x0b").split()
    shingles = [" ".join(w.lower() for w in words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint("B a c\t\x0bB a c é A") == want
    assert text_fingerprint("One  two\n") == xxhash.xxh64_intdigest("one two", 42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in pairs] + [(0, 0), (5, 6), (None, 7)]
    rng.shuffle(pairs)
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    real = [p for p in pairs if None not in p]
    assert dict(got.collect()) == groups(real, {n for p in real for n in p})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark, documents):
    rng = random.Random(4)
    long = [rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(3000)]
    near = [*long[:-1], "changed"]
    rows = [(9, " ".join(long)), (4, "  ".join(near)), (7, " ".join(long).upper()), (2, None), (3, ""), (5, "other text here now"), (5, "other text here now"), (None, "alone")]
    docs = documents(rows).withColumnRenamed("n_chars", "component_id")
    found = near_duplicates(docs)
    assert sorted((r.doc_id or -1, r.component_id) for r in found.collect() if r.doc_id) == [(2, 2), (3, 2), (4, 4), (5, 5), (5, 5), (7, 4), (9, 4)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 2, 4, 5]
    assert near_duplicates(documents([])).count() == drop_near_duplicates(documents([])).count() == 0


def test_each_group_keeps_one_row_when_ids_repeat(documents):
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(3000)) for _ in range(4))
    near = f"{c} changed"
    rows = [(5, a), (7, a), (3, b), (5, b), (11, c), (11, near), (11, c), (12, near), (11, d), (13, d)]
    kept = sorted((r.doc_id, r.text) for r in drop_near_duplicates(documents(rows)).collect())
    assert [i for i, _ in kept] == [3, 5, 11, 11]
    assert (3, b) in kept and (5, a) in kept and (11, d) in kept and ((11, c) in kept) != ((11, near) in kept)
