import random
from collections import defaultdict

import pytest

from cardflow.llm.sharding import FreeSpace, assign_shards, pack


def test_free_space_gives_the_tightest_bin():
    rng, bins, space = random.Random(8), [], FreeSpace()
    for i in range(500):
        if rng.random() < 0.6:
            bins.append((rng.randrange(100), i))
            space.put(*bins[-1])
        else:
            need = rng.randrange(110)
            want = min((b for b in bins if b[0] >= need), default=None)
            assert space.take(need) == want
            if want:
                bins.remove(want)


def test_packs_best_fit_decreasing():
    rng = random.Random(9)
    sizes = [rng.randrange(1, 100) for _ in range(300)]
    bins, want = [], {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fitting = [(free, b) for b, free in enumerate(bins) if free >= sizes[i]]
        b = min(fitting)[1] if fitting else len(bins)
        bins += [120] * (b == len(bins))
        bins[b] -= sizes[i]
        want[i] = b
    assert pack(sizes, 120) == [want[i] for i in range(300)]
    assert pack([], 10) == []


@pytest.mark.parametrize("parts", [2, 5])
def test_near_equal_shards_keep_equal_texts_together(spark, documents, parts):
    rng = random.Random(10)
    rows = [(i, "x" * rng.randrange(900) + str(i)) for i in range(2000)] + [(3000 + i, "copy") for i in range(60)]
    rows += [(None, None), (5000, None), (5000, ""), (5000, ""), (5001, "é" * 2000)]
    docs = documents(rows, parts).withColumnRenamed("lang", "shard").withColumnRenamed("source", "size")
    got = [(r.document.doc_id, r.document.text, r["size"], r.shard, r.slot) for r in assign_shards(docs, 7).collect()]
    assert sorted((r[0] or -1, r[1] or "") for r in got) == sorted((d or -1, t or "") for d, t in rows)
    assert all(size == len((text or "").encode()) + 16 for _, text, size, *_ in got)
    load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for _, text, size, shard, slot in got:
        load[shard] += size
        slots[shard].append(slot)
        homes[text].add(shard)
    assert set(load) == set(range(7)) and max(load.values()) - min(load.values()) < 0.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_divided(spark, documents):
    docs = documents([(i, "the same text") for i in range(3000)])
    load = {r.shard: r["count"] for r in assign_shards(docs, 4).groupBy("shard").count().collect()}
    assert len(load) == 4 and min(load.values()) > 600


def test_capacity_bounds_shards(spark, documents):
    docs = documents([(i, "y" * (i % 50)) for i in range(500)])
    load = [r[1] for r in assign_shards(docs, None, 2000).groupBy("shard").sum("size").collect()]
    assert max(load) <= 2000 * 1.05 and len(load) <= sum(load) / 2000 + 2
    assert assign_shards(documents([]), 4).count() == 0
