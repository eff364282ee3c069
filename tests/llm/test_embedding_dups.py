import numpy as np
import pytest

from cardflow.llm import embedding_dups
from cardflow.llm.embedding_dups import near_duplicate_vectors


def by_hand(rows, least=0.95):
    """Links of all pairs, and the smallest id reachable from each vector."""
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(usable)
    near = {i: {j for j in ids if i != j and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= least * np.linalg.norm(usable[i]) * np.linalg.norm(usable[j])} for i in ids}
    root = {}
    for i in ids:
        stack = [i]
        while stack:
            n = stack.pop()
            if n not in root:
                root[n] = i
                stack += near[n]
    return {i: (len(near.get(i, ())), root.get(i, i), root.get(i, i) == i) for i, _ in rows if i is not None}


@pytest.mark.parametrize("block", [40, 8192])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dups, "BLOCK_ROWS", block)
    monkeypatch.setattr(embedding_dups, "TILE_ROWS", 32)
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(40, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0, 0.1, 0.2, 0.25, 0.3)] + [centres[0]] * 20
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    flat = [(1000 + i, [1.0, 0.0, float(i)]) for i in range(60)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [None, *[1.0] * 23]), (2004, [float("nan")] * 24), (2005, [float("inf")] * 24), (None, rows[0][1]), (2006, [1e30] * 24), (2007, [1e-30] * 24)]
    rows += flat + odd
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, component_id string")
    got = near_duplicate_vectors(table.repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == by_hand(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
