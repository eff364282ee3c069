import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm.mixing import document_rates, mix_documents, repeat_documents, size_class, source_targets


def filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 100, "é": 3, None: 50}, {"a": 5}, {"a": 0, "b": 7}, {"z": 1, "A": 1, "m": 900, "n": 40}])
def test_targets_reshare_what_is_above_the_limit(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(filled(sizes))


@pytest.mark.parametrize("ratio", [0.01, 0.4, 1, 2.2, 2.99, 3])
def test_rates_reach_the_words_wanted_without_preferring_a_length(ratio):
    rng = np.random.default_rng(6)
    size, docs = np.arange(1, 2000, 7), rng.integers(1, 50, 286)
    rate = document_rates(size, docs, ratio * float(size @ docs), 3)
    assert rate @ (size * docs) == pytest.approx(ratio * (size @ docs), rel=1e-4)
    assert rate.max() <= 3 and np.ptp(rate) < 0.01


def test_mix_meets_targets_and_repeats(spark, documents):
    rng = np.random.default_rng(7)
    rows = [(int(i), "w " * int(rng.integers(1, 200)), None, str(rng.choice(["big", "big", "big", "b", "c", "d"]))) for i in range(900)]
    rows += [(1000, None, None, "b"), (1001, " \n", None, None), (1002, "only one", None, None), (1002, "only one", None, None), (None, "w " * 20000, None, "big")]
    docs = documents(rows).withColumnRenamed("n_chars", "size").withColumnRenamed("lang", "copies")
    mixed = [(r.document.doc_id, r.document.source, r["size"], r.target, r.copies) for r in mix_documents(docs).collect()]
    assert len(mixed) == len(rows)
    assert all(0 <= c <= 3 for *_, c in mixed)
    for source in ("big", "b", "c", "d", None):
        own = [r for r in mixed if r[1] == source]
        assert sum(r[2] * r[4] for r in own) == pytest.approx(own[0][3], abs=4)
    again = [(r.document.doc_id, r.document.source, r["size"], r.target, r.copies) for r in mix_documents(docs.repartition(7)).collect()]
    key = lambda r: (r[0] or -1, r[2], r[4])
    assert sorted(again, key=key) == sorted(mixed, key=key)
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r[4] for r in mixed)
    assert repeat_documents(documents([])).count() == 0


def test_sizes_fall_into_few_classes(spark):
    sizes = [0, 1, 127, 128, 129, 255, 256, 259, 2**31 - 1]
    table = spark.createDataFrame([(s,) for s in sizes], "size long")
    assert [r[0] for r in table.select(size_class(F.col("size"))).collect()] == [0, 1, 127, 128, 128, 254, 256, 256, 127 << 24]


def test_documents_of_one_size_meet_their_target(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('w ', 9) as text", "if(id % 5 < 3, 'a', 'b') as source")
    mixed = mix_documents(docs).groupBy("document.source").agg(F.sum(F.expr("size * copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(mixed) == 2 and all(r.taken == pytest.approx(r.target, rel=0.005) for r in mixed)


@pytest.mark.parametrize("wanted, taken", [(3000, 3000), (2000, 2000), (5500, 3000), (9500, 9500)])
def test_short_documents_make_up_for_a_dominant_one(documents, wanted, taken):
    rows = [(0, "w " * 9000, None, "a"), *((i, "w " * 100, None, "a") for i in range(1, 11)), *((i, "w " * 100, None, "b") for i in range(11, 111))]
    mixed = mix_documents(documents(rows), weights=(wanted, 20_000 - wanted)).groupBy("source_size", "target").agg(F.sum(F.expr("size * copies")).alias("taken"))
    assert {round(r.target): r.taken for r in mixed.collect()} == {wanted: taken, 20_000 - wanted: 20_000 - wanted}
