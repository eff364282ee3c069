import random

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm.quality import features, learn_quality, score_quality, text_features


def write(rng, good):
    words = ["".join(rng.choice("abcdeioutrns") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(20, 200))]
    if good:
        return " ".join(w.title() if rng.random() < 0.1 else w for w in words) + "."
    return rng.choice([lambda: " | ".join(words), lambda: "!! ".join(words).upper(), lambda: " ".join(w for w in words[:9] for _ in range(20))])()


def test_learns_without_bad_labels(spark, documents):
    rng = random.Random(15)
    rows = [(i, write(rng, i % 4 > 0), None, "good" if i % 4 and i % 3 == 0 else None) for i in range(1600)] + [(2000, None), (2001, ""), (2002, "x" * 300000)]
    docs = documents(rows).withColumnRenamed("lang", "score").withColumnRenamed("n_chars", "x")
    got = {r.doc_id: r.score for r in score_quality(docs, F.col("source") == "good").collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(1600) if i % 3])
    assert right > 0.97


def test_estimates_the_share_of_good_text(spark, documents):
    rng = random.Random(16)
    rows = [(i, write(rng, i % 2)) for i in range(2000)]
    table = documents(rows).select(features(F.col("text")).alias("x"), F.expr("doc_id % 2 = 1 and doc_id % 5 < 3").alias("trusted"))
    assert 0.4 < learn_quality(table).prior < 0.65


def test_without_trusted_text(spark, documents):
    assert [r.score for r in score_quality(documents([(1, "a"), (2, None)]), F.lit(False)).collect()] == [0.5, 0.5]
    assert score_quality(documents([]), F.lit(True)).count() == 0
    assert len(text_features("a b")) == len(text_features(None))
