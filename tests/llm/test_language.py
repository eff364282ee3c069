"""The two languages here are made up for the tests."""

import random

from pyspark.sql import functions as F

from cardflow.llm.language import learn_languages, predict_language


def say(rng, language, n=30):
    parts = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["ver", "ung", "sch", "lo"]}[language]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_predicts_unseen_texts_and_words(spark, documents):
    rng = random.Random(14)
    rows = [(i, say(rng, x), x) for i in range(60) for x in ("aa", "bb")] + [(1, None, "aa"), (2, "ka", None), (3, "", "bb")]
    model = learn_languages(documents(rows))
    assert model.languages == ("aa", "bb")
    fresh = [(i, say(rng, x, n), x) for i, (x, n) in enumerate([("aa", 1), ("bb", 20), ("aa", 5000), ("bb", 3)])]
    fresh += [(10, "schungverungverschungver!", "bb"), (11, "KAMIKAMITERKAMIKAMI", "aa"), (12, None, "und"), (13, "", "und"), (14, "12 ² !", "und")]
    docs = documents(fresh).withColumnRenamed("source", "score")
    got = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(F.col("text"), model).alias("p")).collect()}
    assert {i: p.lang_pred for i, p in got.items()} == {i: x for i, _, x in fresh}
    assert all(0 <= p.score <= 1 for p in got.values()) and got[12].score == 0


def test_nothing_learned(spark, documents):
    model = learn_languages(documents([]))
    assert [tuple(r.p) for r in documents([(1, "text")]).select(predict_language(F.col("text"), model).alias("p")).collect()] == [("und", 0.0)]
