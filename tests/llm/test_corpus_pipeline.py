"""All stages in a row over a small corpus made up for the tests."""

import random

import pytest

import corpus_pipeline

INSULT = "grubnard"  # made-up insult
ODD_COLUMNS = ["'x' as component_id", "1 as size", "'y' as shard", "2 as slot", "'z' as positions", "3 as toxic", "4 as copies", "'d' as document", "5 as count"]


def prose(rng, n=120):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture
def corpus(spark, scratch_dir):
    """Folder of tables: 0-299 clean, 300-339 toxic, 400-459 copies of 0, 460 nearly so, 500-502 benchmark passages, 600 on odd rows."""
    rng = random.Random(21)
    clean = [(i, prose(rng)) for i in range(300)]
    toxic = [(300 + i, f"{prose(rng, 20)} {INSULT} {prose(rng, 5)} {INSULT}s {prose(rng, 20)}") for i in range(40)]
    copies = [(400 + i, clean[0][1]) for i in range(60)]
    passage = prose(rng, 60)
    leaked = [(500 + i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for i in range(3)]
    odd = [(600, None), (601, ""), (602, " \n"), (603, prose(rng, 60_000)), (604, "one"), (None, prose(rng)), (1, clean[1][1])]
    rows = clean + toxic + copies + leaked + odd
    docs = spark.createDataFrame([(i, t, None, rng.choice(["web", "web", "book", None])) for i, t in rows], "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", *ODD_COLUMNS).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(300 <= i < 340)) for i, _ in rows if i is not None and i < 500] + [(600, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").distinct().write.parquet(f"{scratch_dir}/labels.parquet")
    benchmark = [("q1", passage), ("q2", None), (None, ""), ("q3", prose(rng, 30))]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_removes_its_own_kind(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, corpus)
        out.write.parquet(f"{corpus}/{name}")
        docs = spark.read.parquet(f"{corpus}/{name}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "sharding":
            assert docs.columns == columns
    clean = {*range(300), 600, 601, 602, 603, 604, None}
    assert set(ids["toxicity"]) == clean | {*range(400, 460), *range(500, 503)}
    # Texts without words are copies of each other.
    assert sorted(ids["near_duplicates"], key=str) == sorted(clean - {601, 602} | {*range(500, 503)}, key=str)
    assert set(ids["decontamination"]) == clean - {601, 602}
    assert set(ids["mixing"]) <= clean and len(ids["sharding"]) == len(ids["mixing"])
    slots = docs.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in slots)


def test_empty_tables(spark, corpus, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
