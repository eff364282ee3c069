"""Merchant directory, compacted stores, arrival figures and fraud scores on small made-up rows."""

import datetime as dt
import random

from pyspark.ml.classification import LogisticRegression

from cardflow import jobs
from cardflow.operators.directory import merchant_directory
from cardflow.operators.fraud_risk import score_fraud_risk
from cardflow.plans.compact import distinct_transactions, write_compacted
from cardflow.schema import MESSAGE_SCHEMA, RAW_SCHEMA, STORE_COLUMNS
from cardflow.session import run_id
from cardflow.sources.tables import finished_runs, read_latest_run
from cardflow.streaming.monitor import start_arrival_monitor

from .conftest import table_dir
from .helpers import assert_same_rows, rows


def test_directory_by_hand(spark):
    def row(merchant, city, state, zip_code, mcc):
        return {"merchant_name": merchant, "merchant_city": city, "merchant_state": state, "zip": zip_code, "mcc": mcc}

    table = [row("1", "Orléans", "FR", None, "10"), row("1", "Orléans ", "FR", "", "9"), row("1", "ORLÉANS", "FR", None, None)]
    table += [row("1", "Paris", "FR", None, ""), row("1", "Paris", "FR", None, None)]
    table += [row("2", " ", None, None, None), row("2", "a", None, None, None)]
    table += [row("", "a", None, None, "1"), row(None, "a", None, None, "1")]
    found = merchant_directory(spark.createDataFrame(table, RAW_SCHEMA).repartition(3))
    assert_same_rows(rows(found), [("1", "Orléans", "FR", None, "10", 5), ("2", "a", None, None, None, 2)])


def test_compacting_again_changes_nothing(spark, scratch_dir):
    first = jobs.compact_stores(spark, table_dir("odd"), scratch_dir)
    columns = ["store", *STORE_COLUMNS]
    write_compacted(distinct_transactions(first), f"{scratch_dir}/again/{run_id()}")
    again = read_latest_run(spark, f"{scratch_dir}/again")
    assert_same_rows(rows(again.select(*columns, "copies")), rows(first.select(*columns, "copies")))


def test_unfinished_runs_are_passed_over(spark, scratch_dir):
    for n in (1, 2):
        spark.range(n).write.parquet(f"{scratch_dir}/{run_id()}")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(3).write.parquet(f"{scratch_dir}/{run_id()}")  # stands for a run that broke off
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert len(finished_runs(spark, scratch_dir)) == 2
    assert read_latest_run(spark, scratch_dir).count() == 2


def test_arrivals_go_on_after_a_restart(spark, scratch_dir):
    schema = "timestamp timestamp_ntz, value string"
    messages = ['{"is_fraud": "No", "amount": 2.5}', '{"is_fraud": "No", "amount": 1.0, "errors": "Bad PIN"}', '{"is_fraud": "Yes"}', "no JSON"]
    for wave in range(2):
        arrived = [(dt.datetime(2026, 10, 1, 7 + wave * (i % 2), 59), m) for i, m in enumerate(messages)]
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(f"{scratch_dir}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/topic")
        start_arrival_monitor(stream, 10.0, f"{scratch_dir}/hours", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    day = dt.date(2026, 10, 1)
    assert_same_rows(rows(read_latest_run(spark, f"{scratch_dir}/hours")), [(day, 7, 6, 2, 2, 50.0, 50.0), (day, 8, 2, 0, 0, 0.0, 0.0)])


def test_each_part_of_the_hourly_figures_has_its_own_task(spark, scratch_dir):
    schema = "timestamp timestamp_ntz, value string"
    spark.createDataFrame([(dt.datetime(2026, 10, 1), "{}")], schema).coalesce(1).write.parquet(f"{scratch_dir}/topic")
    stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/topic")
    query = start_arrival_monitor(stream, 10.0, f"{scratch_dir}/hours", f"{scratch_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_scores_rank_later_fraud_and_ignore_its_labels(spark):
    rng = random.Random(5)

    def row(year, label):
        risky = rng.random() < (0.7 if label == "Yes" else 0.2)
        values = {"user": str(rng.randrange(50)), "year": year, "month": 1 + rng.randrange(6), "day": 1 + rng.randrange(28), "is_fraud": label}
        return values | {"mcc": "1" if risky else "2", "amount": rng.choice([None, 5.0, -3.0]), "merchant_name": rng.choice([None, "7"])}

    table = [row(2003, "Yes" if i % 5 == 0 else "No") for i in range(1500)] + [row(2004, "Yes" if i % 2 else "No") for i in range(300)]
    table += [row(2004, None), row(2003, "yes"), row(2004, "No") | {"month": 13}]
    typed = spark.createDataFrame(table, MESSAGE_SCHEMA)
    cut = dt.date(2004, 1, 1)
    scored = score_fraud_risk(typed, cut).collect()
    assert len(scored) == 301 and all(0 <= r.fraud_score <= 1 for r in scored)
    good, bad = ([r.fraud_score for r in scored if r.is_fraud == x] for x in ("No", "Yes"))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(good) / len(bad) > 0.65
    unlabelled = spark.createDataFrame([r | ({"is_fraud": "No"} if r["year"] == 2004 else {}) for r in table], MESSAGE_SCHEMA)
    assert sorted(r.fraud_score for r in score_fraud_risk(unlabelled, cut).collect()) == sorted(r.fraud_score for r in scored)
    assert {r.fraud_score for r in score_fraud_risk(typed, dt.date(2000, 1, 1)).collect()} == {0.5}


def test_more_users_do_not_widen_what_is_fitted(spark, monkeypatch):
    widths, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, data: widths.append(data.first().features.size) or fit(self, data))
    for users in (5, 500):
        table = [{"user": str(i % users), "year": 2003 + i // 900, "month": 1, "day": 1, "is_fraud": "No" if i % 7 else "Yes"} for i in range(1000)]
        assert score_fraud_risk(spark.createDataFrame(table, MESSAGE_SCHEMA), dt.date(2004, 1, 1)).count() == 100
    assert len(set(widths)) == 1


def test_scores_after_counted_writes(spark, scratch_dir):
    jobs.publish_daily_reports(spark, table_dir("sf0.001"), out_dir=scratch_dir)
    assert jobs.score_fraud_risk(spark, table_dir("sf0.001")).where("fraud_score is null").isEmpty()
