"""Plan shape: no Python evaluation, filters pushed to the Parquet scan, one shuffle per report."""

import re

import pytest

from cardflow import jobs
from cardflow.operators.restate import label_stores
from cardflow.plans.compact import distinct_transactions
from cardflow.sources.tables import read_table
from cardflow.streaming.csv_ingest import captured_topic_sink, parquet_batch_sink, read_batches

from .conftest import table_dir

D = table_dir("sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_push_the_date_filter(spark):
    for job in (jobs.report_merchant, jobs.report_hour, jobs.report_day_of_week, jobs.rolling_count_7d):
        plan = _plan(job(spark, D))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PushedFilters: [IsNotNull(is_fraud), IsNotNull(transaction_date), EqualTo(is_fraud,No)" in plan


def test_merchant_report_shuffles_once_on_its_key(spark):
    plan = _plan(jobs.report_merchant(spark, D))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(merchant_name" in plan
    assert "partial_count" in plan


def test_windows_are_partitioned(spark):
    for job in (jobs.user_risk_metrics, jobs.rolling_count_7d, jobs.late_arrivals):
        plan = _plan(job(spark, D))
        partition_specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert partition_specs, job.__name__
        assert all(spec.strip() for spec in partition_specs), job.__name__


@pytest.mark.parametrize("sink", [parquet_batch_sink, captured_topic_sink])
def test_rows_of_one_micro_batch_are_not_gathered(spark, scratch_dir, sink):
    sink(scratch_dir)(jobs.typed_raw_rows(spark, D).limit(5), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batches were large
    try:
        plan = _plan(read_batches(spark, scratch_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_transactions_are_shuffled_before_copies_are_counted(spark):
    stores = label_stores(read_table(spark, D, "txn_store"), read_table(spark, D, "fraud_store"))
    plan = _plan(distinct_transactions(stores))
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange") :]
