"""Incremental reports against the reports over the whole stores."""

from cardflow import jobs
from cardflow import reference_sql as ref
from cardflow.plans import incremental
from cardflow.schema import RANGE_START
from cardflow.sources.tables import read_table

from .conftest import duck_for, table_dir
from .helpers import assert_same_rows, rows


def test_late_rows_stopped_runs_and_merged_counts(spark, scratch_dir, monkeypatch):
    folder, end = table_dir("odd"), jobs.DEFAULT_RUN_DATE
    want = duck_for(folder).execute(ref.all_reports_sql(RANGE_START, end)).fetchall()
    store, fraud = read_table(spark, folder, "txn_store"), read_table(spark, folder, "fraud_store")
    data_path, fraud_path, out = f"{scratch_dir}/data", f"{scratch_dir}/fraud", f"{scratch_dir}/out"

    def arrive(condition):
        store.where(condition).write.mode("append").parquet(data_path)
        fraud.where(condition).write.mode("append").parquet(fraud_path)
        incremental.update_counts(spark, data_path, fraud_path, out)

    root = f"{out}/counts"
    arrive("month in (3, 4)")
    arrive("day <= 9 and (month is null or month not in (3, 4))")  # rows dated before and after the first ones
    assert sorted(incremental._counted(spark, root)[1]) == [0, 1]
    # A run that stopped before noting its batch has written counts that the next one writes again.
    again = incremental._counted(spark, root)[1][1]
    spark.read.parquet(again).write.parquet(f"{root}/batch=1/{incremental.run_id()}")
    before = rows(incremental.merge_counts(incremental.read_counts(spark, root)))

    monkeypatch.setattr(incremental, "MOST_BATCHES", 1)
    incremental.update_counts(spark, data_path, fraud_path, out)  # nothing new: only merges what is there
    merged, batches = incremental._counted(spark, root)
    assert merged and not batches
    assert_same_rows(rows(incremental.read_counts(spark, root)), before)

    monkeypatch.undo()
    arrive("not coalesce(month in (3, 4) or day <= 9, false)")
    assert len(incremental._counted(spark, root)[1]) == 1
    assert_same_rows(rows(jobs.update_reports(spark, data_path, fraud_path, out)), want)
    early = duck_for(folder).execute(ref.all_reports_sql(RANGE_START, "2003-05-31")).fetchall()
    assert_same_rows(rows(jobs.update_reports(spark, data_path, fraud_path, out, "2003-05-31")), early)
