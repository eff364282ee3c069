"""Published tables, views and CSV files; store export, summaries, backfill and restatement."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import rates, restate
from cardflow.plans import publish
from cardflow.schema import DATABASE, REPORT_VIEWS, STORE_COLUMNS, STORE_SCHEMA
from cardflow.sinks import csv_reader
from cardflow.sources.tables import read_latest_run, read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows

D = table_dir("sf0.001")


def test_publish_writes_tables_views_and_csv(spark, scratch_dir):
    published = {r[0]: (r[1], r[2]) for r in rows(jobs.publish_daily_reports(spark, D, out_dir=scratch_dir))}
    assert set(published) == set(REPORT_VIEWS)
    for table, (view, count) in published.items():
        assert view == REPORT_VIEWS[table]
        assert spark.table(f"{DATABASE}.{table}").count() == count
        assert_same_rows(rows(spark.table(f"{DATABASE}.{view}")), rows(spark.table(f"{DATABASE}.{table}")))
    merchant = jobs.report_merchant(spark, D)
    assert_same_rows(rows(spark.table(f"{DATABASE}.df_merchant")), rows(merchant))
    for table, key in publish.CSV_REPORT_KEYS.items():
        files = glob.glob(f"{scratch_dir}/csv/run=*/{table}/part-*.csv")
        assert len(files) == 1
        back = csv_reader(spark.read, spark.table(f"{DATABASE}.{table}").schema).csv(files[0])
        keys = [r[0] for r in back.select(key).collect()]
        assert keys == sorted(keys, key=lambda k: (k is not None, k))
        assert_same_rows(rows(back), rows(spark.table(f"{DATABASE}.{table}")))


def test_publish_rerun_gives_the_same_tables(spark, scratch_dir):
    jobs.publish_daily_reports(spark, D, out_dir=scratch_dir)
    first = rows(spark.table(f"{DATABASE}.df_city"))
    jobs.publish_daily_reports(spark, D, out_dir=scratch_dir)
    assert_same_rows(rows(spark.table(f"{DATABASE}.df_city")), first, rel=0.0)
    assert_same_rows(rows(spark.table(f"{DATABASE}.v_city")), first, rel=0.0)
    # Each run wrote its own folder; the first run's files are still there.
    assert len(glob.glob(f"{scratch_dir}/analytics/df_city/run=*/part-*.parquet")) >= 2


def test_empty_range_publishes_nothing(spark, scratch_dir):
    out = jobs.publish_single_day_reports(spark, D, day=dt.date(1999, 1, 1), out_dir=scratch_dir)
    assert out.count() == 0
    assert not glob.glob(f"{scratch_dir}/analytics/*")


def test_summary_folders_read_back(spark, scratch_dir):
    written = dict(rows(jobs.report_summary_csv_export(spark, D, out_dir=scratch_dir)))
    assert set(written) == {
        "df_user_summary", "df_hour_summary", "df_merchant_summary", "df_city_summary",
        "df_state_summary", "df_dayOfWeek_summary",
    }
    merchant = jobs.report_merchant(spark, D)
    (folder,) = glob.glob(f"{scratch_dir}/run=*/df_merchant_summary")
    back = csv_reader(spark.read, merchant.schema).csv(folder)
    assert_same_rows(rows(back), rows(merchant))
    assert written["df_merchant_summary"] == merchant.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_export_round_trips(spark, scratch_dir, folder):
    d = table_dir(folder)
    back = jobs.daily_store_export(spark, d, out_dir=scratch_dir)
    assert len(glob.glob(f"{scratch_dir}/powerbi_export/run=*/part-*.csv")) == 1
    assert back.schema == STORE_SCHEMA
    assert_same_rows(rows(back), rows(read_table(spark, d, "txn_store").select(*STORE_COLUMNS)), rel=0.0)


def test_backfill_rerun_replaces(spark, scratch_dir):
    first = jobs.csv_backfill_stores(spark, D, rate=25000.0, out_dir=scratch_dir)
    n = first.count()
    again = jobs.csv_backfill_stores(spark, D, rate=26000.0, out_dir=scratch_dir)
    assert again.count() == n
    latest = read_latest_run(spark, f"{scratch_dir}/backfill")
    assert_same_rows(rows(latest.select("store", *STORE_COLUMNS)), rows(again), rel=0.0)
    again = jobs.csv_backfill_stores(spark, D, rate=25000.0, out_dir=scratch_dir)
    raw = read_table(spark, D, "raw_card_txn")
    assert n == raw.where(F.col("is_fraud").isin("No", "Yes")).count()
    assert again.where("amount_vnd IS NOT NULL AND abs(amount_vnd - amount * 25000.0) > 1e-6").count() == 0
    assert {r[0] for r in again.select("store").distinct().collect()} == {"data", "fraud"}


def test_restate_uses_one_rate(spark):
    snapshots = read_table(spark, D, "rate_snapshots")
    rate = rates.rate_of(snapshots)
    latest = rates.latest_snapshot(snapshots).first()["snapshot_id"]
    assert rates.rate_of(snapshots, latest) == rate
    out = jobs.restate_amount_vnd(spark, D)
    store = read_table(spark, D, "txn_store")
    fraud = read_table(spark, D, "fraud_store")
    assert out.count() == store.count() + fraud.count()
    want = rows(restate.label_stores(store, fraud).withColumn("amount_vnd", F.col("amount") * rate))
    assert_same_rows(rows(out), want, rel=0.0)


def test_store_reads_sink_and_latest_backfill(spark, scratch_dir):
    from cardflow.sources.tables import read_store, read_store_with_backfill

    jobs.stream_route_stores(spark, D, out_dir=f"{scratch_dir}/stream")
    jobs.csv_backfill_stores(spark, D, rate=25000.0, out_dir=scratch_dir)
    latest = jobs.csv_backfill_stores(spark, D, rate=26000.0, out_dir=scratch_dir)
    combined = read_store_with_backfill(spark, f"{scratch_dir}/stream/data", f"{scratch_dir}/backfill", "data")
    sink_rows = read_store(spark, f"{scratch_dir}/stream/data").count()
    assert combined.count() == sink_rows + latest.where("store = 'data'").count()
    assert combined.columns == STORE_COLUMNS


def test_tasks_sort_a_bounded_part_of_a_raw_file(spark, scratch_dir):
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for size in sizes:
        spark.conf.set(size, "10k")
    try:
        jobs.csv_backfill_stores(spark, D, rate=25000.0, out_dir=f"{scratch_dir}/stores")
        jobs.raw_quarantine(spark, D, out_dir=f"{scratch_dir}/checked")
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert len(glob.glob(f"{scratch_dir}/stores/backfill/run=*/store=data/part-*")) > 1
    assert len(glob.glob(f"{scratch_dir}/checked/run=*/rows=clean/part-*")) > 1
