"""The command line runs the daily publishing job."""

import glob

from cardflow.__main__ import main
from cardflow.schema import DATABASE

from .conftest import table_dir


def test_cli_publish(spark, scratch_dir, capsys):
    main(["publish", "--tables", table_dir("sf0.001"), "--out", scratch_dir, "--date", "2003-06-30"])
    assert "df_merchant" in capsys.readouterr().out
    assert spark.table(f"{DATABASE}.v_state").count() > 0
    assert len(glob.glob(f"{scratch_dir}/csv/run=*/df_hour/part-*.csv")) == 1


def test_cli_export_store(spark, scratch_dir):
    main(["export-store", "--tables", table_dir("sf0.001"), "--out", scratch_dir])
    assert len(glob.glob(f"{scratch_dir}/powerbi_export/run=*/part-*.csv")) == 1


def test_cli_summaries(spark, scratch_dir):
    main(["summaries", "--tables", table_dir("sf0.001"), "--out", scratch_dir, "--date", "2003-12-31"])
    assert len(glob.glob(f"{scratch_dir}/run=*/df_dayOfWeek_summary/part-*.csv")) >= 1


def test_cli_backfill_from_csv(spark, scratch_dir):
    from pyspark.sql import functions as F

    from cardflow.schema import CSV_HEADER_TO_FIELD
    from cardflow.sinks import csv_writer
    from cardflow.sources.tables import read_latest_run, read_table

    raw = read_table(spark, table_dir("sf0.001"), "raw_card_txn")
    landed = raw.select(*[F.col(f).alias(h) for h, f in CSV_HEADER_TO_FIELD.items()])
    csv_writer(landed.coalesce(2)).csv(f"{scratch_dir}/csv")
    main(["backfill", "--csv", f"{scratch_dir}/csv", "--tables", table_dir("sf0.001"), "--out", scratch_dir, "--rate", "25000"])
    written = read_latest_run(spark, f"{scratch_dir}/backfill")
    assert written.count() == raw.where(F.col("is_fraud").isin("No", "Yes")).count()
