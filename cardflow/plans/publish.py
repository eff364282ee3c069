"""The daily report job: six reports published as catalog tables, views and CSV files.

Each report is written once, as an external Parquet table under the analytics
folder; its view selects all of it, and its CSV copy is made from the written
table, so the three always agree. Row counts are collected while writing.

Every run writes to new folders named after the run. Publishing a table again
points it at the new run's folder; earlier runs' files are left in place for
the retention policy of the folder, never deleted here.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardflow.operators import combined
from cardflow.operators.populations import DateRange, has_rows
from cardflow.schema import BIG_AMOUNT_VND, DASHBOARD_VIEWS, DATABASE, REPORT_VIEWS, SUMMARY_FOLDERS
from cardflow.session import run_id
from cardflow.sinks import counted, csv_writer, observed_count

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("view_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("folder_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
# Reports also written as one CSV file each, with the key they are sorted by.
CSV_REPORT_KEYS = {
    "df_user": "user",
    "df_hour": "hour",
    "df_merchant": "merchant_name",
    "df_city": "merchant_city",
    "df_state": "merchant_state",
}


def build_reports(
    store: DataFrame,
    fraud_store: DataFrame,
    rng: DateRange,
    threshold: float | None = BIG_AMOUNT_VND,
) -> dict[str, DataFrame]:
    """The six reports for a date range, by table name, from one scan of the stores."""
    return combined.all_reports(store, fraud_store, rng, threshold)


def publish_reports(
    spark: SparkSession,
    store: DataFrame,
    fraud_store: DataFrame,
    rng: DateRange,
    analytics_path: str,
    csv_path: str,
    database: str = DATABASE,
) -> DataFrame:
    """Publish the six reports for ``rng``; one row per table (table, view, row count).

    Nothing is published, and no row returned, when neither store has a row in
    the range. Any failure to write propagates and fails the run.
    """
    if not has_rows(store, fraud_store, rng):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return publish_built(spark, build_reports(store, fraud_store, rng), analytics_path, csv_path, database)


def publish_built(
    spark: SparkSession,
    built: dict[str, DataFrame],
    analytics_path: str,
    csv_path: str,
    database: str = DATABASE,
) -> DataFrame:
    """Publish computed reports, given by table name; one row per table (table, view, row count)."""
    analytics_path = analytics_path.rstrip("/")
    run = run_id()
    location = f"{analytics_path}/{database}.db".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def publish_one(table: str, report: DataFrame) -> tuple[str, str, int]:
        full = f"{database}.{table}"
        if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "MANAGED":
            raise ValueError(f"{full} is a managed table; replacing it would delete its data")
        observed, obs = counted(report, table)
        # The table is external and this run's data goes to a new folder, so
        # replacing the table's definition deletes no files.
        (
            observed.write.mode("overwrite")
            .format("parquet")
            .option("path", f"{analytics_path}/{table}/{run}")
            .saveAsTable(full)
        )
        view = (REPORT_VIEWS | DASHBOARD_VIEWS)[table]
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT * FROM {full}")
        if table in CSV_REPORT_KEYS:
            csv_folder = f"{csv_path.rstrip('/')}/{run}/{table}"
            export_sorted_csv(spark.table(full), CSV_REPORT_KEYS[table], csv_folder)
        return table, view, observed_count(obs)

    published = run_concurrently(publish_one, built)
    return spark.createDataFrame(published, PUBLISHED_SCHEMA)


def run_concurrently(work, reports_by_table: dict[str, DataFrame]) -> list:
    """Run ``work(table, report)`` for every report at once, as concurrent Spark jobs.

    The reports are independent and small, so submitting them together keeps the
    cluster busy instead of waiting on one short job at a time. The first
    failure is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(reports_by_table)) as pool:
        futures = [pool.submit(work, t, r) for t, r in reports_by_table.items()]
        return [f.result() for f in futures]


def export_sorted_csv(report: DataFrame, key: str, path: str) -> None:
    """Write the report to the new folder ``path`` as CSV with header, sorted by key.

    The rows are range-partitioned: the part files, read in name order, give the
    whole report in order. A small report ends up in one file.
    """
    csv_writer(report.orderBy(key)).mode("errorifexists").csv(path)


def export_summaries(
    spark: SparkSession,
    store: DataFrame,
    fraud_store: DataFrame,
    rng: DateRange,
    base_path: str,
) -> DataFrame:
    """Write each report as a CSV folder with header (``<table>_summary``), in parallel.

    The folders of one run sit together under a new run folder of ``base_path``,
    so a rerun's folders replace the earlier ones as the latest run. Returns one
    row per folder with the number of data rows written.
    """
    run = run_id()

    def write_one(table: str, report: DataFrame) -> tuple[str, int]:
        folder = SUMMARY_FOLDERS[table]
        observed, obs = counted(report, folder)
        csv_writer(observed).mode("errorifexists").csv(f"{base_path.rstrip('/')}/{run}/{folder}")
        return folder, observed_count(obs)

    written = run_concurrently(write_one, build_reports(store, fraud_store, rng))
    return spark.createDataFrame(written, SUMMARY_SCHEMA)
