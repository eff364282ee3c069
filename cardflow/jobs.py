"""Runnable jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``txn_store``, ``fraud_store``, ``raw_card_txn``, ``txn_messages``,
``rate_snapshots``), reads what it needs and returns the result as a
DataFrame. Parameters default to the values the daily job runs with; the run
date defaults to the last day of the stores' data so cumulative reports cover
all of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import (
    audits,
    card_history,
    cleaning,
    directory,
    fraud_risk,
    health,
    investigations,
    lateness,
    messages,
    populations,
    quantiles,
    rates,
    reports,
    restate,
    sketches,
    users,
)
from cardflow.operators.populations import DateRange
from cardflow.plans import backfill, compact, exports, incremental, publish
from cardflow.schema import DATABASE, REPORT_COLUMNS, STORE_COLUMNS, STORE_SCHEMA
from cardflow.session import job_folder, materialize, run_id
from cardflow.sinks import csv_reader
from cardflow.sources.tables import read_latest_run, read_store, read_table, table_path
from cardflow.sources.topic import captured_as_kafka
from cardflow.streaming import monitor, once, route
from cardflow.streaming.route import StoreLayout

# Run date of the cumulative reports: the last day covered by the stores.
DEFAULT_RUN_DATE = dt.date(2004, 6, 30)
# Day of the single-day reports.
DEFAULT_DAY = dt.date(2003, 3, 15)
# Quantile of successful VND amounts used as the data-driven large-payment threshold.
DEFAULT_QUANTILE = 0.95
# Relative rank error of the approximate quantile.
DEFAULT_RANK_ERROR = 0.001
# Merchants listed by the fraud-rate ranking.
DEFAULT_TOP_K = 20
# Transactions from this day on are scored for fraud; the model learns from earlier ones.
DEFAULT_CUT = dt.date(2003, 7, 1)


def _stores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "txn_store"), read_table(spark, folder, "fraud_store")


def report_input_check(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows the reports use for the run date, and whether the daily job publishes."""
    store, fraud = _stores(spark, folder)
    return populations.input_check(store, fraud, DateRange.cumulative(run_date))


def report_dimension(
    spark: SparkSession, folder: str, key: str, run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """One dimension report (hour, merchant_name, merchant_city or merchant_state)."""
    store, fraud = _stores(spark, folder)
    return reports.dimension_report(store, fraud, key, DateRange.cumulative(run_date))


def report_hour(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per hour of day: OK volume, fraud rate, large payments; cumulative to the run date."""
    return report_dimension(spark, folder, "hour", run_date)


def report_merchant(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per merchant: OK volume and VND value, fraud rate, large payments."""
    return report_dimension(spark, folder, "merchant_name", run_date)


def report_city(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per merchant city (exact text; same-named cities of different states merge)."""
    return report_dimension(spark, folder, "merchant_city", run_date)


def report_state(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per merchant state or country; rows without a state count nowhere."""
    return report_dimension(spark, folder, "merchant_state", run_date)


def report_day_of_week(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per weekday: OK volume and VND value; fraud is not considered."""
    store = read_table(spark, folder, "txn_store")
    return reports.day_of_week_report(store, DateRange.cumulative(run_date))


def single_day_report_merchant(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """The merchant report over one day instead of cumulatively."""
    store, fraud = _stores(spark, folder)
    return reports.dimension_report(store, fraud, "merchant_name", DateRange.single_day(day))


def top_fraud_rate_merchants(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The k merchants with the highest fraud rate, for investigators."""
    return reports.top_fraud_rate(report_merchant(spark, folder, run_date), k)


def user_risk_metrics(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per user: errored NF rows, FR rows and the peak 7-day activity."""
    store, fraud = _stores(spark, folder)
    return users.user_risk_metrics(store, fraud, DateRange.cumulative(run_date))


def user_metric_means(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Number of users and their mean error and fraud counts."""
    return users.user_metric_means(user_risk_metrics(spark, folder, run_date))


def report_user(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per user: peak 7-day activity, high-volume flag, errors and fraud above the mean.

    The per-user metrics are written once to the checkpoint folder; the means and
    the flags are then computed from that small table instead of the stores.
    """
    return users.user_report(materialize(user_risk_metrics(spark, folder, run_date)))


def single_day_report_user(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """The user report over one day; the means are taken over that day's users."""
    store, fraud = _stores(spark, folder)
    metrics = users.user_risk_metrics(store, fraud, DateRange.single_day(day))
    return users.user_report(materialize(metrics))


def fraud_only_users(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Users with fraud but no non-fraud rows in the range."""
    store, fraud = _stores(spark, folder)
    return users.fraud_only_users(store, fraud, DateRange.cumulative(run_date))


def rolling_count_7d(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per user and active day: NF rows with an amount in the 7 days ending that day."""
    store = read_table(spark, folder, "txn_store")
    return users.rolling_count_7d(store, DateRange.cumulative(run_date))


# --- raw rows, topic messages and rates -------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_card_txn")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Captured topic records."""
    return read_table(spark, folder, "txn_messages")


def typed_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction rows typed and cleaned into the 15-field record, one per raw row."""
    return cleaning.type_raw_rows(_raw(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed raw row as the JSON message the topic carries."""
    return messages.encode_messages(typed_raw_rows(spark, folder))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct raw amount text parses, and how many rows carry it."""
    return audits.amount_audit(read_table(spark, folder, "raw_card_txn"))


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per exact fraud-label text and the store each label reaches."""
    return audits.label_audit(read_table(spark, folder, "raw_card_txn"))


def raw_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write raw rows with an unusable amount, date or label to a quarantine table beside the clean ones.

    Returns the quarantined rows with their problems, read back from that table.
    """
    path = f"{out_dir or job_folder(spark, 'raw_quarantine')}/{run_id()}"
    judged = audits.with_problems(_raw(spark, folder)).withColumn("rows", F.when(F.size("problems") > 0, "quarantine").otherwise("clean"))
    # A write by partition sorts the rows of each task; rebalanced tasks hold a bounded number, raw files may hold many millions.
    judged.hint("rebalance", "user", "year").write.partitionBy("rows").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).where("rows = 'quarantine'").drop("rows")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured topic message decoded into the 15 fields."""
    return messages.decode_captured(_messages(spark, folder)).drop("decodable")


def unrouted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that reach neither store, and whether they were JSON objects at all."""
    return audits.unrouted_messages(messages.decode_captured(_messages(spark, folder)))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages delivered again at a later offset, with the first delivery's offset."""
    return audits.redelivered_messages(read_table(spark, folder, "txn_messages"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and arrival day: messages arriving behind the partition's watermark."""
    return lateness.late_arrivals(_messages(spark, folder))


def common_purchase_points(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Merchants at which cards shopped shortly before their first fraud, to find where card data was stolen."""
    return investigations.common_purchase_points(*_stores(spark, folder), days)


def card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of activity of each card, to see cards being drained within minutes."""
    return card_history.card_sessions(restate.label_stores(*_stores(spark, folder)))


def fraud_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each fraudulent transaction with the card's last good purchase before it, to spot impossible journeys."""
    return card_history.fraud_last_purchase(*_stores(spark, folder))


def card_testing(spark: SparkSession, folder: str) -> DataFrame:
    """Tiny payments followed within days by large ones at other merchants: cards that thieves tried out."""
    return card_history.card_testing(restate.label_stores(*_stores(spark, folder)))


def merchant_card_reach(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """About how many cards each merchant saw in the last week, month and year, from stored daily sketches."""
    path = f"{out_dir or job_folder(spark, 'merchant_card_reach')}/cards"
    sketches.store_daily_cards(read_table(spark, folder, "txn_store"), path)
    return sketches.merchant_card_reach(spark, path, run_date)


def frequent_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The merchants that dominate each state's card payments, with approximate counts."""
    return sketches.frequent_merchants(read_table(spark, folder, "txn_store"))


def store_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month, rows that are wrong, valued at a stand-in rate or repeated."""
    return health.store_health(restate.label_stores(*_stores(spark, folder)))


def monthly_dashboard(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Publish the monthly figures per state and city as table ``df_monthly`` of the report database, and return it."""
    built = health.monthly_dashboard(*_stores(spark, folder), DateRange.cumulative(run_date))
    base = out_dir or job_folder(spark, "monthly_dashboard")
    publish.publish_built(spark, {"df_monthly": built}, f"{base}/analytics", f"{base}/csv")
    return spark.table(f"{DATABASE}.df_monthly")


def replay_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per card holder: raw rows that never reached the topic, and messages beyond them."""
    return investigations.reconcile_replay(typed_raw_rows(spark, folder), decode_messages(spark, folder))


def value_at_arrival_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed message valued in VND at the rate in force when it arrived."""
    keep = ("kafka_partition", "kafka_offset", "kafka_ts")
    decoded = messages.decode_values(_messages(spark, folder), "msg_value", keep)
    captured = _snapshots(spark, folder).select("snapshot_id", "captured_at")
    resolved = resolve_rates(spark, folder).select("snapshot_id", "rate")
    return investigations.value_at_arrival(decoded, captured.join(resolved, "snapshot_id"))


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's usual place and category, to show beside the merchant ids of the reports."""
    return directory.merchant_directory(_raw(spark, folder))


def score_fraud_risk(spark: SparkSession, folder: str, cut: dt.date = DEFAULT_CUT) -> DataFrame:
    """Raw transactions from the cut date on with their likelihood of fraud, learned from earlier ones."""
    return fraud_risk.score_fraud_risk(typed_raw_rows(spark, folder), cut)


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_snapshots")


def rate_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """The API rate of each captured rate response."""
    return rates.rate_from_json(_snapshots(spark, folder))


def html_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Body rows of the bank's rate table on each captured page, as cell texts."""
    return rates.html_rate_rows(_snapshots(spark, folder))


def rate_from_html(spark: SparkSession, folder: str) -> DataFrame:
    """The USD selling rate on each captured bank page, with the outcome of reading it."""
    return rates.rate_from_html(_snapshots(spark, folder))


def resolve_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One resolved USD->VND rate per captured snapshot."""
    return rates.resolve_rates(_snapshots(spark, folder))


def restate_amount_vnd(spark: SparkSession, folder: str, snapshot_id: int | None = None) -> DataFrame:
    """Both stores with amount_vnd recomputed at one snapshot's rate (default: the latest)."""
    rate = rates.rate_of(_snapshots(spark, folder), snapshot_id)
    store, fraud = _stores(spark, folder)
    return restate.restate_amount_vnd(restate.label_stores(store, fraud), rate)


# --- publishing, exports, backfill and streams -------------------------------------------


def publish_daily_reports(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Publish the six cumulative reports as tables, views and CSV files; one row per table.

    Output goes under ``out_dir`` (default: a new folder under the checkpoint folder).
    """
    base = out_dir or job_folder(spark, "publish_daily_reports")
    store, fraud = _stores(spark, folder)
    return publish.publish_reports(
        spark, store, fraud, DateRange.cumulative(run_date), f"{base}/analytics", f"{base}/csv"
    )


def update_reports(spark: SparkSession, data: str, fraud: str, out_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Bring the six cumulative reports up to date with files newly stored in ``data`` and ``fraud`` and publish them.

    Earlier rows are not read again: ``out_dir`` keeps their counts between
    runs. Returns the rows of all six reports, by report and key.
    """
    incremental.update_counts(spark, data, fraud, out_dir)
    counts = incremental.read_counts(spark, f"{out_dir.rstrip('/')}/counts")
    built = incremental.reports_from_counts(counts, DateRange.cumulative(run_date))
    publish.publish_built(spark, built, f"{out_dir}/analytics", f"{out_dir}/csv")
    rows = None
    for table in built:
        report = spark.table(f"{DATABASE}.{table}")
        shown = [F.col(c) if c in report.columns else F.lit(None).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()]
        report = report.select(F.lit(table).alias("report_name"), F.col(report.columns[0]).cast("string").alias("report_key"), *shown)
        rows = report if rows is None else rows.unionByName(report)
    return rows


def publish_single_day_reports(
    spark: SparkSession, folder: str, day=DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """The daily job in its single-day form: the six reports over one day, published."""
    base = out_dir or job_folder(spark, "publish_single_day_reports")
    store, fraud = _stores(spark, folder)
    return publish.publish_reports(
        spark, store, fraud, DateRange.single_day(day), f"{base}/analytics", f"{base}/csv"
    )


def report_summary_csv_export(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Each report as a ``<table>_summary`` CSV folder; one row per folder with its row count."""
    base = out_dir or job_folder(spark, "report_summary_csv_export")
    store, fraud = _stores(spark, folder)
    return publish.export_summaries(spark, store, fraud, DateRange.cumulative(run_date), base)


def daily_store_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the whole non-fraud store as CSV part files; returns the rows read back from them."""
    path = f"{out_dir or job_folder(spark, 'daily_store_export')}/powerbi_export/{run_id()}"
    exports.export_store_csv(read_table(spark, folder, "txn_store").select(*STORE_COLUMNS), path)
    return csv_reader(spark.read, STORE_SCHEMA).csv(path)


def csv_backfill_stores(
    spark: SparkSession, folder: str, rate: float | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load the raw rows into the stores' backfill folders; returns the rows read back.

    The rate defaults to the resolved rate of the latest captured snapshot.
    """
    chosen = rates.rate_of(_snapshots(spark, folder)) if rate is None else rate
    path = f"{out_dir or job_folder(spark, 'csv_backfill_stores')}/backfill/{run_id()}"
    backfill.write_backfill(backfill.backfill_rows(_raw(spark, folder), chosen), path)
    return spark.read.parquet(path).select("store", *STORE_COLUMNS)


def compact_stores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite both stores as monthly partitions, each transaction once; returns the rows read back."""
    root = f"{out_dir or job_folder(spark, 'compact_stores')}/compacted"
    rows = compact.distinct_transactions(restate.label_stores(*_stores(spark, folder)))
    compact.write_compacted(rows, f"{root}/{run_id()}")
    return read_latest_run(spark, root, rows.schema).select(*rows.columns)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Captured topic records of a folder of tables, read as a stream in Kafka's shape."""
    captured = read_table(spark, folder, "txn_messages")
    # A pattern that matches the table alone reads it whole, be it one file or a folder of part files.
    stream = spark.readStream.schema(captured.schema).parquet(table_path(folder, "txn_messages")[:-1] + "[t]")
    return captured_as_kafka(stream)


def stream_route_stores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the routing stream over the captured topic until it is drained; return both stores.

    The rate is the resolved rate of the latest captured snapshot, fixed for the run.
    """
    rate = rates.rate_of(_snapshots(spark, folder))
    layout = StoreLayout.under(out_dir or job_folder(spark, "stream_route_stores"))
    queries = route.start_store_streams(_message_stream(spark, folder), rate, layout, available_now=True, console=False)
    route.await_all(queries)
    data = read_store(spark, layout.data)
    fraud = read_store(spark, layout.fraud)
    return restate.label_stores(data, fraud)


def stream_store_once(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the routing stream over the captured topic with each transaction stored once, however often it was delivered."""
    rate = rates.rate_of(_snapshots(spark, folder))
    layout = StoreLayout.under(out_dir or job_folder(spark, "stream_store_once"))
    route.await_all(once.start_once_streams(_message_stream(spark, folder), rate, layout, available_now=True))
    return restate.label_stores(read_store(spark, layout.data), read_store(spark, layout.fraud))


def stream_console_preview(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Show enriched non-fraud rows on the console while the stream writes both stores; return those written."""
    rate = rates.rate_of(_snapshots(spark, folder))
    layout = StoreLayout.under(out_dir or job_folder(spark, "stream_console_preview"))
    route.await_all(route.start_store_streams(_message_stream(spark, folder), rate, layout, available_now=True))
    return read_store(spark, layout.data)


def live_arrival_monitor(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Watch the captured topic as a stream until it is drained; returns the figures per hour of arrival."""
    base = out_dir or job_folder(spark, "live_arrival_monitor")
    records, rate = _message_stream(spark, folder), rates.rate_of(_snapshots(spark, folder))
    monitor.start_arrival_monitor(records, rate, f"{base}/hours", f"{base}/checkpoint", available_now=True).awaitTermination()
    return read_latest_run(spark, f"{base}/hours", monitor.hourly_arrivals(records, rate).schema)


# --- quantile thresholds --------------------------------------------------------------------


def _quantile_threshold(spark: SparkSession, folder: str, run_date, q: float) -> float | None:
    store = read_table(spark, folder, "txn_store")
    return quantiles.exact_quantile(quantiles.ok_amounts(store, DateRange.cumulative(run_date)), q)


def quantile_threshold(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """The exact quantile q of successful VND amounts, a data-driven large-payment threshold."""
    return quantiles.threshold_frame(spark, _quantile_threshold(spark, folder, run_date, q))


def approx_quantile_threshold(
    spark: SparkSession,
    folder: str,
    run_date=DEFAULT_RUN_DATE,
    q: float = DEFAULT_QUANTILE,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """The quantile q of successful VND amounts within a relative rank error, in one pass."""
    store = read_table(spark, folder, "txn_store")
    values = quantiles.ok_amounts(store, DateRange.cumulative(run_date))
    return quantiles.approx_quantile(values, q, rank_error)


def report_with_quantile_threshold(
    spark: SparkSession, folder: str, key: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """A dimension report counting payments above the quantile-q threshold as large."""
    threshold = _quantile_threshold(spark, folder, run_date, q)
    store, fraud = _stores(spark, folder)
    return reports.dimension_report(store, fraud, key, DateRange.cumulative(run_date), threshold)


def report_hour_quantile_threshold(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Hourly report with the quantile-q large-payment threshold."""
    return report_with_quantile_threshold(spark, folder, "hour", run_date, q)


def report_merchant_quantile_threshold(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Merchant report with the quantile-q large-payment threshold."""
    return report_with_quantile_threshold(spark, folder, "merchant_name", run_date, q)


def report_city_quantile_threshold(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """City report with the quantile-q large-payment threshold."""
    return report_with_quantile_threshold(spark, folder, "merchant_city", run_date, q)


def report_state_quantile_threshold(
    spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, q: float = DEFAULT_QUANTILE
) -> DataFrame:
    """State report with the quantile-q large-payment threshold."""
    return report_with_quantile_threshold(spark, folder, "merchant_state", run_date, q)
