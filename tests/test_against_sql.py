"""Jobs against their reference SQL in DuckDB, on the small and the odd tables."""

import datetime as dt

import pytest

from cardflow import jobs
from cardflow import reference_sql as ref
from cardflow.schema import RANGE_START

from .conftest import duck_for, table_dir
from .helpers import assert_same_rows, rows

START, END, DAY = RANGE_START, jobs.DEFAULT_RUN_DATE, jobs.DEFAULT_DAY
# A short range: cumulative reports to an earlier run date.
EARLY_END = dt.date(2002, 12, 31)

CASES = [
    ("report_input_check", lambda s, d: jobs.report_input_check(s, d), ref.render("input_check", start=START, end=END)),
    ("report_user", lambda s, d: jobs.report_user(s, d), ref.user_report_sql(START, END)),
    ("report_user_early", lambda s, d: jobs.report_user(s, d, EARLY_END), ref.user_report_sql(START, EARLY_END)),
    ("report_hour", lambda s, d: jobs.report_hour(s, d), ref.dimension_report_sql("hour", START, END)),
    ("report_merchant", lambda s, d: jobs.report_merchant(s, d), ref.dimension_report_sql("merchant_name", START, END)),
    ("report_city", lambda s, d: jobs.report_city(s, d), ref.dimension_report_sql("merchant_city", START, END)),
    ("report_state", lambda s, d: jobs.report_state(s, d), ref.dimension_report_sql("merchant_state", START, END)),
    ("report_state_early", lambda s, d: jobs.report_state(s, d, EARLY_END), ref.dimension_report_sql("merchant_state", START, EARLY_END)),
    ("report_day_of_week", lambda s, d: jobs.report_day_of_week(s, d), ref.render("day_of_week_report", start=START, end=END)),
    ("single_day_report_merchant", lambda s, d: jobs.single_day_report_merchant(s, d), ref.dimension_report_sql("merchant_name", DAY, DAY)),
    ("single_day_report_user", lambda s, d: jobs.single_day_report_user(s, d), ref.user_report_sql(DAY, DAY)),
    ("top_fraud_rate_merchants", lambda s, d: jobs.top_fraud_rate_merchants(s, d), ref.top_fraud_rate_sql(START, END, 20)),
    ("user_risk_metrics", lambda s, d: jobs.user_risk_metrics(s, d), ref.user_metrics_sql(START, END)),
    ("user_metric_means", lambda s, d: jobs.user_metric_means(s, d), ref.user_metric_means_sql(START, END)),
    ("fraud_only_users", lambda s, d: jobs.fraud_only_users(s, d), ref.render("fraud_only_users", start=START, end=END)),
    ("rolling_count_7d", lambda s, d: jobs.rolling_count_7d(s, d), ref.render("rolling_count_7d", start=START, end=END)),
    ("typed_raw_rows", lambda s, d: jobs.typed_raw_rows(s, d), ref.render("typed_raw_rows")),
    ("encode_messages", lambda s, d: jobs.encode_messages(s, d), ref.encoded_messages_sql()),
    ("parse_amount", lambda s, d: jobs.parse_amount(s, d), ref.render("amount_audit")),
    ("label_audit", lambda s, d: jobs.label_audit(s, d), ref.render("label_audit")),
    ("raw_quarantine", lambda s, d: jobs.raw_quarantine(s, d), ref.render("quarantine")),
    ("rate_from_json", lambda s, d: jobs.rate_from_json(s, d), ref.render("rate_from_json")),
    ("html_rate_rows", lambda s, d: jobs.html_rate_rows(s, d), ref.html_rate_rows_sql()),
    ("rate_from_html", lambda s, d: jobs.rate_from_html(s, d), ref.rate_from_html_sql()),
    ("resolve_rates", lambda s, d: jobs.resolve_rates(s, d), ref.resolve_rates_sql()),
    ("restate_amount_vnd", lambda s, d: jobs.restate_amount_vnd(s, d), ref.restate_sql()),
    ("decode_messages", lambda s, d: jobs.decode_messages(s, d), ref.decode_messages_sql()),
    ("unrouted_messages", lambda s, d: jobs.unrouted_messages(s, d), ref.unrouted_messages_sql()),
    ("redelivered_messages", lambda s, d: jobs.redelivered_messages(s, d), ref.render("redelivered_messages")),
    ("late_arrivals", lambda s, d: jobs.late_arrivals(s, d), ref.late_arrivals_sql()),
    ("card_sessions", lambda s, d: jobs.card_sessions(s, d), ref.render("card_sessions")),
    ("fraud_last_purchase", lambda s, d: jobs.fraud_last_purchase(s, d), ref.render("fraud_last_purchase")),
    ("card_testing", lambda s, d: jobs.card_testing(s, d), ref.render("card_testing")),
    ("store_health", lambda s, d: jobs.store_health(s, d), ref.render("store_health")),
    ("monthly_dashboard", lambda s, d: jobs.monthly_dashboard(s, d), ref.render("monthly_dashboard", start=START, end=END)),
    ("merchant_directory", lambda s, d: jobs.merchant_directory(s, d), ref.render("merchant_directory")),
    ("compact_stores", lambda s, d: jobs.compact_stores(s, d), ref.render("compacted_stores")),
    ("live_arrival_monitor", lambda s, d: jobs.live_arrival_monitor(s, d), ref.hourly_arrivals_sql()),
    ("quantile_threshold", lambda s, d: jobs.quantile_threshold(s, d, q=0.9), f"SELECT {ref.quantile_sql(START, END, 0.9)} AS threshold"),
    (
        "report_merchant_quantile_threshold",
        lambda s, d: jobs.report_with_quantile_threshold(s, d, "merchant_name", q=0.75),
        ref.dimension_report_sql("merchant_name", START, END, ref.quantile_sql(START, END, 0.75)),
    ),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    d = table_dir(folder)
    got = rows(job(spark, d))
    want = duck_for(d).execute(sql).fetchall()
    assert_same_rows(got, want)


def test_publish_counts_match_reports(spark, scratch_dir):
    d = table_dir("sf0.001")
    got = rows(jobs.publish_daily_reports(spark, d, out_dir=scratch_dir))
    want = duck_for(d).execute(ref.published_sql(START, END)).fetchall()
    assert_same_rows(got, want)
