"""Audits and rankings on small made-up rows, with results worked out by hand."""

import datetime as dt

from cardflow.operators import audits, populations, reports, users
from cardflow.operators.populations import DateRange
from cardflow.schema import MESSAGE_COLUMNS, RAW_SCHEMA

from .helpers import assert_same_rows, rows

GOOD = dict(zip(MESSAGE_COLUMNS, "1 0 2003 2 28 09:00 $1.50 Swipe 12 Reno NV 89501.0 5411 - No".split()))


def raw(spark, *changes):
    return spark.createDataFrame([tuple((GOOD | c)[f] for f in MESSAGE_COLUMNS) for c in changes], RAW_SCHEMA)


def test_labels_and_the_stores_they_reach(spark):
    table = raw(spark, *({"is_fraud": x} for x in ("No", "No", "Yes", "no", " Yes", None, None)))
    want = [("No", 2, "data"), ("Yes", 1, "fraud"), ("no", 1, None), (" Yes", 1, None), (None, 2, None)]
    assert_same_rows(rows(audits.label_audit(table)), want)


def test_problems_of_raw_rows(spark):
    changes = [{}, {"amount": "N/A"}, {"day": "30"}, {"month": None}, {"is_fraud": "YES"}, {"amount": None, "day": "0", "is_fraud": ""}]
    table = raw(spark, *({"user": str(i)} | c for i, c in enumerate(changes)))
    got = {r.user: r.problems for r in audits.with_problems(table).collect()}
    assert got == {"0": [], "1": ["amount"], "2": ["date"], "3": ["date"], "4": ["label"], "5": ["amount", "date", "label"]}


def test_rows_the_reports_use(spark):
    day = DateRange.single_day(dt.date(2003, 1, 2))
    schema = "is_fraud string, transaction_date date, errors string"
    on, off = dt.date(2003, 1, 2), dt.date(2003, 1, 3)
    store = spark.createDataFrame([("No", on, None), ("No", on, "Bad PIN"), ("No", off, None), ("no", on, None), ("No", None, None)], schema)
    fraud = spark.createDataFrame([("Yes", on, "Bad PIN"), ("Yes", off, None)], schema)
    assert rows(populations.input_check(store, fraud, day)) == [(2, 1, 1, True)]
    later = DateRange.single_day(dt.date(2003, 1, 9))
    assert rows(populations.input_check(store, fraud, later)) == [(0, 0, 0, False)]


def test_means_over_users(spark):
    metrics = spark.createDataFrame([("a", 1, 0, 5), ("b", 4, 3, 0)], "user string, error_count long, fraud_count long, current_transactions_7d long")
    assert rows(users.user_metric_means(metrics)) == [(2, 2.5, 1.5)]


def test_highest_fraud_rates(spark):
    schema = "merchant_name string, transaction_count long, sum_amount double, fraud_rate double, count_big_amount long"
    report = spark.createDataFrame([("d", 5, 1.0, 50.0, 0), ("a", 5, 2.0, 50.0, 1), ("b", 9, 3.0, 50.0, 2), ("c", 1, 4.0, 60.0, 3), ("e", 99, 5.0, 0.0, 4)], schema)
    assert [(r["rank"], r.merchant_name) for r in reports.top_fraud_rate(report, 4).collect()] == [(1, "c"), (2, "b"), (3, "a"), (4, "d")]
