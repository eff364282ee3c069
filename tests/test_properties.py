"""Report properties: independent of row order and partitioning; counts add up; rates in range."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow.operators import reports, users
from cardflow.operators.populations import DateRange, ok_rows
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows

RANGE = DateRange(dt.date(2002, 9, 1), dt.date(2004, 6, 30))


@pytest.fixture(scope="module")
def stores(spark):
    d = table_dir("odd")
    return read_table(spark, d, "txn_store"), read_table(spark, d, "fraud_store")


def test_order_and_partitioning_do_not_matter(stores):
    store, fraud = stores
    shuffled = store.repartition(7, F.rand(3)), fraud.repartition(3, F.rand(5))
    for key in reports.DIMENSIONS:
        assert_same_rows(
            rows(reports.dimension_report(*shuffled, key, RANGE)),
            rows(reports.dimension_report(store, fraud, key, RANGE)),
            rel=0.0,
        )
    assert_same_rows(
        rows(users.user_report(users.user_risk_metrics(*shuffled, RANGE))),
        rows(users.user_report(users.user_risk_metrics(store, fraud, RANGE))),
    )


def test_counts_total_the_successful_rows(stores):
    store, fraud = stores
    ok = ok_rows(store, RANGE)
    for key in ("hour", "merchant_name", "merchant_city", "merchant_state"):
        report = reports.dimension_report(store, fraud, key, RANGE)
        keyed = ok.select(reports.dimension_key(key).alias("k")).where(F.col("k").isNotNull()).count()
        assert report.agg(F.sum("transaction_count")).first()[0] == keyed
        low, high = report.agg(F.min("fraud_rate"), F.max("fraud_rate")).first()
        assert 0.0 <= low and high < 100.0
    weekdays = reports.day_of_week_report(store, RANGE)
    assert weekdays.agg(F.sum("transaction_count")).first()[0] == ok.count()
    assert weekdays.count() <= 7


def test_nan_amounts_count_as_missing(spark):
    from cardflow.schema import STORE_SCHEMA

    # Two stored rows made up for the test; the second has a NaN VND amount.
    day = dt.date(2003, 1, 1)
    base = ["u", "1", 2003, 1, 1, "10:00:00", 1.0, "Chip", "m", "c", "s", "1", "5411", None, "No", day]
    store = spark.createDataFrame(
        [tuple(base + [6_000_000.0]), tuple(base + [float("nan")])], STORE_SCHEMA
    )
    fraud = spark.createDataFrame([], STORE_SCHEMA)
    rng = DateRange.single_day(day)
    merchant = reports.dimension_report(store, fraud, "merchant_name", rng).first()
    assert (merchant.transaction_count, merchant.sum_amount, merchant.count_big_amount) == (2, 6_000_000.0, 1)
    metrics = users.user_risk_metrics(store, fraud, rng).first()
    assert metrics.current_transactions_7d == 1
