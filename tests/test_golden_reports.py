"""The six reports on 16 hand-made transactions that cover the report boundaries."""

import datetime as dt

import pytest

from cardflow.operators import reports, routing, users
from cardflow.operators.populations import DateRange
from cardflow.schema import MESSAGE_SCHEMA

from .helpers import assert_same_rows, rows

RATE = 25000.0
RANGE = DateRange(dt.date(2002, 9, 1), dt.date(2002, 10, 15))

# Transactions made up for the test, one per report boundary.
# user, year, month, day, time, amount, merchant, city, state, errors, label; what each row tests
GOLDEN = [
    ("u1", 2002, 8, 31, "09:00", 10.00, "m1", "Austin", "TX", None, "No"),  # before the range
    ("u1", 2002, 9, 1, "09:15", 200.00, "m1", "Austin", "TX", None, "No"),  # exactly at the threshold
    ("u1", 2002, 9, 1, "09:45", 200.01, "m1", "Austin", "TX", None, "No"),  # above it; same-day peer
    ("u1", 2002, 9, 3, "13:00", -20.00, "m2", "Dallas", "TX", None, "No"),  # refund
    ("u1", 2002, 9, 5, "13:30", 50.00, "m2", "Dallas", "TX", "Bad PIN", "No"),  # user report only
    ("u1", 2002, 9, 7, "23:59", 30.00, "m3", "ONLINE", None, None, "No"),  # 7th day; null state
    ("u2", 2002, 9, 1, "09:00:30", 40.00, "m1", "Austin", "TX", None, "No"),  # has seconds
    ("u2", 2002, 9, 8, "13:05", 60.00, "m2", "Dallas", "TX", None, "No"),  # 8th day: outside
    ("u2", 2002, 9, 9, "06:10", None, "m4", "Reno", "NV", None, "No"),  # null amount
    ("u2", 2002, 10, 15, "9:05", 5.00, "m1", "Austin", "TX", None, "No"),  # last day; 1-digit hour
    ("u2", 2002, 10, 16, "09:00", 5.00, "m1", "Austin", "TX", None, "No"),  # after the range
    ("u2", 2002, 9, 2, "09:30", 300.00, "m1", "Austin", "TX", "Bad CVV", "Yes"),  # errored fraud
    ("u3", 2002, 10, 10, "03:00", 500.00, "m5", "Miami", "FL", None, "Yes"),  # fraud-only user
    ("u3", 2002, 10, 11, "13:20", 80.00, "m2", "Dallas", "TX", None, "Yes"),  # fraud, shared key
    ("u4", 2002, 9, 10, "10:00", 15.00, "m1", "Austin", "TX", None, "yes"),  # unrecognised label
    ("u4", 2002, 9, 31, "10:00", 15.00, "m1", "Austin", "TX", None, "No"),  # impossible date
]


@pytest.fixture(scope="module")
def stores(spark):
    records = [
        (u, None, y, m, d, t, a, None, mn, c, s, None, None, e, lab)
        for (u, y, m, d, t, a, mn, c, s, e, lab) in GOLDEN
    ]
    typed = spark.createDataFrame(records, MESSAGE_SCHEMA)
    return routing.split_stores(routing.route_and_enrich(typed, RATE))


def test_user_report(stores):
    metrics = users.user_risk_metrics(*stores, RANGE)
    assert_same_rows(
        rows(users.user_report(metrics)),
        [("u1", 5, True, True, False), ("u2", 1, False, False, False), ("u3", 0, False, False, True)],
    )


def test_hour_report(stores):
    got = rows(reports.dimension_report(*stores, "hour", RANGE))
    assert_same_rows(
        got,
        [(6, 1, 0.0, 0), (9, 4, 20.0, 1), (13, 2, 33.33333333333333, 0), (23, 1, 0.0, 0)],
    )


def test_merchant_report(stores):
    got = rows(reports.dimension_report(*stores, "merchant_name", RANGE))
    assert_same_rows(
        got,
        [
            ("m1", 4, 11125250.0, 20.0, 1),
            ("m2", 2, 1000000.0, 33.33333333333333, 0),
            ("m3", 1, 750000.0, 0.0, 0),
            ("m4", 1, 0.0, 0.0, 0),
        ],
    )


def test_city_report(stores):
    got = rows(reports.dimension_report(*stores, "merchant_city", RANGE))
    assert_same_rows(
        got,
        [
            ("Austin", 4, 11125250.0, 20.0, 1),
            ("Dallas", 2, 1000000.0, 33.33333333333333, 0),
            ("ONLINE", 1, 750000.0, 0.0, 0),
            ("Reno", 1, 0.0, 0.0, 0),
        ],
    )


def test_state_report(stores):
    got = rows(reports.dimension_report(*stores, "merchant_state", RANGE))
    assert_same_rows(got, [("NV", 1, 0.0, 0.0, 0), ("TX", 6, 12125250.0, 25.0, 1)])


def test_day_of_week_report(stores):
    got = rows(reports.day_of_week_report(stores[0], RANGE))
    assert_same_rows(
        got,
        [("Monday", 1, 0.0), ("Saturday", 1, 750000.0), ("Sunday", 4, 12500250.0), ("Tuesday", 2, -375000.0)],
    )


def test_fraud_only_users_and_rolling_counts(stores):
    assert rows(users.fraud_only_users(*stores, RANGE)) == [("u3", 2)]
    rolling = dict(((u, d), n) for u, d, n in rows(users.rolling_count_7d(stores[0], RANGE)))
    assert rolling[("u1", dt.date(2002, 9, 7))] == 5
    assert rolling[("u2", dt.date(2002, 9, 9))] == 1
    assert max(n for (u, _), n in rolling.items() if u == "u1") == 5


def test_counts_total_the_ok_rows(stores):
    ok_total = 8
    for key in ("hour", "merchant_name", "merchant_city"):
        got = rows(reports.dimension_report(*stores, key, RANGE))
        assert sum(r[1] for r in got) == ok_total
        assert all(0.0 <= r[2 if key == "hour" else 3] < 100.0 for r in got)
