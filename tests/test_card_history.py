"""Busy cards with many ties against the reference SQL, and sketches against exact counts. All rows are made up."""

import datetime as dt
import random

import pytest

from cardflow import jobs
from cardflow import reference_sql as ref
from cardflow.operators import sketches
from cardflow.schema import STORE_SCHEMA

from .conftest import duck_for
from .helpers import assert_same_rows, rows


@pytest.fixture(scope="module")
def busy_cards(spark, tmp_path_factory):
    """Stores of three cards that pay every few minutes, with copies, odd times and missing values."""
    r, folder = random.Random(8), str(tmp_path_factory.mktemp("busy"))
    for table, label, n in (("txn_store", "No", 1500), ("fraud_store", "Yes", 300)):
        made = []
        for _ in range(n):
            day = r.choice([dt.date(2003, 2, 27) + dt.timedelta(days=r.randint(0, 40)), dt.date(2003, 3, 1), None])
            time = r.choice(["%02d:%02d:%02d", "%d:%02d"])
            clock = (r.choice([0, 9, 10, 23]), r.choice([0, 30, 59]), r.choice([0, 59]))
            time = r.choice([time % clock[: time.count("%")]] * 12 + ["24:00", "noon", "9:05\n", None])
            vnd = r.choice([20_000.0, 50_000.0, 5_000_000.0, 6_000_000.5, 1e6, -4.0, None])
            parts = (day.year, day.month, day.day) if day else (None,) * 3
            made.append((r.choice(["1", "1", "2", None]), r.choice(["0", "0", "1"]), *parts, time, 1.0, None, r.choice(["a", "b", "c", None]), r.choice(["X", "Y", None]), None, None, None, r.choice([None, None, None, "Bad PIN"]), r.choice([label] * 9 + ["?"]), day, vnd))
        made += made[:40]
        spark.createDataFrame(made, STORE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", ["card_sessions", "fraud_last_purchase", "card_testing", "store_health"])
def test_busy_cards(spark, busy_cards, name):
    duck = duck_for(busy_cards)
    for table in ("txn_store", "fraud_store"):
        duck.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{busy_cards}/{table}.parquet/*.parquet')")
    want = duck.execute(ref.render(name)).fetchall()
    assert len(want) > 3
    assert_same_rows(rows(getattr(jobs, name)(spark, busy_cards)), want)


def test_reach_within_ten_percent(spark, scratch_dir):
    day = dt.date(2004, 6, 30)
    store = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, 'small' || id % 200, 'big') merchant_name", "date_sub(date'2004-06-30', cast(id % 400 as int)) transaction_date", "cast(id % 7001 as string) user", "'0' card", "'No' is_fraud"
    )
    sketches.store_daily_cards(store, scratch_dir)
    got = {r[0]: r[1:] for r in rows(sketches.merchant_card_reach(spark, scratch_dir, day))}
    store.createOrReplaceTempView("reach_rows")
    spans = ", ".join(f"count(distinct if(transaction_date > date'2004-06-30' - {n}, user, null))" for n in sketches.REACH_DAYS)
    want = {r[0]: r[1:] for r in rows(spark.sql(f"select merchant_name, {spans} from reach_rows where transaction_date > date'2004-06-30' - 365 group by 1"))}
    assert got.keys() == want.keys()
    for merchant, counts in want.items():
        assert all(abs(g - w) <= 0.1 * w for g, w in zip(got[merchant], counts)), merchant


def test_frequent_merchants_within_bounds(spark):
    # 40,000 merchants seen once, and some around one percent of a state's 100,000 rows.
    store = spark.range(100_000).selectExpr(
        "'No' is_fraud", "if(id % 2 = 0, null, 'TX') merchant_state",
        "case when id < 40000 then 'rare' || id when id < 41000 then 'above' when id < 41800 then 'below' else 'top' || id div 10000 end merchant_name",
    )
    exact = {(r[0], r[1]): r[2] for r in rows(store.groupBy("merchant_state", "merchant_name").count())}
    got = rows(sketches.frequent_merchants(store))
    assert {g[1] for g in got} == {"above", "top4", "top5", "top6", "top7", "top8", "top9"} and len(got) == 14
    assert all(g[3] == 50_000 and abs(g[2] - exact[g[0], g[1]]) <= 50 for g in got)
