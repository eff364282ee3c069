"""Small made-up histories with results worked out by hand, and whole tables against plain Python."""

import datetime as dt
from bisect import bisect_right
from collections import Counter

from cardflow import jobs
from cardflow.operators import investigations
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows

D = table_dir("odd")


def test_purchase_points_by_hand(spark):
    day = lambda n: dt.date(2003, 1, 1) + dt.timedelta(n)
    schema = "user string, card string, merchant_name string, transaction_date date, is_fraud string"
    store = [("1", "0", "m", day(0), "No"), ("1", "0", "m", day(0), "No"), ("1", "1", "m", day(9), "No"), ("2", "0", "m", day(10), "No"), ("2", "0", "n", day(50), "No"), ("3", "0", "o", None, "No"), ("4", None, "m", day(1), "No"), ("5", "0", "m", day(1), "no")]
    fraud = [("1", "0", "x", day(30), "Yes"), ("1", "0", "x", day(40), "Yes"), ("1", "1", "x", day(9), "Yes"), ("2", "0", "x", day(41), "Yes"), ("2", "0", "x", None, "Yes"), ("3", "0", "o", day(2), "Yes")]
    found = investigations.common_purchase_points(spark.createDataFrame(store, schema), spark.createDataFrame(fraud, schema))
    assert rows(found) == [("m", 3, 1, 1 / 3 * 100)]


def test_reconciliation_counts_records(spark):
    raw, sent = Counter(rows(jobs.typed_raw_rows(spark, D))), Counter(rows(jobs.decode_messages(spark, D).drop("kafka_partition", "kafka_offset")))
    want = {}
    for record in raw.keys() | sent.keys():
        c, t = raw[record], sent[record]
        total = want.setdefault(record[0], [0, 0, 0, 0])
        for i, n in enumerate((c, t, max(c - t, 0), max(t - c, 0))):
            total[i] += n
    assert_same_rows(rows(jobs.replay_reconciliation(spark, D)), [(u, *n) for u, n in want.items()])


def test_values_use_the_latest_rate_at_arrival(spark):
    captured = dict(read_table(spark, D, "rate_snapshots").select("snapshot_id", "captured_at").collect())
    rate = {r.snapshot_id: r.rate for r in jobs.resolve_rates(spark, D).collect()}
    order = sorted((at, i) for i, at in captured.items())
    arrived = {(p, o): ts for p, o, ts in read_table(spark, D, "txn_messages").select("kafka_partition", "kafka_offset", "kafka_ts").collect()}
    want = []
    for r in jobs.decode_messages(spark, D).where("is_fraud in ('Yes', 'No')").collect():
        at = bisect_right(order, (arrived[r.kafka_partition, r.kafka_offset], float("inf")))
        snapshot = order[at - 1][1] if at else None
        used = rate[snapshot] if at else 26000.0
        want.append((r.kafka_partition, r.kafka_offset, r.is_fraud, snapshot, used, r.amount, None if r.amount is None else r.amount * used))
    assert_same_rows(rows(jobs.value_at_arrival_rate(spark, D)), want)
