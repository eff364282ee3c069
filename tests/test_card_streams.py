"""Streams with memory, stopped and resumed between waves of made-up messages, against plain Python."""

import datetime as dt
import json
import random

import pytest

from cardflow.sources.tables import read_store
from cardflow.sources.topic import captured_as_kafka
from cardflow.streaming import alerts as alerts_module
from cardflow.streaming.alerts import card_alerts, start_appending
from cardflow.streaming.once import start_once_streams
from cardflow.streaming.retries import declined_retries
from cardflow.streaming.route import StoreLayout, await_all

from .helpers import assert_same_rows, rows

TOPIC = "kafka_partition int, kafka_offset long, kafka_ts timestamp_ntz, msg_value binary"
START = dt.datetime(2026, 10, 1)


def message(**fields):
    return json.dumps(fields).encode()


def arrive(spark, path, wave):
    spark.createDataFrame(wave, TOPIC).coalesce(1).write.mode("append").parquet(path)
    return captured_as_kafka(spark.readStream.schema(TOPIC).parquet(path))


def test_each_transaction_is_stored_once(spark, scratch_dir):
    day = dt.timedelta(days=1)
    pay, fraud = (message(user=u, card=1, year=2003, month=None, amount=a, is_fraud=label) for u, a, label in ((1, 2.5, "No"), (2, None, "Yes")))
    other = message(user=1, card=1, year=2003, month=None, amount=2.5, is_fraud="No", note="x")
    # The copy after 12 days is within 7 of the one before; the one after 20 days is a new transaction.
    waves = [[(0, pay), (0, fraud), (1, b"{}"), (6, pay)], [(12, pay), (12, other), (12.5, fraud), (20, pay)], [(26.9, pay), (27.1, other)]]
    layout, n = StoreLayout.under(scratch_dir), 0
    for wave in waves:
        stream = arrive(spark, f"{scratch_dir}/topic", [(i % 2, n + i, START + d * day, v) for i, (d, v) in enumerate(wave)])
        n += len(wave)
        await_all(start_once_streams(stream, 1000.0, layout, available_now=True))
    stored = rows(read_store(spark, layout.data).select("user", "year", "month", "amount_vnd"))
    assert_same_rows(stored, [("1", 2003, None, 2500.0)] * 4)
    assert_same_rows(rows(read_store(spark, layout.fraud).select("user", "amount_vnd")), [("2", None)] * 2)


def made_up(seed):
    """Messages of a few busy cards, with equal times, copies, and messages that no card sent."""
    r, found, at = random.Random(seed), [], START
    for offset in range(500):
        at += dt.timedelta(minutes=r.choice([0, 0, 5, 30, 60, 400]))
        fields = {"user": r.choice([1, 1, 2, None]), "card": r.randint(0, 1), "merchant_name": 7, "amount": r.choice([5.0, 900.0]), "errors": r.choice([None, None, "Bad PIN", "Bad CVV"])}
        value = r.choice(found)[3] if found and r.random() < 0.2 else message(**fields)
        found.append((r.randint(0, 2), offset, at, value))
    return sorted(found, key=lambda m: (m[2], m[:2]))


def expected(messages, rate):
    """Alerts, and declines with the next success, by going through each card's messages."""
    alerts, retries, cards = [], [], {}
    for p, o, at, value in messages:
        m = json.loads(value)
        if m.get("user") is not None:
            cards.setdefault((str(m["user"]), str(m["card"])), []).append((at, p, o, value, m))
    for (user, card), seen in cards.items():
        last = -1
        for i, (at, p, o, _, m) in enumerate(seen):
            if m["errors"] is None and m["amount"] * rate > 5_000_000:
                before = {s[3] for j, s in enumerate(seen[:i]) if j > last and s[4]["errors"] and at - s[0] <= dt.timedelta(hours=24)}
                if len(before) >= 2:
                    alerts.append((p, o, user, card, str(m["merchant_name"]), m["amount"] * rate, len(before)))
                    last = i
            elif m["errors"]:
                after = next((s for s in seen[i + 1 :] if not s[4]["errors"] and s[0] - at <= dt.timedelta(hours=1)), None)
                retries.append((p, o, user, card, m["errors"], *(after[1:3] if after else (None, None))))
    return alerts, retries


def test_alerts_and_retries_across_restarts(spark, scratch_dir):
    messages, rate = made_up(3), 25_000.0
    alerts, retries = expected(messages, rate)
    assert len(alerts) > 10 and len({r[5] is None for r in retries}) == 2
    # Later messages of a card of its own move the streams' clock past all others.
    end = [(9, i, dt.datetime(2100, 1, 1), message(user="end", card=0, errors=e)) for i, e in enumerate(["end", None])]
    for wave in (messages[:260], messages[260:] + end):
        stream = arrive(spark, f"{scratch_dir}/topic", wave)
        for name, found in (("alerts", card_alerts(stream, rate)), ("retries", declined_retries(stream))):
            start_appending(found, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_checkpoint", available_now=True).awaitTermination()
    assert_same_rows(rows(spark.read.parquet(f"{scratch_dir}/alerts")), alerts)
    assert_same_rows(rows(spark.read.parquet(f"{scratch_dir}/retries")), retries)


@pytest.mark.parametrize("watch", [lambda stream: card_alerts(stream, 1.0), declined_retries])
def test_cards_are_remembered_in_few_groups(spark, scratch_dir, monkeypatch, watch):
    monkeypatch.setattr(alerts_module, "CARD_GROUPS", 4)
    made = [(0, i, START, message(user=i, card=0, errors="Bad PIN")) for i in range(40)]
    query = start_appending(watch(arrive(spark, f"{scratch_dir}/topic", made)), f"{scratch_dir}/found", f"{scratch_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    assert 0 < sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) <= 4
