"""Topic messages: decoding against a plain-Python decoder, and encode/decode round trips."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow import jobs
from cardflow.operators.messages import decode_values, encode_messages
from cardflow.operators.cleaning import type_raw_rows
from cardflow.schema import MESSAGE_COLUMNS
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows

INT_FIELDS = {"year", "month", "day"}


def _number(text):
    return ("number", text)


def brute_decode(value: bytes | None):
    """Decode one message with Python's json module: (decodable, 15 fields)."""
    empty = [None] * len(MESSAGE_COLUMNS)
    if value is None:
        return False, empty
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_int=_number, parse_float=_number, parse_constant=lambda c: ("constant", c))
    except ValueError:
        return False, empty
    if not isinstance(obj, dict):
        return False, empty
    fields = []
    for name in MESSAGE_COLUMNS:
        v = obj.get(name)
        number = v[1] if isinstance(v, tuple) and v[0] == "number" else None
        if name in INT_FIELDS:
            ok = number is not None and number.lstrip("-").isdigit() and -(2**31) <= int(number) < 2**31
            fields.append(int(number) if ok else None)
        elif name == "amount":
            fields.append(float(number) if number is not None else None)
        elif isinstance(v, str):
            fields.append(v)
        else:
            fields.append(number)
    return True, fields


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_python_json(spark, folder):
    captured = read_table(spark, table_dir(folder), "txn_messages")
    got = rows(decode_values(captured, "msg_value", keep=("kafka_partition", "kafka_offset")))
    want = []
    for p, o, value in captured.select("kafka_partition", "kafka_offset", "msg_value").collect():
        ok, fields = brute_decode(value)
        want.append((p, o, ok, *fields))
    assert_same_rows(got, want)


def test_decode_edge_cases(spark):
    # Made-up messages covering the decoding rules.
    messages = [
        '{"user":0,"zip":91750.0,"is_fraud":"No","x":1}',
        '{"user":"u","year":"x","amount":3,"is_fraud":"No"}',
        '{"amount":NaN,"is_fraud":"No"}',
        "{bad",
        None,
        "[]",
        '"text"',
        "",
        "{}",
        '{"user":-4086871460710389723,"year":9999999999,"merchant_city":"Z\\u00fcrich"}',
        '{"amount":-Infinity,"is_fraud":"Yes"}',
        '{"user":true,"zip":{"a":1},"mcc":[5411],"card":"true","errors":"{x}","is_fraud":"No"}',
        '{"user":1.10,"zip":7.30e2,"mcc":"5.50","card":-3E1,"amount":1.10}',
    ]
    df = spark.createDataFrame([(m,) for m in messages], "value string")
    got = {i: r.asDict() for i, r in enumerate(decode_values(df).collect())}
    assert (got[0]["user"], got[0]["zip"], got[0]["is_fraud"]) == ("0", "91750.0", "No")
    assert (got[1]["year"], got[1]["amount"], got[1]["decodable"]) == (None, 3.0, True)
    assert got[2]["amount"] is None and got[2]["is_fraud"] == "No" and got[2]["decodable"]
    for i in (3, 4, 5, 6, 7):
        assert not got[i]["decodable"] and all(got[i][c] is None for c in MESSAGE_COLUMNS)
    assert got[8]["decodable"] and all(got[8][c] is None for c in MESSAGE_COLUMNS)
    assert (got[9]["user"], got[9]["year"], got[9]["merchant_city"]) == ("-4086871460710389723", None, "Zürich")
    assert got[10]["amount"] is None and got[10]["is_fraud"] == "Yes" and got[10]["decodable"]
    assert (got[11]["user"], got[11]["zip"], got[11]["mcc"]) == (None, None, None)
    assert (got[11]["card"], got[11]["errors"], got[11]["is_fraud"]) == ("true", "{x}", "No")
    assert (got[12]["user"], got[12]["zip"], got[12]["mcc"], got[12]["card"]) == ("1.10", "7.30e2", "5.50", "-3E1")
    assert got[12]["amount"] == 1.1


def test_nested_keys_are_ignored_at_any_depth(spark):
    # Made-up messages with a number in an extra object that has a field's name.
    deep = '{"mcc":7.1,"a":[' * 40 + '{"mcc": 7.1, "s": "}]{"}' + "]}" * 40
    note = "\\u00e9" * 2000 + "x" * 20_000
    messages = [f'{{"x":{deep},"mcc":5.50}}', '{"x":{"mcc":7.1,"a":{"b":{"c":{"d":1}}}},"mcc":5.50}', '{"zip": 5.5, "x": {"mcc": 5.5, "y": 1}, "mcc": 5.50, "user": 1}', f'{{"note": "{note}", "x": [1.10], "mcc": 5.50, "user": 1.0}}']
    got = decode_values(spark.createDataFrame([(m,) for m in messages], "value string")).select("mcc").collect()
    assert [r.mcc for r in got] == ["5.50"] * 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encode_then_decode_gives_the_typed_rows(spark, folder):
    typed = type_raw_rows(read_table(spark, table_dir(folder), "raw_card_txn"))
    encoded = encode_messages(typed).withColumnRenamed("msg_value", "value")
    decoded = decode_values(encoded).select(*MESSAGE_COLUMNS)
    assert_same_rows(rows(decoded), rows(typed), rel=0.0)
    sample = json.loads(encoded.first()["value"])
    assert list(sample) == MESSAGE_COLUMNS


def test_unrouted_are_all_messages_minus_routed(spark):
    d = table_dir("odd")
    unrouted = jobs.unrouted_messages(spark, d)
    total = read_table(spark, d, "txn_messages").count()
    routed = jobs.decode_messages(spark, d).where("is_fraud IN ('No', 'Yes')").count()
    assert unrouted.count() == total - routed
    assert unrouted.where("is_fraud = 'No' OR is_fraud = 'Yes'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_redelivered_matches_python(spark, folder):
    captured = read_table(spark, table_dir(folder), "txn_messages")
    local = captured.select("kafka_partition", "kafka_offset", "msg_value").collect()
    first = {}
    for p, o, v in local:
        if v is not None:
            key = (p, bytes(v))
            first[key] = min(first.get(key, o), o)
    want = [(p, o, first[(p, bytes(v))]) for p, o, v in local if v is not None and o > first[(p, bytes(v))]]
    assert want, "the tables hold redelivered messages"
    assert_same_rows(rows(jobs.redelivered_messages(spark, table_dir(folder))), want)


def _json_values():
    scalars = st.one_of(
        st.none(),
        st.booleans(),
        st.integers(min_value=-(2**63), max_value=2**63 - 1),
        st.floats(allow_nan=False, allow_infinity=False),
        st.text(max_size=8),
    )
    return st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))


# Records made up for the test: any JSON value in any field, some fields missing.
records = st.lists(
    st.dictionaries(st.sampled_from(MESSAGE_COLUMNS + ["note"]), _json_values(), max_size=8),
    min_size=1,
    max_size=40,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=records)
def test_decode_any_record_like_python_json(spark, batch):
    texts = [json.dumps(r) for r in batch]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    got = rows(decode_values(df, keep=("i",)))
    want = [(i, *brute_decode(t.encode())) for i, t in enumerate(texts)]
    want = [(w[0], w[1], *w[2]) for w in want]
    assert_same_rows(got, want, rel=0.0)


def test_only_one_strict_object_is_a_message(spark):
    # Made-up messages: text around the object, two objects, single quotes, nested and repeated keys.
    texts = ['{"user":"1"} x', '{"user":"1"}{"user":"2"}', '{"user":"1"},{"user":"2"}', "{'user':'1'}", "null", "[]", "", '{}', '{"x":{"mcc":7.1},"mcc":"5.50"}', '{"x":[{"mcc":7.1}],"mcc":5.50}']
    got = decode_values(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string"), keep=("i",))
    assert {r.i: (r.decodable, r.user, r.mcc) for r in got.collect()} == {**{i: (False, None, None) for i in range(7)}, 7: (True, None, None), 8: (True, None, "5.50"), 9: (True, None, "5.50")}
    plan = got.where("is_fraud = 'No'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
