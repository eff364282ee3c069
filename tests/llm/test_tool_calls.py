"""The conversations and tools here are made up for the tests."""

import json

from cardflow.llm.tool_calls import canonical, fits, format_chat

SCHEMA = "conv_id long, turn int, role string, text string, call_id string, name string, arguments string, needs array<string>"
SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "number"}, "b": {"type": "integer", "minimum": 0}}, "required": ["a"], "additionalProperties": False}}


def test_schema_rules():
    schema = SCHEMAS["add"]
    assert fits({"a": 1.5, "b": 2.0}, schema)
    for bad in ({}, {"a": True}, {"a": 1, "b": -1}, {"a": 1, "c": 1}, [], {"a": 1, "b": 1.5}):
        assert not fits(bad, schema)
    assert fits(["x"], {"type": "array", "items": {"enum": ["x", "y"]}}) and not fits(["z"], {"items": {"enum": ["x", "y"]}})


def test_canonical_json():
    assert canonical({"b": [1.0, 0.5, None], "a": "é\n"}) == '{"a":"é\\n","b":[1,0.5,null]}'


def test_links_orders_and_validates(spark):
    call = lambda turn, i, args='{"b": 1, "a": 2}', needs=None, name="add", conv=1: (conv, turn, "call", None, i, name, args, needs)
    result = lambda turn, i, conv=1: (conv, turn, "result", f"result {i}", i, None, None, None)
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        call(1, "c", needs=["b", "a"]), call(1, "a"), call(1, "b", needs=["a"]),
        result(2, "a"), result(5, "b"), result(3, "c"),
        call(4, "x", needs=["y"]), call(4, "y", needs=["x"]), result(4, "x"), result(4, "y"), call(4, "z", needs=["gone"]), result(4, "z"),
        call(6, "lost"), result(6, "orphan"), call(7, None), call(8, "a"),
        call(9, "j", "{'a': 1}"), result(9, "j"), call(9, "k", '{"a": "1"}'), result(9, "k"), call(9, "u", name="sub"), result(9, "u"), call(9, "n", '{"a": NaN}'), result(9, "n"),
        call(1, "a", conv=2), result(0, "a", conv=2), call(1, "a", conv=None), result(2, "a", conv=None), (3, None, None, None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' status", "1 place")
    got = format_chat(table.repartition(4), SCHEMAS).collect()
    assert len(got) == len(rows)
    status = {(r.conv_id, r.call_id, r.part, r.turn): r.status for r in got}
    wrong = {k: v for k, v in status.items() if v != "ok"}
    assert wrong == {
        (1, "x", 1, 4): "unordered", (1, "y", 1, 4): "unordered", (1, "z", 1, 4): "unordered",
        (1, "x", 2, 4): "unordered", (1, "y", 2, 4): "unordered", (1, "z", 2, 4): "unordered",
        (1, "lost", 1, 6): "no_result", (1, "orphan", 2, 6): "no_call", (1, None, 1, 7): "no_id",
        (1, "j", 1, 9): "bad_json", (1, "n", 1, 9): "bad_json", (1, "k", 1, 9): "bad_arguments", (1, "u", 1, 9): "unknown_tool",
    } | {k: v for k, v in wrong.items() if v == "repeated_id"}
    assert [r.message for r in got if r.status == "repeated_id"] == ['{"arguments":{"a":2,"b":1},"id":"a","name":"add","role":"call"}']
    first = sorted((r for r in got if r.conv_id == 1 and r.status == "ok"), key=lambda r: (r.turn, r.depth, r.call_id or "", r.part))
    assert [json.loads(r.message).get("id") for r in first][:7] == [None, "a", "a", "b", "b", "c", "c"]
    assert format_chat(spark.createDataFrame([], SCHEMA), SCHEMAS).count() == 0


def test_half_a_character_pair_is_no_json(spark):
    rows = [(1, 1, "call", None, "a", "add", '{"a": "\\ud800"}', None), (1, 2, "result", "1", "a", None, None, None)]
    got = format_chat(spark.createDataFrame(rows, SCHEMA), SCHEMAS).collect()
    assert sorted(r.status for r in got) == ["bad_json", "ok"] and all(json.loads(r.message) for r in got)


def test_calls_without_a_conversation_are_ordered(spark):
    rows = [(None, 1, kind, None, i, "add", '{"a": 1}', needs) for i, needs in (("a", None), ("b", ["a"]), ("c", ["b"])) for kind in ("call", "result")]
    got = format_chat(spark.createDataFrame(rows, SCHEMA), SCHEMAS).collect()
    assert sorted((r.call_id, r.part, r.depth, r.status) for r in got) == [(i, part, depth, "ok") for depth, i in enumerate("abc") for part in (1, 2)]


def test_only_one_of_equal_rows_is_the_first(spark):
    call, result = (1, 1, "call", None, "a", "add", '{"a": 1}', ["a0"]), (1, 2, "result", "1", "a", None, None, None)
    other = [(1, 0, "call", None, "a0", "add", '{"a": 1}', None), (1, 0, "result", "1", "a0", None, None, None)]
    got = format_chat(spark.createDataFrame([call, call, call, result, result, *other], SCHEMA).repartition(3), SCHEMAS).collect()
    assert sorted((r.call_id, r.part, r.status) for r in got) == [
        ("a", 1, "ok"), ("a", 1, "repeated_id"), ("a", 1, "repeated_id"), ("a", 2, "ok"), ("a", 2, "repeated_id"), ("a0", 1, "ok"), ("a0", 2, "ok"),
    ]
