"""Chat messages with tool calls: calls linked to results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

_TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == math.floor(v),
}


def fits(value: object, schema: Mapping) -> bool:
    """Whether a JSON value fits a schema made of type, enum, minimum, maximum, items, properties, required and additionalProperties."""
    if "type" in schema and not _TYPES[schema["type"]](value):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if _TYPES["number"](value) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return False
    if isinstance(value, list):
        return all(fits(v, schema.get("items", {})) for v in value)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if not set(schema.get("required", ())) <= value.keys():
            return False
        return all(fits(v, known[k]) if k in known else schema.get("additionalProperties", True) for k, v in value.items())
    return True


def canonical(value: object) -> str:
    """JSON text that is the same for equal values: sorted keys, no spaces, whole numbers without a fraction."""

    def plain(v: object) -> object:
        if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            return int(v)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return [plain(x) for x in v] if isinstance(v, list) else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def read_arguments(text: str | None) -> tuple[bool, object]:
    """Whether a text is strict JSON, and its value."""
    try:
        value = json.loads(text or "")
        canonical(value).encode()  # half a character pair, such as "\\ud800", is no text
        return True, value
    except (ValueError, RecursionError):
        return False, None


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, place) of the calls (conv_id, call_id, turn, needs) that can be ordered.

    ``place`` (turn, depth) sorts each call after all calls whose results it
    needs. Each round places the calls whose needs all have a place, over all
    conversations at once; there are as many rounds as the longest chain.
    Calls that need an unknown call or, in a ring, themselves get no place.
    Calls without a conv_id form one conversation.
    """
    start = F.struct(F.col("turn").cast("long").alias("turn"), F.lit(0).alias("depth"))
    needs = F.array_distinct(F.filter(F.coalesce("needs", F.array().cast("array<string>")), lambda n: n.isNotNull()))
    calls = materialize(calls.select("conv_id", "call_id", start.alias("start"), needs.alias("needs")))
    placed = calls.where(F.size("needs") == 0).select("conv_id", "call_id", F.col("start").alias("place"))
    open_ = calls.where(F.size("needs") > 0).select("conv_id", "call_id", "start", F.size("needs").alias("n"), F.explode("needs").alias("need"))
    fresh = placed
    waiting = open_.select("*", F.lit(None).cast("struct<turn:bigint,depth:int>").alias("after"))
    while not waiting.isEmpty():
        done = fresh.select(F.col("conv_id").alias("d_conv"), F.col("call_id").alias("d_call"), F.struct(F.col("place.turn").alias("turn"), (F.col("place.depth") + 1).alias("depth")).alias("now"))
        waiting = waiting.join(done, F.col("conv_id").eqNullSafe(F.col("d_conv")) & (F.col("need") == F.col("d_call")), "left")
        waiting = waiting.select("conv_id", "call_id", "start", "n", "need", F.coalesce("after", "now").alias("after"))
        waiting = materialize(waiting)
        ready = waiting.groupBy("conv_id", "call_id").agg(F.first("start").alias("start"), F.first("n").alias("n"), F.count("after").alias("met"), F.max("after").alias("after"))
        fresh = materialize(ready.where("met = n").select("conv_id", "call_id", F.greatest("start", "after").alias("place")))
        if fresh.isEmpty():
            break
        placed = placed.unionByName(fresh)
        placed_now = fresh.select(F.col("conv_id").alias("f_conv"), F.col("call_id").alias("f_call"))
        waiting = waiting.join(placed_now, F.col("conv_id").eqNullSafe(F.col("f_conv")) & (F.col("call_id") == F.col("f_call")), "left_anti")
    return placed


def format_chat(events: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per row of ``events``, with its place in its conversation, what is wrong with it, and its JSON.

    ``events`` has conv_id, turn, role, text, and for calls (role ``call``) and
    results (role ``result``) also call_id, name, arguments (JSON text) and
    needs (ids of calls whose results the call uses). ``schemas`` holds the
    arguments' schema by tool name.

    Sorting a conversation by (turn, depth, call_id, part) gives its messages
    in order, each result right after its call. ``status`` is ``ok`` or:
    ``no_id``, ``repeated_id`` (a later call or result with a used id),
    ``no_result``, ``no_call``, ``unknown_tool``, ``bad_json``,
    ``bad_arguments``, ``unordered`` (needs form a ring or name no call). Such
    rows stay, so that the caller decides what to drop; unordered calls keep
    their own turn. ``message`` is canonical JSON.
    """
    own = ["conv_id", "turn", "role", "text", "call_id", "name", "arguments", "needs"]
    events = events.select(*own)
    linked = F.col("role").isin("call", "result") & F.col("call_id").isNotNull()
    tools = events.where(linked)
    # The first call and the first result with an id are the ones that count.
    rank = F.struct("turn", F.xxhash64("name", "arguments", "text", "needs").alias("tie"))
    firsts = tools.groupBy("conv_id", "call_id", "role", rank.alias("rank")).count().groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("role") == "call", F.col("rank"))).alias("call"),
        F.min(F.when(F.col("role") == "result", F.col("rank"))).alias("result"),
        F.max("count").alias("copies"),
    )
    firsts = materialize(firsts)
    if firsts.where("copies > 1").isEmpty():
        tools = tools.withColumn("copy", F.lit(1).cast("long"))
    else:
        # Equal rows are numbered, so that only one of them is the first.
        tools = tools.groupBy(*own).count().select(*own, F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("copy"))
    tools = tools.join(firsts, (tools["conv_id"].eqNullSafe(firsts["conv_id"])) & (tools["call_id"] == firsts["call_id"])).select(
        *[tools[c] for c in own], "copy", "call", "result", rank.alias("rank")
    )
    is_first = (F.col("copy") == 1) & F.col("rank").eqNullSafe(F.when(F.col("role") == "call", F.col("call")).otherwise(F.col("result")))
    places = order_calls(tools.where((F.col("role") == "call") & is_first).dropDuplicates(["conv_id", "call_id"]))
    places = places.select(F.col("conv_id").alias("p_conv"), F.col("call_id").alias("p_call"), "place")
    tools = tools.join(places, F.col("conv_id").eqNullSafe(F.col("p_conv")) & (F.col("call_id") == F.col("p_call")), "left")
    tools = tools.select(
        *own,
        F.coalesce("place.turn", "call.turn", "turn").cast("long").alias("at"),
        F.coalesce("place.depth", F.lit(0)).alias("depth"),
        F.when(~is_first, "repeated_id")
        .when(F.col("call").isNull(), "no_call")
        .when(F.col("result").isNull(), "no_result")
        .when(F.col("place").isNull(), "unordered")
        .alias("link"),
    )
    alone = F.when(F.col("role").isin("call", "result"), "no_id")
    others = events.where(~F.coalesce(linked, F.lit(False))).select(*own, F.col("turn").cast("long").alias("at"), F.lit(0).alias("depth"), alone.alias("link"))

    @F.pandas_udf("status string, message string")
    def write(role: pd.Series, text: pd.Series, call_id: pd.Series, name: pd.Series, arguments: pd.Series, link: pd.Series) -> pd.DataFrame:
        rows = []
        for r, t, i, tool, args, status in zip(role, text, call_id, name, arguments, link):
            message = {"role": r, "content": t}
            if r == "call":
                valid, value = read_arguments(args)
                message = {"role": r, "id": i, "name": tool, "arguments": value if valid else args}
                wrong = "unknown_tool" if tool not in schemas else "bad_json" if not valid else None if fits(value, schemas[tool]) else "bad_arguments"
                status = status or wrong
            elif r == "result":
                message["id"] = i
            rows.append((status or "ok", canonical(message)))
        return pd.DataFrame(rows, columns=["status", "message"])

    written = write("role", "text", "call_id", "name", "arguments", "link")
    part = F.when(F.col("role") == "call", 1).when(F.col("role") == "result", 2).otherwise(0)
    rows = tools.unionByName(others).withColumn("w", written)
    return rows.select("conv_id", F.col("at").alias("turn"), "depth", "call_id", part.alias("part"), "role", "w.status", "w.message")
