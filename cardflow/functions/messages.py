"""JSON encoding and decoding of transaction messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import MESSAGE_COLUMNS, MESSAGE_FIELDS, MESSAGE_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_message(*columns: str) -> Column:
    """One JSON object with every field, null fields written as null."""
    cols = list(columns) or MESSAGE_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def message_text(value: Column | str) -> Column:
    """Message bytes (or text) as UTF-8 text."""
    return _col(value).cast("string")


def parse_message(text: Column | str) -> Column:
    """A one-element array: the message's 15-field record, or null unless the text is exactly one JSON object.

    The text is read as the content of an array, so anything before or after
    the object, a second one, or no object at all shows in its length. String
    fields take a JSON string, or a JSON number's text; year, month and day take
    32-bit JSON integers; amount takes any JSON number. A value of the wrong
    type nulls only its field. Explode the array to use the record: a filter on
    a field then cannot repeat the parse beneath the explode.
    """
    content = F.concat(F.lit("["), _col(text), F.lit("]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    records = F.from_json(content, T.ArrayType(MESSAGE_SCHEMA), options)
    return F.transform(F.array(records), lambda r: F.when(F.size(r) == 1, r[0]))


# Text Spark prints for a JSON number with a fraction or exponent.
_PRINTED_FLOAT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


# A string with its escapes, or an object or array that holds no other one.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INNER = rf'({_STRING})|\{{(?:[^{{}}\[\]"]++|{_STRING})*+\}}|\[(?:[^{{}}\[\]"]++|{_STRING})*+\]'


def _is_flat(text: Column) -> Column:
    """Whether an object's text has no brace or bracket after its own first one."""
    return (F.locate("{", text, 2) == 0) & ~text.contains("[")


def _top_level(text: Column) -> Column:
    """The inside of an object's text without the objects and arrays in it.

    Each pass takes out the innermost ones, so there are no more passes than opening braces and brackets.
    """
    inside = F.regexp_replace(text, r"^\s*\{|\}\s*$", "")
    opened = F.length(F.regexp_replace(inside, r"[^{\[]+", ""))
    flat = F.reduce(F.sequence(F.lit(1), opened), inside, lambda t, _: F.regexp_replace(t, _INNER, "$1"))
    return F.when(_is_flat(text), inside).when(opened > 0, flat).otherwise(inside)


def _string_or_number(text: Column, name: str, value: Column) -> Column:
    """A text field's value: a JSON string's text, or a JSON number's text as written.

    Spark's reader renders booleans, objects and arrays as text ('true',
    '{...}'), which become null, and re-prints numbers with a fraction or an
    exponent (1.10 as 1.1), which take their text from the raw message. Only
    values that look like either need a look at the raw message.
    """
    key = f'"{name}"\\s*:\\s*'
    looks_raw = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    looks_float = value.rlike(_PRINTED_FLOAT) & (
        value.contains(".") | value.contains("e") | value.contains("E")
    )
    written = F.regexp_extract(_top_level(text), key + r"(-?[0-9][0-9.eE+-]*)", 1)
    # Most numbers are written as Spark prints them, which a search for their text shows.
    as_printed = _is_flat(text) & text.contains(F.concat(F.lit(f'"{name}": '), value, F.lit(",")))
    # The raw token appears once in the expression, so it is extracted once.
    as_written = F.coalesce(F.when(looks_float & ~as_printed, F.nullif(written, F.lit(""))), value)
    return F.when(looks_raw & ~_top_level(text).rlike(key + '"'), F.lit(None).cast("string")).otherwise(as_written)


def message_fields(record: Column, text: Column) -> list[Column]:
    """The 15 decoded fields of a parsed record and its text; all null if the record is.

    Bare NaN and Infinity amounts become null (Spark orders NaN above infinity,
    so one comparison rejects both), as do text fields that held a boolean,
    object or array.
    """
    fields = []
    for name, dtype in MESSAGE_FIELDS:
        value = record.getField(name)
        if name == "amount":
            value = F.when(F.abs(value) < float("inf"), value)
        elif isinstance(dtype, T.StringType):
            value = _string_or_number(text, name, value)
        fields.append(value.alias(name))
    return fields
