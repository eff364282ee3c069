"""Typing and cleaning of raw transaction rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.parsing import null_if_empty, parse_amount, parse_int_part
from cardflow.schema import MESSAGE_COLUMNS

_INT_PARTS = ("year", "month", "day")


def typed_column(name: str) -> Column:
    """The typed value of one raw text field.

    Empty cells are null; year, month and day are integral numbers; the amount is
    parsed from USD text; every other field keeps its text exactly, untrimmed.
    """
    if name in _INT_PARTS:
        return parse_int_part(name)
    if name == "amount":
        return parse_amount(name)
    return null_if_empty(F.col(name))


def typed_columns() -> list[Column]:
    """Expressions that type one raw row (all text) into the 15-field record."""
    return [typed_column(name).alias(name) for name in MESSAGE_COLUMNS]


def type_raw_rows(raw: DataFrame) -> DataFrame:
    """Type raw rows into the 15-field record, one output row per input row.

    Repeated rows and rows with bad labels stay: routing decides later where they go.
    """
    return raw.select(*typed_columns())
