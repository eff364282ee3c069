"""Extraction of the USD->VND rate from captured API responses and bank pages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cardflow.functions.bank_page import body_rows
from cardflow.functions.parsing import parse_decimal

# Class token that marks the bank's rate table.
RATE_TABLE_CLASS = "table-responsive"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def api_rate(api_json: Column | str) -> Column:
    """rates.VND of an API response when it is a number or a decimal string, else null.

    The response must be one JSON object: with text after it, or written with
    single quotes, it gives no rate.
    """
    text = _col(api_json)
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<rates:string>>", {"allowSingleQuotes": "false"})
    alone = F.size(values) == 1
    return parse_decimal(F.when(alone, F.get_json_object(text, "$.rates.VND")))


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _table_rows(pages: pd.Series) -> pd.Series:
    return pd.Series([body_rows(page or "", RATE_TABLE_CLASS) for page in pages], dtype=object)


def rate_table_rows(html: Column | str) -> Column:
    """Body rows of the rate tables of a page, each a list of cell texts, in document order; none for a null page."""
    return _table_rows(_col(html))


def usd_row(rows: Column) -> Column:
    """First row with at least five cells whose first cell, upper-cased, is USD; else null."""
    usd = F.filter(rows, lambda r: (F.size(r) >= 5) & (F.upper(F.get(r, 0)) == "USD"))
    return F.get(usd, 0)


def sell_rate(row: Column) -> Column:
    """Fifth cell of a row as a number, commas removed and trimmed; null if not a number."""
    return parse_decimal(F.regexp_replace(F.get(row, 4), ",", ""))
