"""Parsing of raw text fields: amounts and integral date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal floating-point literal: optional sign, digits with an optional
# point, optional exponent. NaN, infinity and hex forms are not literals here.
DECIMAL_LITERAL = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
# An integral number, e.g. '9', '09', '2002.0', with white space around it.
INTEGRAL_NUMBER = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from the edges of numbers: space, tab, line breaks, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def parse_decimal(text: Column | str) -> Column:
    """Value of a decimal literal, white space around it allowed, as a double; else null.

    Never NaN or infinite.
    """
    # Written without CASE branches so Spark evaluates the parse once per row:
    # text that is not a literal extracts as '' and casts to null, and
    # multiplying an infinite value (an overflowing exponent) by null makes it
    # null, while every finite value, -0.0 included, is kept as it is.
    value = F.regexp_extract(strip_space(text), DECIMAL_LITERAL, 1).try_cast("double")
    return value * F.when(F.abs(value) == float("inf"), F.lit(None)).otherwise(F.lit(1.0))


def parse_amount(text: Column | str) -> Column:
    """USD amount text to a double.

    Every '$' and ',' is removed and white space trimmed; what remains must be a
    decimal literal ('$1,234.50' -> 1234.5, '$-77.00' -> -77.0, '1e3' -> 1000.0),
    otherwise the amount is null ('($5.00)', '12d', 'N/A', 'nan', '').
    """
    return parse_decimal(F.translate(_col(text), "$,", ""))


def parse_int_part(text: Column | str) -> Column:
    """Integral date part text to an int ('9', ' 2003', '2002.0'); anything else is null."""
    return F.regexp_extract(_col(text), INTEGRAL_NUMBER, 1).try_cast("int")


def null_if_empty(text: Column | str) -> Column:
    """Empty text becomes null; any other text is kept exactly."""
    t = _col(text)
    return F.when(t != "", t)
