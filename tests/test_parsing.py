"""Typing of raw text: amounts, date parts, times, dates and weekday names."""

import datetime as dt

from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date, day_name, hour_of_day, pad_time
from cardflow.functions.parsing import parse_amount, parse_int_part
from cardflow.operators.cleaning import type_raw_rows
from cardflow.schema import MESSAGE_COLUMNS


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_amounts(spark):
    texts = ["$200.00", "$-20.00", "$1,234.50", "abc", "($5.00)", "nan", "NaN", "12d", "", None,
             "1e3", "$.50", " $ 15.00 ", "$1,2,3.00", "N/A", "USD 20.00", "inf", "$-77.00"]
    want = [200.0, -20.0, 1234.5, None, None, None, None, None, None, None,
            1000.0, 0.5, 15.0, 123.0, None, None, None, -77.0]
    assert _one_column(spark, texts, parse_amount) == want


def test_negative_zero_keeps_its_sign(spark):
    import math

    (value,) = _one_column(spark, ["$-0.00"], parse_amount)
    assert value == 0.0 and math.copysign(1.0, value) == -1.0


def test_integral_date_parts(spark):
    texts = ["9", "09", " 2003", "2002.0", "2002.", "13.5", "2002x", "", None, "0", "99999999999"]
    want = [9, 9, 2003, 2002, 2002, None, None, None, None, 0, None]
    assert _one_column(spark, texts, parse_int_part) == want


def test_times_and_hours(spark):
    times = ["09:15", "13:00", "03:00", "9:05", "09:00:30", "25:61", "noon", "12.30", "7:5", "23:59", None]
    assert _one_column(spark, times, pad_time) == [
        "09:15:00", "13:00:00", "03:00:00", "9:05", "09:00:30", "25:61:00", "noon", "12.30:00", "7:5", "23:59:00", None,
    ]
    assert _one_column(spark, times, hour_of_day) == [9, 13, 3, 9, 9, None, None, None, 7, 23, None]


def test_dates_and_weekdays(spark):
    df = spark.createDataFrame(
        [(2002, 9, 1), (2002, 2, 30), (2002, 13, 1), (2002, 6, 0), (None, 1, 1), (2004, 2, 29)],
        "y int, m int, d int",
    )
    got = df.select(assemble_date("y", "m", "d").alias("dt")).select("dt", day_name("dt")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2002, 9, 1), "Sunday"), (None, None), (None, None), (None, None), (None, None),
        (dt.date(2004, 2, 29), "Sunday"),
    ]


def test_raw_rows_keep_text_exactly(spark):
    # A raw row made up for the test: trailing space in the city, padded label.
    row = {c: None for c in MESSAGE_COLUMNS}
    row.update(user="7", card="1", year="2002", month="9", day="1", time="09:15", amount="$200.00",
               use_chip="Swipe", merchant_name="-2000000000000000002", merchant_city="Austin ",
               merchant_state="", zip="73301.0", mcc="5411", errors="Bad PIN,Technical Glitch", is_fraud=" No")
    raw = spark.createDataFrame([tuple(row[c] for c in MESSAGE_COLUMNS)], ", ".join(f"{c} string" for c in MESSAGE_COLUMNS))
    typed = type_raw_rows(raw).first().asDict()
    assert typed["merchant_city"] == "Austin "
    assert typed["merchant_state"] is None
    assert typed["merchant_name"] == "-2000000000000000002"
    assert typed["is_fraud"] == " No"
    assert (typed["year"], typed["month"], typed["day"], typed["amount"]) == (2002, 9, 1, 200.0)
