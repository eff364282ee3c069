"""Amount and date-part parsing against a direct Python statement of the rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardflow.functions.parsing import parse_amount, parse_int_part

EDGE_SPACE = " \t\n\r\x0b\x0c"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGRAL = re.compile(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)(\.0*)?[ \t\n\x0b\x0c\r]*")


def expected_amount(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip(EDGE_SPACE)
    if not DECIMAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def expected_part(text):
    if text is None:
        return None
    m = INTEGRAL.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


# Text drawn from the characters that matter to the parsers, plus a few others.
texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="0123456789$,.-+eE xNa(\t)d", max_size=12)),
    min_size=1,
    max_size=60,
)


def _parse(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def _same(a, b):
    return a == b and (a is None or math.copysign(1.0, a) == math.copysign(1.0, b))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_amounts_follow_the_rule(spark, values):
    got = _parse(spark, values, parse_amount)
    for text, value in zip(values, got):
        assert _same(value, expected_amount(text)), (text, value)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_date_parts_follow_the_rule(spark, values):
    got = _parse(spark, values, parse_int_part)
    for text, value in zip(values, got):
        assert value == expected_part(text), (text, value)
