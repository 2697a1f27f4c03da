"""The lenient parsers against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkmart.functions.text import digits_to_long_or_zero, to_double_or_zero, to_long_or_zero

WS = " \t\n\x0b\x0c\r"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT64 = 2**63


def py_digits(s):
    if s is None:
        return 0
    d = re.sub(r"[^0-9]", "", s)
    return int(d) if d and int(d) < INT64 else 0


def py_long(s):
    if s is None:
        return 0
    t = s.strip(WS)
    if not NUMBER.fullmatch(t):
        return 0
    if "e" in t.lower():
        number = Decimal(t)
        v = int(number) if number.adjusted() < 20 else INT64
        return v if -INT64 <= v < INT64 else 0
    m = re.match(r"([+-]?)([0-9]*)", t)
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -INT64 <= v < INT64 else 0


def py_double(s):
    if s is None:
        return 0.0
    t = s.strip(WS)
    return float(t) if NUMBER.fullmatch(t) else 0.0


# Text that looks like numbers, with signs, points, exponents, commas, spaces and junk.
numberish = st.text(alphabet="0123456789+-.eE ,\t$xkNa", min_size=0, max_size=14)
formatted = st.one_of(
    st.integers(min_value=-(10**22), max_value=10**22).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=12).map(str),
)
values = st.lists(st.one_of(numberish, formatted, st.none(), st.text(max_size=6)), min_size=20, max_size=80)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values)
def test_long_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(to_long_or_zero("s")).collect()]
    assert got == [py_long(t) for t in texts]


def test_long_parser_cuts_every_digit(spark):
    texts = ["12.9999999999999999999e0", "-1.5e1", "0.00123e3", "1e-99999999999", "1e99999999999", "0e5", "9223372036854775807e0", "92233720368547758.08e2"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(to_long_or_zero("s")).collect()] == [12, -15, 1, 0, 0, 0, 2**63 - 1, 0]


@SETTINGS
@given(values)
def test_double_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(to_double_or_zero("s")).collect()]
    want = [py_double(t) for t in texts]
    assert len(got) == len(want)
    for g, w, t in zip(got, want, texts):
        assert g == w or (math.isinf(g) and math.isinf(w)), t


@SETTINGS
@given(values)
def test_digit_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(digits_to_long_or_zero("s", df.schema["s"].dataType)).collect()]
    assert got == [py_digits(t) for t in texts]
