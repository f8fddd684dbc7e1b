"""Scalar parsing and predicates, against hand-traced values and a brute-force reference."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourglass.functions.dates import is_date_like
from hourglass.functions.numbers import exact_sum, is_clean_decimal, is_clean_integer
from hourglass.functions import is_date_like, lenient_float, lenient_int, null_tokens


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int_table(spark):
    values = ["45", "45.7", "30 min", "abc", "-5", "1e2", "1,200", ".5", None, " 30 ", "+7", ""]
    assert _eval(spark, values, lenient_int) == [45, 45, 30, 0, -5, 1, 1, 0, None, 30, 7, 0]


def test_lenient_float_table(spark):
    values = ["45", "45.7", "30 min", "abc", "-5", "1e2", "1,200", ".5", None, " 0.25 ", "1.e1", "2e"]
    assert _eval(spark, values, lenient_float) == [45.0, 45.7, 30.0, 0.0, -5.0, 100.0, 1.0, 0.5, None,
                                                   0.25, 10.0, 2.0]


def test_overflowing_integer_counts_as_unparseable(spark):
    assert _eval(spark, ["99999999999999999999999"], lenient_int) == [0]


@pytest.mark.parametrize("label,expected", [
    ("2024-06-03", True), ("2024-06-03 00:00:00", True), ("2024-02-30", True), ("10:30", True),
    ("45", True), ("now", True), ("NOW", True), ("2024-06-03T10:30:00.123Z", True), ("10:30+04:00", True),
    ("5373484.49", True), ("5373484.5", False), ("03/06/2024", False), ("2024-6-3", False),
    ("2024-13-01", False), ("2024-06-03 call", False), ("1:1", False), ("-1", False), ("25:00", False),
])
def test_date_like(spark, label, expected):
    assert _eval(spark, [label], is_date_like) == [expected]


def test_date_like_null_is_unknown(spark):
    assert _eval(spark, [None], is_date_like) == [None]


def test_missing_value_tokens(spark):
    values = ["NA", " NA ", "", "n/a", "null", "None", "nan", "#N/A", "keep", None]
    assert _eval(spark, values, null_tokens) == [None, " NA ", None, None, None, None, None, None, "keep", None]


def _python_int(text):
    if text is None:
        return None
    m = re.match(r"[+-]?[0-9]+", text.strip(" "))
    if not m:
        return 0
    v = int(m.group(0))
    return v if -(2**63) <= v < 2**63 else 0


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789+-.eEabc,", max_size=8)), min_size=50,
                max_size=200))
def test_lenient_int_matches_brute_force(spark, values):
    assert _eval(spark, values, lenient_int) == [_python_int(v) for v in values]


def _python_float(text):
    if text is None:
        return None
    m = re.match(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" "))
    return float(m.group(0)) if m else 0.0


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789+-.eEx,", max_size=8)), min_size=50,
                max_size=200))
def test_lenient_float_matches_brute_force(spark, values):
    assert _eval(spark, values, lenient_float) == [_python_float(v) for v in values]


def test_hour_sums_are_exact_at_the_limits(spark):
    groups = {"at": [40, 40, 40, 90], "over": [40, 40, 40, 91], "day": [40] * 12}
    rows = [(k, m / 60) for k, minutes in groups.items() for m in minutes] + [("huge", 1e21), ("huge", 1.0), ("none", None)]
    sums = spark.createDataFrame(rows, "k string, hours double").groupBy("k").agg(exact_sum("hours").alias("total"))
    found = {r["k"]: r["total"] for r in sums.collect()}
    assert found["at"] <= 3.5 < found["over"] and found["day"] <= 8 and found["huge"] == 1e21 and found["none"] is None


def test_whole_text_patterns_reject_a_trailing_newline(spark):
    df = spark.createDataFrame([("2026-06-03\n", "30\n")], "day string, minutes string")
    assert tuple(df.select(is_date_like("day"), is_clean_integer("minutes"), is_clean_decimal("minutes")).first()) == (False, False, False)
