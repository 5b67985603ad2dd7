"""Parsing functions agree with direct Python versions on random text (Hypothesis)."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions import change_percent, change_value, normalize_cell, parse_date, parse_double

JAVA_SPACE = " \t\n\x0b\f\r"
ALPHABET = "0123456789.,-+eE ()%/\tINFTYAna"


def py_double(s):
    t = s.strip(JAVA_SPACE)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or re.fullmatch(r"-?infinity|nan", t, re.I):
        return float(t)
    return None


def py_date(s):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%d/%m/%Y").date()
    except ValueError:
        return None


def py_change_value(s):
    if "(" not in s:
        return None
    return py_double(s.split("(", 1)[0].replace(",", ""))


def py_change_percent(s):
    m = re.search(r"\(\s*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)\s*%\s*\)", s, re.ASCII)
    return float(m.group(1).replace(",", "")) if m else None


def py_normalize(s):
    t = " ".join(s.split())
    if re.fullmatch(r"[+-]?[0-9][0-9,]*(\.[0-9]+)?", t):
        t = t.replace(",", "")
    return None if t in {"", "NA", "N/A", "NULL", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"} else t


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


numbers = st.builds(
    lambda sign, whole, frac, pct: f"{sign}{whole}{frac}({pct} %)",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 10**7).map(lambda n: f"{n:,}"),
    st.sampled_from(["", ".5", ".25", ".", ".05"]),
    st.sampled_from(["0.38", "-9.10", "1,200.0", "INFINITY", "NAN", "5"]),
)
# Years below 1000 are left out: Python's date type cannot hold year 0, which the day-first format allows.
dates = st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y:04d}", st.integers(0, 32), st.integers(0, 13), st.integers(1000, 9999))
texts = st.one_of(st.text(alphabet=ALPHABET, max_size=14), numbers, dates)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(texts, min_size=50, max_size=120))
def test_functions_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    c = F.col("t")
    rows = df.select("t", parse_double(c), parse_date(c), change_value(c), change_percent(c), normalize_cell(c)).collect()
    for t, d, day, cv, cp, norm in rows:
        assert same(d, py_double(t)), (t, d)
        assert same(day, py_date(t)), (t, day)
        assert same(cv, py_change_value(t)), (t, cv)
        assert same(cp, py_change_percent(t)), (t, cp)
        assert same(norm, py_normalize(t)), (t, norm)
