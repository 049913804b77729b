"""The column helpers against plain-Python statements of the same rules, on
generated inputs (made up for the test), one Spark job per rule."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_name,
    parse_mixed_date,
    plain_number,
    reference_bill,
    reference_location,
    strip_order_prefix,
    whole_number_text,
)
from palletrec.functions.text import clean_name_py

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 -/.ABCPO,e+", max_size=14)),
                 min_size=1, max_size=300)


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def py_location(s):
    if s is None:
        return None
    n = len(s)
    return s[: n - 5] if n >= 5 else s[: max(0, 2 * n - 4)]


def py_whole(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    return None if d == "" else (d.lstrip("0") or "0")


def py_plain(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_date(s):
    if s is None or s.strip(" ") == "":
        return None
    t = re.sub(r"[-.]", "/", s.strip(" "))

    def make(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    def pivot(yy):
        return int(yy) + (2000 if int(yy) < 69 else 1900)

    first = None
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t):
        first = make(m[3], m[1], m[2])
    elif m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", t):
        first = make(pivot(m[3]), m[1], m[2])
    elif re.fullmatch(r"\d{8}", t):
        first = make(t[4:], t[:2], t[2:4])
    elif re.fullmatch(r"\d{6}", t):
        first = make(pivot(t[4:]), t[:2], t[2:4])
    if first is not None:
        return first
    if m := re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})([ T]\d{1,2}:\d{1,2}(:\d{1,2}([/.]\d*)?)?)?", t):
        return make(m[1], m[2], m[3])
    if re.fullmatch(r"\d{8}", t):
        return make(t[:4], t[4:6], t[6:])
    if re.fullmatch(r"\d{6}", t):
        return make(pivot(t[:2]), t[2:4], t[4:])
    return None


@SETTINGS
@given(values=texts)
def test_reference_split(spark, values):
    assert run(spark, reference_location, values) == [py_location(v) for v in values]
    assert run(spark, reference_bill, values) == [None if v is None else v[-5:] for v in values]


@SETTINGS
@given(values=texts)
def test_whole_number_and_prefix(spark, values):
    assert run(spark, whole_number_text, values) == [py_whole(v) for v in values]
    assert run(spark, strip_order_prefix, values) == [
        None if v is None else re.sub(r"^.*-", "", v) for v in values]


@SETTINGS
@given(values=texts)
def test_plain_number(spark, values):
    assert run(spark, plain_number, values) == [py_plain(v) for v in values]


dates = st.lists(st.one_of(
    st.none(),
    st.builds(lambda m, d, y, sep: f"{m}{sep}{d}{sep}{y}",
              st.integers(0, 13).map(str), st.integers(0, 32).map(str),
              st.sampled_from(["24", "99", "68", "69", "00", "2024", "1999", "0000"]),
              st.sampled_from(["/", "-", "."])),
    st.builds(lambda y, m, d, tail: f"{y}-{m:02d}-{d:02d}{tail}",
              st.sampled_from(["2023", "2024", "1999"]), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00:00", " 12:30", " 00:00:00.000", "T08:15:00"])),
    st.text(alphabet="0123456789", min_size=5, max_size=9),
    st.sampled_from(["TBD", "", "  ", "31/02/2023", "00/00/0000"])), min_size=1, max_size=300)


@SETTINGS
@given(values=dates)
def test_mixed_dates(spark, values):
    assert run(spark, parse_mixed_date, values) == [py_date(v) for v in values]


@SETTINGS
@given(values=st.lists(st.text(max_size=20), min_size=1, max_size=200))
def test_clean_name(spark, values):
    assert run(spark, clean_name, values) == [clean_name_py(v) for v in values]
