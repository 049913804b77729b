"""Golden cases of the column helpers, including the traps of the feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_name,
    clean_text,
    digits_number,
    key_part,
    pad_left,
    parse_mixed_date,
    plain_number,
    reference_bill,
    reference_location,
    serial_to_date,
    strip_order_prefix,
    whole_number_text,
)
from palletrec.functions.text import clean_name_py


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("22", 22.0), (" 14 ", 14.0), ("7.0", 7.0), ("1e1", 10.0), ("-3", -3.0), ("+2.5E-1", 0.25),
    ("12D", None), ("1,200", None), ("n/a", None), ("", None), (None, None), ("  ", None),
    ("0x1A", None), ("Inf", None), ("NaN", None),
])
def test_plain_number(spark, text, expected):
    assert one(spark, plain_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" abc ", "abc"), ("", None), ("   ", None), (None, None), ("a b", "a b"),
])
def test_clean_text(spark, text, expected):
    assert one(spark, clean_text, text) == expected


@pytest.mark.parametrize("text,width,expected", [
    ("7", 3, "007"), ("41", 3, "041"), ("041", 3, "041"), ("00953", 3, "00953"),
    ("41.0", 3, "41.0"), (None, 3, None), ("", 3, "000"), ("123", 5, "00123"),
    ("123456", 5, "123456"),
])
def test_pad_never_cuts(spark, text, width, expected):
    got = one(spark, lambda c: pad_left(c, width), text)
    assert got == expected
    if text is not None:
        assert len(got) >= len(text)


def test_key_of_missing_parts(spark):
    df = spark.createDataFrame([(None, None), (None, "123"), ("7", None), ("7", "123")],
                               "loc string, bill string")
    keys = [r["k"] for r in df.select(
        F.concat(key_part(pad_left("loc", 3)), key_part(pad_left("bill", 5))).alias("k")).collect()]
    assert keys == ["NANA", "NA00123", "007NA", "00700123"]


@pytest.mark.parametrize("ref,loc,bill", [
    ("04113502", "041", "13502"), ("4113502", "41", "13502"), ("0004113502", "00041", "13502"),
    ("PO 8812345", "PO 88", "12345"), ("12345", "", "12345"), ("1234", "1234", "1234"),
    ("123", "12", "123"), ("12", "", "12"), ("1", "", "1"), (None, None, None),
])
def test_split_reference(spark, ref, loc, bill):
    assert one(spark, reference_location, ref) == loc
    assert one(spark, reference_bill, ref) == bill


@pytest.mark.parametrize("text,expected", [
    ("04113502", "4113502"), ("PO 8812345", "8812345"), ("000", "0"), ("ABC", None),
    (None, None), ("99999999999999999999999", "99999999999999999999999"),
])
def test_whole_number_text(spark, text, expected):
    assert one(spark, whole_number_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("BP 41", 41.0), ("BP-041", 41.0), ("41 ", 41.0), ("BP", None), ("PO 88", 88.0), (None, None),
])
def test_digits_number(spark, text, expected):
    assert one(spark, digits_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("SO-N-1234567", "1234567"), ("B-C-11", "11"), ("12", "12"), ("A-", ""), (None, None),
])
def test_strip_order_prefix(spark, text, expected):
    assert one(spark, strip_order_prefix, text) == expected


D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("2/19/2024", D(2024, 2, 19)), ("02/19/24", D(2024, 2, 19)), ("2024-02-19", D(2024, 2, 19)),
    ("2024-02-19 00:00:00", D(2024, 2, 19)), ("02192024", D(2024, 2, 19)),
    ("02/18/99", D(1999, 2, 18)), ("02/18/68", D(2068, 2, 18)), ("02/18/69", D(1969, 2, 18)),
    ("2/8/24", D(2024, 2, 8)), ("2.8.2024", D(2024, 2, 8)), ("2-8-2024", D(2024, 2, 8)),
    ("20240219", D(2024, 2, 19)), ("240219", D(2024, 2, 19)), ("021924", D(2024, 2, 19)),
    (" 1/5/2022 ", D(2022, 1, 5)), ("2024/2/9", D(2024, 2, 9)),
    ("TBD", None), ("00/00/0000", None), ("31/02/2023", None), ("2/30/2024", None),
    ("", None), (None, None), ("13/13/13", None),
])
def test_parse_mixed_date(spark, text, expected):
    assert one(spark, parse_mixed_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("45261", D(2023, 12, 1)), ("45612", D(2024, 11, 16)), ("45612.625", D(2024, 11, 16)),
    ("x", None), (None, None), ("1e1", D(1900, 1, 9)), ("1e300", None),
])
def test_serial_to_date(spark, text, expected):
    assert one(spark, serial_to_date, text) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Corr/Rev", "corr_rev"), ("Date of Notification", "date_of_notification"),
    ("Reference2", "reference2"), ("UMI", "umi"), ("  Sender  Name ", "sender_name"),
    ("Customer PO #", "customer_po"),
])
def test_clean_name(spark, raw, expected):
    assert one(spark, clean_name, raw) == expected
    assert clean_name_py(raw) == expected
