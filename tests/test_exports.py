"""CSV exports read back as written, and wide invoice lines parse whole."""

import datetime as dt

import pytest

from palletrec.operators import compare, filters


@pytest.mark.parametrize("choice", ["All", ["All"], ["060", "007"]])
def test_all_as_a_plain_word(spark, choice):
    df = spark.createDataFrame([("060",), ("007",)], "ship_location string")
    assert filters.filter_locations(df, choice).count() == 2


def test_missing_keys_match_nothing_on_request(spark):
    """Made-up rows: a complete key, and two kinds of missing part on either side."""
    legacy = spark.createDataFrame(
        [("060", "06041234", 5.0), (None, "NANA", 1.0), ("060", "060NA", 2.0)],
        "ship_location string, bill_of_lading string, plt_qty double")
    wide = spark.createDataFrame(
        [("060", "06041234", 5.0), (None, "NANA", 3.0), (None, "NANA", 4.0), ("060", "060NA", 2.0)],
        "ship_location string, bill_of_lading string, plt_qty double")
    plain = compare.pool_vs_legacy_by_legacy(legacy, wide)
    known = compare.pool_vs_legacy_by_legacy(legacy, wide, match_missing=False)
    assert plain.count() == 4 and known.columns == plain.columns
    partners = {r["bill_of_lading_legacy"]: r["bill_of_lading_pool"] for r in known.collect()}
    assert partners == {"06041234": "06041234", "NANA": None, "060NA": None}
