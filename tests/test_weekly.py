"""Weekly reconciliation on hand-worked, made-up rows."""

import datetime as dt

from palletrec.operators.weekly import weekly_reconciliation
from tests.helpers import as_set, legacy_table

WEEK = dt.date(2024, 2, 18)


def test_weeks_follow_the_movement(spark):
    legacy = legacy_table(spark, [
        ("60", "41234", "A-10", 5.0, "02/18/24"), ("60", "41234", "A-11", None, "2024-02-24"),
        ("60", "41234", "A-12", 2.0, "02/25/24"), ("7", "123", "A-13", 3.0, "TBD")])
    movements = spark.createDataFrame(
        [("06041234", "5", "20.02.2024"), ("06041234", "x", "26.02.2024"),
         ("0700123", "3", "never")], "reference2 string, quantity string, movement_date string")
    assert as_set(weekly_reconciliation(legacy, movements)) == as_set(spark.createDataFrame(
        [(WEEK, "06041234", 5.0, 5.0, 0.0, "Y"),
         (dt.date(2024, 2, 25), "06041234", 2.0, 0.0, -2.0, "N"),
         (None, "00700123", 3.0, 3.0, 0.0, "Y")],
        "week_start date, bill_of_lading string, plt_qty_legacy double, plt_qty_pool double, "
        "qty_difference double, match string"))
