"""Reconciliation by the week in which pallets moved.

An invoice line counts in its movement's week even if it was notified later and
landed on a later invoice, so timing alone makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_text,
    key_part,
    pad_left,
    plain_number,
    reference_bill,
    reference_location,
)
from palletrec.operators.aggregate import strict_sum
from palletrec.operators.audits import invoice_date
from palletrec.operators.legacy import legacy_lines

KEYS = ["week_start", "bill_of_lading"]


def week_start(day: Column) -> Column:
    """The Sunday on or before a day."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def _key(location: Column | str, bill: Column | str) -> Column:
    return F.concat(key_part(pad_left(location, 3)), key_part(pad_left(bill, 5)))


def weekly_reconciliation(legacy: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per week and bill key of the legacy lines, with both sides' pallets.

    A pool side without lines, or with an unreadable quantity, counts as 0.
    Lines without a readable date share a NULL week."""
    shipped = legacy_lines(legacy).select(
        week_start(F.col("ship_date")).alias("week_start"),
        _key("ship_location", "bill_of_lading").alias("bill_of_lading"), "pallets",
    ).groupBy(*KEYS).agg(F.coalesce(F.sum("pallets"), F.lit(0.0)).alias("plt_qty_legacy"))
    reference = clean_text("reference2")
    lines = movements.select(
        week_start(invoice_date(F.col("movement_date"))).alias("_week"),
        reference_location(reference).alias("_location"), reference_bill(reference).alias("_bill"),
        plain_number("quantity").alias("plt_qty"),
    ).withColumn("_key", _key("_location", "_bill"))
    moved = lines.groupBy("_week", "_key").agg(strict_sum("plt_qty").alias("_moved"))
    same = F.col("week_start").eqNullSafe(F.col("_week")) & (F.col("bill_of_lading") == F.col("_key"))
    both = shipped.join(moved, same, "left").select(
        *KEYS, "plt_qty_legacy", F.coalesce("_moved", F.lit(0.0)).alias("plt_qty_pool"))
    difference = F.col("plt_qty_pool") - F.col("plt_qty_legacy")
    return both.withColumn("qty_difference", difference).withColumn(
        "match", F.when(F.col("qty_difference") == 0, "Y").otherwise("N"))
