"""How the invoices landed since a given time changed the reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.functions import clean_text, pad_left, plain_number, reference_bill, reference_location
from palletrec.operators.legacy import bill_key, clean_legacy
from palletrec.operators.pool import po_of_line


def match_flag(a: str, b: str) -> F.Column:
    """'Y' where two pallet totals are equal, else 'N'."""
    return F.when(F.col(a) == F.col(b), "Y").otherwise("N")


def reconciliation_changes(legacy: DataFrame, movements: DataFrame,
                           since: dt.datetime) -> DataFrame:
    """Legacy bills whose invoiced pallets the lines landed from ``since`` on have changed.

    The narrow feed's strict totals (one unreadable quantity spoils its group) are taken as
    of then and as of now in one pass over the lines: every group counts and sums its
    earlier lines apart. A bill's total leaves spoiled groups out and is 0 without any."""
    reference = clean_text("reference2")
    lines = movements.select(
        po_of_line().alias("po"), clean_text("sender_name").alias("sender"),
        reference_location(reference).alias("location"), reference_bill(reference).alias("bill"),
        plain_number("quantity").alias("after"), (F.col("landed_at") < F.lit(since)).alias("early"),
    ).withColumn("before", F.when(F.col("early"), F.col("after")))
    groups = lines.groupBy("po", "sender", "location", "bill").agg(
        F.when(F.count("*") == F.count("after"), F.sum("after")).alias("after"),
        F.when(F.count_if("early") == F.count("before"), F.sum("before")).alias("before"),
    ).withColumn("_location", pad_left("location", 3))
    invoiced = groups.groupBy(bill_key("_location", "bill").alias("bill_of_lading")).agg(
        F.coalesce(F.sum("before"), F.lit(0.0)).alias("plt_qty_before"),
        F.coalesce(F.sum("after"), F.lit(0.0)).alias("plt_qty_after"),
    ).where("plt_qty_before != plt_qty_after")
    shipped = clean_legacy(legacy).groupBy("bill_of_lading").agg(
        F.coalesce(F.sum("plt_qty"), F.lit(0.0)).alias("plt_qty_legacy"))
    return shipped.join(invoiced, "bill_of_lading").select(
        "bill_of_lading", "plt_qty_legacy", "plt_qty_before", "plt_qty_after",
        match_flag("plt_qty_before", "plt_qty_legacy").alias("match_before"),
        match_flag("plt_qty_after", "plt_qty_legacy").alias("match_after"),
    )
