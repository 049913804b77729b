"""Shipments without an invoice, and invoice lines without a shipment.

Exact keys hide a shipment whose reference was mistyped or written another way.
``suggest_bill_matches`` looks for it by what a typing error leaves alone: the number
of pallets, the days around the shipment, and one half of the key.
``unexplained_movements`` lists the lines that neither order system knows at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_text,
    pad_left,
    plain_number,
    reference_bill,
    reference_location,
)
from palletrec.operators.audits import invoice_date
from palletrec.operators.erp import po_fallback_erp
from palletrec.operators.legacy import bill_key, pad_legacy_keys, sum_lenient_legacy
from palletrec.operators.pool import latest_lines, po_of_line

#: Days between a shipment and the movement that may be the same pallets.
MATCH_DAYS = 7


def _reference_parts(lines: DataFrame) -> DataFrame:
    """``lines`` with the padded location and bill of reference2, and the key they form."""
    reference = clean_text("reference2")
    parts = lines.withColumns({
        "_location": pad_left(reference_location(reference), 3),
        "_bill": pad_left(reference_bill(reference), 5),
    })
    return parts.withColumn("_key", bill_key("_location", "_bill"))


def _weeks_around(day: Column, days: int) -> Column:
    """Numbers of the ``days``-long spans that hold a day at most ``days`` from ``day``."""
    span = F.floor(F.unix_date(day) / days)
    return F.array(span - 1, span, span + 1)


def suggest_bill_matches(legacy: DataFrame, movements: DataFrame,
                         days: int = MATCH_DAYS) -> DataFrame:
    """Invoice lines that may be the legacy bills which no invoice carries.

    Both sides keep only rows whose key the other system lacks. A pair has the same
    pallets, at most ``days`` between its dates, and the same location or the same bill.
    Time is cut into spans of ``days``: a bill looks into its own span and both
    neighbours, so pairs come from two equality joins, one by location and one by bill,
    the second leaving out what the first has found. A common pallet count is thus
    spread over all locations and spans."""
    shipped = sum_lenient_legacy(legacy).select(
        "order_number", "ship_date", "plt_qty",
        pad_left("ship_location", 3).alias("ship_location"),
        pad_left("bill_of_lading", 5).alias("bill"),
    ).withColumn("bill_of_lading", bill_key("ship_location", "bill"))
    invoiced = _reference_parts(movements.select("reference2")).select("_key").distinct()
    missing = shipped.join(invoiced, F.col("bill_of_lading") == F.col("_key"), "left_anti")
    missing = missing.select(
        F.col("bill_of_lading").alias("bill_of_lading_legacy"),
        F.col("order_number").alias("order_number_legacy"),
        F.col("ship_date").alias("ship_date_legacy"),
        F.col("plt_qty").alias("plt_qty_legacy"),
        plain_number("ship_location").alias("location_legacy"),
        F.col("bill").alias("bill_legacy"),
        F.explode(_weeks_around(F.col("ship_date"), days)).alias("span_legacy"),
    )

    known = pad_legacy_keys(legacy).select("bill_key").distinct()
    lines = _reference_parts(latest_lines(movements, "reference2", "quantity", "movement_date"))
    lines = lines.join(known, F.col("_key") == F.col("bill_key"), "left_anti").select(
        "umi",
        F.col("_key").alias("bill_of_lading_pool"),
        invoice_date(F.col("movement_date")).alias("movement_date"),
        plain_number("quantity").alias("plt_qty"),
        plain_number("_location").alias("location"),
        F.col("_bill").alias("bill"),
    ).withColumn("span", F.floor(F.unix_date("movement_date") / days))

    near = ((F.col("plt_qty_legacy") == F.col("plt_qty"))
            & (F.col("span_legacy") == F.col("span"))
            & (F.abs(F.datediff("ship_date_legacy", "movement_date")) <= days))
    same_location = F.col("location_legacy") == F.col("location")
    same_bill = F.col("bill_legacy") == F.col("bill")
    by_location = missing.join(lines, near & same_location)
    by_bill = missing.join(lines, near & same_bill & ~F.coalesce(same_location, F.lit(False)))
    return by_location.unionByName(by_bill).select(
        "bill_of_lading_legacy", "order_number_legacy", "ship_date_legacy", "plt_qty_legacy",
        "umi", "bill_of_lading_pool", "movement_date",
        F.abs(F.datediff("ship_date_legacy", "movement_date")).alias("days_apart"),
        F.coalesce(same_location, F.lit(False)).alias("same_location"),
        F.coalesce(same_bill, F.lit(False)).alias("same_bill"),
    )


def _with_keys(lines: DataFrame) -> DataFrame:
    """Invoice lines with pallets, PO and bill key; ``_known_key`` is NULL where a part is missing."""
    whole = F.col("_location").isNotNull() & F.col("_bill").isNotNull()
    return _reference_parts(lines).withColumns({
        "bill_of_lading": F.col("_key"),
        "customer_po_number": po_of_line(),
        "plt_qty": plain_number("quantity"),
        "_known_key": F.when(whole, F.col("_key")),
    })


def _order_keys(legacy: DataFrame, erp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct bill keys of the legacy system and customer POs of the erp."""
    bills = pad_legacy_keys(legacy).select(F.col("bill_key").alias("_known_key")).distinct()
    return bills, po_fallback_erp(erp).select("customer_po_number").dropna().distinct()


def unexplained_movements(movements: DataFrame, legacy: DataFrame, erp: DataFrame) -> DataFrame:
    """Invoice lines, repeats included, that neither order system knows.

    The legacy system knows a line by its bill key, the erp by its customer PO. A missing
    PO, or a key with a missing part, is known to nobody. Both key lists are made distinct
    before their joins; lines found by bill don't reach the second one."""
    bills, orders = _order_keys(legacy, erp)
    unknown = _with_keys(movements).join(bills, "_known_key", "left_anti")
    return unknown.join(orders, "customer_po_number", "left_anti").select(
        "umi", "source_file", "line_no", "landed_at", "transaction_type", "bill_of_lading",
        "customer_po_number", "plt_qty")


def mark_known_lines(lines: DataFrame, legacy: DataFrame, erp: DataFrame) -> DataFrame:
    """All ``lines`` with their keys and pallets, and whether an order system knows them.

    ``known`` is false for exactly the lines that ``unexplained_movements`` would list."""
    bills, orders = _order_keys(legacy, erp)
    marked = (_with_keys(lines)
              .join(bills.withColumn("_by_bill", F.lit(True)), "_known_key", "left")
              .join(orders.withColumn("_by_order", F.lit(True)), "customer_po_number", "left"))
    known = F.coalesce("_by_bill", "_by_order", F.lit(False))
    return marked.withColumn("known", known).drop(
        "_location", "_bill", "_key", "_known_key", "_by_bill", "_by_order")
