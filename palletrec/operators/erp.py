"""Erp order-system feed: strict pallet totals per PO, dates, plant, label.

Each data line gets a customer PO (the order number when the PO is missing),
ship and receipt dates from spreadsheet day serials, a numeric plant from the
digits of the branch-plant text, a Ship/Receipt label and a pallet count read
as a plain decimal.  Lines are then summed strictly: one unreadable count
spoils its whole group, and the cleaned feed drops such groups -- they are
kept aside as a quarantine so nothing disappears unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.functions import clean_text, digits_number, plain_number, serial_to_date
from palletrec.sources.layout import erp_data_rows

ERP_KEYS = ["ship_location", "customer_po_number", "actual_ship_date", "receipt_date",
            "ship_or_receipt"]
CLEAN_ERP_COLUMNS = ERP_KEYS + ["plt_qty"]


def ship_or_receipt(ship_date):
    """'Receipt' when there is no ship date, else 'Ship'; never NULL."""
    return F.when(ship_date.isNull(), F.lit("Receipt")).otherwise(F.lit("Ship"))


def erp_lines(extract: DataFrame) -> DataFrame:
    """Data rows with PO fallback, serial dates, plant, label and pallets."""
    rows = erp_data_rows(extract)
    ship = serial_to_date("actual_ship_date")
    return rows.select(
        "extract_id",
        "row_no",
        digits_number("branch_plant").alias("ship_location"),
        F.coalesce(clean_text("customer_po_number"), clean_text("order_number"))
        .alias("customer_po_number"),
        ship.alias("actual_ship_date"),
        serial_to_date("receipt_date").alias("receipt_date"),
        ship_or_receipt(ship).alias("ship_or_receipt"),
        plain_number("number_of_pallets").alias("pallets"),
    )


def erp_groups(extract: DataFrame) -> DataFrame:
    """One row per (plant, PO, dates, label) with its line counts and totals.

    ``plt_qty`` is the strict total; ``lines``, ``bad_lines`` and
    ``readable_pallets`` explain a spoiled one.  One aggregation serves the
    cleaned feed and the quarantine alike; Catalyst prunes what a caller does
    not select."""
    lines = erp_lines(extract)
    bad = F.col("pallets").isNull()
    return lines.groupBy(*ERP_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, 1)).alias("bad_lines"),
        F.coalesce(F.sum("pallets"), F.lit(0.0)).alias("readable_pallets"),
        F.when(F.count(F.lit(1)) == F.count("pallets"), F.sum("pallets")).alias("plt_qty"),
    )


def sum_strict_erp(extract: DataFrame) -> DataFrame:
    """Strict pallet totals per group; spoiled totals are NULL."""
    return erp_groups(extract).select(*CLEAN_ERP_COLUMNS)


def clean_erp(extract: DataFrame) -> DataFrame:
    """The cleaned erp feed: groups with a readable total only."""
    return erp_groups(extract).where(F.col("plt_qty").isNotNull()).select(*CLEAN_ERP_COLUMNS)


def poisoned_erp_groups(extract: DataFrame) -> DataFrame:
    """Groups the strict sum discards, with their unreadable lines counted."""
    return (
        erp_groups(extract)
        .where(F.col("plt_qty").isNull())
        .select(*ERP_KEYS, "lines", "bad_lines", "readable_pallets")
    )


def plant_digits(extract: DataFrame) -> DataFrame:
    """Per data line: the branch-plant text and its digits as a number."""
    rows = erp_data_rows(extract)
    return rows.select("extract_id", "row_no", "branch_plant",
                       digits_number("branch_plant").alias("ship_location"))


def po_fallback_erp(extract: DataFrame) -> DataFrame:
    """Per data line: the customer PO, else the order number."""
    rows = erp_data_rows(extract)
    return rows.select(
        "extract_id", "row_no",
        F.coalesce(clean_text("customer_po_number"), clean_text("order_number"))
        .alias("customer_po_number"),
    )


def serial_dates(extract: DataFrame) -> DataFrame:
    """Per data line: ship and receipt dates from their day serials."""
    rows = erp_data_rows(extract)
    return rows.select(
        "extract_id", "row_no",
        serial_to_date("actual_ship_date").alias("actual_ship_date"),
        serial_to_date("receipt_date").alias("receipt_date"),
    )


def ship_or_receipt_labels(extract: DataFrame) -> DataFrame:
    """Per data line: 'Ship' when it has a ship date, else 'Receipt'."""
    rows = erp_data_rows(extract)
    return rows.select("extract_id", "row_no",
                       ship_or_receipt(serial_to_date("actual_ship_date")).alias("ship_or_receipt"))
