"""Legacy order-system feed: line preparation, lenient sums, padded keys.

A shipment spans one to three extract lines.  Lines are grouped by bill,
location, ship date and order number *as text*, pallets summed leniently,
and only then are location (3) and bill (5) padded with the leading zeros the
spreadsheet lost and joined into the bill key.  Groups are not merged after
padding: ``41`` and ``041`` stay two rows with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_text,
    key_part,
    pad_left,
    parse_mixed_date,
    strip_order_prefix,
)
from palletrec.operators.aggregate import lenient_sum
from palletrec.sources.layout import legacy_data_rows

LEGACY_KEYS = ["bill_of_lading", "ship_location", "ship_date", "order_number"]
CLEAN_LEGACY_COLUMNS = ["ship_location", "order_number", "bill_of_lading", "ship_date", "plt_qty"]


def legacy_lines(extract: DataFrame) -> DataFrame:
    """Data rows with cleaned text, parsed ship date and stripped order."""
    rows = legacy_data_rows(extract)
    return rows.select(
        "extract_id",
        "row_no",
        clean_text("bill_of_lading").alias("bill_of_lading"),
        clean_text("ship_location").alias("ship_location"),
        parse_mixed_date("ship_date").alias("ship_date"),
        strip_order_prefix(clean_text("order_number")).alias("order_number"),
        F.col("pallets"),
    )


def sum_lenient_legacy(extract: DataFrame) -> DataFrame:
    """Pallets per (bill, location, ship date, order), missing counts as none."""
    return (
        legacy_lines(extract)
        .groupBy(*LEGACY_KEYS)
        .agg(lenient_sum("pallets").alias("plt_qty"))
    )


def bill_key(location_padded: str, bill: str):
    """Padded location followed by the bill padded to 5, missing parts 'NA'."""
    return F.concat(key_part(F.col(location_padded)), key_part(pad_left(bill, 5)))


def clean_legacy(extract: DataFrame) -> DataFrame:
    """The cleaned legacy feed keyed by padded bill of lading."""
    sums = sum_lenient_legacy(extract)
    padded = sums.withColumn("ship_location", pad_left("ship_location", 3))
    return padded.select(
        "ship_location",
        "order_number",
        bill_key("ship_location", "bill_of_lading").alias("bill_of_lading"),
        "ship_date",
        "plt_qty",
    )


def pad_legacy_keys(extract: DataFrame) -> DataFrame:
    """Per data row: padded location, padded bill and the bill key."""
    rows = legacy_data_rows(extract).select(
        "extract_id",
        "row_no",
        pad_left(clean_text("ship_location"), 3).alias("ship_location_padded"),
        pad_left(clean_text("bill_of_lading"), 5).alias("bill_padded"),
    )
    return rows.withColumn(
        "bill_key",
        F.concat(key_part(F.col("ship_location_padded")), key_part(F.col("bill_padded"))),
    )


def strip_order_prefixes(extract: DataFrame) -> DataFrame:
    """Per data row: the order number and the part after its last hyphen."""
    rows = legacy_data_rows(extract)
    return rows.select(
        "extract_id",
        "row_no",
        "order_number",
        strip_order_prefix(clean_text("order_number")).alias("order_clean"),
    )


def parse_legacy_dates(extract: DataFrame) -> DataFrame:
    """Per data row: the ship date text and its parsed date."""
    rows = legacy_data_rows(extract)
    return rows.select(
        "extract_id", "row_no", "ship_date",
        parse_mixed_date("ship_date").alias("ship_date_parsed"),
    )


def unparsed_legacy_dates(extract: DataFrame) -> DataFrame:
    """Data rows whose ship date is present but unreadable."""
    rows = legacy_data_rows(extract)
    return rows.where(
        clean_text("ship_date").isNotNull() & parse_mixed_date("ship_date").isNull()
    ).select("extract_id", "row_no", "ship_date")
