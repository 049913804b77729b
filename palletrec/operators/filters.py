"""Report filters and the choice lists offered for them.

Filters are plain predicates, so Catalyst pushes them as far down as the
semantics allow -- a ship-date range on the legacy-based report is applied
to the legacy side before the join.  ``'All'`` switches a filter off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"


def choice_list(choices: Iterable | str) -> list:
    """Choices as a list; a single word, such as 'All', is one choice."""
    return [choices] if isinstance(choices, str) else list(choices)


def filter_locations(df: DataFrame, locations: Iterable | str,
                     column: str = "ship_location") -> DataFrame:
    """Rows whose location is one of ``locations``; 'All' keeps every row.
    NULL never matches."""
    chosen = choice_list(locations)
    if ALL in chosen:
        return df
    return df.where(F.col(column).isin(chosen))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value``; 'All' keeps every row."""
    if value == ALL:
        return df
    return df.where(F.col(column) == F.lit(value))


def filter_ship_receipt(df: DataFrame, label: str, column: str = "ship_or_receipt") -> DataFrame:
    """Rows with the given Ship/Receipt label; 'All' keeps every row."""
    return filter_equals(df, column, label)


def filter_match(df: DataFrame, choice: str, column: str = "match") -> DataFrame:
    """Rows with the given match flag; 'All' keeps every row."""
    return filter_equals(df, column, choice)


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date,
                      column: str = "ship_date") -> DataFrame:
    """Rows with ``start <= date <= end``; NULL dates never pass."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def choices_location(legacy: DataFrame, erp: DataFrame) -> DataFrame:
    """Distinct non-NULL locations of both order-system feeds, ordered by feed
    then location (text order for legacy, numeric order for erp)."""
    lg = legacy.select(F.col("ship_location").alias("location")).where(
        F.col("location").isNotNull()).distinct()
    lg = lg.select(F.lit("legacy").alias("feed"), "location",
                   F.lit(None).cast("double").alias("_num"))
    er = erp.select(F.col("ship_location").alias("_num")).where(
        F.col("_num").isNotNull()).distinct()
    er = er.select(F.lit("erp").alias("feed"),
                   F.col("_num").try_cast("decimal(38,0)").cast("string").alias("location"),
                   "_num")
    both = lg.unionByName(er)
    return both.orderBy("feed", "_num", "location").select("feed", "location")


def choices_ship_receipt(erp: DataFrame) -> DataFrame:
    """Distinct non-NULL ship/receipt labels in ascending order."""
    return (
        erp.select("ship_or_receipt").where(F.col("ship_or_receipt").isNotNull())
        .distinct().orderBy("ship_or_receipt")
    )
