"""Extract layouts: which rows of an order-system extract are data.

Each legacy extract carries a units line and an underline under its heading
(rows 1-2); each erp extract starts with three report-title rows and a row
repeating the headings (rows 1-4).  Rows are numbered within their extract, so
the layout is a plain row-number filter that Spark pushes into the Parquet
scan -- no positional slicing, no per-extract grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEGACY_FIRST_DATA_ROW = 3
ERP_FIRST_DATA_ROW = 5

LEGACY_COLUMNS = ["extract_id", "row_no", "ship_location", "bill_of_lading",
                  "order_number", "pallets", "ship_date"]


def legacy_data_rows(extract: DataFrame) -> DataFrame:
    """Data rows of every legacy extract, the unused loc/bol column dropped."""
    return extract.where(F.col("row_no") >= LEGACY_FIRST_DATA_ROW).select(*LEGACY_COLUMNS)


def erp_data_rows(extract: DataFrame) -> DataFrame:
    """Data rows of every erp extract, all positional columns kept."""
    return extract.where(F.col("row_no") >= ERP_FIRST_DATA_ROW)
