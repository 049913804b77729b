"""Declared schemas and readers for the feed tables.

Every table is read with an explicit schema -- never inferred -- so a
malformed delivery cannot silently change a column's type.  Invoice and erp
fields are text as delivered; the legacy pallet count arrives as a number.
Readers select only what the caller asks for, so column pruning reaches the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 24 invoice movement fields, in invoice column order, as column names.
INVOICE_COLUMNS = [
    "umi", "product_code", "sender_global_id", "sender_external_code",
    "sender_name", "sender_town", "sender_country", "receiver_global_id",
    "receiver_external_code", "receiver_name", "receiver_town",
    "receiver_country", "quantity", "transaction_status", "reason_code",
    "reason_description", "reference1", "reference2", "reference3",
    "date_of_notification", "movement_date", "pricing_date",
    "transaction_type", "corr_rev",
]

POOL_MOVEMENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in INVOICE_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

INVOICE_TEXT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

LEGACY_EXTRACT = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("ship_location", T.StringType()),
    T.StructField("bill_of_lading", T.StringType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("loc_bol_number", T.StringType()),
    T.StructField("pallets", T.DoubleType()),
    T.StructField("ship_date", T.StringType()),
])

ERP_EXTRACT = T.StructType(
    [T.StructField("extract_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in (
        "branch_plant", "legacy_order_number", "order_number", "bol_number",
        "customer_po_number", "pallet_type", "unit_code", "number",
        "number_of_pallets", "actual_ship_date", "receipt_date")]
)

SCHEMAS = {
    "pool_movements": POOL_MOVEMENTS,
    "invoice_text": INVOICE_TEXT,
    "invoice_archive": INVOICE_TEXT,
    "invoice_files": INVOICE_TEXT,
    "legacy_extract": LEGACY_EXTRACT,
    "erp_extract": ERP_EXTRACT,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one feed table under a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def pool_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pool_movements")


def invoice_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_text")


def invoice_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_archive")


def invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_files")


def legacy_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_extract")


def erp_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "erp_extract")
