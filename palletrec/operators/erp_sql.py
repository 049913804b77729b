"""Reference SQL (DuckDB) for the erp feed queries, over a view named
``erp_extract``."""

from palletrec.functions import sql_fragments as S

READ_ERP_LAYOUT_SQL = "SELECT * FROM erp_extract WHERE row_no >= 5"

ERP_LINES_SQL = f"""
SELECT extract_id, row_no,
  {S.digits_number('branch_plant')} AS ship_location,
  coalesce({S.clean_text('customer_po_number')}, {S.clean_text('order_number')})
    AS customer_po_number,
  {S.serial_date('actual_ship_date')} AS actual_ship_date,
  {S.serial_date('receipt_date')} AS receipt_date,
  CASE WHEN {S.serial_date('actual_ship_date')} IS NULL THEN 'Receipt' ELSE 'Ship' END
    AS ship_or_receipt,
  {S.plain_number('number_of_pallets')} AS pallets
FROM erp_extract WHERE row_no >= 5"""

ERP_GROUPS_SQL = f"""
SELECT ship_location, customer_po_number, actual_ship_date, receipt_date, ship_or_receipt,
  count(*) AS lines,
  count(*) - count(pallets) AS bad_lines,
  coalesce(sum(pallets), 0.0) AS readable_pallets,
  CASE WHEN count(*) = count(pallets) THEN sum(pallets) END AS plt_qty
FROM ({ERP_LINES_SQL}) lines
GROUP BY ship_location, customer_po_number, actual_ship_date, receipt_date, ship_or_receipt"""

SUM_STRICT_ERP_SQL = f"""
SELECT ship_location, customer_po_number, actual_ship_date, receipt_date, ship_or_receipt, plt_qty
FROM ({ERP_GROUPS_SQL}) g"""

CLEAN_ERP_SQL = f"""
SELECT ship_location, customer_po_number, actual_ship_date, receipt_date, ship_or_receipt, plt_qty
FROM ({ERP_GROUPS_SQL}) g WHERE plt_qty IS NOT NULL"""

POISONED_ERP_GROUPS_SQL = f"""
SELECT ship_location, customer_po_number, actual_ship_date, receipt_date, ship_or_receipt,
  lines, bad_lines, readable_pallets
FROM ({ERP_GROUPS_SQL}) g WHERE plt_qty IS NULL"""

PLANT_DIGITS_SQL = f"""
SELECT extract_id, row_no, branch_plant, {S.digits_number('branch_plant')} AS ship_location
FROM erp_extract WHERE row_no >= 5"""

PO_FALLBACK_ERP_SQL = f"""
SELECT extract_id, row_no,
  coalesce({S.clean_text('customer_po_number')}, {S.clean_text('order_number')})
    AS customer_po_number
FROM erp_extract WHERE row_no >= 5"""

SERIAL_DATES_SQL = f"""
SELECT extract_id, row_no, {S.serial_date('actual_ship_date')} AS actual_ship_date,
  {S.serial_date('receipt_date')} AS receipt_date
FROM erp_extract WHERE row_no >= 5"""

SHIP_OR_RECEIPT_SQL = f"""
SELECT extract_id, row_no,
  CASE WHEN {S.serial_date('actual_ship_date')} IS NULL THEN 'Receipt' ELSE 'Ship' END
    AS ship_or_receipt
FROM erp_extract WHERE row_no >= 5"""

FILTER_SHIP_RECEIPT_SQL = f"""
SELECT * FROM ({CLEAN_ERP_SQL}) e WHERE ship_or_receipt = 'Receipt'"""

CHOICES_SHIP_RECEIPT_SQL = f"""
SELECT DISTINCT ship_or_receipt FROM ({CLEAN_ERP_SQL}) e
WHERE ship_or_receipt IS NOT NULL ORDER BY ship_or_receipt"""

ERP_REPORT_SQL = f"""
SELECT * FROM ({CLEAN_ERP_SQL}) e
WHERE ship_location IN (41, 9) AND ship_or_receipt = 'Ship'"""
