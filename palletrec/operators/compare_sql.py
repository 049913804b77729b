"""Reference SQL (DuckDB) for the reconciliations and the reports and audits
built on them, over views ``pool_movements``, ``legacy_extract`` and
``erp_extract``."""

from palletrec.operators.erp_sql import CLEAN_ERP_SQL
from palletrec.operators.legacy_sql import CLEAN_LEGACY_SQL
from palletrec.operators.pool_sql import CLEAN_POOL_NARROW_SQL, CLEAN_POOL_WIDE_SQL, POOL_BY_PO_SQL

_W = f"""(SELECT ship_location AS ship_location_pool, sender_name AS sender_name_pool,
  receipt_location AS receipt_location_pool, receiver_name AS receiver_name_pool,
  customer_po_number AS customer_po_number_pool, bill_of_lading AS bill_of_lading_pool,
  plt_qty AS plt_qty_pool FROM ({CLEAN_POOL_WIDE_SQL}) w)"""

_L = f"""(SELECT ship_location AS ship_location_legacy, order_number AS order_number_legacy,
  bill_of_lading AS bill_of_lading_legacy, ship_date AS ship_date_legacy,
  plt_qty AS plt_qty_legacy FROM ({CLEAN_LEGACY_SQL}) l)"""

_N = f"""(SELECT ship_location AS ship_location_pool, sender_name AS sender_name_pool,
  customer_po_number AS customer_po_number_pool, bill_of_lading AS bill_of_lading_pool,
  plt_qty AS plt_qty_pool FROM ({CLEAN_POOL_NARROW_SQL}) n)"""

_P = f"""(SELECT ship_location AS ship_location_pool, sender_name AS sender_name_pool,
  receipt_location AS receipt_location_pool, receiver_name AS receiver_name_pool,
  customer_po_number AS customer_po_number_pool, plt_qty AS plt_qty_pool
  FROM ({POOL_BY_PO_SQL}) p)"""

_E = f"""(SELECT ship_location AS ship_location_erp, customer_po_number AS customer_po_number_erp,
  actual_ship_date AS actual_ship_date_erp, receipt_date AS receipt_date_erp,
  ship_or_receipt AS ship_or_receipt_erp, plt_qty AS plt_qty_erp FROM ({CLEAN_ERP_SQL}) e)"""

POOL_VS_LEGACY_BY_POOL_SQL = f"""
SELECT ship_location_pool, sender_name_pool, receipt_location_pool, receiver_name_pool,
  customer_po_number_pool, bill_of_lading_pool, coalesce(plt_qty_pool, 0.0) AS plt_qty_pool,
  ship_date_legacy, bill_of_lading_legacy, ship_location_legacy,
  coalesce(plt_qty_legacy, 0.0) AS plt_qty_legacy, order_number_legacy,
  coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) AS qty_difference,
  CASE WHEN coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) = 0 THEN 'Y' ELSE 'N' END
    AS match
FROM {_W} w LEFT JOIN {_L} l ON w.bill_of_lading_pool IS NOT DISTINCT FROM l.bill_of_lading_legacy
WHERE ship_location_legacy IS NOT NULL"""

POOL_VS_LEGACY_BY_LEGACY_SQL = f"""
SELECT ship_location_legacy, order_number_legacy, bill_of_lading_legacy, ship_date_legacy,
  coalesce(plt_qty_legacy, 0.0) AS plt_qty_legacy,
  ship_location_pool, sender_name_pool, receipt_location_pool, receiver_name_pool,
  customer_po_number_pool, bill_of_lading_pool, coalesce(plt_qty_pool, 0.0) AS plt_qty_pool,
  coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) AS qty_difference,
  CASE WHEN coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) = 0 THEN 'Y' ELSE 'N' END
    AS match
FROM {_L} l LEFT JOIN {_W} w ON l.bill_of_lading_legacy IS NOT DISTINCT FROM w.bill_of_lading_pool"""

POOL_NARROW_VS_LEGACY_BY_LEGACY_SQL = f"""
SELECT ship_location_legacy, order_number_legacy, bill_of_lading_legacy, ship_date_legacy,
  coalesce(plt_qty_legacy, 0.0) AS plt_qty_legacy,
  ship_location_pool, sender_name_pool, customer_po_number_pool, bill_of_lading_pool,
  coalesce(plt_qty_pool, 0.0) AS plt_qty_pool,
  coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) AS qty_difference,
  CASE WHEN coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_legacy, 0.0) = 0 THEN 'Y' ELSE 'N' END
    AS match
FROM {_L} l LEFT JOIN {_N} n ON l.bill_of_lading_legacy IS NOT DISTINCT FROM n.bill_of_lading_pool"""

POOL_VS_ERP_BY_POOL_SQL = f"""
SELECT ship_location_pool, sender_name_pool, receipt_location_pool, receiver_name_pool,
  customer_po_number_pool, coalesce(plt_qty_pool, 0.0) AS plt_qty_pool,
  ship_location_erp, customer_po_number_erp, actual_ship_date_erp, receipt_date_erp,
  ship_or_receipt_erp, coalesce(plt_qty_erp, 0.0) AS plt_qty_erp,
  coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_erp, 0.0) AS qty_difference,
  CASE WHEN coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_erp, 0.0) = 0 THEN 'Y' ELSE 'N' END
    AS match
FROM {_P} p LEFT JOIN {_E} e ON p.customer_po_number_pool IS NOT DISTINCT FROM e.customer_po_number_erp
WHERE ship_or_receipt_erp <> 'Receipt'"""

POOL_VS_ERP_BY_ERP_SQL = f"""
SELECT ship_location_erp, customer_po_number_erp, actual_ship_date_erp, receipt_date_erp,
  ship_or_receipt_erp, ship_location_pool, sender_name_pool, receipt_location_pool,
  receiver_name_pool, customer_po_number_pool,
  coalesce(plt_qty_erp, 0.0) AS plt_qty_erp, coalesce(plt_qty_pool, 0.0) AS plt_qty_pool,
  coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_erp, 0.0) AS qty_difference,
  CASE WHEN coalesce(plt_qty_pool, 0.0) - coalesce(plt_qty_erp, 0.0) = 0 THEN 'Y' ELSE 'N' END
    AS match
FROM {_E} e LEFT JOIN {_P} p ON e.customer_po_number_erp IS NOT DISTINCT FROM p.customer_po_number_pool"""

_BY_LEGACY_COLUMNS = """bill_of_lading_legacy, ship_date_legacy, plt_qty_legacy,
  bill_of_lading_pool, plt_qty_pool, qty_difference, match"""

FILTER_MATCH_SQL = f"""
SELECT {_BY_LEGACY_COLUMNS} FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) r WHERE match = 'N'"""

POOL_LEGACY_REPORT_BY_POOL_SQL = f"""
SELECT bill_of_lading_pool, plt_qty_pool, ship_date_legacy, bill_of_lading_legacy,
  ship_location_legacy, plt_qty_legacy, qty_difference, match
FROM ({POOL_VS_LEGACY_BY_POOL_SQL}) r WHERE match = 'N'"""

POOL_LEGACY_REPORT_BY_LEGACY_SQL = f"""
SELECT {_BY_LEGACY_COLUMNS} FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) r
WHERE ship_date_legacy BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""

POOL_ERP_REPORT_BY_POOL_SQL = f"""
SELECT customer_po_number_pool, plt_qty_pool, customer_po_number_erp, ship_or_receipt_erp,
  plt_qty_erp, qty_difference, match
FROM ({POOL_VS_ERP_BY_POOL_SQL}) r WHERE match = 'Y' AND ship_or_receipt_erp = 'Ship'"""

POOL_ERP_REPORT_BY_ERP_SQL = f"""
SELECT customer_po_number_erp, actual_ship_date_erp, ship_or_receipt_erp,
  customer_po_number_pool, plt_qty_erp, plt_qty_pool, qty_difference, match
FROM ({POOL_VS_ERP_BY_ERP_SQL}) r
WHERE actual_ship_date_erp BETWEEN DATE '2022-06-01' AND DATE '2022-08-31'"""


DISPLAY_NAMES_SQL = f"""
SELECT ship_location_legacy AS "Ship Location (Legacy)",
  order_number_legacy AS "Legacy Order # (Legacy)",
  bill_of_lading_legacy AS "Bill of Lading (Legacy)",
  ship_date_legacy AS "Ship Date (Legacy)",
  plt_qty_legacy AS "Plt Qty (Legacy)",
  ship_location_pool AS "Ship Location (Pool)",
  sender_name_pool AS "Sender Name (Pool)",
  receipt_location_pool AS "Receipt Location (Pool)",
  receiver_name_pool AS "Receiver Name (Pool)",
  customer_po_number_pool AS "Customer PO # (Pool)",
  bill_of_lading_pool AS "Bill of Lading (Pool)",
  plt_qty_pool AS "Plt Qty (Pool)",
  qty_difference AS "Plt Qty (Pool) - Plt Qty (Legacy)",
  match AS "Match"
FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) r"""
