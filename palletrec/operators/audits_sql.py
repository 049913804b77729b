"""Reference SQL (DuckDB) for the audits and choice lists."""

from palletrec.operators.compare_sql import (
    POOL_NARROW_VS_LEGACY_BY_LEGACY_SQL,
    POOL_VS_ERP_BY_ERP_SQL,
    POOL_VS_ERP_BY_POOL_SQL,
    POOL_VS_LEGACY_BY_LEGACY_SQL,
    POOL_VS_LEGACY_BY_POOL_SQL,
)
from palletrec.functions import sql_fragments as S
from palletrec.operators.erp_sql import CLEAN_ERP_SQL
from palletrec.operators.legacy_sql import CLEAN_LEGACY_SQL
from palletrec.operators.pool_sql import CLEAN_POOL_WIDE_SQL, POOL_BY_PO_SQL

LEGACY_BILLS_MISSING_FROM_POOL_SQL = f"""
SELECT * FROM ({CLEAN_LEGACY_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_POOL_WIDE_SQL}) w WHERE w.bill_of_lading = l.bill_of_lading)"""

POOL_BILLS_MISSING_FROM_LEGACY_SQL = f"""
SELECT * FROM ({CLEAN_POOL_WIDE_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_LEGACY_SQL}) l WHERE l.bill_of_lading = w.bill_of_lading)"""

ERP_POS_MISSING_FROM_POOL_SQL = f"""
SELECT * FROM ({CLEAN_ERP_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM ({POOL_BY_PO_SQL}) p
                  WHERE p.customer_po_number IS NOT DISTINCT FROM e.customer_po_number)"""

_FLAGS = """
  count(*) AS rows,
  count(*) FILTER (WHERE ship_location IS NULL) AS na_location,
  count(*) FILTER (WHERE substr(bill_of_lading,
      length(coalesce(CAST(ship_location AS VARCHAR), 'NA')) + 1) = 'NA') AS na_bill,
  count(*) FILTER (WHERE bill_of_lading = 'NANA') AS na_both"""

NULL_KEY_AUDIT_SQL = f"""
WITH f AS (
  SELECT 'legacy' AS feed, {_FLAGS} FROM ({CLEAN_LEGACY_SQL}) l
  UNION ALL
  SELECT 'pool' AS feed, {_FLAGS} FROM ({CLEAN_POOL_WIDE_SQL}) w)
SELECT feed, rows, na_location, na_bill, na_both,
  (SELECT na_both FROM f WHERE feed = 'legacy') * (SELECT na_both FROM f WHERE feed = 'pool')
    AS pairs_nana
FROM f"""

BILL_KEY_FANOUT_SQL = f"""
SELECT l.bill_of_lading, l.legacy_rows, w.pool_rows, l.legacy_rows * w.pool_rows AS pairs
FROM (SELECT bill_of_lading, count(*) AS legacy_rows FROM ({CLEAN_LEGACY_SQL}) x
      GROUP BY bill_of_lading) l
JOIN (SELECT bill_of_lading, count(*) AS pool_rows FROM ({CLEAN_POOL_WIDE_SQL}) y
      GROUP BY bill_of_lading) w ON l.bill_of_lading = w.bill_of_lading
WHERE l.legacy_rows * w.pool_rows >= 2"""

MATCH_RATE_BY_LOCATION_SQL = f"""
SELECT ship_location_legacy, count(*) AS rows,
  count(*) FILTER (WHERE match = 'Y') AS matched,
  count(*) FILTER (WHERE match = 'N') AS differing,
  count(*) FILTER (WHERE bill_of_lading_pool IS NULL) AS unpartnered,
  coalesce(sum(abs(qty_difference)), 0.0) AS abs_difference
FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) r GROUP BY ship_location_legacy"""

LARGEST_DIFFERENCES_SQL = f"""
WITH r AS (SELECT *, abs(qty_difference) AS abs_difference FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) x)
SELECT bill_of_lading_legacy, ship_location_legacy, ship_date_legacy, plt_qty_legacy,
  bill_of_lading_pool, plt_qty_pool, qty_difference, abs_difference
FROM r WHERE abs_difference >= (
  SELECT min(abs_difference) FROM (
    SELECT abs_difference FROM r ORDER BY abs_difference DESC LIMIT 100) t)"""

CHOICES_LOCATION_SQL = f"""
SELECT feed, location FROM (
  SELECT DISTINCT 'legacy' AS feed, ship_location AS location, NULL::DOUBLE AS num
  FROM ({CLEAN_LEGACY_SQL}) l WHERE ship_location IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'erp' AS feed, CAST(CAST(ship_location AS DECIMAL(38, 0)) AS VARCHAR) AS location,
    ship_location AS num
  FROM ({CLEAN_ERP_SQL}) e WHERE ship_location IS NOT NULL) c
ORDER BY feed, num, location"""

LATE_NOTIFIED_MOVEMENTS_SQL = """
SELECT * FROM (
  SELECT umi, source_file, line_no, landed_at, sender_name, receiver_name, reference2,
    CAST(try_strptime(trim(movement_date), '%d.%m.%Y') AS DATE) AS moved_on,
    CAST(try_strptime(trim(date_of_notification), '%d.%m.%Y') AS DATE) AS notified_on,
    CAST(CAST(try_strptime(trim(date_of_notification), '%d.%m.%Y') AS DATE)
       - CAST(try_strptime(trim(movement_date), '%d.%m.%Y') AS DATE) AS INTEGER) AS days_late
  FROM pool_movements) m
WHERE days_late > 7"""

ERP_MATCH_RATE_BY_LOCATION_SQL = f"""
SELECT ship_location_erp, count(*) AS rows,
  count(*) FILTER (WHERE match = 'Y') AS matched,
  count(*) FILTER (WHERE match = 'N') AS differing,
  count(*) FILTER (WHERE receipt_location_pool IS NULL) AS unpartnered,
  coalesce(sum(abs(qty_difference)), 0.0) AS abs_difference
FROM ({POOL_VS_ERP_BY_ERP_SQL}) r GROUP BY ship_location_erp"""

WEEKLY_PALLET_FLOW_SQL = """
WITH lines AS (
  SELECT nullif(trim(sender_name), '') AS sender, nullif(trim(receiver_name), '') AS receiver,
    CAST(date_trunc('week', CAST(try_strptime(trim(movement_date), '%d.%m.%Y') AS DATE)) AS DATE)
      AS week_start,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS qty
  FROM pool_movements),
sides AS (
  SELECT sender AS party, week_start, qty, 'sent' AS side FROM lines
  UNION ALL
  SELECT receiver AS party, week_start, qty, 'received' AS side FROM lines)
SELECT party, week_start,
  coalesce(sum(qty) FILTER (WHERE side = 'sent'), 0.0) AS pallets_sent,
  coalesce(sum(qty) FILTER (WHERE side = 'received'), 0.0) AS pallets_received,
  count(*) FILTER (WHERE qty IS NULL) AS unreadable_lines,
  coalesce(sum(qty) FILTER (WHERE side = 'received'), 0.0)
    - coalesce(sum(qty) FILTER (WHERE side = 'sent'), 0.0) AS net_pallets
FROM sides GROUP BY party, week_start"""


def _summary(name: str, sql: str, other: str) -> str:
    return f"""SELECT '{name}' AS report, count(*) AS rows,
  count(*) FILTER (WHERE match = 'Y') AS matched, count(*) FILTER (WHERE match = 'N') AS differing,
  coalesce(sum(plt_qty_pool), 0.0) AS pool_pallets, coalesce(sum({other}), 0.0) AS other_pallets,
  coalesce(sum(abs(qty_difference)), 0.0) AS abs_difference FROM ({sql}) r"""


RECONCILIATION_SUMMARY_SQL = "\nUNION ALL\n".join([
    _summary("pool_vs_legacy_by_pool", POOL_VS_LEGACY_BY_POOL_SQL, "plt_qty_legacy"),
    _summary("pool_vs_legacy_by_legacy", POOL_VS_LEGACY_BY_LEGACY_SQL, "plt_qty_legacy"),
    _summary("pool_narrow_vs_legacy_by_legacy", POOL_NARROW_VS_LEGACY_BY_LEGACY_SQL,
             "plt_qty_legacy"),
    _summary("pool_vs_erp_by_pool", POOL_VS_ERP_BY_POOL_SQL, "plt_qty_erp"),
    _summary("pool_vs_erp_by_erp", POOL_VS_ERP_BY_ERP_SQL, "plt_qty_erp"),
])

_LATE_KEY = (S.key_part(S.pad_left(S.reference_location(S.clean_text("reference2")), 3)) + " || "
             + S.key_part(S.pad_left(S.reference_bill(S.clean_text("reference2")), 5)))

DIFFERENCES_FROM_LATE_NOTIFICATIONS_SQL = f"""
WITH late AS (
  SELECT {_LATE_KEY} AS k, {S.plain_number('quantity')} AS q
  FROM pool_movements
  WHERE CAST(try_strptime(trim(date_of_notification), '%d.%m.%Y') AS DATE)
      - CAST(try_strptime(trim(movement_date), '%d.%m.%Y') AS DATE) > 7),
per_key AS (SELECT k, count(*) AS late_lines, coalesce(sum(q), 0.0) AS late_pallets
            FROM late GROUP BY k)
SELECT r.bill_of_lading_legacy, r.ship_location_legacy, r.ship_date_legacy, r.plt_qty_legacy,
  r.bill_of_lading_pool, r.plt_qty_pool, r.qty_difference,
  coalesce(p.late_lines, 0) AS late_lines, coalesce(p.late_pallets, 0.0) AS late_pallets
FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL}) r LEFT JOIN per_key p ON r.bill_of_lading_legacy = p.k
WHERE r.match = 'N'"""
