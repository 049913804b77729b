"""Reference SQL (DuckDB) for shipments without invoices and lines without shipments."""

from palletrec.functions import sql_fragments as S
from palletrec.operators.erp_sql import PO_FALLBACK_ERP_SQL
from palletrec.operators.legacy_sql import PAD_LEGACY_KEYS_SQL, SUM_LENIENT_LEGACY_SQL

_REF2 = S.clean_text("reference2")
_LOCATION = S.pad_left(S.reference_location(_REF2), 3)
_BILL = S.pad_left(S.reference_bill(_REF2), 5)
LINE_KEY = f"{S.key_part(_LOCATION)} || {S.key_part(_BILL)}"

LATEST_LINES_SQL = """
SELECT * FROM pool_movements
QUALIFY row_number() OVER (PARTITION BY umi ORDER BY landed_at DESC) = 1"""

SUGGEST_BILL_MATCHES_SQL = f"""
WITH shipped AS (
  SELECT order_number, ship_date, plt_qty, {S.pad_left('ship_location', 3)} AS loc,
    {S.pad_left('bill_of_lading', 5)} AS bill
  FROM ({SUM_LENIENT_LEGACY_SQL}) s),
l AS (
  SELECT *, {S.key_part('loc')} || {S.key_part('bill')} AS k FROM shipped
  WHERE {S.key_part('loc')} || {S.key_part('bill')} NOT IN (SELECT {LINE_KEY} FROM pool_movements)),
p AS (
  SELECT umi, {LINE_KEY} AS k, {S.plain_number(_LOCATION)} AS loc, {_BILL} AS bill,
    {S.plain_number('quantity')} AS qty,
    CAST(try_strptime(trim(movement_date), '%d.%m.%Y') AS DATE) AS day
  FROM ({LATEST_LINES_SQL}) m
  WHERE {LINE_KEY} NOT IN (SELECT bill_key FROM ({PAD_LEGACY_KEYS_SQL}) b)),
pairs AS (
  SELECT l.k AS bill_of_lading_legacy, order_number AS order_number_legacy,
    ship_date AS ship_date_legacy, plt_qty AS plt_qty_legacy, umi, p.k AS bill_of_lading_pool,
    day AS movement_date, CAST(abs(ship_date - day) AS INTEGER) AS days_apart,
    coalesce({S.plain_number('l.loc')} = p.loc, false) AS same_location,
    coalesce(l.bill = p.bill, false) AS same_bill
  FROM l JOIN p ON l.plt_qty = p.qty AND abs(l.ship_date - p.day) <= 7)
SELECT * FROM pairs WHERE same_location OR same_bill"""

UNEXPLAINED_MOVEMENTS_SQL = f"""
WITH lines AS (
  SELECT umi, source_file, line_no, landed_at, transaction_type, {LINE_KEY} AS bill_of_lading,
    coalesce({S.clean_text('reference3')}, {S.whole_number_text(_REF2)}) AS customer_po_number,
    {S.plain_number('quantity')} AS plt_qty,
    {_LOCATION} IS NOT NULL AND {_BILL} IS NOT NULL AS whole_key
  FROM pool_movements)
SELECT umi, source_file, line_no, landed_at, transaction_type, bill_of_lading,
  customer_po_number, plt_qty
FROM lines
WHERE NOT (whole_key AND bill_of_lading IN (SELECT bill_key FROM ({PAD_LEGACY_KEYS_SQL}) b))
  AND coalesce(customer_po_number NOT IN (
    SELECT customer_po_number FROM ({PO_FALLBACK_ERP_SQL}) e
    WHERE customer_po_number IS NOT NULL), true)"""
