"""Reference SQL (DuckDB) for the pool invoice queries, over a view named
``pool_movements``."""

from palletrec.functions import sql_fragments as S

_REF2 = S.clean_text("reference2")
_REF3 = S.clean_text("reference3")

POOL_LINES_SQL = f"""
SELECT umi,
  {S.clean_text('sender_name')} AS sender_name,
  {S.clean_text('receiver_name')} AS receiver_name,
  {S.plain_number('quantity')} AS plt_qty,
  coalesce({_REF3}, {S.whole_number_text(_REF2)}) AS customer_po_number,
  {S.reference_location(_REF2)} AS location_text,
  {S.reference_bill(_REF2)} AS bill
FROM pool_movements"""

RECEIPT_MAP_SQL = f"""
SELECT receiver_name, location_text, {S.plain_number('location_text')} AS receipt_location
FROM (SELECT DISTINCT sender_name AS receiver_name, location_text FROM ({POOL_LINES_SQL}) l) d"""

RECEIPT_FANOUT_SQL = f"""
SELECT l.umi, l.receiver_name, m.receipt_location, l.plt_qty
FROM ({POOL_LINES_SQL}) l
LEFT JOIN ({RECEIPT_MAP_SQL}) m ON l.receiver_name IS NOT DISTINCT FROM m.receiver_name"""

CLEAN_POOL_WIDE_SQL = f"""
SELECT ship_location, sender_name, coalesce(receipt_location, 0.0) AS receipt_location,
  receiver_name, customer_po_number,
  {S.key_part('ship_location')} || {S.key_part(S.pad_left('bill', 5))} AS bill_of_lading,
  plt_qty
FROM (
  SELECT {S.pad_left('location_text', 3)} AS ship_location, sender_name, receipt_location,
    receiver_name, customer_po_number, bill, plt_qty
  FROM (
    SELECT l.customer_po_number, l.bill, l.location_text, l.sender_name, m.receipt_location,
      l.receiver_name,
      CASE WHEN count(*) = count(l.plt_qty) THEN sum(l.plt_qty) END AS plt_qty
    FROM ({POOL_LINES_SQL}) l
    LEFT JOIN ({RECEIPT_MAP_SQL}) m ON l.receiver_name IS NOT DISTINCT FROM m.receiver_name
    GROUP BY l.customer_po_number, l.bill, l.location_text, l.sender_name, m.receipt_location,
      l.receiver_name
  ) g
) p"""

CLEAN_POOL_NARROW_SQL = f"""
SELECT {S.plain_number('loc')} AS ship_location, sender_name, customer_po_number,
  {S.key_part('loc')} || {S.key_part(S.pad_left('bill', 5))} AS bill_of_lading, plt_qty
FROM (
  SELECT {S.pad_left('location_text', 3)} AS loc, sender_name, customer_po_number, bill,
    CASE WHEN count(*) = count(plt_qty) THEN sum(plt_qty) END AS plt_qty
  FROM ({POOL_LINES_SQL}) l
  GROUP BY customer_po_number, bill, location_text, sender_name
) g"""

POOL_BY_PO_SQL = f"""
SELECT ship_location, sender_name, receipt_location, receiver_name, customer_po_number,
  CASE WHEN count(*) = count(plt_qty) THEN sum(plt_qty) END AS plt_qty
FROM ({CLEAN_POOL_WIDE_SQL}) w
GROUP BY ship_location, sender_name, receipt_location, receiver_name, customer_po_number"""

SPLIT_REFERENCE_SQL = f"""
SELECT umi, reference2, {S.reference_location(_REF2)} AS ship_location,
  {S.reference_bill(_REF2)} AS bill_of_lading
FROM pool_movements"""

QUANTITY_NUMBER_SQL = f"""
SELECT umi, quantity, {S.plain_number('quantity')} AS plt_qty FROM pool_movements"""

PO_FALLBACK_POOL_SQL = f"""
SELECT umi, reference2, reference3,
  coalesce({_REF3}, {S.whole_number_text(_REF2)}) AS customer_po_number
FROM pool_movements"""

BAD_POOL_QUANTITIES_SQL = f"""
SELECT umi, source_file, line_no, landed_at, quantity FROM pool_movements
WHERE {S.plain_number('quantity')} IS NULL"""

REPEATED_MOVEMENTS_SQL = """
SELECT umi, count(*) AS copies, count(DISTINCT landed_at) AS landings,
  count(DISTINCT source_file) AS files
FROM pool_movements GROUP BY umi HAVING count(*) >= 2"""

FANOUT_AUDIT_SQL = f"""
WITH lines AS ({POOL_LINES_SQL}),
fan AS ({RECEIPT_FANOUT_SQL}),
multi AS (
  SELECT count(*) AS names_multi FROM (
    SELECT DISTINCT l.receiver_name FROM lines l
    JOIN (SELECT receiver_name FROM ({RECEIPT_MAP_SQL}) m GROUP BY receiver_name
          HAVING count(*) >= 2) k
      ON l.receiver_name IS NOT DISTINCT FROM k.receiver_name) d)
SELECT (SELECT count(*) FROM lines) AS lines,
  (SELECT coalesce(sum(plt_qty), 0.0) FROM lines) AS line_pallets,
  (SELECT count(*) FROM fan) AS fanned_rows,
  (SELECT coalesce(sum(plt_qty), 0.0) FROM fan) AS fanned_pallets,
  (SELECT names_multi FROM multi) AS names_multi"""

POOL_REPORT_SQL = CLEAN_POOL_NARROW_SQL
