"""Reference SQL (DuckDB) for the invoice audit, over ``invoice_files`` and both extracts."""

from palletrec.functions import sql_fragments as S
from palletrec.operators.erp_sql import PO_FALLBACK_ERP_SQL
from palletrec.operators.legacy_sql import PAD_LEGACY_KEYS_SQL
from palletrec.operators.unbilled_sql import LINE_KEY
from palletrec.sources.history_sql import ACCOUNT_STATEMENT_SQL
from palletrec.sources.sources_sql import FIELDS, INVOICE_COLUMNS, parsed

_LINES = parsed("SELECT * FROM invoice_files", INVOICE_COLUMNS)


def _day(x: str) -> str:
    return f"CAST(try_strptime(trim({x}), '%d.%m.%Y') AS DATE)"


PALLET_DAYS_CHECK_SQL = f"""
WITH f AS (
  SELECT file_name, arrived_at, line_no, {FIELDS} AS v
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS l FROM invoice_files) t
  WHERE line_no <= 12),
h AS (
  SELECT file_name, arrived_at, max({S.clean_text('v[2]')}) FILTER (WHERE line_no = 12) AS product,
    max({_day('v[2]')}) FILTER (WHERE line_no = 7) AS a,
    max({_day('v[3]')}) FILTER (WHERE line_no = 7) AS b,
    max({S.plain_number('v[3]')}) FILTER (WHERE line_no = 12) AS opening,
    max({S.plain_number("regexp_replace(trim(v[5]), '[.]$', '')")}) FILTER (WHERE line_no = 12)
      AS charged_days
  FROM f GROUP BY ALL),
m AS (
  SELECT file_name, arrived_at, product_code, {_day('pricing_date')} AS p, {S.plain_number('quantity')} AS q,
    transaction_type IN ('Transfer In', 'Depot Issue') AS received
  FROM ({_LINES}) l
  WHERE transaction_type IN ('Transfer In', 'Depot Issue', 'Transfer Out', 'Depot Return')),
s AS (
  SELECT h.file_name, h.arrived_at, charged_days,
    opening * (b - a + 1)
      + coalesce(sum(CASE WHEN received THEN q * (b - p + 1) ELSE -q * (b - p) END), 0)
      AS expected_days,
    CASE WHEN a IS NOT NULL THEN coalesce(
      sum(CASE WHEN received THEN q * (a - p) ELSE -q * (a - p - 1) END) FILTER (WHERE p < a), 0)
      END AS backdated_days
  FROM h LEFT JOIN m ON h.file_name = m.file_name AND h.arrived_at = m.arrived_at
    AND product = product_code
  GROUP BY h.file_name, h.arrived_at, charged_days, opening, a, b)
SELECT *, charged_days - expected_days AS days_difference FROM s"""

AUDIT_INVOICES_SQL = f"""
WITH latest AS (SELECT file_name, max(arrived_at) AS arrived_at FROM invoice_files GROUP BY ALL),
statement AS ({ACCOUNT_STATEMENT_SQL.replace('invoice_archive', 'invoice_files')}),
days AS ({PALLET_DAYS_CHECK_SQL}),
lines AS (
  SELECT file_name, arrived_at, l.product_code, {S.plain_number('quantity')} AS q,
    CASE WHEN transaction_type IN ('Transfer In', 'Depot Issue') THEN 1
         WHEN transaction_type IN ('Transfer Out', 'Depot Return') THEN -1 END AS sign,
    coalesce({S.clean_text('reference3')}, {S.whole_number_text(S.clean_text('reference2'))}) AS po,
    CASE WHEN {S.clean_text('reference2')} IS NOT NULL THEN {LINE_KEY} END AS bill
  FROM ({_LINES}) l),
marked AS (
  SELECT *, coalesce(bill IN (SELECT bill_key FROM ({PAD_LEGACY_KEYS_SQL}) b), false)
    OR coalesce(po IN (SELECT customer_po_number FROM ({PO_FALLBACK_ERP_SQL}) e
                       WHERE customer_po_number IS NOT NULL), false) AS known
  FROM lines),
per AS (
  SELECT file_name, arrived_at, count(*) AS lines, count(*) FILTER (WHERE q IS NULL) AS bad_lines,
    sum(sign * q) FILTER (WHERE m.product_code = s.product_code) AS net,
    count(*) FILTER (WHERE NOT known) AS unexplained_lines,
    sum(q) FILTER (WHERE NOT known) AS unexplained_pallets
  FROM marked m JOIN statement s USING (file_name) GROUP BY ALL)
SELECT file_name, account, invoice_number, coalesce(lines, 0) AS lines,
  coalesce(bad_lines, 0) AS bad_lines,
  closing_balance - opening_balance - coalesce(net, 0) AS balance_difference,
  carry_difference, days_difference, coalesce(unexplained_lines, 0) AS unexplained_lines,
  coalesce(unexplained_pallets, 0) AS unexplained_pallets
FROM latest JOIN statement USING (file_name) JOIN days USING (file_name, arrived_at)
LEFT JOIN per USING (file_name, arrived_at)"""
