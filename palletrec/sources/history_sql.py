"""Reference SQL (DuckDB) for statements and restatements, over ``invoice_text`` and
``invoice_archive``."""

from palletrec.functions import sql_fragments as S
from palletrec.sources.sources_sql import FIELDS, INVOICE_COLUMNS, parsed


def _day(x: str) -> str:
    return f"CAST(try_strptime(trim({x}), '%d.%m.%Y') AS DATE)"


ACCOUNT_STATEMENT_SQL = f"""
WITH latest AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM invoice_archive
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)),
f AS (SELECT file_name, line_no, {FIELDS} AS v FROM latest),
i AS (
  SELECT file_name,
    max({S.clean_text('v[2]')}) FILTER (WHERE line_no = 4) AS account,
    max({S.clean_text('v[2]')}) FILTER (WHERE line_no = 12) AS product_code,
    max({S.clean_text('v[2]')}) FILTER (WHERE line_no = 5) AS invoice_number,
    max({_day('v[2]')}) FILTER (WHERE line_no = 7) AS period_from,
    max({_day('v[3]')}) FILTER (WHERE line_no = 7) AS period_to,
    max({S.plain_number('v[3]')}) FILTER (WHERE line_no = 12) AS opening_balance,
    max({S.plain_number('v[4]')}) FILTER (WHERE line_no = 12) AS closing_balance
  FROM f GROUP BY file_name)
SELECT *, CAST(period_from - lag(period_to) OVER w - 1 AS INTEGER) AS days_missing,
  opening_balance - lag(closing_balance) OVER w AS carry_difference
FROM i
WINDOW w AS (PARTITION BY account, product_code ORDER BY period_from NULLS FIRST, file_name)"""

_DELIVERED = "SELECT * FROM invoice_text UNION ALL SELECT * FROM invoice_archive"
_CONTENT = ", ".join(c for c in INVOICE_COLUMNS if c != "umi")

INVOICE_RESTATEMENTS_SQL = f"""
WITH deliveries AS (
  SELECT *, lag(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at) AS previous
  FROM (SELECT DISTINCT file_name, arrived_at FROM ({_DELIVERED}) d) e),
lines AS (
  SELECT file_name, arrived_at, umi, quantity, row({_CONTENT}) AS content
  FROM ({parsed(_DELIVERED, INVOICE_COLUMNS)}) p WHERE umi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, arrived_at, umi ORDER BY line_no) = 1),
later AS (
  SELECT l.*, d.previous FROM lines l
  JOIN deliveries d ON l.file_name = d.file_name AND l.arrived_at = d.arrived_at
  WHERE previous IS NOT NULL),
earlier AS (
  SELECT l.*, d.arrived_at AS compared FROM lines l
  JOIN deliveries d ON l.file_name = d.file_name AND l.arrived_at = d.previous)
SELECT coalesce(a.file_name, b.file_name) AS file_name,
  coalesce(a.arrived_at, b.compared) AS arrived_at, coalesce(a.umi, b.umi) AS umi,
  CASE WHEN b.umi IS NULL THEN 'added' WHEN a.umi IS NULL THEN 'removed' ELSE 'changed' END
    AS change,
  b.quantity AS quantity_before, a.quantity AS quantity_after
FROM later a FULL JOIN earlier b
  ON a.file_name = b.file_name AND a.arrived_at = b.compared AND a.umi = b.umi
WHERE a.umi IS NULL OR b.umi IS NULL OR a.content IS DISTINCT FROM b.content"""
