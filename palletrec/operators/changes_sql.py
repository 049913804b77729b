"""Reference SQL (DuckDB) for the changes that newly landed invoices make."""

from palletrec.operators.legacy_sql import CLEAN_LEGACY_SQL
from palletrec.operators.pool_sql import CLEAN_POOL_NARROW_SQL

_SINCE = "TIMESTAMP '2024-10-01 00:00:00'"
_EARLIER = f"(SELECT * FROM pool_movements WHERE CAST(landed_at AS TIMESTAMP) < {_SINCE}) earlier"


def _invoiced(narrow: str) -> str:
    return f"SELECT bill_of_lading AS b, sum(plt_qty) AS q FROM ({narrow}) n GROUP BY bill_of_lading"


RECONCILIATION_CHANGES_SQL = f"""
WITH s AS (
  SELECT bill_of_lading, coalesce(sum(plt_qty), 0.0) AS plt_qty_legacy
  FROM ({CLEAN_LEGACY_SQL}) c GROUP BY bill_of_lading),
before_then AS ({_invoiced(CLEAN_POOL_NARROW_SQL.replace("pool_movements", _EARLIER))}),
after_then AS ({_invoiced(CLEAN_POOL_NARROW_SQL)}),
r AS (
  SELECT bill_of_lading, plt_qty_legacy, coalesce(x.q, 0.0) AS plt_qty_before,
    coalesce(y.q, 0.0) AS plt_qty_after
  FROM s LEFT JOIN before_then x ON bill_of_lading = x.b
  LEFT JOIN after_then y ON bill_of_lading = y.b)
SELECT *, CASE WHEN plt_qty_before = plt_qty_legacy THEN 'Y' ELSE 'N' END AS match_before,
  CASE WHEN plt_qty_after = plt_qty_legacy THEN 'Y' ELSE 'N' END AS match_after
FROM r WHERE plt_qty_before <> plt_qty_after"""
