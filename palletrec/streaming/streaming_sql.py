"""Reference SQL (DuckDB) for the stream queries: their final result after
the whole invoice table has arrived."""

from palletrec.operators.compare_sql import POOL_VS_LEGACY_BY_LEGACY_SQL
from palletrec.sources.sources_sql import LOAD_INVOICE_FILES_SQL, UPSERT_POOL_MOVEMENTS_SQL

INVOICE_STREAM_SQL = LOAD_INVOICE_FILES_SQL

# The legacy-based reconciliation with the upserted movements in place of the
# landed movement table.
RECONCILE_STREAM_SQL = f"""
WITH upserted AS ({UPSERT_POOL_MOVEMENTS_SQL})
SELECT bill_of_lading_legacy, ship_date_legacy, plt_qty_legacy, bill_of_lading_pool,
  plt_qty_pool, qty_difference, match
FROM ({POOL_VS_LEGACY_BY_LEGACY_SQL.replace("FROM pool_movements", "FROM upserted")}) r"""
