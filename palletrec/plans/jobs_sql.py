"""Reference SQL (DuckDB) for the row counts the stored jobs report."""

from palletrec.operators.compare_sql import (
    POOL_VS_ERP_BY_ERP_SQL,
    POOL_VS_ERP_BY_POOL_SQL,
    POOL_VS_LEGACY_BY_LEGACY_SQL,
    POOL_VS_LEGACY_BY_POOL_SQL,
)
from palletrec.operators.erp_sql import CLEAN_ERP_SQL
from palletrec.operators.legacy_sql import CLEAN_LEGACY_SQL
from palletrec.operators.pool_sql import CLEAN_POOL_NARROW_SQL, CLEAN_POOL_WIDE_SQL, RECEIPT_MAP_SQL


def _counts(label: str, parts: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, count(*) AS rows FROM ({sql}) q" for name, sql in parts)


EXPORT_CLEANED_FEEDS_SQL = _counts("feed", [
    ("legacy", CLEAN_LEGACY_SQL), ("erp", CLEAN_ERP_SQL), ("pool", CLEAN_POOL_WIDE_SQL)])

EXPORT_RECONCILIATIONS_SQL = _counts("report", [
    ("pool_vs_legacy_by_pool", POOL_VS_LEGACY_BY_POOL_SQL),
    ("pool_vs_legacy_by_legacy", POOL_VS_LEGACY_BY_LEGACY_SQL),
    ("pool_vs_erp_by_pool", POOL_VS_ERP_BY_POOL_SQL),
    ("pool_vs_erp_by_erp", POOL_VS_ERP_BY_ERP_SQL)])

RECONCILE_ALL_SQL = _counts("output", [
    ("clean_legacy", CLEAN_LEGACY_SQL), ("clean_erp", CLEAN_ERP_SQL),
    ("receipt_map", RECEIPT_MAP_SQL), ("clean_pool_wide", CLEAN_POOL_WIDE_SQL),
    ("clean_pool_narrow", CLEAN_POOL_NARROW_SQL),
    ("pool_vs_legacy_by_pool", POOL_VS_LEGACY_BY_POOL_SQL),
    ("pool_vs_legacy_by_legacy", POOL_VS_LEGACY_BY_LEGACY_SQL),
    ("pool_vs_erp_by_pool", POOL_VS_ERP_BY_POOL_SQL),
    ("pool_vs_erp_by_erp", POOL_VS_ERP_BY_ERP_SQL)])
