"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from palletrec import catalog
from palletrec.operators import (
    audits_sql,
    changes_sql,
    compare_sql,
    erp_sql,
    legacy_sql,
    pool_sql,
    unbilled_sql,
)
from palletrec.plans import invoice_audit_sql, jobs_sql
from palletrec.sources import history_sql, sources_sql
from palletrec.streaming import streaming_sql

from tests.compare_util import same_rows

CASES = [
    ("receipt_map", catalog.receipt_map, pool_sql.RECEIPT_MAP_SQL),
    ("receipt_fanout", catalog.receipt_fanout, pool_sql.RECEIPT_FANOUT_SQL),
    ("sum_lenient_legacy", catalog.sum_lenient_legacy, legacy_sql.SUM_LENIENT_LEGACY_SQL),
    ("sum_strict_erp", catalog.sum_strict_erp, erp_sql.SUM_STRICT_ERP_SQL),
    ("clean_legacy", catalog.clean_legacy, legacy_sql.CLEAN_LEGACY_SQL),
    ("clean_erp", catalog.clean_erp, erp_sql.CLEAN_ERP_SQL),
    ("clean_pool_wide", catalog.clean_pool_wide, pool_sql.CLEAN_POOL_WIDE_SQL),
    ("clean_pool_narrow", catalog.clean_pool_narrow, pool_sql.CLEAN_POOL_NARROW_SQL),
    ("pool_by_po", catalog.pool_by_po, pool_sql.POOL_BY_PO_SQL),
    ("strip_order_prefix", catalog.strip_order_prefix, legacy_sql.STRIP_ORDER_PREFIX_SQL),
    ("plant_digits", catalog.plant_digits, erp_sql.PLANT_DIGITS_SQL),
    ("pad_legacy_keys", catalog.pad_legacy_keys, legacy_sql.PAD_LEGACY_KEYS_SQL),
    ("split_reference", catalog.split_reference, pool_sql.SPLIT_REFERENCE_SQL),
    ("quantity_number", catalog.quantity_number, pool_sql.QUANTITY_NUMBER_SQL),
    ("po_fallback_pool", catalog.po_fallback_pool, pool_sql.PO_FALLBACK_POOL_SQL),
    ("po_fallback_erp", catalog.po_fallback_erp, erp_sql.PO_FALLBACK_ERP_SQL),
    ("parse_legacy_dates", catalog.parse_legacy_dates, legacy_sql.PARSE_LEGACY_DATES_SQL),
    ("serial_dates", catalog.serial_dates, erp_sql.SERIAL_DATES_SQL),
    ("ship_or_receipt", catalog.ship_or_receipt, erp_sql.SHIP_OR_RECEIPT_SQL),
    ("pool_vs_legacy_by_pool", catalog.pool_vs_legacy_by_pool,
     compare_sql.POOL_VS_LEGACY_BY_POOL_SQL),
    ("pool_vs_legacy_by_legacy", catalog.pool_vs_legacy_by_legacy,
     compare_sql.POOL_VS_LEGACY_BY_LEGACY_SQL),
    ("pool_vs_erp_by_pool", catalog.pool_vs_erp_by_pool, compare_sql.POOL_VS_ERP_BY_POOL_SQL),
    ("pool_vs_erp_by_erp", catalog.pool_vs_erp_by_erp, compare_sql.POOL_VS_ERP_BY_ERP_SQL),
    ("pool_narrow_vs_legacy_by_legacy", catalog.pool_narrow_vs_legacy_by_legacy,
     compare_sql.POOL_NARROW_VS_LEGACY_BY_LEGACY_SQL),
    ("filter_locations", catalog.filter_locations, legacy_sql.FILTER_LOCATIONS_SQL),
    ("filter_ship_receipt", catalog.filter_ship_receipt, erp_sql.FILTER_SHIP_RECEIPT_SQL),
    ("filter_match", catalog.filter_match, compare_sql.FILTER_MATCH_SQL),
    ("filter_date_range", catalog.filter_date_range, legacy_sql.FILTER_DATE_RANGE_SQL),
    ("choices_location", catalog.choices_location, audits_sql.CHOICES_LOCATION_SQL),
    ("choices_ship_receipt", catalog.choices_ship_receipt, erp_sql.CHOICES_SHIP_RECEIPT_SQL),
    ("read_legacy_layout", catalog.read_legacy_layout, sources_sql.READ_LEGACY_LAYOUT_SQL),
    ("read_erp_layout", catalog.read_erp_layout, sources_sql.READ_ERP_LAYOUT_SQL),
    ("clean_names", catalog.clean_names, sources_sql.CLEAN_NAMES_SQL),
    ("duplicate_invoice_deliveries", catalog.duplicate_invoice_deliveries,
     sources_sql.DUPLICATE_INVOICE_DELIVERIES_SQL),
    ("repeated_movements", catalog.repeated_movements, pool_sql.REPEATED_MOVEMENTS_SQL),
    ("fanout_audit", catalog.fanout_audit, pool_sql.FANOUT_AUDIT_SQL),
    ("null_key_audit", catalog.null_key_audit, audits_sql.NULL_KEY_AUDIT_SQL),
    ("bill_key_fanout", catalog.bill_key_fanout, audits_sql.BILL_KEY_FANOUT_SQL),
    ("poisoned_erp_groups", catalog.poisoned_erp_groups, erp_sql.POISONED_ERP_GROUPS_SQL),
    ("bad_pool_quantities", catalog.bad_pool_quantities, pool_sql.BAD_POOL_QUANTITIES_SQL),
    ("unparsed_legacy_dates", catalog.unparsed_legacy_dates,
     legacy_sql.UNPARSED_LEGACY_DATES_SQL),
    ("legacy_bills_missing_from_pool", catalog.legacy_bills_missing_from_pool,
     audits_sql.LEGACY_BILLS_MISSING_FROM_POOL_SQL),
    ("pool_bills_missing_from_legacy", catalog.pool_bills_missing_from_legacy,
     audits_sql.POOL_BILLS_MISSING_FROM_LEGACY_SQL),
    ("erp_pos_missing_from_pool", catalog.erp_pos_missing_from_pool,
     audits_sql.ERP_POS_MISSING_FROM_POOL_SQL),
    ("match_rate_by_location", catalog.match_rate_by_location,
     audits_sql.MATCH_RATE_BY_LOCATION_SQL),
    ("legacy_report", catalog.legacy_report, legacy_sql.LEGACY_REPORT_SQL),
    ("erp_report", catalog.erp_report, erp_sql.ERP_REPORT_SQL),
    ("pool_report", catalog.pool_report, pool_sql.POOL_REPORT_SQL),
    ("pool_legacy_report_by_pool", catalog.pool_legacy_report_by_pool,
     compare_sql.POOL_LEGACY_REPORT_BY_POOL_SQL),
    ("pool_legacy_report_by_legacy", catalog.pool_legacy_report_by_legacy,
     compare_sql.POOL_LEGACY_REPORT_BY_LEGACY_SQL),
    ("pool_erp_report_by_pool", catalog.pool_erp_report_by_pool,
     compare_sql.POOL_ERP_REPORT_BY_POOL_SQL),
    ("pool_erp_report_by_erp", catalog.pool_erp_report_by_erp,
     compare_sql.POOL_ERP_REPORT_BY_ERP_SQL),
    ("largest_differences", catalog.largest_differences, audits_sql.LARGEST_DIFFERENCES_SQL),
    ("late_notified_movements", catalog.late_notified_movements,
     audits_sql.LATE_NOTIFIED_MOVEMENTS_SQL),
    ("erp_match_rate_by_location", catalog.erp_match_rate_by_location,
     audits_sql.ERP_MATCH_RATE_BY_LOCATION_SQL),
    ("weekly_pallet_flow", catalog.weekly_pallet_flow, audits_sql.WEEKLY_PALLET_FLOW_SQL),
    ("display_names", catalog.display_names, compare_sql.DISPLAY_NAMES_SQL),
    ("invoice_layout_check", catalog.invoice_layout_check, sources_sql.INVOICE_LAYOUT_CHECK_SQL),
    ("export_cleaned_feeds", catalog.export_cleaned_feeds, jobs_sql.EXPORT_CLEANED_FEEDS_SQL),
    ("export_reconciliations", catalog.export_reconciliations,
     jobs_sql.EXPORT_RECONCILIATIONS_SQL),
    ("reconcile_all", catalog.reconcile_all, jobs_sql.RECONCILE_ALL_SQL),
    ("reconciliation_summary", catalog.reconciliation_summary,
     audits_sql.RECONCILIATION_SUMMARY_SQL),
    ("parse_invoice_lines", catalog.parse_invoice_lines, sources_sql.PARSE_INVOICE_LINES_SQL),
    ("load_invoice_files", catalog.load_invoice_files, sources_sql.LOAD_INVOICE_FILES_SQL),
    ("invoice_stream", catalog.invoice_stream, streaming_sql.INVOICE_STREAM_SQL),
    ("reconcile_stream", catalog.reconcile_stream, streaming_sql.RECONCILE_STREAM_SQL),
    ("upsert_pool_movements", catalog.upsert_pool_movements,
     sources_sql.UPSERT_POOL_MOVEMENTS_SQL),
    ("invoice_balance_check", catalog.invoice_balance_check,
     sources_sql.INVOICE_BALANCE_CHECK_SQL),
    ("differences_from_late_notifications", catalog.differences_from_late_notifications,
     audits_sql.DIFFERENCES_FROM_LATE_NOTIFICATIONS_SQL),
    ("suggest_bill_matches", catalog.suggest_bill_matches, unbilled_sql.SUGGEST_BILL_MATCHES_SQL),
    ("unexplained_movements", catalog.unexplained_movements,
     unbilled_sql.UNEXPLAINED_MOVEMENTS_SQL),
    ("reconciliation_changes", catalog.reconciliation_changes,
     changes_sql.RECONCILIATION_CHANGES_SQL),
    ("account_statement", catalog.account_statement, history_sql.ACCOUNT_STATEMENT_SQL),
    ("invoice_restatements", catalog.invoice_restatements, history_sql.INVOICE_RESTATEMENTS_SQL),
    ("pallet_days_check", catalog.pallet_days_check, invoice_audit_sql.PALLET_DAYS_CHECK_SQL),
    ("audit_invoices", catalog.audit_invoices, invoice_audit_sql.AUDIT_INVOICES_SQL),
]

TABLES = ["pool_movements", "invoice_text", "invoice_archive", "invoice_files", "legacy_extract",
          "erp_extract"]


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.read_parquet(f"{tables_dir}/{t}.parquet").create_view(t)
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, store_root, tables_dir, name, query, sql):
    got = query(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert same_rows(got, want, ordered=name.startswith("choices_")), name
