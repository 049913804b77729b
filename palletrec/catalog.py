"""Runnable queries: each function takes a session and the folder holding
the feed tables (``pool_movements``, ``invoice_text``, ``invoice_archive``,
``invoice_files``, ``legacy_extract``, ``erp_extract`` as Parquet) and returns a DataFrame.

Queries that the business runs as jobs also store their outputs (cleaned
feeds, quarantines, landed invoices, exports) in the session's store, see
``palletrec.plans.store``.  Parameterised reports take their filters as
keyword arguments; the defaults are the example parameters the report is
usually demonstrated with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from palletrec.operators import (
    audits,
    changes,
    compare,
    display,
    dwell,
    erp,
    filters,
    legacy,
    pool,
    unbilled,
    weekly,
)
from palletrec.plans import aliases, cube, invoice_audit, jobs, landing, matching
from palletrec.plans.store import Store
from palletrec.session import tune
from palletrec.sources import invoice_history as history
from palletrec.sources import invoice_text as inv
from palletrec.sources import layout, tables
from palletrec.streaming import deltas
from palletrec.streaming import invoices as streams


def _store(spark: SparkSession, tables_dir: str) -> Store:
    tune(spark)
    return Store.for_tables(spark, tables_dir)


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _movements(spark, d):
    return tables.pool_movements(spark, d)


def _legacy(spark, d):
    return tables.legacy_extract(spark, d)


def _erp(spark, d):
    return tables.erp_extract(spark, d)


def _text(spark, d):
    return tables.invoice_text(spark, d)


def _wide(spark, d) -> pool.WidePool:
    return jobs.current_pool_wide(spark, d, _store(spark, d))


def _clean_legacy(spark, d) -> DataFrame:
    return legacy.clean_legacy(_legacy(spark, d))


def _clean_erp(spark, d) -> DataFrame:
    return erp.clean_erp(_erp(spark, d))


def _by_legacy(spark, d) -> DataFrame:
    return compare.pool_vs_legacy_by_legacy(_clean_legacy(spark, d), _wide(spark, d))


def _counted_by_legacy(spark, d) -> DataFrame:
    """The legacy-based reconciliation for summaries, see ``WidePool.counted``."""
    return compare.pool_vs_legacy_by_legacy(_clean_legacy(spark, d), _wide(spark, d).counted())


# ------------------------------------------------------------ scalar views

def strip_order_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy order numbers cut after their last hyphen."""
    return legacy.strip_order_prefixes(_legacy(spark, tables_dir))


def plant_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erp branch-plant text as a numeric location."""
    return erp.plant_digits(_erp(spark, tables_dir))


def pad_legacy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy location and bill with their lost zeros, and the bill key."""
    return legacy.pad_legacy_keys(_legacy(spark, tables_dir))


def split_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice references split into ship location and bill of lading."""
    return pool.split_references(_movements(spark, tables_dir))


def quantity_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice quantities read as numbers."""
    return pool.quantity_numbers(_movements(spark, tables_dir))


def po_fallback_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer PO of each invoice line: Reference3, else Reference2's digits."""
    return pool.po_fallback_pool(_movements(spark, tables_dir))


def po_fallback_erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer PO of each erp line, else its order number."""
    return erp.po_fallback_erp(_erp(spark, tables_dir))


def parse_legacy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ship dates parsed month-first, then year-first."""
    return legacy.parse_legacy_dates(_legacy(spark, tables_dir))


def serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erp day serials as dates."""
    return erp.serial_dates(_erp(spark, tables_dir))


def ship_or_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each erp line labelled Ship or Receipt."""
    return erp.ship_or_receipt_labels(_erp(spark, tables_dir))


# ------------------------------------------------------------ layouts

def read_legacy_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of every legacy extract."""
    return layout.legacy_data_rows(_legacy(spark, tables_dir))


def read_erp_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of every erp extract."""
    return layout.erp_data_rows(_erp(spark, tables_dir))


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice heading names and their snake-case column names."""
    return inv.clean_names(_text(spark, tables_dir))


def parse_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement rows of every invoice delivery."""
    return inv.parse_invoice_lines(_text(spark, tables_dir))


def invoice_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout facts of every delivery; the deliveries whose heading is not
    the expected one are also stored as ``invoice_layout_failures``."""
    store = _store(spark, tables_dir)
    checked = store.write(inv.invoice_layout_check(_text(spark, tables_dir)),
                          "invoice_layout_check")
    store.write(checked.where(~checked["header_ok"]), "invoice_layout_failures")
    return checked


def duplicate_invoice_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once."""
    return inv.duplicate_invoice_deliveries(_text(spark, tables_dir))


def invoice_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance of each invoice against its movements."""
    return inv.invoice_balance_check(_text(spark, tables_dir))


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's invoices in a row: missing weeks, balances that don't carry over."""
    return history.account_statement(tables.invoice_archive(spark, tables_dir))


def invoice_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement lines that a repeated delivery of an invoice file changed."""
    archive = tables.invoice_archive(spark, tables_dir)
    return history.invoice_restatements(_text(spark, tables_dir).unionByName(archive))


def pallet_days_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pallet days that each invoice charges rent for, recomputed from its lines."""
    return invoice_audit.pallet_days_check(tables.invoice_files(spark, tables_dir))


def audit_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What speaks against paying each invoice; the lines to dispute are stored."""
    return invoice_audit.audit_invoices(
        tables.invoice_files(spark, tables_dir), _legacy(spark, tables_dir),
        _erp(spark, tables_dir), _store(spark, tables_dir))


# ------------------------------------------------------------ sums and feeds

def sum_lenient_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy pallets per bill, location, date and order; missing as none."""
    return legacy.sum_lenient_legacy(_legacy(spark, tables_dir))


def sum_strict_erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erp pallets per group; one unreadable count spoils the total."""
    return erp.sum_strict_erp(_erp(spark, tables_dir))


def receipt_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiving locations of each party, from the locations it ships from."""
    return pool.receipt_map(_movements(spark, tables_dir))


def receipt_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line paired with its receiver's receiving locations."""
    mv = _movements(spark, tables_dir)
    return pool.receipt_fanout(mv, pool.receipt_map(mv))


def clean_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned legacy feed, stored."""
    return jobs.legacy_job(spark, tables_dir, _store(spark, tables_dir))


def clean_erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned erp feed, stored (spoiled groups quarantined)."""
    return jobs.erp_job(spark, tables_dir, _store(spark, tables_dir))


def clean_pool_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide pool feed, stored with its receipt map."""
    return jobs.pool_wide_job(spark, tables_dir, _store(spark, tables_dir))


def clean_pool_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow pool feed."""
    return pool.clean_pool_narrow(_movements(spark, tables_dir))


def pool_by_po(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide pool feed rolled up to PO level."""
    return _wide(spark, tables_dir).by_po().rows()


def poisoned_erp_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erp groups lost to unreadable pallet counts, stored as a quarantine."""
    store = _store(spark, tables_dir)
    return store.write(erp.poisoned_erp_groups(_erp(spark, tables_dir)), "poisoned_erp_groups")


def bad_pool_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with an unreadable quantity, stored as a quarantine."""
    store = _store(spark, tables_dir)
    return store.write(pool.bad_pool_quantities(_movements(spark, tables_dir)),
                       "bad_pool_quantities")


def unparsed_legacy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy lines whose ship date is present but unreadable."""
    return legacy.unparsed_legacy_dates(_legacy(spark, tables_dir))


# ------------------------------------------------------------ comparisons

def pool_vs_legacy_by_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool-based legacy reconciliation."""
    return compare.pool_vs_legacy_by_pool(_wide(spark, tables_dir),
                                          _clean_legacy(spark, tables_dir))


def pool_vs_legacy_by_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-based reconciliation against the wide pool feed."""
    return _by_legacy(spark, tables_dir)


def pool_vs_legacy_known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-based reconciliation in which keys with missing parts match nothing."""
    return compare.pool_vs_legacy_by_legacy(
        _clean_legacy(spark, tables_dir), _wide(spark, tables_dir), match_missing=False)


def weekly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy shipments and invoice lines compared by the week they moved."""
    return weekly.weekly_reconciliation(_legacy(spark, tables_dir), _movements(spark, tables_dir))


def pool_narrow_vs_legacy_by_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-based reconciliation against the narrow pool feed."""
    narrow = pool.clean_pool_narrow(_movements(spark, tables_dir))
    return compare.pool_vs_legacy_by_legacy(_clean_legacy(spark, tables_dir), narrow)


def pool_vs_erp_by_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool-based erp reconciliation, shipments only."""
    return compare.pool_vs_erp_by_pool(_wide(spark, tables_dir).by_po(),
                                       _clean_erp(spark, tables_dir))


def pool_vs_erp_by_erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erp-based reconciliation, receipts kept."""
    return compare.pool_vs_erp_by_erp(_clean_erp(spark, tables_dir),
                                      _wide(spark, tables_dir).by_po())


# ------------------------------------------------------------ filters

def filter_locations(spark: SparkSession, tables_dir: str,
                     locations: tuple = ("041", "007")) -> DataFrame:
    """Cleaned legacy rows at the chosen ship locations."""
    return filters.filter_locations(_clean_legacy(spark, tables_dir), locations)


def filter_ship_receipt(spark: SparkSession, tables_dir: str, label: str = "Receipt") -> DataFrame:
    """Cleaned erp rows with the chosen Ship/Receipt label."""
    return filters.filter_ship_receipt(_clean_erp(spark, tables_dir), label)


FILTER_MATCH_COLUMNS = ["bill_of_lading_legacy", "ship_date_legacy", "plt_qty_legacy",
                        "bill_of_lading_pool", "plt_qty_pool", "qty_difference", "match"]


def filter_match(spark: SparkSession, tables_dir: str, choice: str = "N") -> DataFrame:
    """Legacy-based reconciliation rows with the chosen match flag."""
    rows = filters.filter_match(_by_legacy(spark, tables_dir), choice)
    return rows.select(*FILTER_MATCH_COLUMNS)


def filter_date_range(spark: SparkSession, tables_dir: str,
                      start: dt.date = dt.date(2023, 3, 1),
                      end: dt.date = dt.date(2023, 3, 31)) -> DataFrame:
    """Cleaned legacy rows shipped within [start, end]."""
    return filters.filter_date_range(_clean_legacy(spark, tables_dir), start, end)


def choices_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location choices of the legacy and erp feeds."""
    return filters.choices_location(_clean_legacy(spark, tables_dir),
                                    _clean_erp(spark, tables_dir))


def choices_ship_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship/Receipt choices of the erp feed."""
    return filters.choices_ship_receipt(_clean_erp(spark, tables_dir))


# ------------------------------------------------------------ audits

def repeated_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement ids landed more than once."""
    return audits.repeated_movements(_movements(spark, tables_dir))


def fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pallets before and after the receipt fan-out."""
    mv = _movements(spark, tables_dir)
    return pool.fanout_audit(mv, pool.receipt_map(mv))


def null_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill keys built from missing parts, per feed."""
    return audits.null_key_audit(_clean_legacy(spark, tables_dir), _wide(spark, tables_dir).rows())


def bill_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Many-to-many bill keys of the legacy comparison."""
    return audits.bill_key_fanout(_clean_legacy(spark, tables_dir),
                                  _wide(spark, tables_dir).rows())


def legacy_bills_missing_from_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned legacy rows whose bill never appears on the invoices."""
    return audits.legacy_bills_missing_from_pool(_clean_legacy(spark, tables_dir),
                                                 _wide(spark, tables_dir).totals)


def pool_bills_missing_from_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide pool rows whose bill has no legacy row."""
    wide = _wide(spark, tables_dir)
    missing = audits.pool_bills_missing_from_legacy(wide.totals, _clean_legacy(spark, tables_dir))
    return replace(wide, totals=missing).rows()


def erp_pos_missing_from_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned erp rows whose PO never appears on the invoices."""
    return audits.erp_pos_missing_from_pool(_clean_erp(spark, tables_dir),
                                            _wide(spark, tables_dir).totals)


def suggest_bill_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that may be the legacy bills no invoice carries."""
    return unbilled.suggest_bill_matches(_legacy(spark, tables_dir),
                                         _movements(spark, tables_dir))


def unexplained_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that neither order system knows."""
    return unbilled.unexplained_movements(
        _movements(spark, tables_dir), _legacy(spark, tables_dir), _erp(spark, tables_dir))


def reconciliation_changes(spark: SparkSession, tables_dir: str,
                           since: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
                           ) -> DataFrame:
    """Legacy bills settled or upset by the invoices landed from a given time on."""
    return changes.reconciliation_changes(_legacy(spark, tables_dir),
                                          _movements(spark, tables_dir), since)


def one_to_one_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order totals of both systems settled against the invoices, each used once."""
    return matching.one_to_one_matches(
        _legacy(spark, tables_dir), _erp(spark, tables_dir), _movements(spark, tables_dir),
        _store(spark, tables_dir))


def pallet_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that pallets stay with each party before they move on."""
    return dwell.pallet_dwell_time(_movements(spark, tables_dir))


def party_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each party, and the pallets that lack a receiving location for them."""
    return aliases.party_aliases(_movements(spark, tables_dir), _store(spark, tables_dir))


def difference_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-based reconciliation by location, by week, by both and overall."""
    return cube.difference_cube(_by_legacy(spark, tables_dir), _store(spark, tables_dir))


def match_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match summary of the legacy-based reconciliation per location."""
    return audits.match_rate_by_location(_counted_by_legacy(spark, tables_dir))


def largest_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-based reconciliation rows with the largest differences."""
    report = _store(spark, tables_dir).write(_counted_by_legacy(spark, tables_dir),
                                             "reports/counted_legacy_rows")
    return audits.largest_differences(report)


def approx_distinct_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bill keys per feed and location."""
    return audits.approx_distinct_bills(_clean_legacy(spark, tables_dir),
                                        _wide(spark, tables_dir).totals)


def approx_difference_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate difference quantiles per legacy location."""
    return audits.approx_difference_quantiles(_by_legacy(spark, tables_dir))


def late_notified_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines notified more than a week after they moved."""
    return audits.late_notified_movements(_movements(spark, tables_dir))


def erp_match_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match summary of the erp-based reconciliation per erp plant."""
    report = compare.pool_vs_erp_by_erp(_clean_erp(spark, tables_dir),
                                        _wide(spark, tables_dir).by_po().counted())
    return audits.erp_match_rate_by_location(report)


def reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, match and pallet totals of the five reconciliation reports."""
    cl, ce = _clean_legacy(spark, tables_dir), _clean_erp(spark, tables_dir)
    wide = _wide(spark, tables_dir).counted()
    by_po = wide.by_po()
    narrow = pool.clean_pool_narrow(_movements(spark, tables_dir))
    return audits.reconciliation_summary({
        "pool_vs_legacy_by_pool": compare.pool_vs_legacy_by_pool(wide, cl),
        "pool_vs_legacy_by_legacy": compare.pool_vs_legacy_by_legacy(cl, wide),
        "pool_narrow_vs_legacy_by_legacy": compare.pool_vs_legacy_by_legacy(cl, narrow),
        "pool_vs_erp_by_pool": compare.pool_vs_erp_by_pool(by_po, ce),
        "pool_vs_erp_by_erp": compare.pool_vs_erp_by_erp(ce, by_po),
    })


def differences_from_late_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing legacy-based rows with the late-notified lines on their bill."""
    return audits.differences_from_late_notifications(
        _clean_legacy(spark, tables_dir), _wide(spark, tables_dir), _movements(spark, tables_dir))


def weekly_pallet_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pallets sent and received per party and movement week."""
    return audits.weekly_pallet_flow(_movements(spark, tables_dir))


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-based reconciliation under its presentation column names."""
    return display.display_names(_by_legacy(spark, tables_dir))


# ------------------------------------------------------------ jobs and reports

def legacy_report(spark: SparkSession, tables_dir: str,
                  start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2023, 6, 30),
                  locations: tuple = ("All",), run_date: dt.date | None = None) -> DataFrame:
    """Legacy job: clean, store, export; rows for a date range and locations."""
    return jobs.legacy_report(spark, tables_dir, _store(spark, tables_dir), start, end,
                              locations, run_date or _today())


def erp_report(spark: SparkSession, tables_dir: str, locations: tuple = (41, 9),
               label: str = "Ship", run_date: dt.date | None = None) -> DataFrame:
    """Erp job: clean, quarantine, store, export; rows for locations and label."""
    return jobs.erp_report(spark, tables_dir, _store(spark, tables_dir), locations, label,
                           run_date or _today())


def pool_report(spark: SparkSession, tables_dir: str,
                run_date: dt.date | None = None) -> DataFrame:
    """Pool job: receipt map, wide and narrow feeds, audit, export; narrow rows."""
    return jobs.pool_job(spark, tables_dir, _store(spark, tables_dir), run_date or _today())


def _feeds(spark, tables_dir, legacy_feed=False, erp_feed=False) -> Store:
    store = _store(spark, tables_dir)
    jobs.pool_wide_job(spark, tables_dir, store)
    if legacy_feed:
        jobs.legacy_job(spark, tables_dir, store)
    if erp_feed:
        jobs.erp_job(spark, tables_dir, store)
    return store


def pool_legacy_report_by_pool(spark: SparkSession, tables_dir: str, choice: str = "N",
                               run_date: dt.date | None = None) -> DataFrame:
    """Pool-based legacy report with its Match filter and export."""
    store = _feeds(spark, tables_dir, legacy_feed=True)
    rows = jobs.pool_legacy_report_by_pool(store, choice, run_date or _today())
    return rows.select("bill_of_lading_pool", "plt_qty_pool", "ship_date_legacy",
                       "bill_of_lading_legacy", "ship_location_legacy", "plt_qty_legacy",
                       "qty_difference", "match")


def pool_legacy_report_by_legacy(spark: SparkSession, tables_dir: str,
                                 start: dt.date = dt.date(2023, 1, 1),
                                 end: dt.date = dt.date(2023, 12, 31), choice: str = "All",
                                 run_date: dt.date | None = None) -> DataFrame:
    """Legacy-based report with date range and Match filters."""
    store = _feeds(spark, tables_dir, legacy_feed=True)
    rows = jobs.pool_legacy_report_by_legacy(store, start, end, choice, run_date or _today())
    return rows.select(*FILTER_MATCH_COLUMNS)


def pool_erp_report_by_pool(spark: SparkSession, tables_dir: str, choice: str = "Y",
                            label: str = "Ship", run_date: dt.date | None = None) -> DataFrame:
    """Pool-based erp report with Match and Ship/Receipt filters."""
    store = _feeds(spark, tables_dir, erp_feed=True)
    rows = jobs.pool_erp_report_by_pool(store, choice, label, run_date or _today())
    return rows.select("customer_po_number_pool", "plt_qty_pool", "customer_po_number_erp",
                       "ship_or_receipt_erp", "plt_qty_erp", "qty_difference", "match")


def pool_erp_report_by_erp(spark: SparkSession, tables_dir: str,
                           start: dt.date = dt.date(2022, 6, 1),
                           end: dt.date = dt.date(2022, 8, 31), choice: str = "All",
                           label: str = "All", run_date: dt.date | None = None) -> DataFrame:
    """Erp-based report with ship-date range, Match and Ship/Receipt filters."""
    store = _feeds(spark, tables_dir, erp_feed=True)
    rows = jobs.pool_erp_report_by_erp(store, start, end, choice, label, run_date or _today())
    return rows.select("customer_po_number_erp", "actual_ship_date_erp", "ship_or_receipt_erp",
                       "customer_po_number_pool", "plt_qty_erp", "plt_qty_pool",
                       "qty_difference", "match")


def export_cleaned_feeds(spark: SparkSession, tables_dir: str,
                         run_date: dt.date | None = None) -> DataFrame:
    """CSV exports of the three cleaned feeds; rows written per feed."""
    return jobs.export_cleaned_feeds(spark, tables_dir, _store(spark, tables_dir),
                                     run_date or _today())


def export_reconciliations(spark: SparkSession, tables_dir: str,
                           run_date: dt.date | None = None,
                           choices: dict | None = None) -> DataFrame:
    """CSV exports of the four reports; rows written per report."""
    return jobs.export_reconciliations(spark, tables_dir, _store(spark, tables_dir),
                                       run_date or _today(), choices)


def reconcile_all(spark: SparkSession, tables_dir: str,
                  run_date: dt.date | None = None) -> DataFrame:
    """Full restartable run: three feeds, receipt map and four reports."""
    return jobs.reconcile_all(spark, tables_dir, _store(spark, tables_dir),
                              run_date or _today())


# ------------------------------------------------------------ landing, streams

def load_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the latest delivery of every invoice file; the landed lines."""
    return landing.land_invoice_files(_text(spark, tables_dir), _store(spark, tables_dir))


def upsert_pool_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed movements merged with new invoice lines by movement id."""
    store = _store(spark, tables_dir)
    landed = landing.land_invoice_files(_text(spark, tables_dir), store)
    return landing.merge_movements(_movements(spark, tables_dir), landed, store)


def invoice_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream arriving invoice files into the landed movement table."""
    source = streams.table_source(tables_dir)
    return streams.invoice_stream(spark, source, _store(spark, tables_dir))


def reconcile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-based reconciliation kept current over arriving invoices."""
    source = streams.table_source(tables_dir)
    rows = streams.reconcile_stream(spark, source, tables_dir, _store(spark, tables_dir))
    return rows.select(*FILTER_MATCH_COLUMNS)


def reconciliation_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills that each arriving invoice delivery settled or upset."""
    source = streams.table_source(tables_dir, "invoice_files")
    return deltas.reconciliation_deltas(spark, source, _legacy(spark, tables_dir),
                                        _store(spark, tables_dir))
