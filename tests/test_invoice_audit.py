"""The invoice audit on made-up invoice files."""

import datetime as dt

from palletrec.plans.invoice_audit import DISPUTED_LINES, audit_invoices, pallet_days_check
from palletrec.plans.store import Store
from palletrec.sources.tables import INVOICE_TEXT
from tests.helpers import as_set, erp_table, invoice_lines, invoice_text_rows, legacy_table

T1, T2 = dt.datetime(2024, 3, 3, 6), dt.datetime(2024, 3, 9, 6)


def movement(umi, quantity, kind="Transfer Out", reference="04100123", po="7000001"):
    return (umi, "S", "R", quantity, reference, po, kind)


def priced(lines, **pricing):
    """The lines with other pricing dates (all are 01.03.2024), by movement id."""
    for i, line in enumerate(lines):
        fields = line.split(",")
        if f"_{fields[0]}" in pricing:
            fields[21] = pricing[f"_{fields[0]}"]
            lines[i] = ",".join(fields)
    return lines


def check(spark, lines):
    row, = pallet_days_check(spark.createDataFrame(
        invoice_text_rows("f", T1, lines), INVOICE_TEXT)).collect()
    return row[2:]


def test_pallet_days_follow_the_pricing_dates(spark):
    # the period is 25.02. to 02.03.2024, the opening balance of 100 makes 700 days
    assert check(spark, invoice_lines([])) == (700, 700, 0, 0)
    assert check(spark, invoice_lines([movement("1", "5"), movement("2", "4", "Depot Issue")])) \
        == (700, 700 - 5 * 1 + 4 * 2, 0, -3)
    lines = priced(invoice_lines([
        movement("1", "5"), movement("2", "4", "Transfer In"), movement("3", "9"),
        movement("4", "12D"), movement("5", "8", "Recount")]),
        _1="23.02.2024", _2="24.02.2024", _3="soon")
    assert check(spark, lines) == (700, 700 - 5 * 8 + 4 * 8, 4 * 1 - 5 * 1, 8)


def test_missing_parts_give_no_figures(spark):
    assert check(spark, invoice_lines([movement("1", "5")], opening="")) == (700, None, 0, None)
    lines = invoice_lines([movement("1", "5")])
    assert check(spark, [*lines[:6], "Invoice Period,,02.03.2024", *lines[7:]]) \
        == (700, None, None, None)
    assert check(spark, [line.replace("700.", "?") for line in lines]) == (None, 695, 0, None)


def test_lines_of_another_product_do_not_count(spark):
    lines = [line.replace("9,05010", "9,05099") for line in invoice_lines([movement("9", "5")])]
    assert check(spark, lines) == (700, 700, 0, 0)


def test_audit_counts_and_stores_disputed_lines(spark, store_root):
    legacy = legacy_table(spark, [("41", "123", "SO-1", 5.0, "3/1/2024"),
                                  (None, "777", "SO-2", 5.0, "3/1/2024")])
    erp = erp_table(spark, [("BP 41", "1", "7000002", "x", None, None),
                            ("BP 41", None, None, "4", None, None)])
    first = invoice_text_rows("a", T1, invoice_lines([movement("0", "1")]))
    lines = [movement("1", "5"),                                # known by its bill
             movement("2", "6", reference="", po="7000002"),    # known by its order
             movement("3", "n/a"),                              # known, but unreadable
             movement("4", "3", reference="09900001"),          # unknown
             movement("4", "3", reference="09900001"),          # repeated
             movement("5", "", reference="", po="")]            # no key at all, and unreadable
    rows = first + invoice_text_rows("a", T2, invoice_lines(lines, closing=83))
    rows += invoice_text_rows("b", T1, invoice_lines([], opening=80))
    text, store = spark.createDataFrame(rows, INVOICE_TEXT), Store(spark, store_root)
    # 17 pallets left on 01.03., one day before the end; b follows a in the account's row
    want = [("a", "1", "5000000001", 6, 2, 0.0, None, 17.0, 3, 6.0),
            ("b", "1", "5000000001", 0, 0, 10.0, -3.0, 140.0, 0, 0.0)]
    for _ in range(2):
        assert as_set(audit_invoices(text, legacy, erp, store)) == want
        stored = as_set(store.read(DISPUTED_LINES), ["file_name", "line_no", "reasons"])
        unknown = "unknown to both order systems"
        assert stored == [("a", 18, ["unreadable quantity"]), ("a", 19, [unknown]),
                          ("a", 20, [unknown]), ("a", 21, ["unreadable quantity", unknown])]
    assert audit_invoices(text.limit(0), legacy, erp, store).count() == 0
    assert store.read(DISPUTED_LINES).count() == 0
