"""Hand-worked rows through cleaning and the four comparisons (made-up data)."""

import datetime as dt

import pytest

from palletrec.operators import compare, erp, legacy, pool

from tests.helpers import as_set, erp_table, legacy_table, pool_table

D = dt.date


@pytest.fixture()
def feeds(spark):
    lg = legacy_table(spark, [
        ("60", "41234", "A-10", 5.0, "02/18/24"),
        ("60", "41234", "A-10", None, "2024-02-18"),
        ("7", "123", "B-C-11", 3.0, "2/19/2024"),
        (None, "123", "12", None, "bad"),
    ])
    mv = pool_table(spark, [
        ("Plant A", "Depot B", "5", "06041234", "PO1"),
        ("Plant A", "Depot B", "2", "00700123", None),
        ("Depot B", "Plant A", "x", "20800001", "PO2"),
        ("Depot B", "Plant A", "4", "20800001", "PO2"),
        ("Vendor C", "Plant A", "9", "PO 9500001", None),
    ])
    ex = erp_table(spark, [
        ("BP 60", "900", "PO1", "5", "45340", None),
        ("BP 60", "700123", None, "1", "45340", None),
        ("BP 60", "901", "PO2", "4", None, "45341"),
        ("BP 60", "902", "PO3", "x", "45340", None),
        ("BP 60", "902", "PO3", "6", "45340", None),
        ("BP", "903", "PO4", "0", None, None),
    ])
    cl = legacy.clean_legacy(lg)
    rmap = pool.receipt_map(mv)
    wide = pool.clean_pool_wide(mv, rmap)
    ce = erp.clean_erp(ex)
    return dict(lg=lg, mv=mv, ex=ex, cl=cl, rmap=rmap, wide=wide, ce=ce)


def test_clean_legacy(feeds):
    assert as_set(feeds["cl"]) == sorted([
        ("060", "10", "06041234", D(2024, 2, 18), 5.0),
        ("007", "11", "00700123", D(2024, 2, 19), 3.0),
        (None, "12", "NA00123", None, 0.0),
    ], key=repr)


def test_receipt_map(feeds):
    assert as_set(feeds["rmap"]) == sorted([
        ("Plant A", "060", 60.0), ("Plant A", "007", 7.0), ("Depot B", "208", 208.0),
        ("Vendor C", "PO 95", None),
    ], key=repr)


def test_clean_pool_wide_fans_out(feeds):
    assert as_set(feeds["wide"]) == sorted([
        ("060", "Plant A", 208.0, "Depot B", "PO1", "06041234", 5.0),
        ("007", "Plant A", 208.0, "Depot B", "700123", "00700123", 2.0),
        ("208", "Depot B", 60.0, "Plant A", "PO2", "20800001", None),
        ("208", "Depot B", 7.0, "Plant A", "PO2", "20800001", None),
        ("PO 95", "Vendor C", 60.0, "Plant A", "9500001", "PO 9500001", 9.0),
        ("PO 95", "Vendor C", 7.0, "Plant A", "9500001", "PO 9500001", 9.0),
    ], key=repr)


def test_clean_pool_narrow(feeds):
    assert as_set(pool.clean_pool_narrow(feeds["mv"])) == sorted([
        (60.0, "Plant A", "PO1", "06041234", 5.0),
        (7.0, "Plant A", "700123", "00700123", 2.0),
        (208.0, "Depot B", "PO2", "20800001", None),
        (None, "Vendor C", "9500001", "PO 9500001", 9.0),
    ], key=repr)


def test_clean_erp_drops_spoiled_group(feeds):
    assert as_set(feeds["ce"]) == sorted([
        (60.0, "PO1", D(2024, 2, 18), None, "Ship", 5.0),
        (60.0, "700123", D(2024, 2, 18), None, "Ship", 1.0),
        (60.0, "PO2", None, D(2024, 2, 19), "Receipt", 4.0),
        (None, "PO4", None, None, "Receipt", 0.0),
    ], key=repr)
    spoiled = erp.poisoned_erp_groups(feeds["ex"]).collect()
    assert [(r["customer_po_number"], r["lines"], r["bad_lines"], r["readable_pallets"])
            for r in spoiled] == [("PO3", 2, 1, 6.0)]


def test_by_pool_legacy(feeds):
    out = compare.pool_vs_legacy_by_pool(feeds["wide"], feeds["cl"])
    assert as_set(out, ["bill_of_lading_pool", "plt_qty_pool", "plt_qty_legacy",
                        "qty_difference", "match"]) == sorted([
        ("06041234", 5.0, 5.0, 0.0, "Y"), ("00700123", 2.0, 3.0, -1.0, "N")], key=repr)


def test_by_legacy(feeds):
    out = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    assert as_set(out, ["bill_of_lading_legacy", "plt_qty_pool", "plt_qty_legacy",
                        "qty_difference", "match"]) == sorted([
        ("06041234", 5.0, 5.0, 0.0, "Y"), ("00700123", 2.0, 3.0, -1.0, "N"),
        ("NA00123", 0.0, 0.0, 0.0, "Y")], key=repr)


def test_by_pool_erp(feeds):
    out = compare.pool_vs_erp_by_pool(pool.pool_by_po(feeds["wide"]), feeds["ce"])
    assert as_set(out, ["customer_po_number_pool", "plt_qty_pool", "plt_qty_erp",
                        "qty_difference", "match"]) == sorted([
        ("PO1", 5.0, 5.0, 0.0, "Y"), ("700123", 2.0, 1.0, 1.0, "N")], key=repr)


def test_by_erp(feeds):
    out = compare.pool_vs_erp_by_erp(feeds["ce"], pool.pool_by_po(feeds["wide"]))
    assert as_set(out, ["customer_po_number_erp", "receipt_location_pool", "plt_qty_pool",
                        "plt_qty_erp", "qty_difference", "match"]) == sorted([
        ("PO1", 208.0, 5.0, 5.0, 0.0, "Y"), ("700123", 208.0, 2.0, 1.0, 1.0, "N"),
        ("PO2", 60.0, 0.0, 4.0, -4.0, "N"), ("PO2", 7.0, 0.0, 4.0, -4.0, "N"),
        ("PO4", None, 0.0, 0.0, 0.0, "Y")], key=repr)
    assert out.columns[-4:] == ["plt_qty_erp", "plt_qty_pool", "qty_difference", "match"]


def test_null_keys_match_null_keys(spark):
    """Missing PO matches missing PO; a NANA legacy key matches NANA pool keys."""
    ex = erp_table(spark, [("BP 1", None, None, "3", "45340", None)])
    mv = pool_table(spark, [("Plant Z", None, "3", None, None)])
    lg = legacy_table(spark, [(None, None, "1", 3.0, "1/1/2024")])
    wide = pool.clean_pool_wide(mv, pool.receipt_map(mv))
    by_erp = compare.pool_vs_erp_by_erp(erp.clean_erp(ex), pool.pool_by_po(wide)).collect()
    assert [(r["customer_po_number_erp"], r["customer_po_number_pool"], r["match"])
            for r in by_erp] == [(None, None, "Y")]
    by_legacy = compare.pool_vs_legacy_by_legacy(legacy.clean_legacy(lg), wide).collect()
    assert [(r["bill_of_lading_legacy"], r["bill_of_lading_pool"], r["match"])
            for r in by_legacy] == [("NANA", "NANA", "Y")]
