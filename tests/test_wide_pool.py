"""The wide pool feed in two parts gives the same rows as the feed itself."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from palletrec.operators import audits, compare, pool
from palletrec.plans.store import Store

from tests.helpers import as_set, pool_table


@pytest.fixture()
def movements(spark):
    """Made-up lines: Depot B ships from 0, 7, 60 and an unreadable place; one name is missing."""
    return pool_table(spark, [
        ("Depot B", "Plant A", "5", "06041234", "PO1"), ("Depot B", "Plant A", "1", "00741234", "PO1"),
        ("Depot B", "Plant A", "1", "00041234", "PO1"), ("Depot B", "Plant A", "1", "PO 8841234", None),
        ("Plant A", "Depot B", "4", "20800001", "PO2"), ("Plant A", "Depot B", "x", "20800002", "PO3"),
        (None, "Depot B", "3", "20800003", None), ("Plant A", None, "2", "20800001", "PO2")])


@pytest.mark.parametrize("small", [True, False])
def test_comparisons_of_either_form_agree(spark, movements, small):
    parts = pool.wide_pool(movements, pool.receipt_map(movements), small)
    wide = parts.rows().localCheckpoint()
    assert wide.columns == pool.WIDE_COLUMNS and wide.count() == 4 + 4 * 3 + 1
    by_po = pool.pool_by_po(wide)
    assert as_set(parts.by_po().rows()) == as_set(by_po)
    legacy = spark.createDataFrame(
        [("208", "1", "20800001", None, 16.0), ("9", "2", "00900009", None, 1.0),
         (None, "3", "NANA", None, 1.0)],
        "ship_location string, order_number string, bill_of_lading string, ship_date date, "
        "plt_qty double")
    erp = spark.createDataFrame([("PO2", "Ship", 4.0), (None, "Ship", 1.0), ("PO9", "Ship", 2.0)],
                                "customer_po_number string, ship_or_receipt string, plt_qty double")
    for got, want in [
        (compare.pool_vs_legacy_by_pool(parts, legacy), compare.pool_vs_legacy_by_pool(wide, legacy)),
        (compare.pool_vs_legacy_by_legacy(legacy, parts),
         compare.pool_vs_legacy_by_legacy(legacy, wide)),
        (compare.pool_vs_erp_by_pool(parts.by_po(), erp), compare.pool_vs_erp_by_pool(by_po, erp)),
        (compare.pool_vs_erp_by_erp(erp, parts.by_po()), compare.pool_vs_erp_by_erp(erp, by_po)),
    ]:
        assert got.columns == want.columns and as_set(got) == as_set(want)


def test_late_lines_are_counted_once_per_legacy_row(spark, movements):
    """Made-up dates: every line is notified a month late; the bill has two partners."""
    late = movements.withColumns({"movement_date": F.lit("01.03.2024"),
                                  "date_of_notification": F.lit("01.04.2024")})
    legacy = spark.createDataFrame(
        [("208", "1", "20800001", None, 1.0), ("9", "2", "00900009", None, 1.0)],
        "ship_location string, order_number string, bill_of_lading string, ship_date date, "
        "plt_qty double")
    parts = pool.wide_pool(movements, pool.receipt_map(movements), small=True)
    rows = audits.differences_from_late_notifications(legacy, parts, late).collect()
    found = sorted((r["bill_of_lading_legacy"], r["late_lines"], r["late_pallets"]) for r in rows)
    assert found == [("00900009", 0, 0.0)] + 5 * [("20800001", 2, 6.0)]


@pytest.mark.parametrize("small", [True, False])
def test_summaries_need_no_row_per_receiving_location(spark, movements, small):
    """Depot B has four receiving locations, three of them read off one reference each."""
    parts = pool.wide_pool(movements, pool.receipt_map(movements), small)
    legacy = spark.createDataFrame(
        [("208", "1", "20800001", None, 16.0), ("9", "2", "00900009", None, 1.0)],
        "ship_location string, order_number string, bill_of_lading string, ship_date date, "
        "plt_qty double")
    erp = spark.createDataFrame(
        [("PO2", "Ship", 9.0, 4.0), (None, "Ship", 9.0, 1.0), ("PO9", "Ship", 9.0, 2.0)],
        "customer_po_number string, ship_or_receipt string, ship_location double, plt_qty double")
    whole = compare.pool_vs_legacy_by_legacy(legacy, parts)
    counted = compare.pool_vs_legacy_by_legacy(legacy, parts.counted())
    by_erp = [compare.pool_vs_erp_by_erp(erp, feed)
              for feed in (parts.by_po(), parts.by_po().counted())]
    assert whole.count() == 6 and counted.count() == 3
    for summary in (audits.match_rate_by_location, audits.largest_differences,
                    lambda r: audits.largest_differences(r, 2)):
        assert as_set(summary(counted)) == as_set(summary(whole))
    assert as_set(audits.erp_match_rate_by_location(by_erp[1])) == as_set(
        audits.erp_match_rate_by_location(by_erp[0]))
    sums = [audits.reconciliation_summary({"legacy": a, "erp": b})
            for a, b in ((whole, by_erp[0]), (counted, by_erp[1]))]
    assert as_set(sums[1]) == as_set(sums[0])


def test_stored_rows_that_repeat_take_few_bytes(spark, store_root):
    """Made-up bills, each at 50 receiving locations; a session's own codec is kept."""
    rows = spark.range(0, 20_000, 1, 1).selectExpr("sha1(string(id)) AS bill", "id").selectExpr(
        "bill", "explode(sequence(1, 50)) AS receipt_location")
    store = Store(spark, store_root)

    def size(name):
        return sum(p.stat().st_size for p in Path(store.current_path(name)).glob("*.parquet"))

    assert store.write(rows, "by default").count() == 1_000_000
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        store.write(rows, "as set")
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert size("by default") < 0.7 * size("as set")
