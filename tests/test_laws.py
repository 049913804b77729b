"""Laws the queries must keep, checked on the sf0.01 tables, and brute-force
checks of the approximate and top-k queries."""

import math
import os

import pytest
from pyspark.sql import functions as F

from palletrec import catalog
from palletrec.operators import audits, compare, erp, legacy, pool
from palletrec.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def feeds(spark, d):
    mv = tables.pool_movements(spark, d)
    rmap = pool.receipt_map(mv)
    wide = pool.clean_pool_wide(mv, rmap).cache()
    cl = legacy.clean_legacy(tables.legacy_extract(spark, d)).cache()
    ce = erp.clean_erp(tables.erp_extract(spark, d)).cache()
    by_po = pool.pool_by_po(wide).cache()
    return dict(mv=mv, rmap=rmap, wide=wide, cl=cl, ce=ce, by_po=by_po)


def test_lenient_sum_conserves_pallets(spark, d):
    raw = tables.legacy_extract(spark, d).where("row_no >= 3").agg(F.sum("pallets")).first()[0]
    summed = catalog.sum_lenient_legacy(spark, d).agg(F.sum("plt_qty")).first()[0]
    assert summed == pytest.approx(raw)


def test_match_flag_iff_zero_difference(feeds):
    reports = [
        compare.pool_vs_legacy_by_pool(feeds["wide"], feeds["cl"]),
        compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"]),
        compare.pool_vs_erp_by_pool(feeds["by_po"], feeds["ce"]),
        compare.pool_vs_erp_by_erp(feeds["ce"], feeds["by_po"]),
    ]
    for r in reports:
        bad = r.where(((F.col("qty_difference") == 0) != (F.col("match") == "Y"))
                      | F.col("match").isNull())
        assert bad.count() == 0


def test_by_pool_rows_are_by_legacy_pairings(feeds):
    by_pool = compare.pool_vs_legacy_by_pool(feeds["wide"], feeds["cl"])
    by_legacy = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    cols = [c for c in by_pool.columns if c in by_legacy.columns]
    assert by_pool.select(*cols).exceptAll(by_legacy.select(*cols)).count() == 0


def test_every_legacy_row_appears(feeds):
    by_legacy = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    cols = [f"{c}_legacy" for c in feeds["cl"].columns]
    keys = by_legacy.select(*cols).distinct().count()
    assert keys == feeds["cl"].distinct().count()


def test_fanout_row_law(feeds):
    lines = pool.pool_lines(feeds["mv"])
    matches = feeds["rmap"].groupBy("receiver_name").count()
    joined = lines.join(matches, lines["receiver_name"].eqNullSafe(matches["receiver_name"]),
                        "left")
    expected = joined.agg(F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)))).first()[0]
    fan = pool.receipt_fanout(feeds["mv"], feeds["rmap"])
    assert fan.count() == expected
    audit = pool.fanout_audit(feeds["mv"], feeds["rmap"]).first()
    assert audit["fanned_rows"] == expected >= audit["lines"] == feeds["mv"].count()
    assert audit["fanned_pallets"] == pytest.approx(
        fan.agg(F.sum("plt_qty")).first()[0])


def test_poisoned_and_clean_partition_the_groups(spark, d):
    ex = tables.erp_extract(spark, d)
    keys = erp.ERP_KEYS
    all_groups = erp.sum_strict_erp(ex).select(*keys)
    split = erp.clean_erp(ex).select(*keys).unionByName(erp.poisoned_erp_groups(ex).select(*keys))
    assert all_groups.exceptAll(split).count() == 0
    assert split.exceptAll(all_groups).count() == 0


def test_missing_lists_are_unpartnered_rows(feeds):
    by_legacy = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    lone = by_legacy.where(F.col("bill_of_lading_pool").isNull()).select(
        *[F.col(f"{c}_legacy").alias(c) for c in feeds["cl"].columns])
    missing = audits.legacy_bills_missing_from_pool(feeds["cl"], feeds["wide"])
    assert sorted(map(tuple, lone.collect()), key=repr) == sorted(
        map(tuple, missing.collect()), key=repr)
    by_erp = compare.pool_vs_erp_by_erp(feeds["ce"], feeds["by_po"])
    lone_erp = by_erp.where(F.col("sender_name_pool").isNull()
                            & F.col("ship_location_pool").isNull()
                            & F.col("customer_po_number_pool").isNull()
                            & F.col("receipt_location_pool").isNull()).count()
    assert lone_erp == audits.erp_pos_missing_from_pool(feeds["ce"], feeds["by_po"]).count()


def test_match_rate_adds_up(feeds):
    report = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    rates = audits.match_rate_by_location(report)
    assert rates.where(F.col("matched") + F.col("differing") != F.col("rows")).count() == 0
    assert rates.agg(F.sum("rows")).first()[0] == report.count()


def test_largest_differences_brute_force(feeds):
    report = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    values = sorted((abs(r[0]) for r in report.select("qty_difference").collect()), reverse=True)
    threshold = values[min(99, len(values) - 1)]
    want = sum(1 for v in values if v >= threshold)
    got = audits.largest_differences(report)
    assert got.count() == want >= min(100, len(values))
    assert got.agg(F.min("abs_difference")).first()[0] == threshold


def test_approx_distinct_within_tolerance(feeds):
    approx = audits.approx_distinct_bills(feeds["cl"], feeds["wide"])
    exact = (feeds["cl"].select(F.lit("legacy").alias("feed"), "ship_location", "bill_of_lading")
             .unionByName(feeds["wide"].select(F.lit("pool").alias("feed"), "ship_location",
                                               "bill_of_lading"))
             .groupBy(F.col("feed").alias("f"), F.col("ship_location").alias("loc"))
             .agg(F.countDistinct("bill_of_lading").alias("n")))
    both = approx.join(exact, (approx["feed"] == exact["f"])
                       & approx["ship_location"].eqNullSafe(exact["loc"]), "inner")
    assert both.count() == approx.count() == exact.count()
    bad = both.where(F.abs(F.col("distinct_bills") - F.col("n")) > F.col("n") * 0.05)
    assert bad.count() == 0


def test_approx_quantile_rank_tolerance(feeds):
    report = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    q = {r["ship_location_legacy"]: r for r in audits.approx_difference_quantiles(report).collect()}
    groups = {}
    for r in report.select("ship_location_legacy", "qty_difference").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(groups) == set(q)
    for loc, diffs in groups.items():
        diffs.sort()
        n = len(diffs)
        assert q[loc]["rows"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[loc][name]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(diffs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_padding_never_shortens(spark, d):
    keys = catalog.pad_legacy_keys(spark, d).join(
        tables.legacy_extract(spark, d).where("row_no >= 3"), ["extract_id", "row_no"])
    short = keys.where(F.length("ship_location_padded") < F.length(F.trim("ship_location")))
    assert short.count() == 0


def test_labels_never_null(spark, d):
    assert catalog.ship_or_receipt(spark, d).where(F.col("ship_or_receipt").isNull()).count() == 0


def test_reconciliation_summary_adds_up(spark, d, feeds):
    summary = {r["report"]: r for r in catalog.reconciliation_summary(spark, d).collect()}
    assert len(summary) == 5
    by_legacy = compare.pool_vs_legacy_by_legacy(feeds["cl"], feeds["wide"])
    s = summary["pool_vs_legacy_by_legacy"]
    assert s["rows"] == by_legacy.count() == s["matched"] + s["differing"]
    totals = by_legacy.agg(F.sum("plt_qty_pool"), F.sum("plt_qty_legacy"),
                           F.sum(F.abs("qty_difference"))).first()
    assert (s["pool_pallets"], s["other_pallets"], s["abs_difference"]) == pytest.approx(
        tuple(totals))
    rates = audits.match_rate_by_location(by_legacy).agg(F.sum("matched")).first()[0]
    assert rates == s["matched"]
