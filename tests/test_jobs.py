"""Stored jobs: restartable full run, CSV exports, and clear failures."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from palletrec.plans import jobs
from palletrec.plans.store import FeedMissing, Store
from palletrec.sources import tables

from tests.helpers import erp_table, legacy_table, pool_table

RUN = dt.date(2024, 3, 4)


def write_tables(spark, pallets=5.0):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    legacy_table(spark, [("60", "41234", "A-10", pallets, "02/18/24"),
                         ("7", "123", "B-C-11", 3.0, "2/19/2024"),
                         (None, "123", "12", None, "bad")]).write.parquet(
        tables.table_path(folder, "legacy_extract"))
    pool_table(spark, [("Plant A", "Depot B", "5", "06041234", "PO1"),
                       ("Plant A", "Depot B", "2", "00700123", None),
                       ("Depot B", "Plant A", "4", "20800001", "PO2")]).write.parquet(
        tables.table_path(folder, "pool_movements"))
    erp_table(spark, [("BP 60", "900", "PO1", "5", "45340", None),
                      ("BP 60", "901", "PO2", "4", None, "45341"),
                      ("BP 60", "902", "PO3", "x", "45340", None)]).write.parquet(
        tables.table_path(folder, "erp_extract"))
    return folder


def counts(df):
    return {r["output"]: r["rows"] for r in df.collect()}


def test_reconcile_all_is_restartable(spark, store_root):
    folder = write_tables(spark)
    store = Store.for_tables(spark, folder)
    first = counts(jobs.reconcile_all(spark, folder, store, RUN))
    # Receipt map: Plant A at 060 and 007, Depot B at 208; the Depot B line
    # to Plant A fans out to two wide rows, and so does its PO on the erp side.
    assert first == {"clean_legacy": 3, "clean_erp": 2, "receipt_map": 3, "clean_pool_wide": 4,
                     "clean_pool_narrow": 3, "pool_vs_legacy_by_pool": 2,
                     "pool_vs_legacy_by_legacy": 3, "pool_vs_erp_by_pool": 1,
                     "pool_vs_erp_by_erp": 3}
    run = store.path("runs", RUN.isoformat())
    marks = {p: os.path.getmtime(p) for p in glob.glob(f"{run}/*/_done/*/*/*/_SUCCESS")}
    assert len(marks) == 9
    again = counts(jobs.reconcile_all(spark, folder, store, RUN))
    assert again == first
    assert {p: os.path.getmtime(p) for p in marks} == marks
    manifest = store.read(f"runs/{RUN.isoformat()}/manifest").collect()
    assert {r["run_date"] for r in manifest} == {RUN}
    assert all(spark.read.parquet(r["path"]).count() == r["rows"] for r in manifest)


def test_reconcile_all_resumes_without_mixing(spark, store_root):
    folder = write_tables(spark)
    store = Store.for_tables(spark, folder)
    jobs.reconcile_all(spark, folder, store, RUN)
    fp_dir = glob.glob(store.path("runs", RUN.isoformat(), "*", "_done"))[0]
    run = Store(spark, os.path.dirname(fp_dir))
    # A stop before clean_legacy's marker was written: the output is rebuilt,
    # and so is every comparison reading it.
    import shutil
    shutil.rmtree(run.path("_done", "clean_legacy"))
    before = run.current_path("pool_vs_legacy_by_legacy")
    untouched = run.current_path("pool_vs_erp_by_erp")
    jobs.reconcile_all(spark, folder, store, RUN)
    assert run.current_path("pool_vs_legacy_by_legacy") > before
    assert run.current_path("pool_vs_erp_by_erp") == untouched


def test_reconcile_all_changed_inputs_never_mix(spark, store_root):
    folder = write_tables(spark)
    store = Store.for_tables(spark, folder)
    jobs.reconcile_all(spark, folder, store, RUN)
    first = store.read(f"runs/{RUN.isoformat()}/manifest").collect()
    # New input files for the same run date.
    legacy_table(spark, [("9", "55555", "C-1", 4.0, "3/1/2024")], extract_id=7).write.mode(
        "append").parquet(tables.table_path(folder, "legacy_extract"))
    jobs.reconcile_all(spark, folder, store, RUN)
    second = store.read(f"runs/{RUN.isoformat()}/manifest").collect()
    assert {r["fingerprint"] for r in first} != {r["fingerprint"] for r in second}
    old_paths = {r["path"] for r in first}
    assert all(spark.read.parquet(p).count() >= 0 for p in old_paths)
    counts = {r["output"]: r["rows"] for r in second}
    assert counts["clean_legacy"] == 4


def test_report_fails_clearly_without_feeds(spark, store_root):
    store = Store(spark, tempfile.mkdtemp(prefix="empty-", dir="/tmp"))
    with pytest.raises(FeedMissing, match="clean_pool_wide"):
        jobs.pool_legacy_report_by_pool(store, "All")


def test_results_outlive_their_replacement(spark, store_root):
    """A result read earlier stays whole while other queries replace its table."""
    from palletrec import catalog

    folder = write_tables(spark)
    feed = catalog.clean_legacy(spark, folder)
    report = catalog.pool_legacy_report_by_legacy(spark, folder, choice="All")
    before = feed.count(), report.count()
    catalog.legacy_report(spark, folder)
    catalog.pool_legacy_report_by_legacy(spark, folder, choice="N")
    assert (len(feed.collect()), len(report.collect())) == before


def test_a_stopped_write_keeps_the_current_version(spark, store_root):
    store = Store(spark, store_root)
    store.write(spark.range(3), "numbers")
    broken = spark.range(5).selectExpr("id", "raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        store.write(broken, "numbers")
    assert store.read("numbers").count() == 3
