"""The log of changed bills against a full recomputation, on made-up deliveries."""

import datetime as dt
import random
from collections import Counter

from palletrec.plans.store import Store
from palletrec.sources.tables import INVOICE_TEXT
from palletrec.streaming import deltas
from tests.helpers import invoice_lines, invoice_text_rows, legacy_table


def test_log_equals_recomputation_for_any_batches(spark, store_root, tmp_path, monkeypatch):
    rng = random.Random(9)
    start = dt.datetime(2024, 3, 1)
    deliveries = []
    for i in range(14):
        lines = [("1", "S", "R", rng.choice(["5", "3", "x", "0"]), f"041{rng.randrange(6):05d}", "1",
                  "Transfer Out") for _ in range(rng.choice([0, 4, 6]))]
        deliveries.append((f"f{rng.randrange(4)}", start + dt.timedelta(i), lines))
    want, held = {}, {}
    for name, at, lines in deliveries:
        before = sum(held.values(), Counter())
        held[name] = Counter()
        for line in lines:
            held[name][line[4]] += int(line[3]) if line[3].isdigit() else 0
        after = sum(held.values(), Counter())
        want |= {(name, at, b): (before[b], after[b]) for b in before | after if before[b] != after[b]}

    legacy = legacy_table(spark, [("41", "1", "A-1", 5.0, "2024-03-01")])
    source, sizes = tmp_path / "in", (1, 5, 3, 5)
    source.mkdir()
    store, empty = Store(spark, store_root), Store(spark, f"{store_root}/none")
    assert deltas.reconciliation_deltas(spark, str(source), legacy, empty).count() == 0
    changed, stop = deltas.changed_bills, [True]

    def stops_once(*tables):
        entries = changed(*tables)
        if len(stop) == 3:
            stop.append(True)
            raise RuntimeError("stopped between both writes")
        stop.append(True)
        return entries

    monkeypatch.setattr(deltas, "changed_bills", stops_once)
    for size in sizes:
        rows = [r for d in deliveries[:size] for r in invoice_text_rows(*d[:2], invoice_lines(d[2]))]
        deliveries = deliveries[size:]
        spark.createDataFrame(rows, INVOICE_TEXT).coalesce(1).write.mode("append").parquet(str(source))
        try:
            log = deltas.reconciliation_deltas(spark, str(source), legacy, store)
        except Exception as stopped:
            assert "stopped between" in str(stopped)
            log = deltas.reconciliation_deltas(spark, str(source), legacy, store)
    got = {(r.file_name, r.arrived_at, r.bill_of_lading): (r.plt_qty_before, r.plt_qty_after)
           for r in log.collect()}
    assert got == want
    assert len(stop) == 6
    settled = {(r.match_after, r.plt_qty_after == r.plt_qty_legacy) for r in log.collect()}
    assert settled <= {("Y", True), ("N", False)}
