"""Suggested bills and unexplained lines on made-up rows, against plain loops."""

import datetime as dt
import random

from palletrec.operators import unbilled
from palletrec.sources import tables
from tests.helpers import as_set, erp_table, legacy_table, pool_table

COLUMNS = ["umi", "reference2", "quantity", "movement_date", "landed_at"]
DAY = dt.date(2024, 3, 1)


def lines(spark, rows):
    """rows: (umi, reference2, quantity, movement_date[, landed_at])."""
    full = []
    for umi, ref, qty, day, *landed in rows:
        values = dict(zip(COLUMNS, (umi, ref, qty, day, *(landed or [dt.datetime(2024, 4, 1)]))))
        full.append(tuple(values.get(f.name) for f in tables.POOL_MOVEMENTS))
    return spark.createDataFrame(full, tables.POOL_MOVEMENTS)


def test_pairs_equal_a_loop_over_all_pairs(spark):
    rng = random.Random(5)
    # 20 pallets stand on half of all rows; some parts are missing
    def qty():
        return rng.choice([20, 20, 20, rng.randrange(1, 5)])

    def day():
        return DAY + dt.timedelta(rng.randrange(40))

    shipped = [(rng.choice(["41", "041.0", "7", None]), str(rng.randrange(100, 130)), f"A-{i}",
                float(qty()), day()) for i in range(120)]
    moved = [(f"u{i}", rng.choice(["09{}", "041{}", "007{}", "00041{}", "{}"]).format(
        f"{rng.randrange(100, 130):05d}"), str(qty()), day()) for i in range(120)]
    legacy = legacy_table(spark, [(*r[:4], r[4].isoformat()) for r in shipped])
    pool = lines(spark, [(*r[:3], r[3].strftime("%d.%m.%Y")) for r in moved])

    def key(location, bill):
        return ("NA" if location is None else location.rjust(3, "0")) + bill.rjust(5, "0")

    def number(text):
        return float(text) if text else None

    bills = {key(loc, bill) for loc, bill, *_ in shipped}
    invoiced = {key(ref[:-5], ref[-5:]) for _, ref, *_ in moved}
    want = []
    for loc, bill, order, n, on in shipped:
        for umi, ref, q, at in moved:
            place = number(loc) is not None and number(loc) == number(ref[:-5].rjust(3, "0"))
            same_bill = bill.rjust(5, "0") == ref[-5:]
            apart = abs((on - at).days)
            if (key(loc, bill) not in invoiced and key(ref[:-5], ref[-5:]) not in bills
                    and n == float(q) and apart <= 7 and (place or same_bill)):
                want.append((order[2:], umi, apart, place, same_bill))
    got = as_set(unbilled.suggest_bill_matches(legacy, pool),
                 ["order_number_legacy", "umi", "days_apart", "same_location", "same_bill"])
    assert len(want) > 20
    assert got == sorted(want, key=repr)


def test_only_the_latest_line_of_a_movement_is_suggested(spark):
    legacy = legacy_table(spark, [("41", "123", "A-1", 5.0, "2024-03-01")])
    early, late = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 9)
    pool = lines(spark, [("u1", "04100999", "5", "01.03.2024", early),
                         ("u1", "04100999", "6", "01.03.2024", late),
                         ("u2", "04100999", "5", "09.03.2024", late),
                         ("u3", "04100999", "5", "08.03.2024", late),
                         ("u3", "04100999", "5", "08.03.2024", late)])
    assert as_set(unbilled.suggest_bill_matches(legacy, pool), ["umi", "days_apart"]) == [("u3", 7)]


def test_unexplained_lines_are_known_by_neither_key(spark):
    legacy = legacy_table(spark, [("41", "123", "A-1", 5.0, "2024-03-01"),
                                  (None, "77777", "A-2", 5.0, "2024-03-01")])
    erp = erp_table(spark, [("BP 41", "1", "7000001", "x", None, None),
                            ("BP 41", None, None, "4", None, None)])
    pool = pool_table(spark, [
        ("S", "R", "5", "04100123", "8000000"),  # known by its bill only
        ("S", "R", "5", "04199999", "7000001"),  # known by its PO only
        ("S", "R", "5", "04199999", "8000000"),  # known by neither, twice
        ("S", "R", "5", "04199999", "8000000"),
        ("S", "R", "n/a", None, None),           # no key at all
    ])
    got = as_set(unbilled.unexplained_movements(pool, legacy, erp),
                 ["bill_of_lading", "customer_po_number", "plt_qty"])
    assert got == [("04199999", "8000000", 5.0)] * 2 + [("NANA", None, None)]


def test_empty_tables_give_no_rows(spark):
    legacy, erp, pool = legacy_table(spark, []), erp_table(spark, []), pool_table(spark, [])
    assert unbilled.suggest_bill_matches(legacy, pool).count() == 0
    assert unbilled.unexplained_movements(pool, legacy, erp).count() == 0
