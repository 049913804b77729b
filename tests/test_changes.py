"""Bills settled or upset by newly landed invoices, on made-up rows."""

import datetime as dt

from palletrec.operators.changes import reconciliation_changes
from tests.helpers import as_set, legacy_table, pool_table

UTC = dt.timezone.utc
SINCE = dt.datetime(2024, 3, 1, tzinfo=UTC)


def landed(spark, day, rows):
    return pool_table(spark, rows, landed_at=dt.datetime(2024, *day, tzinfo=UTC))


def test_totals_before_and_after(spark):
    legacy = legacy_table(spark, [(loc, bill, "A-1", n, "2024-02-20") for loc, bill, n in (
        ("41", "1", 5.0), ("41", "2", 5.0), ("41", "3", 5.0), ("41", "4", None))])
    before = landed(spark, (2, 29), [
        ("S", "R", "5", "04100002", "1"), ("S", "R", "5", "04100003", "1"),
        ("S", "R", "2", "04100004", "1")])
    after = landed(spark, (3, 1), [
        ("S", "R", "5", "04100001", "1"),     # settles its bill
        ("S", "R", "x", "04100002", "1"),     # spoils the total that matched
        ("S", "R", "0", "04100003", "1"),     # changes nothing
        ("S", "R", "-2", "04100004", "1"),    # settles a bill without pallets
        ("S", "R", "9", "04100005", "1")])    # no legacy bill
    got = as_set(reconciliation_changes(legacy, before.union(after), SINCE))
    assert got == [("04100001", 5.0, 0.0, 5.0, "N", "Y"), ("04100002", 5.0, 5.0, 0.0, "Y", "N"),
                   ("04100004", 0.0, 2.0, 0.0, "N", "Y")]


def test_the_invoices_are_read_once(spark, data_root, capsys):
    from palletrec import catalog

    catalog.reconciliation_changes(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("pool_movements.parquet") == 1
