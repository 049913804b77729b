"""Account statements and restatements on made-up invoice files."""

import datetime as dt

from palletrec.sources.invoice_history import account_statement, invoice_restatements
from palletrec.sources.tables import INVOICE_TEXT
from tests.helpers import as_set, invoice_lines, invoice_text_rows

T1, T2, T3, T4 = (dt.datetime(2024, 3, d, 6) for d in (3, 10, 17, 24))


def invoice(name, arrived_at, start, opening, closing, product="05010", account="1"):
    end = start + dt.timedelta(6)
    lines = invoice_lines([], opening=opening, closing=closing)
    lines[3] = f"GLID,{account}"
    lines[6] = f'"Invoice Period, all",{start:%d.%m.%Y},{end:%d.%m.%Y}'
    lines[11] = lines[11].replace("05010", product)
    return invoice_text_rows(name, arrived_at, lines)


def test_statement_chains_an_accounts_weeks(spark):
    week = [dt.date(2024, 1, 7) + dt.timedelta(7 * i) for i in range(5)]
    rows = (invoice("a1", T1, week[0], 10, 15) + invoice("a2", T2, week[1], 15, 20)
            + invoice("a4", T3, week[3], 25, 5)          # a week is missing
            + invoice("a2", T4, week[1], 15, 22)         # delivered again, corrected
            + invoice("n1", T1, week[0], 1, 2, product="")
            + invoice("n2", T1, week[1], 2, "x", product="")
            + invoice("n3", T1, week[2], 3, 3, product="")
            + invoice("b1", T1, week[2], 7, 8, account="2"))
    undated = invoice("a0", T1, week[0], 0, 11)
    undated[6] = ("a0", 7, "Invoice Period", T1)
    got = as_set(account_statement(spark.createDataFrame(rows + undated, INVOICE_TEXT)),
                 ["file_name", "period_from", "days_missing", "carry_difference"])
    assert got == [("a0", None, None, None), ("a1", week[0], None, -1.0), ("a2", week[1], 0, 0.0),
                   ("a4", week[3], 7, 3.0), ("b1", week[2], None, None),
                   ("n1", week[0], None, None), ("n2", week[1], 0, 0.0), ("n3", week[2], 0, None)]


def movement(umi, quantity, sender="S"):
    return (umi, sender, "R", quantity, "04100123", "7000001", "Transfer Out")


def test_each_delivery_is_compared_with_the_one_before(spark):
    first = [movement("1", "5"), movement("2", "5"), movement("3", ""), movement("", "9")]
    second = [movement("1", "6"), movement("3", "", '"S, Inc"'), movement("4", "5"),
              movement("4", "7"), movement("", "8")]
    rows = []
    for at, lines in ((T1, first), (T2, second), (T3, second), (T4, first[:1])):
        rows += invoice_text_rows("f", at, invoice_lines(lines, crlf=at == T3))
    rows += invoice_text_rows("once", T1, invoice_lines(first))
    got = as_set(invoice_restatements(spark.createDataFrame(rows, INVOICE_TEXT)))
    assert got == sorted([
        ("f", T2, "1", "changed", "5", "6"), ("f", T2, "2", "removed", "5", None),
        ("f", T2, "3", "changed", None, None), ("f", T2, "4", "added", None, "5"),
        ("f", T4, "1", "changed", "6", "5"), ("f", T4, "3", "removed", None, None),
        ("f", T4, "4", "removed", "5", None)], key=repr)


def test_a_delivery_without_lines_removes_them_all(spark):
    rows = invoice_text_rows("f", T1, invoice_lines([movement("1", "5")]))
    rows += invoice_text_rows("f", T2, invoice_lines([]))
    got = as_set(invoice_restatements(spark.createDataFrame(rows, INVOICE_TEXT)))
    assert got == [("f", T2, "1", "removed", "5", None)]


def test_empty_text_gives_no_rows(spark):
    empty = spark.createDataFrame([], INVOICE_TEXT)
    assert account_statement(empty).count() == invoice_restatements(empty).count() == 0
