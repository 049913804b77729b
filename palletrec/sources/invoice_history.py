"""What consecutive invoice files say together: account statements and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletrec.functions import clean_text, plain_number
from palletrec.sources.invoice_text import (
    BALANCE_LINE,
    DELIVERY,
    csv_fields,
    parse_invoice_lines,
    without_cr,
)
from palletrec.sources.tables import INVOICE_COLUMNS

# Preamble lines of an invoice file.
ACCOUNT_LINE, NUMBER_LINE, PERIOD_LINE = 4, 5, 7


def invoice_preambles(text: DataFrame) -> DataFrame:
    """One row per delivery: account, invoice number, period, product, balances and the
    pallet days charged.

    What is missing or unreadable is NULL. Each line of interest is picked while
    grouping, so only one short row per delivery and task is shuffled."""
    def line(number: int) -> Column:
        return F.max(F.when(F.col("line_no") == number, without_cr("line")))

    def field(of: str, number: int) -> Column:
        return clean_text(F.get(F.col(of), F.lit(number - 1)))

    def day(number: int) -> Column:
        return F.try_to_date(field("_period", number), "d.M.yyyy")

    wanted = {"_account": ACCOUNT_LINE, "_number": NUMBER_LINE, "_period": PERIOD_LINE,
              "_balance": BALANCE_LINE}
    lines = text.groupBy(*DELIVERY).agg(*[line(n).alias(c) for c, n in wanted.items()])
    fields = lines.select(*DELIVERY, *[csv_fields(F.col(c)).alias(c) for c in wanted])
    return fields.select(
        *DELIVERY,
        field("_account", 2).alias("account"),
        field("_number", 2).alias("invoice_number"),
        day(2).alias("period_from"),
        day(3).alias("period_to"),
        field("_balance", 2).alias("product_code"),
        plain_number(field("_balance", 3)).alias("opening_balance"),
        plain_number(field("_balance", 4)).alias("closing_balance"),
        plain_number(F.regexp_replace(field("_balance", 5), r"\.$", "")).alias("charged_days"),
    )


def account_statement(text: DataFrame) -> DataFrame:
    """The invoices of each account and product in a row, one per file.

    Only a file's latest delivery counts. ``days_missing`` is the gap since the previous
    invoice's period, ``carry_difference`` what the opening balance adds to the previous
    closing one; both are NULL for an account's first invoice. Invoices without a readable
    period come first, and those without an account or product form a chain of their own."""
    heads = invoice_preambles(text)
    columns = [c for c in heads.columns if c != "file_name"]
    latest = heads.groupBy("file_name").agg(F.max(F.struct("arrived_at", *columns[1:])).alias("_i"))
    invoices = latest.select("file_name", "_i.*")
    chain = Window.partitionBy("account", "product_code").orderBy(
        F.col("period_from").asc_nulls_first(), "file_name")
    return invoices.select(
        "file_name", "account", "product_code", "invoice_number", "period_from", "period_to",
        "opening_balance", "closing_balance",
        (F.datediff("period_from", F.lag("period_to").over(chain)) - 1).alias("days_missing"),
        (F.col("opening_balance") - F.lag("closing_balance").over(chain))
        .alias("carry_difference"),
    )


def invoice_restatements(text: DataFrame) -> DataFrame:
    """Movement lines that a new delivery of an invoice file added, removed or changed.

    Each delivery is compared with the one before it, line by line by movement id. Where a
    delivery repeats an id, its first line counts; lines without an id are left out. Every
    line is sent to the comparison it ends and the one it starts, which one grouping
    settles. Files delivered once are dropped before any line is parsed."""
    order = Window.partitionBy("file_name").orderBy("arrived_at")
    deliveries = text.select(*DELIVERY).distinct().select(
        *DELIVERY,
        F.lag("arrived_at").over(order).alias("previous"),
        F.lead("arrived_at").over(order).alias("next"),
    ).where("previous IS NOT NULL OR next IS NOT NULL")
    lines = parse_invoice_lines(text.join(deliveries.select(*DELIVERY), DELIVERY, "left_semi"))
    content = [c for c in INVOICE_COLUMNS if c != "umi"]
    lines = lines.where(F.col("umi").isNotNull()).join(deliveries, DELIVERY).select(
        "file_name", "umi",
        F.struct("line_no", "quantity", F.array(*content).alias("fields")).alias("line"),
        F.explode(F.array(
            F.struct(F.when(F.col("previous").isNotNull(), F.col("arrived_at")).alias("at"),
                     F.lit(True).alias("later")),
            F.struct(F.col("next").alias("at"), F.lit(False).alias("later")),
        )).alias("part"),
    ).where("part.at IS NOT NULL")
    pairs = lines.groupBy("file_name", F.col("part.at").alias("arrived_at"), "umi").agg(
        F.min(F.when(~F.col("part.later"), F.col("line"))).alias("before"),
        F.min(F.when(F.col("part.later"), F.col("line"))).alias("after"),
    )
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before.fields").eqNullSafe(F.col("after.fields")), "changed"))
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        "file_name", "arrived_at", "umi", "change",
        F.col("before.quantity").alias("quantity_before"),
        F.col("after.quantity").alias("quantity_after"),
    )
