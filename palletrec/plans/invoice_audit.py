"""What speaks against paying an invoice: its balances, its rent, and lines nobody can explain.

``pallet_days_check`` recomputes the pallet days that rent is charged for.
``audit_invoices`` gathers every finding per invoice file and stores the lines to dispute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletrec.functions import plain_number
from palletrec.operators.audits import invoice_date
from palletrec.operators.unbilled import mark_known_lines
from palletrec.plans.store import Store
from palletrec.sources.invoice_history import account_statement, invoice_preambles
from palletrec.sources.invoice_text import DELIVERY, latest_deliveries, parse_invoice_lines

DISPUTED_LINES = "disputed_lines"
RECEIVED, SENT = ["Transfer In", "Depot Issue"], ["Transfer Out", "Depot Return"]
# Reasons to dispute a line.
BAD_QUANTITY, UNEXPLAINED = "unreadable quantity", "unknown to both order systems"


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0.0))


def invoice_totals(text: DataFrame) -> DataFrame:
    """One row per delivery: its preamble, and what its lines add up to.

    ``net_pallets`` is received less sent, of the invoice's product. A received pallet is
    charged from its pricing date on, a sent one until the day before, so ``moved_days`` is
    what the lines add to the pallet days of the opening balance, and ``backdated_days``
    the part of it that falls before the period. Lines are first summed per pricing date, so
    few rows per invoice meet its preamble, however long it is."""
    def pallets(kinds: list[str]) -> Column:
        return _or_zero(F.sum(F.when(F.col("transaction_type").isin(kinds),
                                     plain_number("quantity"))))

    days = parse_invoice_lines(text).groupBy(
        *DELIVERY, F.col("product_code").alias("_product"),
        invoice_date(F.col("pricing_date")).alias("_priced"),
    ).agg(F.count("*").alias("_lines"), pallets(RECEIVED).alias("_in"), pallets(SENT).alias("_out"))

    heads = invoice_preambles(text)
    own = F.col("_product") == F.col("product_code")
    received, sent = F.col("_in"), F.col("_out")
    to_end = F.datediff("period_to", "_priced")
    to_start = F.datediff("period_from", "_priced")
    before = received * to_start - sent * (to_start - 1)
    return heads.join(days, DELIVERY, "left").groupBy(*heads.columns).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
        _or_zero(F.sum(F.when(own, received - sent))).alias("net_pallets"),
        _or_zero(F.sum(F.when(own, received * (to_end + 1) - sent * to_end))).alias("moved_days"),
        _or_zero(F.sum(F.when(own & (to_start > 0), before))).alias("backdated_days"),
    )


def _expected_days() -> Column:
    days = F.datediff("period_to", "period_from") + 1
    return F.col("opening_balance") * days + F.col("moved_days")


def pallet_days_check(text: DataFrame) -> DataFrame:
    """Charged against recomputed pallet days of every delivery.

    Lines without a readable quantity or pricing date are left out. What would be computed
    from a missing balance, period or charge is NULL."""
    return invoice_totals(text).select(
        *DELIVERY, "charged_days",
        _expected_days().alias("expected_days"),
        F.when(F.col("period_from").isNotNull(), F.col("backdated_days")).alias("backdated_days"),
        (F.col("charged_days") - _expected_days()).alias("days_difference"),
    )


def disputed_lines(text: DataFrame, legacy: DataFrame, erp: DataFrame) -> DataFrame:
    """Invoice lines with an unreadable quantity, or that neither order system knows."""
    lines = mark_known_lines(parse_invoice_lines(text), legacy, erp)
    reasons = F.array_compact(F.array(
        F.when(F.col("plt_qty").isNull(), BAD_QUANTITY),
        F.when(~F.col("known"), UNEXPLAINED)))
    return lines.withColumn("reasons", reasons).where(F.size("reasons") > 0).select(
        "file_name", "line_no", "arrived_at", "umi", "transaction_type", "bill_of_lading",
        "customer_po_number", "quantity", "plt_qty", "reasons")


def audit_invoices(text: DataFrame, legacy: DataFrame, erp: DataFrame, store: Store) -> DataFrame:
    """One row of findings per invoice file, from its latest delivery.

    The lines to dispute are stored, replacing those of the run before, and counted from
    there, so the order systems are searched once."""
    latest = latest_deliveries(text)
    disputed = store.write(disputed_lines(latest, legacy, erp), DISPUTED_LINES)
    unexplained = F.array_contains("reasons", UNEXPLAINED)
    disputes = disputed.groupBy("file_name").agg(
        F.count_if(F.array_contains("reasons", BAD_QUANTITY)).alias("bad_lines"),
        F.count_if(unexplained).alias("unexplained_lines"),
        _or_zero(F.sum(F.when(unexplained, F.col("plt_qty")))).alias("unexplained_pallets"),
    )
    totals = invoice_totals(latest).select(
        "file_name", "lines",
        (F.col("closing_balance") - F.col("opening_balance") - F.col("net_pallets"))
        .alias("balance_difference"),
        (F.col("charged_days") - _expected_days()).alias("days_difference"),
    )
    statement = account_statement(latest)
    found = statement.join(totals, "file_name").join(disputes, "file_name", "left")
    return found.select(
        "file_name", "account", "invoice_number", "lines",
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        "balance_difference", "carry_difference", "days_difference",
        F.coalesce("unexplained_lines", F.lit(0)).alias("unexplained_lines"),
        _or_zero(F.col("unexplained_pallets")).alias("unexplained_pallets"),
    )
