"""Audits of the reconciliation: missing partners, hot keys, match rates,
largest differences and approximate profiles.

All are aggregations or anti-joins over the cleaned feeds and the reports;
aggregations combine map-side, so a dominant key costs one partial row per
task.  The approximate profiles use Spark's HyperLogLog++ and
Greenwald-Khanna sketches, which merge across tasks without collecting a
group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.functions.text import PLAIN_DECIMAL as _PLAIN
from palletrec.functions.text import clean_text as clean_text_col
from palletrec.operators.compare import pool_vs_legacy_by_legacy
from palletrec.operators.pool import WidePool

# Relative standard deviation of the distinct-count sketch (1%), well inside
# the 5% tolerance promised to planners.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_DIFFERENCES = 100


def legacy_bills_missing_from_pool(legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """Cleaned legacy rows whose bill key never appears on the invoices.

    The invoice side is reduced to its distinct keys first (combined
    map-side), so the anti-join ships one row per key, however hot."""
    keys = wide.select(F.col("bill_of_lading").alias("_bill")).distinct()
    return legacy.join(keys, legacy["bill_of_lading"] == keys["_bill"], "left_anti")


def pool_bills_missing_from_legacy(wide: DataFrame, legacy: DataFrame) -> DataFrame:
    """Wide pool rows whose bill key has no legacy row."""
    keys = legacy.select(F.col("bill_of_lading").alias("_bill")).distinct()
    return wide.join(keys, wide["bill_of_lading"] == keys["_bill"], "left_anti")


def erp_pos_missing_from_pool(erp: DataFrame, by_po: DataFrame) -> DataFrame:
    """Cleaned erp rows whose PO never appears on the invoices (missing
    matches missing)."""
    keys = by_po.select(F.col("customer_po_number").alias("_po")).distinct()
    return erp.join(keys, erp["customer_po_number"].eqNullSafe(keys["_po"]), "left_anti")


def _na_flags(df: DataFrame) -> DataFrame:
    loc_text = F.coalesce(F.col("ship_location").cast("string"), F.lit("NA"))
    rest = F.substring(F.col("bill_of_lading"), F.length(loc_text) + 1, 1 << 30)
    return df.select(
        F.col("ship_location").isNull().alias("na_location"),
        (rest == "NA").alias("na_bill"),
        (F.col("bill_of_lading") == "NANA").alias("na_both"),
    )


def null_key_audit(legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """Per feed: keys built from missing parts, and the NANA x NANA pairs
    they would produce in the comparison.

    One global aggregation over both feeds (each task contributes one partial
    row) yields every count; the two feed rows are then unfolded from it, so
    the pair product needs no join."""
    flags = _na_flags(legacy).withColumn("feed", F.lit("legacy")).unionByName(
        _na_flags(wide).withColumn("feed", F.lit("pool")))

    def counts(feed: str) -> list:
        mine = F.col("feed") == feed
        return [
            F.count(F.when(mine, 1)).alias(f"{feed}_rows"),
            F.count(F.when(mine & F.col("na_location"), 1)).alias(f"{feed}_na_location"),
            F.count(F.when(mine & F.col("na_bill"), 1)).alias(f"{feed}_na_bill"),
            F.count(F.when(mine & F.col("na_both"), 1)).alias(f"{feed}_na_both"),
        ]

    totals = flags.agg(*counts("legacy"), *counts("pool"))
    pairs = F.col("legacy_na_both") * F.col("pool_na_both")

    def feed_row(feed: str):
        return F.struct(
            F.lit(feed).alias("feed"),
            F.col(f"{feed}_rows").alias("rows"),
            F.col(f"{feed}_na_location").alias("na_location"),
            F.col(f"{feed}_na_bill").alias("na_bill"),
            F.col(f"{feed}_na_both").alias("na_both"),
            pairs.alias("pairs_nana"),
        )

    return totals.select(F.inline(F.array(feed_row("legacy"), feed_row("pool"))))


def bill_key_fanout(legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """Bill keys on both sides whose legacy x pool pairing has 2+ rows."""
    lc = legacy.groupBy("bill_of_lading").agg(F.count(F.lit(1)).alias("legacy_rows"))
    pc = wide.groupBy("bill_of_lading").agg(F.count(F.lit(1)).alias("pool_rows"))
    both = lc.join(pc, "bill_of_lading")
    both = both.withColumn("pairs", F.col("legacy_rows") * F.col("pool_rows"))
    return both.where(F.col("pairs") >= 2).select("bill_of_lading", "legacy_rows", "pool_rows", "pairs")


def _repeats(report: DataFrame) -> F.Column:
    """Rows that a row of a report stands for: more than one over a counted pool feed."""
    return F.col("repeats") if "repeats" in report.columns else F.lit(1)


def _rows(report: DataFrame, condition: F.Column | None = None) -> F.Column:
    """Number of report rows, or of those that meet a condition."""
    repeats = _repeats(report)
    counted = repeats if condition is None else F.when(condition, repeats)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


def _total(report: DataFrame, value: F.Column) -> F.Column:
    """Sum of a value over the report rows, 0 if there is none."""
    return F.coalesce(F.sum(value * _repeats(report)), F.lit(0.0))


def match_rate_by_location(report: DataFrame) -> DataFrame:
    """Matched, differing and unpartnered rows and pallets per legacy location."""
    return report.groupBy("ship_location_legacy").agg(
        _rows(report).alias("rows"),
        _rows(report, F.col("match") == "Y").alias("matched"),
        _rows(report, F.col("match") == "N").alias("differing"),
        _rows(report, F.col("bill_of_lading_pool").isNull()).alias("unpartnered"),
        _total(report, F.abs("qty_difference")).alias("abs_difference"),
    )


def largest_differences(report: DataFrame, top: int = TOP_DIFFERENCES) -> DataFrame:
    """Rows whose absolute difference reaches the ``top``-th largest one,
    ties at the boundary included.

    The threshold is a scalar subquery over a distributed top-k (each task
    keeps its own ``top`` candidates), then a plain filter -- no global sort
    of the report and no single-task window.  Rows that stand for several
    count as often for the threshold, and are repeated once they are kept."""
    with_abs = report.withColumn("abs_difference", F.abs("qty_difference"))
    largest = F.desc("abs_difference")
    repeats = _repeats(report).cast("int")
    candidates = with_abs.select("abs_difference", repeats.alias("_n")).orderBy(largest).limit(top)
    each = candidates.select(
        "abs_difference", F.explode(F.sequence(F.lit(1), F.least("_n", F.lit(top)))))
    threshold = each.orderBy(largest).limit(top).agg(F.min("abs_difference"))
    kept = with_abs.where(F.col("abs_difference") >= threshold.scalar())
    kept = kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), repeats)))
    return kept.select("bill_of_lading_legacy", "ship_location_legacy", "ship_date_legacy",
                       "plt_qty_legacy", "bill_of_lading_pool", "plt_qty_pool",
                       "qty_difference", "abs_difference")


def approx_distinct_bills(legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """Estimated distinct bill keys per feed and ship location."""
    def per_location(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy(F.col("ship_location").cast("string").alias("ship_location")).agg(
            F.lit(feed).alias("feed"),
            F.approx_count_distinct("bill_of_lading", DISTINCT_RSD).alias("distinct_bills"),
        )

    both = per_location(legacy, "legacy").unionByName(per_location(wide, "pool"))
    return both.select("feed", "ship_location", "distinct_bills")


def approx_difference_quantiles(report: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of the differences per legacy location."""
    q = F.percentile_approx("qty_difference", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = report.groupBy("ship_location_legacy").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("ship_location_legacy", "rows",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def repeated_movements(movements: DataFrame) -> DataFrame:
    """Movement ids landed in two or more rows.

    Rows are counted first; distinct values are then counted among the few ids
    that repeat."""
    copies = movements.groupBy("umi").agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.where(F.col("copies") >= 2)
    again = copies.withColumnRenamed("umi", "_umi")
    rows = movements.select("umi", "landed_at", "source_file").join(
        again, F.col("umi").eqNullSafe(F.col("_umi")))
    return rows.groupBy("umi").agg(
        F.first("copies").alias("copies"),
        F.countDistinct("landed_at").alias("landings"),
        F.countDistinct("source_file").alias("files"),
    )


# Days after the movement by which a line is normally notified; later lines
# land on a later invoice than their movement's week.
LATE_AFTER_DAYS = 7


def invoice_date(c) -> F.Column:
    """An invoice date written day.month.year."""
    return F.try_to_date(F.trim(c), "d.M.yyyy")


def _days_late():
    """Days from the movement to its notification."""
    return F.datediff(invoice_date(F.col("date_of_notification")),
                      invoice_date(F.col("movement_date")))


def late_notified_movements(movements: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Invoice lines notified more than ``after_days`` days after the
    movement: they are billed on a later invoice than the week they moved,
    which shows up as differences in week-bounded comparisons."""
    moved = invoice_date(F.col("movement_date"))
    notified = invoice_date(F.col("date_of_notification"))
    late = movements.select(
        "umi", "source_file", "line_no", "landed_at", "sender_name", "receiver_name",
        "reference2", moved.alias("moved_on"), notified.alias("notified_on"),
        F.datediff(notified, moved).alias("days_late"),
    )
    return late.where(F.col("days_late") > after_days)


def erp_match_rate_by_location(report: DataFrame) -> DataFrame:
    """Matched, differing and unpartnered rows and pallets of the erp-based
    reconciliation per erp plant.  A pool partner always carries a receipt
    location (missing ones are 0), so a NULL one marks an unpartnered row."""
    return report.groupBy("ship_location_erp").agg(
        _rows(report).alias("rows"),
        _rows(report, F.col("match") == "Y").alias("matched"),
        _rows(report, F.col("match") == "N").alias("differing"),
        _rows(report, F.col("receipt_location_pool").isNull()).alias("unpartnered"),
        _total(report, F.abs("qty_difference")).alias("abs_difference"),
    )


def reconciliation_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per reconciliation report: rows, matched and differing rows,
    pool and order-system pallets and the total absolute difference.  Each
    report is reduced by one global aggregation (a partial row per task)."""
    parts = []
    for name, report in reports.items():
        other = "plt_qty_erp" if "plt_qty_erp" in report.columns else "plt_qty_legacy"
        parts.append(report.agg(
            F.lit(name).alias("report"),
            _rows(report).alias("rows"),
            _rows(report, F.col("match") == "Y").alias("matched"),
            _rows(report, F.col("match") == "N").alias("differing"),
            _total(report, F.col("plt_qty_pool")).alias("pool_pallets"),
            _total(report, F.col(other)).alias("other_pallets"),
            _total(report, F.abs("qty_difference")).alias("abs_difference"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_pallet_flow(movements: DataFrame) -> DataFrame:
    """Pallets sent and received per party and movement week (weeks start on
    Monday), from the invoice lines; unreadable quantities are counted apart.

    Each line contributes a 'sent' row for its sender and a 'received' row for
    its receiver (``stack``), then one grouping sums both sides, so the lines
    are shuffled once, after map-side combining."""
    week = F.date_trunc("week", invoice_date(F.col("movement_date"))).cast("date")
    qty = F.trim(F.col("quantity"))
    lines = movements.select(
        clean_text_col("sender_name").alias("sender"),
        clean_text_col("receiver_name").alias("receiver"),
        week.alias("week_start"),
        F.when(qty.rlike(_PLAIN), qty.try_cast("double")).alias("qty"),
    )
    sides = lines.select(
        "week_start", "qty",
        F.inline(F.array(
            F.struct(F.col("sender").alias("party"), F.lit("sent").alias("side")),
            F.struct(F.col("receiver").alias("party"), F.lit("received").alias("side")),
        )),
    )
    out = sides.groupBy("party", "week_start").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "sent", F.col("qty"))), F.lit(0.0))
        .alias("pallets_sent"),
        F.coalesce(F.sum(F.when(F.col("side") == "received", F.col("qty"))), F.lit(0.0))
        .alias("pallets_received"),
        F.count(F.when(F.col("qty").isNull(), 1)).alias("unreadable_lines"),
    )
    return out.withColumn("net_pallets", F.col("pallets_received") - F.col("pallets_sent"))


def differences_from_late_notifications(legacy: DataFrame, wide: DataFrame | WidePool,
                                        movements: DataFrame,
                                        after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Differing rows of the legacy-based reconciliation, each with the
    number of late-notified invoice lines (and their pallets) carrying its
    bill key: a difference with late lines behind it is likely a timing
    difference rather than a missing shipment.

    Late lines are reduced to one row per bill key (combined map-side) and
    joined to the legacy rows, before these are repeated per invoice partner."""
    from palletrec.functions.text import (
        key_part,
        pad_left,
        reference_bill,
        reference_location,
    )

    ref2 = clean_text_col("reference2")
    loc = pad_left(reference_location(ref2), 3)
    key = F.concat(key_part(loc), key_part(pad_left(reference_bill(ref2), 5)))
    qty = F.trim(F.col("quantity"))
    late = movements.where(_days_late() > after_days)
    per_key = late.select(key.alias("_key"),
                          F.when(qty.rlike(_PLAIN), qty.try_cast("double")).alias("_qty"))
    per_key = per_key.groupBy("_key").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.coalesce(F.sum("_qty"), F.lit(0.0)).alias("late_pallets"))
    shipped = legacy.join(per_key, legacy["bill_of_lading"] == per_key["_key"], "left").drop("_key")
    report = pool_vs_legacy_by_legacy(shipped, wide)
    return report.where(F.col("match") == "N").select(
        "bill_of_lading_legacy", "ship_location_legacy", "ship_date_legacy", "plt_qty_legacy",
        "bill_of_lading_pool", "plt_qty_pool", "qty_difference",
        F.coalesce("late_lines_legacy", F.lit(0)).alias("late_lines"),
        F.coalesce("late_pallets_legacy", F.lit(0.0)).alias("late_pallets"))
