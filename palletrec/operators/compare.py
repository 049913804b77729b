"""Reconciliation of pallet quantities between the pool invoices and the
order systems.

Every comparison has the same shape: a *base* feed left-joined to an *other*
feed on a key (a missing PO equals a missing PO; bill keys are never missing,
as missing parts are written 'NA', so they join on plain equality), missing quantities zero-filled, the
difference taken as pool minus order system, and ``match`` = 'Y' exactly when
the difference is 0.  The base decides which rows survive: a report "by
legacy" keeps every legacy row, a report "by pool" keeps pool rows that found
a partner (the trailing NULL-rejecting filter lets Catalyst turn the outer
join into an inner one).

Both sides scale with the data, so these are shuffle joins; adaptive
execution picks a broadcast at run time when a side turns out small and
splits keys that are hot on the base side, and keys that are hot on the
other side are split over salts (``left_join_split_hot_keys``).  A key built from missing parts (``NANA``)
pairs all such rows with each other -- ``null_key_audit`` and
``bill_key_fanout`` measure those hot spots.

The pool feed comes as rows or as a ``WidePool``.  The latter is joined, and
sorted by ``order`` if asked for, before its receiving locations are attached,
so what is shuffled grows with the invoice lines and not with the fan-out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.operators.joins import left_join_split_hot_keys, sorted_by, suffixed
from palletrec.operators.pool import WidePool

LEGACY_REPORT_BY_POOL = ["ship_location_pool", "sender_name_pool", "receipt_location_pool",
                         "receiver_name_pool", "customer_po_number_pool", "bill_of_lading_pool",
                         "plt_qty_pool", "ship_date_legacy", "bill_of_lading_legacy",
                         "ship_location_legacy", "plt_qty_legacy", "order_number_legacy"]


def _pool_side(feed: DataFrame | WidePool) -> DataFrame:
    """The pool feed as it enters the join: without its receiving locations if it has them apart."""
    return feed.unattached("_pool") if isinstance(feed, WidePool) else suffixed(feed, "_pool")


def _pool_columns(feed: DataFrame | WidePool) -> list[str]:
    return [f"{c}_pool" for c in feed.columns]


def _result_columns(feed: DataFrame | WidePool) -> list[str]:
    """What every comparison adds; over a counted feed also the rows that each row stands for."""
    counted = isinstance(feed, WidePool) and feed.merged
    return ["qty_difference", "match", *(["repeats"] if counted else [])]


def _reconcile(base: DataFrame, other: DataFrame, feed: DataFrame | WidePool, base_key: str,
               other_key: str, other_qty: str, null_safe: bool, order: Iterable[str]) -> DataFrame:
    joined = left_join_split_hot_keys(base, other, base_key, other_key, null_safe)
    if isinstance(feed, WidePool):
        joined = feed.attach(joined, "_pool", order)
    else:
        joined = sorted_by(joined, order)
    pool = F.coalesce(F.col("plt_qty_pool"), F.lit(0.0))
    theirs = F.coalesce(F.col(other_qty), F.lit(0.0))
    diff = pool - theirs
    return (
        joined.withColumn("plt_qty_pool", pool)
        .withColumn(other_qty, theirs)
        .withColumn("qty_difference", diff)
        .withColumn("match", F.when(F.col("qty_difference") == 0, F.lit("Y")).otherwise(F.lit("N")))
    )


def pool_vs_legacy_by_pool(wide: DataFrame | WidePool, legacy: DataFrame,
                           order: Iterable[str] = ()) -> DataFrame:
    """Wide pool rows with their legacy partners on the bill key; rows
    without a partner having a legacy location are dropped."""
    legacy_cols = ["ship_date", "bill_of_lading", "ship_location", "plt_qty", "order_number"]
    l_ = suffixed(legacy.select(*legacy_cols), "_legacy")
    out = _reconcile(_pool_side(wide), l_, wide, "bill_of_lading_pool", "bill_of_lading_legacy",
                     "plt_qty_legacy", null_safe=False, order=order)
    return out.where(F.col("ship_location_legacy").isNotNull()).select(
        *LEGACY_REPORT_BY_POOL, *_result_columns(wide))


def complete_key(location: str, bill: str) -> F.Column:
    """The bill key if neither its location nor its bill is missing, else NULL.

    A missing bill adds the two letters 'NA' to the location, a present one at
    least five characters."""
    return F.when(F.length(bill) > F.length(location) + 2, F.col(bill))


def pool_vs_legacy_by_legacy(legacy: DataFrame, pool: DataFrame | WidePool,
                             match_missing: bool = True, order: Iterable[str] = ()) -> DataFrame:
    """Every legacy row with its pool partners on the bill key; legacy rows
    the pool lacks appear once with NULL pool columns.

    ``pool`` is the wide feed, or the narrow one for the fan-out-free view.
    Keys with missing parts match each other, all to all; with ``match_missing``
    off (wide feed only) they match nothing."""
    l_ = suffixed(legacy, "_legacy")
    p = _pool_side(pool)
    keys = ["bill_of_lading_legacy", "bill_of_lading_pool"]
    base, other = l_, p
    if not match_missing:
        base = l_.withColumn("_key_legacy", complete_key("ship_location_legacy", keys[0]))
        other = p.withColumn("_key_pool", complete_key("ship_location_pool", keys[1]))
        other = other.where(F.col("_key_pool").isNotNull())
        keys = ["_key_legacy", "_key_pool"]
    out = _reconcile(base, other, pool, *keys, "plt_qty_legacy", null_safe=False, order=order)
    return out.select(*l_.columns, *_pool_columns(pool), *_result_columns(pool))


def pool_vs_erp_by_pool(by_po: DataFrame | WidePool, erp: DataFrame,
                        order: Iterable[str] = ()) -> DataFrame:
    """Pool PO totals with their erp partners on customer PO; shipments only."""
    e = suffixed(erp, "_erp")
    out = _reconcile(_pool_side(by_po), e, by_po, "customer_po_number_pool",
                     "customer_po_number_erp", "plt_qty_erp", null_safe=True, order=order)
    out = out.where(F.col("ship_or_receipt_erp") != "Receipt")
    return out.select(*_pool_columns(by_po), *e.columns, *_result_columns(by_po))


def pool_vs_erp_by_erp(erp: DataFrame, by_po: DataFrame | WidePool,
                       order: Iterable[str] = ()) -> DataFrame:
    """Every erp group with its pool PO partners; erp rows the pool lacks
    appear once.  Quantities are moved to the end, erp before pool."""
    e = suffixed(erp, "_erp")
    out = _reconcile(e, _pool_side(by_po), by_po, "customer_po_number_erp",
                     "customer_po_number_pool", "plt_qty_erp", null_safe=True, order=order)
    front = [c for c in e.columns + _pool_columns(by_po) if c not in ("plt_qty_erp", "plt_qty_pool")]
    return out.select(*front, "plt_qty_erp", "plt_qty_pool", *_result_columns(by_po))
