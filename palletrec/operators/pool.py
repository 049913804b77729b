"""Pool invoice feed: receipt map, receipt fan-out, wide and narrow tables.

Each invoice line carries a reference whose last five characters are the
bill of lading and whose front is the shipping location; the customer PO is
Reference3, or the digits of the reference when Reference3 is missing.

The *receipt map* lists every (sender, location) pair seen on the invoices;
read backwards it says at which locations a party receives.  The *wide* table
attaches those receiving locations to each line by receiver name -- a line
whose receiver has k locations is repeated k times -- and sums pallets
strictly; the *narrow* table sums without the fan-out.

Scale notes.  The wide table is computed by summing lines per
(PO, bill, location, sender, receiver) first and fanning out the group totals,
not the lines: the strict sum of k copies of a group is k times its total and
a spoiled group stays spoiled.  Parties gain receiving locations as lines
arrive, so the wide table grows faster than the lines.  ``WidePool`` therefore
keeps its two parts apart: joins, groupings and sorts work on the totals, and
the receiving locations are attached last, to rows that only stream by.
Summaries need no receiving location at all: they read ``counted`` rows, of
which there are about as many as totals.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletrec.functions import (
    clean_text,
    key_part,
    pad_left,
    plain_number,
    reference_bill,
    reference_location,
    whole_number_text,
)
from palletrec.operators.aggregate import strict_sum
from palletrec.operators.joins import sorted_by

WIDE_COLUMNS = ["ship_location", "sender_name", "receipt_location", "receiver_name",
                "customer_po_number", "bill_of_lading", "plt_qty"]
NARROW_COLUMNS = ["ship_location", "sender_name", "customer_po_number", "bill_of_lading",
                  "plt_qty"]
PO_COLUMNS = ["ship_location", "sender_name", "receipt_location", "receiver_name",
              "customer_po_number", "plt_qty"]


def pool_lines(movements: DataFrame) -> DataFrame:
    """Every invoice line (repeats included) with cleaned names, quantity,
    PO fallback and the reference split into location and bill."""
    ref2 = clean_text("reference2")
    ref3 = clean_text("reference3")
    return movements.select(
        "umi",
        clean_text("sender_name").alias("sender_name"),
        clean_text("receiver_name").alias("receiver_name"),
        plain_number("quantity").alias("plt_qty"),
        F.coalesce(ref3, whole_number_text(ref2)).alias("customer_po_number"),
        reference_location(ref2).alias("location_text"),
        reference_bill(ref2).alias("bill"),
    )


def po_of_line() -> Column:
    """Customer PO of an invoice line: Reference3, else the digits of Reference2."""
    return F.coalesce(clean_text("reference3"), whole_number_text(clean_text("reference2")))


def latest_lines(movements: DataFrame, *columns: str) -> DataFrame:
    """``umi`` and ``columns`` of the latest landed line of each movement id.

    A grouped maximum, so ids that landed often are combined before the shuffle."""
    latest = movements.groupBy("umi").agg(
        F.max(F.struct("landed_at", *columns)).alias("_latest"))
    return latest.select("umi", *[F.col(f"_latest.{c}").alias(c) for c in columns])


def receipt_map(movements: DataFrame) -> DataFrame:
    """Distinct (party, location text) pairs, read as receiving locations.

    Distinctness is on the text, so '041' and '41' are two rows that both
    carry receipt location 41."""
    lines = pool_lines(movements)
    pairs = lines.select(F.col("sender_name").alias("receiver_name"), "location_text").distinct()
    return pairs.withColumn("receipt_location", plain_number("location_text"))


def _attach(left: DataFrame, rmap: DataFrame, *more: str) -> DataFrame:
    """Left join on receiver name, NULL matching NULL; unmatched rows get a
    NULL receipt location."""
    m = rmap.select(F.col("receiver_name").alias("_map_receiver"), "receipt_location", *more)
    joined = left.join(m, left["receiver_name"].eqNullSafe(m["_map_receiver"]), "left")
    return joined.drop("_map_receiver")


def receipt_fanout(movements: DataFrame, rmap: DataFrame) -> DataFrame:
    """Every line paired with each receipt location of its receiver."""
    lines = pool_lines(movements).select("umi", "receiver_name", "plt_qty")
    return _attach(lines, rmap).select("umi", "receiver_name", "receipt_location", "plt_qty")


_GROUP_KEYS = ["customer_po_number", "bill", "location_text", "sender_name", "receiver_name"]


def _line_groups(movements: DataFrame) -> DataFrame:
    """Strict pallet totals per (PO, bill, location, sender, receiver)."""
    return pool_lines(movements).groupBy(*_GROUP_KEYS).agg(strict_sum("plt_qty").alias("plt_qty"))


def map_from_groups(groups: DataFrame) -> DataFrame:
    """The receipt map read off the line groups: every (sender, location)
    pair of the lines is present among the groups, so the distinct pairs are
    the same as over the lines."""
    pairs = groups.select(F.col("sender_name").alias("receiver_name"), "location_text").distinct()
    return pairs.withColumn("receipt_location", plain_number("location_text"))


def _padded(groups: DataFrame) -> DataFrame:
    """Group totals with their location padded and the bill key built from it."""
    return groups.withColumn("ship_location", pad_left("location_text", 3)).select(
        "ship_location",
        "sender_name",
        "receiver_name",
        "customer_po_number",
        F.concat(key_part(F.col("ship_location")), key_part(pad_left("bill", 5)))
        .alias("bill_of_lading"),
        "plt_qty",
    )


def _party() -> Column:
    """The receiver as a join key; names are never empty, so '' is a missing one."""
    return F.coalesce("receiver_name", F.lit(""))


@dataclass(frozen=True)
class WidePool:
    """The wide pool feed, or its roll-up by PO, in two parts: pallet totals, and
    the receipt map with the receiving locations of each total's receiver."""

    totals: DataFrame
    rmap: DataFrame
    #: The map was measured and fits in every task's memory.
    small: bool = False
    columns: tuple[str, ...] = tuple(WIDE_COLUMNS)
    #: Rows that differ only by receiving location are one row, with their number.
    merged: bool = False

    def counted(self) -> WidePool:
        """The feed for summaries: rows that differ only by their receiving location are
        one, which has the lowest of these locations and their number in ``repeats``."""
        return replace(self, merged=True)

    def places(self) -> DataFrame:
        """Per party its receiving locations in ascending order, each with the
        number of its map rows.  A missing location becomes 0; in the feed, but
        not in its roll-up, it stays apart from a location written as 0."""
        keys = [_party().alias("_name"), F.coalesce("receipt_location", F.lit(0.0)).alias("_at")]
        if "bill_of_lading" in self.columns:
            keys.append(F.col("receipt_location").isNull().alias("_missing"))
        counted = self.rmap.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
        place = ["_at", "_copies"]
        if self.merged:
            counted = counted.groupBy("_name", "_copies").agg(
                F.min("_at").alias("_at"), F.count(F.lit(1)).alias("_repeats"))
            place.append("_repeats")
        places = counted.groupBy("_name").agg(
            F.sort_array(F.collect_list(F.struct(*place))).alias("_places"))
        return F.broadcast(places) if self.small else places

    def unattached(self, suffix: str = "") -> DataFrame:
        """The totals, columns renamed with ``suffix``, ready for ``attach``."""
        renamed = [F.col(c).alias(f"{c}{suffix}") for c in self.totals.columns]
        return self.totals.select(*renamed, _party().alias("_party"))

    def attach(self, rows: DataFrame, suffix: str = "", order: Iterable[str] = ()) -> DataFrame:
        """Rows joined from ``unattached`` totals, once per receiving location.

        Rows that an outer join left without a total stay single and without location.  With
        ``order`` the rows are sorted by these of their columns, then by receiving location."""
        if order and self.small:
            # A join may drop the order of its input; counting the sorted rows keeps it.
            rows = sorted_by(rows, order).observe("sorted", F.count(F.lit(1)).alias("rows"))
        places = self.places()
        fanned = rows.join(places, rows["_party"] == places["_name"], "left").select(
            *rows.columns, F.inline_outer("_places"))
        location = F.when(F.col("_party").isNotNull(), F.coalesce("_at", F.lit(0.0)))
        pallets = F.col(f"plt_qty{suffix}") * F.coalesce("_copies", F.lit(1))
        fanned = fanned.withColumns({
            f"receipt_location{suffix}": location, f"plt_qty{suffix}": pallets,
        }).drop("_party", "_at", "_copies")
        if self.merged:
            fanned = fanned.withColumn("repeats", F.coalesce("_repeats", F.lit(1))).drop("_repeats")
        if order and not self.small:
            return sorted_by(fanned, [*order, f"receipt_location{suffix}"])
        return fanned

    def rows(self, order: Iterable[str] = ()) -> DataFrame:
        """The feed with one row per receiving location, sorted if ``order`` names columns."""
        return self.attach(self.unattached(), order=order).select(*self.columns)

    def by_po(self) -> WidePool:
        """The feed rolled up to PO level: bills dropped, strict sums."""
        keys = ["ship_location", "sender_name", "receiver_name", "customer_po_number"]
        totals = self.totals.groupBy(*keys).agg(strict_sum("plt_qty").alias("plt_qty"))
        return replace(self, totals=totals, columns=tuple(PO_COLUMNS))


def wide_pool(movements: DataFrame, rmap: DataFrame | None = None,
              small: bool = False) -> WidePool:
    """The wide pool feed in its two parts.

    ``rmap`` is a stored receipt map, ``small`` if its size was measured and allows a
    broadcast; without one the map is derived from the same invoice lines."""
    groups = _line_groups(movements)
    return WidePool(_padded(groups), map_from_groups(groups) if rmap is None else rmap, small)


def clean_pool_wide(movements: DataFrame, rmap: DataFrame | None = None) -> DataFrame:
    """The wide pool feed: lines fanned out over receiving locations, summed
    strictly, keyed by padded bill; missing receipt location becomes 0."""
    return wide_pool(movements, rmap).rows()


def clean_pool_narrow(movements: DataFrame) -> DataFrame:
    """The narrow pool feed: strict sums per (PO, bill, location, sender)."""
    lines = pool_lines(movements)
    groups = lines.groupBy("customer_po_number", "bill", "location_text", "sender_name").agg(
        strict_sum("plt_qty").alias("plt_qty")
    )
    padded = groups.withColumn("_loc", pad_left("location_text", 3))
    return padded.select(
        plain_number("_loc").alias("ship_location"),
        "sender_name",
        "customer_po_number",
        F.concat(key_part(F.col("_loc")), key_part(pad_left("bill", 5))).alias("bill_of_lading"),
        "plt_qty",
    )


def pool_by_po(wide: DataFrame) -> DataFrame:
    """The wide feed rolled up to PO level, bill dropped, strict sums."""
    keys = ["ship_location", "sender_name", "receipt_location", "receiver_name",
            "customer_po_number"]
    return wide.groupBy(*keys).agg(strict_sum("plt_qty").alias("plt_qty")).select(*PO_COLUMNS)


def split_references(movements: DataFrame) -> DataFrame:
    """Per invoice line: the reference and its location and bill parts."""
    ref2 = clean_text("reference2")
    return movements.select(
        "umi", "reference2",
        reference_location(ref2).alias("ship_location"),
        reference_bill(ref2).alias("bill_of_lading"),
    )


def quantity_numbers(movements: DataFrame) -> DataFrame:
    """Per invoice line: the quantity text and its plain-decimal value."""
    return movements.select("umi", "quantity", plain_number("quantity").alias("plt_qty"))


def po_fallback_pool(movements: DataFrame) -> DataFrame:
    """Per invoice line: Reference3, else the digits of Reference2, as PO."""
    ref2 = clean_text("reference2")
    ref3 = clean_text("reference3")
    return movements.select(
        "umi", "reference2", "reference3",
        F.coalesce(ref3, whole_number_text(ref2)).alias("customer_po_number"),
    )


def bad_pool_quantities(movements: DataFrame) -> DataFrame:
    """Invoice lines whose quantity does not read as a number."""
    return movements.where(plain_number("quantity").isNull()).select(
        "umi", "source_file", "line_no", "landed_at", "quantity"
    )


def fanout_audit(movements: DataFrame, rmap: DataFrame) -> DataFrame:
    """Rows and pallets before and after the receipt fan-out, in one row.

    Computed from per-receiver counts, so the fan-out is never materialised:
    a line whose receiver has k map rows counts max(1, k) times."""
    lines = pool_lines(movements).groupBy("receiver_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("plt_qty"), F.lit(0.0)).alias("pallets"),
    )
    per_name = rmap.groupBy("receiver_name").agg(F.count(F.lit(1)).alias("matches"))
    per_name = per_name.withColumnRenamed("receiver_name", "_name")
    joined = lines.join(per_name, lines["receiver_name"].eqNullSafe(per_name["_name"]), "left")
    factor = F.greatest(F.coalesce(F.col("matches"), F.lit(0)), F.lit(1))
    return joined.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("pallets"), F.lit(0.0)).alias("line_pallets"),
        F.coalesce(F.sum(F.col("lines") * factor), F.lit(0)).cast("bigint").alias("fanned_rows"),
        F.coalesce(F.sum(F.col("pallets") * factor), F.lit(0.0)).alias("fanned_pallets"),
        F.count(F.when(F.col("matches") >= 2, 1)).cast("bigint").alias("names_multi"),
    )
