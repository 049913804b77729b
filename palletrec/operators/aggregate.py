"""Grouped sums with the two NULL policies of the feeds.

* *lenient*: missing counts are skipped and a group of only missing counts
  totals 0 (legacy pallets);
* *strict*: one missing count spoils the whole group total (erp and invoice
  pallets), so an unreadable line is never mistaken for zero pallets.

Both are algebraic (sum and count), so Spark combines them map-side before
the shuffle: a key that holds a third of all rows still ships one partial row
per task, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_sum(c: str) -> Column:
    """Sum skipping NULL; 0.0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def strict_sum(c: str) -> Column:
    """Sum when no value of the group is NULL, else NULL."""
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))
