"""Join helpers.

Keys in the feeds may be missing on both sides and missing must match
missing, so joins use null-safe equality (``<=>``); Spark still plans them as
equi-joins (hash or sort-merge), never as a nested loop.

A side is broadcast only after its size has been measured: ``is_small``
counts the rows, and a larger side is joined by shuffle.  Skewed keys on the streamed side
of a shuffle join are split by adaptive execution (``skewJoin``), which
``palletrec.session.tune`` switches on.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rows up to which a lookup side is shipped whole to every task.  A receipt
# map row (party name and location) takes about 100 bytes, so the bound keeps
# a broadcast near 50 MB.
BROADCAST_MAX_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and may be broadcast.

    Call it on a side that is already stored (a cheap count), not on a long
    lazy plan that the count would compute twice."""
    n = df.count()
    log.info("a lookup side has %d rows; %d may be broadcast", n, max_rows)
    return n <= max_rows


def sorted_by(df: DataFrame, order: Iterable[str]) -> DataFrame:
    """``df`` sorted by the columns of ``order`` that it has, missing values last."""
    keys = [F.col(c).asc_nulls_last() for c in order if c in df.columns]
    return df.orderBy(*keys) if keys else df


def suffixed(df: DataFrame, suffix: str) -> DataFrame:
    """Every column renamed with ``suffix`` appended."""
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in df.columns])


# A key with at least this many rows on the partner side of a left join is
# split: its partner rows are spread over salts of about this many rows each.
# Every row of the other side meets each of them, and pool totals are repeated
# per receiving location afterwards, so a few thousand rows already are much work.
HOT_KEY_ROWS = 2_000
HOT_KEY_ROWS_SETTING = "spark.palletrec.hotKeyRows"


def _equal(a, b, null_safe: bool):
    return a.eqNullSafe(b) if null_safe else a == b


def left_join_split_hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                             null_safe: bool, hot_rows: int | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key`` = ``right_key``, with
    keys that are hot on the right split over several tasks.

    Adaptive execution already splits keys that are hot on the left (the
    streamed side); a key holding a large share of the *right* side would
    still land in one task.  Such keys (at least ``hot_rows`` right rows) are
    found with one map-side-combined count; adaptive execution broadcasts
    their list if its measured size allows.  For a
    hot key with n right rows, the right rows get a salt from a hash of the
    row (deterministic, so a recomputed task gives the same rows) in
    [0, s) with s = ceil(n / hot_rows), and each left row is
    repeated once per salt.  Repetition never exceeds the key's output
    (s <= n).  Every left row of a hot key has partners, so repeated left rows
    that meet no partner under their salt are dropped, which keeps the result
    exactly that of a plain left join.  Column names of the two sides must
    differ (callers suffix them)."""
    if hot_rows is None:
        hot_rows = int(left.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    counts = right.groupBy(F.col(right_key).alias("_hot_key")).agg(
        F.count(F.lit(1)).alias("_hot_rows"))
    salts = F.ceil(F.col("_hot_rows") / F.lit(hot_rows)).cast("int")
    hot = counts.where(F.col("_hot_rows") >= hot_rows).select("_hot_key", salts.alias("_salts"))

    lh = left.join(hot, _equal(left[left_key], hot["_hot_key"], null_safe), "left").drop("_hot_key")
    lh = lh.withColumn("_lsalt", F.explode(
        F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
        .otherwise(F.array(F.lit(0)))))
    lh = lh.withColumnRenamed("_salts", "_lhot")

    rh = right.join(hot, _equal(right[right_key], hot["_hot_key"], null_safe), "left").drop("_hot_key")
    rsalt = F.when(F.col("_salts").isNotNull(),
                   F.pmod(F.xxhash64(*[F.col(c) for c in right.columns]), F.col("_salts")))
    rh = rh.withColumn("_rsalt", F.coalesce(rsalt, F.lit(0)).cast("int"))
    rh = rh.withColumn("_rpresent", F.lit(True)).drop("_salts")

    cond = _equal(lh[left_key], rh[right_key], null_safe) & (lh["_lsalt"] == rh["_rsalt"])
    joined = lh.join(rh, cond, "left")
    joined = joined.where(F.col("_lhot").isNull() | F.col("_rpresent").isNotNull())
    return joined.drop("_lhot", "_lsalt", "_rsalt", "_rpresent")
