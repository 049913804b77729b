"""A uniform shuffle of rows into shards of exact size.

Giving every row a random shard leaves the shard sizes to chance. Here the
number of rows that each part of the table sends to each shard is drawn first,
from the distribution that a uniform shuffle would give (multivariate
hypergeometric). Each part permutes its rows and deals them out by these
numbers, and each shard permutes what it received. All this is done with the rows' places
alone; then every row moves once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletrec.llm.shared import stored

#: Rows permuted together; the matrix has one row for each so many rows.
PART_ROWS = 1 << 17
#: Populations below this are left to numpy, which refuses larger ones.
NUMPY_ROWS = 10**9


def _log_distinct(marked: int, drawn: int) -> float:
    """Logarithm of the chance that ``drawn`` picks out of ``marked``, put back, are all distinct."""
    left = marked - drawn
    if left < 0:
        return -math.inf
    if left < 1000:
        return math.lgamma(marked + 1) - math.lgamma(left + 1) - drawn * math.log(max(marked, 1))
    # Stirling's series for both factorials, arranged so that large terms cancel beforehand
    return -(left + 0.5) * math.log1p(-drawn / marked) - drawn - (1 / left - 1 / marked) / 12


def marked_among(random: np.random.Generator, marked: int, other: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``marked`` and ``other`` ones, are marked.

    For large populations a binomial number is drawn, as if rows were put back, and kept with
    the chance that makes up for the difference. Few are refused while ``drawn`` is a small share.
    """
    total = marked + other
    if total < NUMPY_ROWS:
        return int(random.hypergeometric(marked, other, drawn)) if drawn else 0
    if 2 * drawn > total:  # as well draw the rows that stay
        return marked - marked_among(random, marked, other, total - drawn)

    def weight(found: int) -> float:
        return _log_distinct(marked, found) + _log_distinct(other, drawn - found)

    likeliest = min(marked, drawn, max(0, drawn - other, (drawn - 1) * marked // total + 1))
    highest = weight(likeliest)
    while True:
        found = int(random.binomial(drawn, marked / total))
        if math.log(1 - random.random()) <= weight(found) - highest:
            return found


def communication_matrix(part_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; shard sizes differ by one at most."""
    random = np.random.default_rng(seed)
    total = sum(part_sizes)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)])
    matrix = np.zeros((len(part_sizes), shards), np.int64)
    for part, size in enumerate(part_sizes):
        if total < NUMPY_ROWS:
            matrix[part] = random.multivariate_hypergeometric(left, size, method="marginals")
        else:
            rest, others = size, total
            for shard, room in enumerate(left.tolist()):
                others -= room
                matrix[part, shard] = marked_among(random, room, others, rest)
                rest -= int(matrix[part, shard])
        left -= matrix[part]
        total -= size
    return matrix


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, part_rows: int = PART_ROWS
) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Every arrangement of the rows is equally likely. Rows are told apart by their place in a
    stored copy of the input, so repeated rows, null ids and one key with many
    rows are spread like any others, and a repeated task deals alike. An empty table gives
    an empty result; input columns named shard or slot are replaced, all others stay. Only the sizes
    of the parts reach the driver: one number for each ``part_rows`` rows.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    placed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    placed = stored(placed, "placed")
    places = placed.select("place", F.floor(F.col("place") / part_rows).alias("part"))

    sizes = sorted(map(tuple, places.groupBy("part").count().collect()))
    total = sum(n for _, n in sizes)
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    bounds = spark.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, matrix.cumsum(1).tolist(), strict=True)],
        "part long, bounds array<long>",
    )

    def permuted(by: list[str], salt: int) -> F.Column:
        order = [F.xxhash64(F.lit(seed), F.lit(salt), "place"), F.col("place")]
        return F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1

    dealt = places.withColumn("at", permuted(["part"], 1)).join(bounds, "part")
    passed = F.size(F.filter("bounds", lambda b: b <= F.col("at")))
    # a shard is permuted in pieces: each row draws its piece, then a place in it
    pieces = max(1, total // shards // part_rows)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(2), "place"), F.lit(pieces))
    dealt = dealt.select("place", passed.cast("int").alias("shard"), draw.alias("piece"))
    dealt = stored(dealt, "dealt")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "piece").count()
    starts = starts.select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    slots = dealt.withColumn("at", permuted(["shard", "piece"], 3)).join(starts, ["shard", "piece"])
    slots = slots.select("place", "shard", (F.col("start") + F.col("at")).cast("long").alias("slot"))
    # a merge join at every size: rows move once, and nothing that grows is broadcast
    return placed.join(slots.hint("merge"), "place").select("row.*", "shard", "slot")
