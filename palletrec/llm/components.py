"""Connected components of a graph given as edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.llm.shared import stored

#: Edges that one task follows by itself, about 200 MB of memory; larger graphs take rounds of joins.
TASK_EDGES = 1_000_000


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of the edges in one task, the smallest id leading each."""
    leader: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := leader.setdefault(node, node)) != node:
            leader[node] = leader[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            a, b = find(a), find(b)
            leader[max(a, b)] = min(a, b)
    ids = list(leader)
    found = [pa.array(ids, pa.int64()), pa.array(map(find, ids), pa.int64())]
    yield pa.RecordBatch.from_arrays(found, ["id", "component"])


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id in an edge.

    ``edges`` has two long columns, a and b. A graph of at most TASK_EDGES distinct edges is
    followed in one task. For a larger one, each round links the larger neighbours of an id to
    its smallest one, then the smaller ones likewise, until every component is a star.
    Rounds grow with the logarithm of a component's size, and no task needs all
    neighbours of an id at once. Loops, repeated edges and an empty table are fine.
    """
    edges = edges.toDF("a", "b").dropna()
    own = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, now = None, stored(own, "edges")
    if now.count() <= TASK_EDGES:
        return stored(now.coalesce(1).mapInArrow(follow, "id long, component long"), "components")
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), "least")
        larger = larger.union(now.filter("a = b")).toDF("a", "b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b")
        now = stored(smaller.distinct(), "edges")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
