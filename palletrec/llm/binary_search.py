"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits. Two codes that differ in few bits must agree
almost wholly in some segment, so looking up segment values within a small radius finds them.
The radii grow one segment at a time until the kth distance verified so far lies
within what the look-ups provably cover.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletrec.llm.shared import stored

SEGMENT_BITS = 16
#: Codes, and queries, that one task holds at a time.
BLOCK_ROWS = 1 << 16


@lru_cache(1)
def _masks() -> list[np.ndarray]:
    """The 16-bit numbers by how many bits they have set."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
    ones = np.bitwise_count(values)
    return [values[ones == n] for n in range(SEGMENT_BITS + 1)]


class SegmentIndex:
    """Codes (rows of 16-bit segments) that can be looked up by any segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.order = [np.argsort(s, kind="stable") for s in codes.T]
        self.starts = [
            np.concatenate([[0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT_BITS))])
            for s in codes.T
        ]

    def look_up(self, segment: int, values: np.ndarray) -> np.ndarray:
        """Rows whose segment has one of the values."""
        starts = self.starts[segment]
        first, counts = starts[values], starts[values.astype(np.int64) + 1] - starts[values]
        first, counts = first[counts > 0], counts[counts > 0]
        if not len(counts):
            return np.zeros(0, np.int64)
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.order[segment][np.repeat(first, counts) + steps]

    def nearest(self, code: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest codes with another id, ties by id."""
        segments = len(code)
        seen = self.ids == own_id
        rest = len(seen) - int(seen.sum())
        held, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for segment in range(segments):
                rows = self.look_up(segment, code[segment] ^ _masks()[radius])
                rows = rows[~seen[rows]]
                seen[rows] = True
                rest -= len(rows)
                found = np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64)
                held, distances = np.append(held, rows), np.append(distances, found)
                best = np.lexsort([self.ids[held], distances])[:k]
                held, distances = held[best], distances[best]
                # an unseen code differs by more than the radius in each segment looked up
                covered = segments * radius + segment
                if not rest or len(held) == k and distances[-1] <= covered:
                    return distances, self.ids[held]
        return distances, self.ids[held]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """vec_id and code: a bit for each component, set if it is positive."""

    def encode(batches):
        for batch in batches:
            rows = [
                np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT_BITS))).tobytes()
                for v in batch.column("embedding")
                for bits in [np.array(v.as_py(), np.float64) > 0]
            ]
            codes = pa.array(rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), codes], ["vec_id", "code"])

    kept = vectors.select("vec_id", "embedding").filter("vec_id is not null and size(embedding) > 0")
    return kept.mapInArrow(encode, "vec_id long, code binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query, exactly.

    Both tables have vec_id (not null) and code (binary, one length for all). Returns vec_id,
    rank (from 1), neighbor_id and distance (differing bits); equal distances rank by
    id. A query never finds its own id, and finds fewer than ``k`` only if there are fewer.
    Repeated rows count as separate neighbours. Blocks of codes meet blocks of
    queries, each small enough for a task, and the best of all blocks are merged.
    """
    code_blocks = max(1, -(-codes.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))

    def spread(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1))).alias(other)
        return df.select("vec_id", "code", block, met)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"vec_id": [], "neighbor_id": [], "distance": []}
        if left.num_rows and right.num_rows:
            index = SegmentIndex(as_segments(left), np.array(left["vec_id"]))
            for own, code in zip(right["vec_id"].to_pylist(), as_segments(right), strict=True):
                distances, ids = index.nearest(code, own, k)
                found["vec_id"] += [own] * len(ids)
                found["neighbor_id"] += ids.tolist()
                found["distance"] += distances.tolist()
        return pa.table(found, pa.schema([(c, pa.int64()) for c in found]))

    left = spread(codes, "_c", code_blocks, "_q", query_blocks).groupBy("_c", "_q")
    right = spread(queries, "_q", query_blocks, "_c", code_blocks).groupBy("_c", "_q")
    found = left.cogroup(right).applyInArrow(
        search, "vec_id long, neighbor_id long, distance long"
    )
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbor_id"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("vec_id", "rank", "neighbor_id", F.col("distance").cast("int"))


def as_segments(table: pa.Table) -> np.ndarray:
    packed = b"".join(table["code"].to_pylist())
    return np.frombuffer(packed, np.uint16).reshape(table.num_rows, -1)


def nearest_vectors(vectors: DataFrame, every: int, k: int = 10) -> DataFrame:
    """Neighbours by sign code of the vectors whose id is divisible by ``every``.

    ``vectors`` has vec_id and embedding; rows without either are neither indexed nor asked for.
    """
    codes = stored(sign_codes(vectors), "codes")
    return nearest_codes(codes, codes.filter(F.col("vec_id") % every == 0), k)
