"""Short codes for vectors: each quarter is replaced by the number of its nearest codebook entry.

Codebooks are learnt in rounds: every part goes to its nearest entry, then each entry moves
to the middle of its parts. Most parts keep their entry, so it is not looked up anew.
Each part remembers its closest entries, with a lower bound on the distance to each
and one bound on the distance to all others (Drake and Hamerly's adaptive bounds). When
entries move, the bounds shrink by as much; only where one falls below the distance to the part's
own entry are distances computed. These are exact whole numbers, so bounds decide
nothing but what need not be computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletrec.llm.shared import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component x is coded as floor(SCALE * x).
SCALE = 1024
#: Closest entries that a part remembers at first; fewer once most parts need fewer.
CLOSEST = 16
#: Share of the parts whose need decides how many entries all remember.
SERVED = 0.98
#: Relative margin by which bounds are kept apart from rounding.
SLACK = 1e-6
#: Vectors worked on at once.
BLOCK = 4096


class Codebook:
    """The entries of one part position, and how far each has just moved."""

    def __init__(self, entries: np.ndarray, before: np.ndarray | None = None):
        self.entries = entries
        self.squares = (entries**2).sum(1)
        moved = np.zeros(len(entries)) if before is None else ((entries - before) ** 2).sum(1)
        self.moved = np.sqrt(moved) * (1 + SLACK)

    def search(self, parts: np.ndarray, closest: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entries of each part, nearest first, and their squared distances.

        One more distance than ``closest`` is returned: that of the next entry, or infinity.
        Of entries equally far the one with the lower number comes first.
        """
        count = len(self.entries)
        far = (parts**2).sum(1)[:, None] - 2 * parts @ self.entries.T + self.squares
        ranked = far.astype(np.int64) * count + np.arange(count)
        if closest + 1 < count:
            ranked = np.partition(ranked, closest, 1)[:, : closest + 1]
        ranked.sort(1)
        squares = (ranked // count).astype(float)
        if squares.shape[1] == closest:
            squares = np.append(squares, np.full((len(parts), 1), np.inf), 1)
        return ranked[:, :closest] % count, squares


def reassign(book: Codebook, parts: np.ndarray, near: np.ndarray, bounds: np.ndarray):
    """Nearest entries after the codebook moved, from what each part remembers.

    ``near`` holds a part's closest entries, its own first, and ``bounds`` a lower bound on the
    distance to each, then one for all other entries. Returns both anew, the number
    of remembered entries that were needed, and the squared distance to the nearest one.
    """
    closest, rows = near.shape[1], np.arange(len(parts))
    bounds = bounds - np.append(book.moved[near], np.full((len(parts), 1), book.moved.max()), 1)
    # ascending bounds: none exceeds those after it, so a part stops at the first high one
    bounds[:, 1:] = np.minimum.accumulate(bounds[:, :0:-1], 1)[:, ::-1]
    square = ((parts - book.entries[near[:, 0]]) ** 2).sum(1)
    reach = np.sqrt(square)[:, None] * (1 + SLACK)
    needed = 1 + (bounds[:, 1:] <= reach).sum(1)

    doubtful = np.flatnonzero(needed > 1)
    if len(doubtful):
        seen = min(closest, needed[doubtful].max())
        listed, count = near[doubtful, :seen], len(book.entries)
        far = ((parts[doubtful, None] - book.entries[listed]) ** 2).sum(2)
        ranked = np.sort(far.astype(np.int64) * count + listed, 1)
        near[doubtful, :seen] = ranked % count
        bounds[doubtful, :seen] = np.sqrt(ranked // count) * (1 - SLACK)
        square[doubtful] = ranked[:, 0] // count
    unlisted = rows[bounds[:, -1] <= np.sqrt(square) * (1 + SLACK)]
    if len(unlisted):
        near[unlisted], squares = book.search(parts[unlisted], closest)
        bounds[unlisted] = np.sqrt(squares) * (1 - SLACK)
        square[unlisted] = squares[:, 0]
    return near, bounds, needed, square


def follow(
    books: list[Codebook], before: int, closest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Moves every vector's parts to their nearest entries; ``before`` entries were remembered."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(start, BLOCK)
            vectors = whole_numbers(piece.column("vector"), len(books))
            near = np.zeros((len(vectors), len(books), closest), np.uint8)
            bounds = np.zeros((len(vectors), len(books), closest + 1), np.float32)
            needed = np.zeros((len(vectors), len(books)), np.int32)
            error = np.zeros(len(vectors))
            if before:
                old_near = np.frombuffer(b"".join(piece.column("near").to_pylist()), np.uint8)
                old_bounds = np.frombuffer(b"".join(piece.column("bounds").to_pylist()), np.float32)
                old_near = old_near.reshape(len(vectors), len(books), before)
                old_bounds = old_bounds.reshape(len(vectors), len(books), before + 1)
            for i, book in enumerate(books):
                parts = vectors[:, i]
                if not before:
                    near[:, i], square = book.search(parts, closest)
                    bounds[:, i], square = np.sqrt(square) * (1 - SLACK), square[:, 0]
                    needed[:, i] = closest
                else:
                    found = reassign(
                        book, parts, old_near[:, i].astype(int), old_bounds[:, i].astype(float)
                    )
                    near[:, i], needed[:, i], square = found[0][:, :closest], found[2], found[3]
                    bounds[:, i, :closest] = found[1][:, :closest]
                    bounds[:, i, closest] = found[1][:, closest:].min(1)
                error += square
            columns = {"near": pa.array(map(bytes, near)), "bounds": pa.array(map(bytes, bounds)),
                       "needed": pa.array(needed.max(1)), "error": pa.array(error.astype(np.int64))}
            for name, column in columns.items():
                at = piece.schema.get_field_index(name)
                piece = piece.set_column(at, piece.schema.field(at), column)
            yield piece


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled components by vector, part and place."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE)
    return numbers.reshape(len(vectors), parts, -1)


def add_up(books: int, entries: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part position and entry used in this task: its parts and their sum."""
    counts, sums = np.zeros((books, entries), np.int64), None
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(start, BLOCK)
            vectors = whole_numbers(piece.column("vector"), books).astype(np.int64)
            sums = np.zeros((books, entries, vectors.shape[2]), np.int64) if sums is None else sums
            near = np.frombuffer(b"".join(piece.column("near").to_pylist()), np.uint8)
            own = near.reshape(len(vectors), books, -1)[:, :, 0]
            for i in range(books):
                counts[i] += np.bincount(own[:, i], minlength=entries)
                np.add.at(sums[i], own[:, i], vectors[:, i])
    part, entry = np.nonzero(counts)
    if len(part):
        total = [pa.array(c) for c in (part, entry, counts[part, entry])]
        total.append(pa.array(list(sums[part, entry]), pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(total, ["part", "entry", "parts", "sums"])


def codebook_digest(books: list[np.ndarray]) -> str:
    """Checksum of all entries' components, in order, as comma-separated whole numbers."""
    numbers = ",".join(str(int(x)) for book in books for x in book.ravel())
    return hashlib.sha256(numbers.encode()).hexdigest()


def compress(
    vectors: DataFrame, order: str = "vec_id", vector: str = "embedding", closest: int = CLOSEST
) -> tuple[DataFrame, list[np.ndarray]]:
    """The vectors with ``code`` and ``error`` in place of ``vector``, and the four codebooks.

    ``code`` has two hex digits per part, ``error`` is the squared distance between a vector's whole
    numbers and the entries that stand for it. Codebooks start from the ENTRIES vectors lowest in
    ``order`` (those equal in it by their components) and take ROUNDS rounds over all vectors.

    Vectors that are null, or hold a null or a component that is not finite, are left out.
    Four must divide a vector's length; those of another length than the lowest such vector stay,
    with a null code. Repeated rows get equal codes; an empty table gives an empty result and no
    codebooks. Other columns stay, but for any named code or error. Components may be so large
    that distances stay below 2^53 (about 4,000 for parts of 100 components).
    Only sums per entry reach the driver, whatever the number of vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(vector).isNotNull() & finite)
    others = [c for c in vectors.columns if c.lower() not in (vector.lower(), "code", "error")]
    row = F.struct(*others).alias("row")
    kept = kept.select(row, F.col(vector).cast("array<double>").alias("vector"))
    result = [F.col(f"row.`{c}`").alias(c) for c in others]

    def coded(rows: DataFrame, code: F.Column, error: F.Column) -> DataFrame:
        return rows.select(*result, code.cast("string").alias("code"), error.alias("error"))

    def lowest(count: int, which: F.Column) -> list[list[float]]:
        by = [F.col(f"row.`{order}`").asc_nulls_last(), F.col("vector")]
        return [r[0] for r in kept.filter(which).orderBy(*by).select("vector").limit(count).collect()]

    leader = lowest(1, (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    if not leader:
        return coded(kept, F.lit(None), F.lit(None).cast("long")), []
    size = len(leader[0])
    fits = F.size("vector") == size
    first = np.array(lowest(ENTRIES, fits))
    books = list(np.floor(first * SCALE).reshape(len(first), PARTS, -1).transpose(1, 0, 2))
    largest = kept.filter(fits).select(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    if size // PARTS * (2 * SCALE * largest + 2) ** 2 >= 2**53:
        raise ValueError(f"components up to {largest} are too large for exact distances")

    closest = min(closest, len(first))
    empty = [F.lit(None).cast(t).alias(c) for c, t in (
        ("near", "binary"), ("bounds", "binary"), ("needed", "int"), ("error", "long"))]
    state, remembered = kept.filter(fits).select("row", "vector", *empty), 0
    moved = [Codebook(book) for book in books]
    for turn in range(ROUNDS + 1):
        step = partial(follow, moved, remembered, closest)
        state = stored(state.mapInArrow(step, state.schema), "vector-codes")
        remembered = closest
        if turn == ROUNDS:
            break
        if turn:
            need = state.select(F.percentile_approx("needed", SERVED)).first()[0]
            closest = max(min(2, closest), min(closest, need))
        sums = state.select("vector", "near").mapInArrow(
            partial(add_up, PARTS, len(first)), "part long, entry long, parts long, sums array<long>"
        )
        places = [F.sum(F.get("sums", F.lit(i))) for i in range(size // PARTS)]
        before, books = books, [book.copy() for book in books]
        for part, entry, count, *total in sums.groupBy("part", "entry").agg(
            F.sum("parts"), *places).collect():
            books[part][entry] = np.array(total) // count
        moved = [Codebook(book, old) for book, old in zip(books, before, strict=True)]
    own = [F.substring("near", 1 + i * remembered, 1) for i in range(PARTS)]
    code = F.lower(F.concat(*map(F.hex, own)))
    whole = coded(state, code, F.col("error"))
    other = coded(kept.filter(~fits), F.lit(None), F.lit(None).cast("long"))
    return whole.unionByName(other), books
