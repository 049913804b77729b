"""Vector codes against plain rounds that compute every distance, on made-up vectors."""

import numpy as np
import pytest

from palletrec.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, Error int"


def plain(numbers: np.ndarray) -> tuple[list[str], list[int], list[np.ndarray]]:
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    parts = numbers.reshape(len(numbers), 4, -1)
    books = [parts[:256, i].copy() for i in range(4)]

    def nearest():
        far = [((parts[:, i, None] - book) ** 2).sum(2) for i, book in enumerate(books)]
        return [f.argmin(1) for f in far], sum(f.min(1) for f in far)

    for _ in range(4):
        for i, own in enumerate(nearest()[0]):
            for entry in np.unique(own):
                books[i][entry] = parts[own == entry, i].sum(0) // (own == entry).sum()
    own, error = nearest()
    return ["".join(f"{o[r]:02x}" for o in own) for r in range(len(parts))], error.tolist(), books


@pytest.mark.parametrize("rows,closest", [(700, 16), (700, 2), (40, 16), (1, 16)])
def test_codes_equal_plain_rounds(spark, rows, closest):
    random = np.random.default_rng(rows)
    vectors = random.normal(0, 0.2, (rows, 12)).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of all rows are the same
    vectors[1::7, :3] = vectors[0, :3]
    table = [(i, v.tolist(), "old", 1) for i, v in enumerate(vectors)]
    coded, books = vector_codes.compress(
        spark.createDataFrame(table, SCHEMA).repartition(5), closest=closest)
    assert coded.columns == ["vec_id", "code", "error"]
    codes, errors, plain_books = plain(np.floor(vectors.astype(float) * 1024).astype(np.int64))
    assert [tuple(r) for r in coded.sort("vec_id").collect()] == list(
        zip(range(rows), codes, errors, strict=True))
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0]), (2, [0.5, -0.0001, 0.0, 1.0]), (2, [0.5, -0.0001, 0.0, 1.0]),
            (3, None), (4, [nan, 0.0, 0.0, 0.0]), (5, [inf, 0.0, 0.0, 0.0]),
            (6, [None, 0.0, 0.0, 0.0]), (7, []), (8, [0.0] * 8), (None, [0.5, 0.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(table)
    got = sorted(map(tuple, coded.collect()), key=repr)
    assert got == sorted([(1, None, None), (2, "00000000", 0), (2, "00000000", 0), (7, None, None),
                          (8, None, None), (None, "00020000", 0)], key=repr)
    assert books[1].ravel().tolist() == [-1, -1, 0]
    none, books = vector_codes.compress(table.limit(0))
    assert none.count() == 0 and books == []
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30] * 4)], table.schema))
