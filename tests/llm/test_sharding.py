"""Exact draws for any number of rows, and a uniform shuffle, on made-up rows."""

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from palletrec.llm import sharding


def fits(found: Counter, chances: dict, draws: int) -> bool:
    """Whether counts stay within five standard deviations of what the chances give."""
    return set(found) <= set(chances) and all(
        abs(found[k] - draws * p) <= 5 * (draws * p * (1 - p)) ** 0.5 + 1 for k, p in chances.items())


@pytest.mark.parametrize("marked,other,drawn", [(30, 50, 12), (5, 200, 40), (90, 10, 30), (8, 8, 13)])
def test_draws_follow_the_exact_chances(monkeypatch, marked, other, drawn):
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 0)
    random = np.random.default_rng(1)
    found = Counter(sharding.marked_among(random, marked, other, drawn) for _ in range(20_000))
    ways = comb(marked + other, drawn)
    chances = {k: float(Fraction(comb(marked, k) * comb(other, drawn - k), ways))
               for k in range(max(0, drawn - other), min(marked, drawn) + 1)}
    assert fits(found, chances, 20_000)


def test_fifty_billion_rows_need_no_data():
    sizes = [25_000_000] * 2000
    matrix = sharding.communication_matrix(sizes, 8, seed=3)
    assert (matrix.sum(1) == sizes).all() and (matrix.sum(0) == 6_250_000_000).all()
    # spread of a draw without putting back: n p (1 - p) (1 - n / N)
    assert matrix.std() == pytest.approx((25e6 / 8 * 7 / 8) ** 0.5, rel=0.05)


def test_every_arrangement_is_equally_likely(spark):
    rows = spark.createDataFrame([(i, "x", 5) for i in range(4)], "place int, row string, slot int")
    rows = rows.coalesce(1)
    found = Counter()
    for seed in range(60):
        dealt = sharding.shuffle_into_shards(rows, shards=2, seed=seed, part_rows=2)
        assert dealt.columns == ["place", "row", "shard", "slot"]
        places = {(r.shard, r.slot): r.place for r in dealt.collect()}
        assert sorted(places) == [(0, 0), (0, 1), (1, 0), (1, 1)]
        found.update(places.items())
    assert fits(found, {((s, t), i): 0.25 for s in (0, 1) for t in (0, 1) for i in range(4)}, 60)
