"""Merged summaries against exact counts and ranks, on made-up report rows."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from palletrec.plans.cube import difference_cube
from palletrec.plans.store import Store

SCHEMA = ("bill_of_lading_legacy string, ship_location_legacy string, ship_date_legacy date, "
          "qty_difference double, match string")


def test_every_level_within_its_bounds(spark, store_root):
    rng = random.Random(6)
    rows = []
    for _ in range(20_000):
        gap = float(rng.choice([0, 0, rng.randrange(-50, 50)]))
        day = rng.choice([None, *[dt.date(2024, 3, 1) + dt.timedelta(i) for i in range(30)]])
        rows.append((f"b{rng.randrange(9000)}", rng.choice(["041", "041", "041", "007", None]), day,
                     gap, "N" if gap else "Y"))
    exact = defaultdict(list)
    for bill, place, day, gap, match in rows:
        week = day and day - dt.timedelta((day.weekday() + 1) % 7)
        for key in (("location_week", place, week), ("location", place, None), ("week", None, week),
                    ("all", None, None)):
            exact[key].append((abs(gap), bill, match))
    cube = difference_cube(spark.createDataFrame(rows, SCHEMA), Store(spark, store_root)).collect()
    assert len(cube) == len(exact)
    for row in cube:
        group = exact[row.level, row.ship_location_legacy, row.week_start]
        gaps, bills = sorted(g for g, *_ in group), len({b for _, b, _ in group})
        assert (row.rows, row.differing, row.abs_difference) == (
            len(group), sum(m == "N" for *_, m in group), sum(gaps))
        assert abs(row.distinct_bills - bills) <= max(1, 0.05 * bills)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            want, slack = math.ceil(share * len(gaps)), 0.02 * len(gaps) + 1
            assert value in gaps
            assert bisect_left(gaps, value) + 1 - slack <= want <= bisect_right(gaps, value) + slack
