"""Pallet stays against a queue that moves one pallet at a time, on made-up lines."""

import datetime as dt
import random
from collections import Counter, deque

from palletrec.operators.dwell import pallet_dwell_time
from palletrec.sources import tables

START = dt.date(2024, 3, 1)
COLUMNS = ("umi", "sender_global_id", "receiver_global_id", "product_code", "quantity",
           "movement_date", "landed_at")


def movements(spark, rows):
    data = [tuple(dict(zip(COLUMNS, row)).get(f.name) for f in tables.POOL_MOVEMENTS) for row in rows]
    return spark.createDataFrame(data, tables.POOL_MOVEMENTS)


def test_equals_a_queue_of_pallets(spark):
    rng = random.Random(8)
    landed = dt.datetime(2024, 6, 1)
    moves = []
    for i in range(400):
        # party "a" takes part in most lines
        sender, receiver = rng.choice("aaab"), rng.choice("aabcd")
        moves.append((START + dt.timedelta(rng.randrange(25)), sender, receiver, rng.choice("xxy"),
                      rng.randrange(1, 9), f"u{i}"))
    rows = [(u, s, r, p, str(n), day.strftime("%d.%m.%Y"), landed) for day, s, r, p, n, u in moves]
    # an earlier landing, repeats and unreadable lines change nothing
    rows += [("u0", "a", "b", "x", "99", "01.03.2024", dt.datetime(2024, 5, 1))] + rows[:20]
    rows += [("v1", "a", "b", "x", q, d, landed) for q, d in (("-2", "01.03.2024"),)]
    rows += [("v2", "a", "b", "x", "1.5", "01.03.2024", landed), ("v3", "a", "b", "x", None, "01.03.2024", landed),
             ("v4", "a", "b", "x", "5", "31.02.2024", landed)]

    want, stock = Counter(), {}
    for day in sorted({m[0] for m in moves}):
        today = [m for m in moves if m[0] == day]
        for _, _, receiver, product, n, _ in today:
            stock.setdefault((receiver, product), deque()).extend([day] * n)
        for _, sender, _, product, n, _ in today:
            queue = stock.setdefault((sender, product), deque())
            for _ in range(n):
                want[sender, product, queue.popleft() if queue else None, day] += 1
    for (party, product), queue in stock.items():
        for came in queue:
            want[party, product, came, None] += 1
    got = {(r.party_id, r.product_code, r.received_date, r.sent_date): r.pallets
           for r in pallet_dwell_time(movements(spark, rows)).collect()}
    assert got == want


def test_no_lines(spark):
    assert pallet_dwell_time(movements(spark, [])).count() == 0
