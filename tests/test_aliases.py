"""Party spellings linked over ids and beginnings, on made-up names."""

import random

from palletrec.plans.aliases import linked_parties, party_aliases
from palletrec.plans.store import Store
from palletrec.sources import tables
from tests.helpers import as_set

FIELDS = ("umi", "sender_name", "sender_global_id", "receiver_name", "receiver_global_id", "quantity")
LONG = "The Very Long Depot Company of the North"


def movements(spark, rows):
    data = [tuple(dict(zip(FIELDS, ("u", *row))).get(f.name) for f in tables.POOL_MOVEMENTS)
            for row in rows]
    return spark.createDataFrame(data, tables.POOL_MOVEMENTS)


def test_lost_pallets(spark, store_root):
    rows = [(LONG, "7", "ACME", "5", "10"),             # sends under its whole name
            ("Acme ", "5", LONG[:30], "3", "4"),        # received under the cut name, other id
            (" acme", "6", LONG[:30], "3", " 2 "), ("Acme", "5", "Other", "9", "n/a"),
            ("", "1", None, "2", "8")]
    got = as_set(party_aliases(movements(spark, rows), Store(spark, store_root)))
    assert got == sorted([
        (LONG, "3", 2, 0.0), (LONG[:30], "3", 2, 6.0), ("ACME", "5", 3, 10.0), ("Acme", "5", 3, 0.0),
        ("acme", "5", 3, 0.0), ("Other", "9", 1, 0.0)], key=repr)
    assert party_aliases(movements(spark, []), Store(spark, store_root)).count() == 0


def test_chains_of_names(spark, store_root):
    rng = random.Random(4)
    rows = list({(f"name {rng.randrange(60)}", str(rng.randrange(60))) for _ in range(55)})
    rows += [(f"chain {i}", str(100 + j)) for i in range(9) for j in (i, i + 1)]
    leader = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for name, party in rows:
        leader[find(name)] = find((party,))
    least = {}
    for _, party in rows:
        root = find((party,))
        least[root] = min(least.get(root, party), party)
    names = spark.createDataFrame(rows, "party_name string, id string")
    got = as_set(linked_parties(names, Store(spark, store_root)), ["party_name", "id", "party_id"])
    assert got == sorted([(n, i, least[find(n)]) for n, i in rows], key=repr)
