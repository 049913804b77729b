"""The source audit against plain counting, on made-up texts with odd rows."""

import random
from collections import Counter

from palletrec.llm.source_divergence import source_divergence

SCHEMA = "text string, lang string, source string, value int"


def plain(rows, least):
    """All shares of all kept terms, in whole numbers."""
    words = [(Counter("".join(c if c.isalpha() else " " for c in (text or "").lower()).split()),
              lang or "", source or "") for text, lang, source, _ in rows]
    found = []
    for lang in {lang for _, lang, _ in words}:
        spread, used = Counter(), {}
        for count, own, source in words:
            if own == lang:
                spread.update(count.keys())
                used.setdefault(source, Counter()).update(count)
        kept = [t for t, n in spread.items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum(used.values(), Counter()))
        for source, count in used.items():
            own = shares(count)
            pairs = [(sum(abs(own[t] - p) for t, p in shares(c).items()), other)
                     for other, c in used.items() if other != source]
            terms = [(own[t] - usual[t], t) for t in kept if count[t] and own[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                found += [(lang, source, part, item, value, rank + 1)
                          for rank, (value, item) in enumerate(items) if part == "pair" or rank < 50]
    return sorted(found)


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdefghiß" for b in ("x", "é", "yy", "Z", "語", "w", "v")]
    rows = []
    for _ in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", None])  # a source with half of all rows
        words = rng.choices(vocabulary[: 70 if source == "s1" else 50], k=rng.randrange(30))
        rows.append((" ".join(words) + "!1", rng.choice(["en", "de", None]), source, 1))
    rows += [(None, "en", "s4", 1), ("", "fr", "s1", 1), ("rare", "fr", "s2", 1)] + rows[:5]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(map(tuple, source_divergence(table, min_documents=12).collect()))
    assert got == plain(rows, 12)
    assert {r[2] for r in got} == {"pair", "term"}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
