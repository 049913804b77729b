"""Benchmark passages in documents, found by a prefix-filtered join of word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletrec.llm.shared import broadcast_if_at_most, stored

#: What stands between words: ASCII other than digits and a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before capitals are lowered.
CASED_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in a shingle, the token of the join.
SHINGLE = 3
#: Words of a document looked at together.
BLOCK = 1024
#: Windows or shingles of a benchmark that are broadcast at most; more are shuffled.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Words of a text with A-Z lowered; none for null."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Every ``size`` consecutive words of an item; a shorter item is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).filter(
        F.size("item") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("item") - size + 1, F.lit(1)))
    items = items.select("item_id", "item", F.explode(starts).alias("start"))
    return items.select("item_id", F.slice("item", F.col("start"), size).alias("window")).distinct()


def shingle_key(array: str, at: Column, n: int) -> Column:
    return F.xxhash64(F.lit(n), *(F.get(array, at + i) for i in range(n)))


def document_shingles(docs: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """Every shingle of every document: doc, key, block, first and at.

    ``block`` holds the words around the shingle, at least a window to either
    side; it starts at word ``first`` of the document, and the shingle at its word ``at``.
    """
    docs = docs.select("doc", words(F.col("text")).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(BLOCK))
    docs = docs.select("doc", "all", F.explode(starts).alias("start"))
    first = F.greatest(F.col("start") - window, F.lit(0))
    block = F.slice("all", first + 1, F.col("start") - first + BLOCK + window)
    docs = docs.select("doc", "start", first.alias("first"), block.alias("block"))
    own = F.col("start") - F.col("first")
    last = F.least(own + BLOCK, F.size("block")) - 1
    docs = docs.select("doc", "first", "block", F.explode(F.sequence(own, last)).alias("at"))
    if len(sizes) == 1:
        return docs.withColumn("key", shingle_key("block", F.col("at"), sizes[0]))
    keys = F.array(*(shingle_key("block", F.col("at"), n) for n in sizes))
    return docs.select("*", F.explode(keys).alias("key"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Occurrences of benchmark windows in documents: doc, start, window.

    ``docs`` has ``doc`` (any type that can be grouped by) and text. Containment of a whole
    window needs every one of its shingles, so a prefix of one suffices for the join: the
    shingle that is rarest in the documents. A match then has to fit into the document at that
    position and equal the window word for word.
    """
    windows = stored(item_windows(benchmark, window).select("window").distinct(), "windows")
    n = F.least(F.size("window"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(n.alias("n")).distinct().collect())
    if not sizes:
        return windows.crossJoin(docs.limit(0)).select("doc", F.lit(0).alias("start"), "window")
    offsets = F.sequence(F.lit(0), F.size("window") - n)
    tokens = windows.select("window", n.alias("n"), F.explode(offsets).alias("offset"))
    key = F.coalesce(
        *(F.when(F.col("n") == s, shingle_key("window", F.col("offset"), s)) for s in sizes)
    )
    tokens = stored(tokens.select("window", "offset", key.alias("key")), "window-shingles")

    shingles = document_shingles(docs, sizes, window)
    known = broadcast_if_at_most(stored(tokens.select("key").distinct(), "keys"), BROADCAST_ROWS)
    frequency = shingles.select("key").join(known, "key", "left_semi").groupBy("key").count()
    ranked = tokens.join(frequency, "key", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "key"))
    prefixes = ranked.groupBy("window").agg(rarest.alias("rarest"))
    prefixes = prefixes.filter("rarest.n > 0").select("window", "rarest.offset", "rarest.key")
    prefixes = broadcast_if_at_most(stored(prefixes, "prefixes"), BROADCAST_ROWS)

    begin, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (begin >= 0) & (begin + length <= F.size("block"))
    same = F.slice("block", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window")
    found = shingles.join(prefixes, "key").filter(fits & same)
    return found.select("doc", (F.col("first") + begin).alias("start"), "window")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds to each document what it shares with a benchmark.

    New columns: n_words; n_hit, the words inside any occurrence of a window;
    n_items and item_ids (sorted as text) of the items with an occurring window;
    contaminated (n_hit > 0). Documents are told apart by doc_id and text, so
    repeated rows get equal results. A null text has no words; an item without words matches
    nothing, and a null item_id is left out of item_ids. Input columns with these names are
    replaced. Documents or benchmark may be empty.
    """
    new = ["n_words", "n_hit", "n_items", "item_ids", "contaminated"]
    doc = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = find_passages(docs.select(doc.alias("doc"), "text"), benchmark, window)
    found = stored(found.distinct(), "passages")
    stop = F.col("start") + F.size("window") - 1
    hits = found.select("doc", F.explode(F.sequence("start", stop)).alias("word")).distinct()
    hits = hits.groupBy("doc").agg(F.count("*").alias("n_hit"))
    items = found.select("doc", "window").join(item_windows(benchmark, window), "window")
    items = items.groupBy("doc").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    marks = hits.join(items, "doc")
    n_words = F.when(F.col("text").isNull(), 0).otherwise(
        F.size(F.array_remove(F.split("text", CASED_BETWEEN), ""))).cast("long")
    docs = docs.drop(*new)
    kept, digest = [*docs.columns, "n_words"], max(docs.columns, key=len) + "_digest"  # a free name
    # worked out before the join, which needs no text then
    docs = docs.withColumns({"n_words": n_words, digest: F.xxhash64("text")})
    same = docs["doc_id"].eqNullSafe(marks["doc.doc_id"]) & (docs[f"`{digest}`"] == marks["doc.text"])
    n_hit = F.coalesce(marks["n_hit"], F.lit(0)).cast("long")
    item_ids = F.coalesce(marks["item_ids"], F.array().cast("array<string>"))
    return docs.join(marks, same, "left").select(
        *[docs[f"`{c}`"] for c in kept],
        n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"),
    )
