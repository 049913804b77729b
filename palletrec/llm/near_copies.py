"""Near copies among documents by a join of n-gram sets over prefix trees.

Documents are sets of word n-grams, put in one order: by how many documents have them. Two sets of
Jaccard similarity t share one of the rarest (1 - t) of either, so only sets that share such
an n-gram can be alike. These sets form clusters. Within a cluster, sets are stored
in a prefix tree, frequent n-grams first, so that near copies share most of their path; a set is
compared with all of them in one walk, which leaves a branch once no set below it can
be long enough or alike enough.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palletrec.llm.components import components
from palletrec.llm.shared import annotate, broadcast_if_at_most, stored

#: Counters for how many documents have an n-gram, and counters that travel in one row. With fewer
#: of them, frequent n-grams of a large corpus pass for rare ones and link sets that are not alike.
COUNTER_BITS, SLICE_BITS = 22, 16
#: Sets of a cluster that every other set is compared with first.
PIVOTS = 32
#: Sets of a cluster in one prefix tree, and sets that one task compares with a tree.
TREE_SETS, CHUNK_SETS = 256, 2048
#: Sets that share an n-gram and are paired with each other.
BUCKET_SETS = 64
#: Rows that are broadcast at most; more are shuffled.
BROADCAST_ROWS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Powers:
    """Powers of the hash base and its inverse, as many as the longest text needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            length = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(length, base)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up[:n], cls.down


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes, so that any of their bits can serve as a number."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def n_gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; a shorter text is one run.

    Words end at ASCII white space, and A-Z count as a-z.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    up, down = _Powers.first(len(data))
    space = _SPACE[data]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    starts = np.flatnonzero(np.append(True, space[:-1]) & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = grams * _BASE + words[i : len(words) - n + 1 + i]
    return np.unique(mixed(grams))


class PrefixTree:
    """Sets with a common order of their items; equal beginnings are stored once."""

    def __init__(self, percent: int):
        self.percent = percent
        self.root = [np.zeros(0, np.uint64), {}, [], 1 << 40, 0]

    def add(self, items: np.ndarray, name: int) -> None:
        size, node = len(items), self.root
        while True:
            node[3], node[4] = min(node[3], size), max(node[4], size)
            if not len(items):
                node[2].append((name, size))
                return
            child = node[1].get(int(items[0]))
            if child is None:
                node[1][int(items[0])] = [items, {}, [(name, size)], size, size]
                return
            path = child[0]
            shared = min(len(path), len(items))
            differs = np.flatnonzero(path[:shared] != items[:shared])
            shared = int(differs[0]) if len(differs) else shared
            if shared < len(path):
                lower = [path[shared:], *child[1:]]
                child[0], child[1], child[2] = path[:shared], {int(path[shared]): lower}, []
            node, items = child, items[shared:]

    def alike(self, items: np.ndarray) -> list[int]:
        """Names of the sets whose Jaccard similarity with ``items`` reaches the percentage."""
        size, t, found = len(items), self.percent, []
        items = np.sort(items)
        open_nodes = [(self.root, 0, 0)]
        while open_nodes:
            (path, children, ends, least, most), overlap, missed = open_nodes.pop()
            # items missed so far ask for a longer set; a set too long can't be alike either
            if 100 * most < t * size + (100 + t) * missed or t * least > 100 * size:
                continue
            if len(path):
                at = np.minimum(np.searchsorted(items, path), size - 1)
                shared = int((items[at] == path).sum())
                overlap, missed = overlap + shared, missed + len(path) - shared
            found += [name for name, n in ends if (100 + t) * overlap >= t * (size + n)]
            open_nodes += [(child, overlap, missed) for child in children.values()]
        return found


def document_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents have an n-gram, in 2**COUNTER_BITS counters over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for text in batch.column("text"):
                grams = n_gram_set(text.as_py(), n)
                np.add.at(total, (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        yield from packed_slices(dict(enumerate(total.reshape(-1, 1 << SLICE_BITS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in unpacked_slices(batch):
                total[place] = total[place] + counts if place in total else counts
        yield from packed_slices(total)

    schema = "slice int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    counts = np.zeros((1 << COUNTER_BITS - SLICE_BITS, 1 << SLICE_BITS), np.uint32)
    for place, found in unpacked_slices(parts.toArrow()):
        counts[place] = found
    return counts.ravel()


def packed_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Slices of the counters as rows, compressed, without those that are all zero."""
    used = {place: zlib.compress(counts.tobytes(), 1) for place, counts in slices.items() if counts.any()}
    columns = [pa.array(list(used), pa.int32()), pa.array(list(used.values()), pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["slice", "counts"])


def unpacked_slices(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for place, counts in zip(rows["slice"], rows["counts"], strict=True):
        yield place.as_py(), np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)


def link_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that near copies connect: doc_id, n_shingles and component_id.

    Two documents link if their sets of word n-grams have a Jaccard similarity of at least
    ``percent``; component_id is the smallest doc_id that links lead to. Documents without
    words, null texts among them, link with nothing, nor do rows without a doc_id, whose
    component_id is null. Repeated rows are exact copies of each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(document_counts(docs, n))

    def ordered(grams: np.ndarray) -> np.ndarray:
        """Rarest first."""
        frequency = counts.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        return grams[np.lexsort([grams, frequency])]

    def name(grams: np.ndarray) -> int:
        return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), signed=True)

    def sets(texts: list[str | None]) -> list:
        found = [n_gram_set(t, n) for t in texts]
        rare = [len(g) - -(-percent * len(g) // 100) + 1 if len(g) else 0 for g in found]
        keys = [ordered(g)[:k].view(np.int64) for g, k in zip(found, rare, strict=True)]
        return [list(map(len, found)), list(map(name, found)), keys]

    def whole(texts: list[str | None]) -> list:
        found = [n_gram_set(t, n) for t in texts]
        return [list(map(name, found)), [ordered(g)[::-1].view(np.int64) for g in found]]

    size, set_id = T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())
    keys = T.StructField("keys", T.ArrayType(T.LongType()))
    all_sets = stored(annotate(docs, [size, set_id, keys], lambda: sets, ["doc_id"]), "sets")
    linkable = all_sets.filter("n_shingles > 0 and doc_id is not null")

    unique = linkable.groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("keys").alias("keys")
    )
    clusters = components(likely_links(stored(unique, "unique-sets"), percent))
    clusters = clusters.toDF("set_id", "cluster")

    # their n-grams, read again from one document of each set
    chosen = linkable.join(clusters, "set_id").groupBy("set_id", "cluster")
    chosen = stored(chosen.agg(F.min("doc_id").alias("doc_id")), "candidates")
    chosen = broadcast_if_at_most(chosen.withColumnRenamed("set_id", "wanted"), BROADCAST_ROWS)
    grams = T.StructField("grams", T.ArrayType(T.LongType()))
    members = annotate(docs.join(chosen, "doc_id"), [set_id, grams], lambda: whole, ["wanted", "cluster"])
    members = members.filter("set_id = wanted").drop("wanted").dropDuplicates(["set_id"])
    members = stored(members, "members")

    links = stored(compare_clusters(members, percent), "links")
    roots = components(links).toDF("set_id", "root")
    root = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    found = all_sets.drop("keys").join(roots, "set_id", "left").withColumn("root", root)
    least = found.groupBy("root").agg(F.min("doc_id").alias("least")).dropna()
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return found.join(least, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets that may be alike, from their rarest n-grams.

    ``sets`` has set_id, size and keys. A pair is left out if the keys it shares, with all
    its other n-grams, cannot make it alike. Sets that share a key with more than BUCKET_SETS
    others are linked to the first of them instead of to each other.
    """
    sets = sets.withColumn("beyond", F.col("size") - F.size("keys"))
    owner = F.struct("set_id", "size", "beyond")
    # shuffled once: counting the sets of a key and keeping those of shared keys read the same files
    tokens = sets.select(F.explode("keys").alias("key"), owner.alias("owner")).repartition("key")
    shared = tokens.groupBy("key").agg(F.count("*").alias("sets"), F.min("owner").alias("first"))
    tokens = tokens.join(shared.filter("sets > 1").hint("merge"), "key")
    tokens = tokens.select("key", "owner.*", "sets", F.col("first.set_id").alias("first"))
    tokens = stored(tokens, "shared-tokens")
    crowded = tokens.filter(F.col("sets") > BUCKET_SETS)
    hidden = crowded.groupBy("set_id").agg(F.count("*").alias("hidden"))
    few = tokens.filter(F.col("sets") <= BUCKET_SETS).join(hidden, "set_id", "left")
    few = few.select("key", "set_id", "size", "beyond", F.coalesce("hidden", F.lit(0)).alias("hidden"))
    few = stored(few, "small-buckets")
    a, b = few.alias("a"), few.alias("b")
    near = (F.col("a.set_id") < F.col("b.set_id")) & (
        100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    )
    most = F.least("a.hidden", "b.hidden") + F.greatest("a.beyond", "b.beyond")
    needed = percent * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & near)
    pairs = pairs.groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).agg(
        F.count("*").alias("keys"), F.first(most).alias("most"), F.first(needed).alias("needed")
    )
    pairs = pairs.filter((100 + percent) * (F.col("keys") + F.col("most")) >= F.col("needed"))
    return pairs.select("a", "b").union(crowded.filter("first < set_id").select("first", "set_id"))


def compare_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets of a cluster (set_id, cluster, grams) that are alike.

    Every set is compared with a few pivots. In a large group of near copies these connect
    almost all sets, and two sets that are connected need no comparison. The sets left
    over are then compared with the whole cluster.
    """
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("set_id"), "set_id")
    names = members.select("cluster", "set_id")
    sizes = names.groupBy("cluster").count().filter(F.col("count") > PIVOTS)
    large = broadcast_if_at_most(stored(sizes, "large-clusters"), BROADCAST_ROWS)
    small = members.join(large, "cluster", "left_anti").select(
        "cluster", F.lit(0).alias("tree"), F.lit(0).alias("chunk"), "set_id", "grams",
        F.lit(True).alias("stored"), F.lit(True).alias("asks"),
    )
    links = walk_trees(small, percent)
    if large.isEmpty():
        return links

    pivots = names.join(large, "cluster").withColumn("rank", F.row_number().over(order))
    pivots = pivots.filter(F.col("rank") <= PIVOTS).select("set_id", F.lit(0).alias("tree"))
    first = stored(walk_trees(trees_and_askers(members, pivots, large), percent), "pivot-links")

    roots = components(first).toDF("set_id", "root")
    rooted = names.join(large, "cluster").join(roots, "set_id", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "set_id")), "rooted")
    parts = rooted.groupBy("cluster", "root").count()
    core = parts.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("core"))
    rest = rooted.join(core, "cluster").filter("root <> core").join(pivots, "set_id", "left_anti")
    count = rest.groupBy("cluster").agg(F.count("*").alias("rest"))
    tree = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("rest") / TREE_SETS)).cast("int")
    rest = stored(rest.join(count, "cluster").select("set_id", tree.alias("tree")), "left-over")
    second = walk_trees(trees_and_askers(members, rest, large), percent)
    return links.union(first).union(second)


def trees_and_askers(members: DataFrame, stored_sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows for ``walk_trees``: chosen sets (set_id, tree) and, for each tree, the whole cluster."""
    members = members.join(sizes, "cluster")
    chunks = F.ceil(F.col("count") / CHUNK_SETS).cast("int")
    chosen = members.join(stored_sets, "set_id")
    trees = chosen.select("cluster", "tree").distinct()
    chunk = F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk")
    chosen = chosen.select(
        "cluster", "tree", chunk, "set_id", "grams", F.lit(True).alias("stored"), F.lit(False).alias("asks")
    )
    asking = members.join(trees, "cluster").select(
        "cluster", "tree", F.pmod(F.xxhash64("set_id"), chunks).cast("int").alias("chunk"),
        "set_id", "grams", F.lit(False).alias("stored"), F.lit(True).alias("asks"),
    )
    return chosen.union(asking)


def walk_trees(rows: DataFrame, percent: int) -> DataFrame:
    """Compares sets by (cluster, tree, chunk): those that ask with those stored before them."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tree = None, PrefixTree(percent)
        for batch in batches:
            found = []
            keys = zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
            names, grams = batch.column("set_id").to_pylist(), batch.column("grams")
            flags = zip(batch.column("stored").to_pylist(), batch.column("asks").to_pylist(), strict=True)
            for row, (key, name, (keeps, asks)) in enumerate(zip(keys, names, flags, strict=True)):
                if key != group:
                    group, tree = key, PrefixTree(percent)
                items = np.array(grams[row].values).view(np.uint64)
                if asks:
                    found += [(name, other) for other in tree.alike(items) if other != name]
                if keeps:
                    tree.add(items, name)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    key = ["cluster", "tree", "chunk"]
    rows = rows.repartition(*key).sortWithinPartitions(*key, F.desc("stored"), "set_id")
    return rows.mapInArrow(walk, "a long, b long")
