"""How differently the sources of a language use its words.

A corpus gathered from many sources drifts when one of them writes unlike the rest. Words that
enough documents share become a vocabulary, documents become vectors of counts, and the vectors
are added up for each source. Shares are smoothed whole numbers per billion, so all
results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletrec.llm.shared import slices, stored

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 30
#: Added to every count, so that an unseen term has a share too.
SMOOTHING = 5
#: Terms listed for each source.
TOP_TERMS = 50
#: Text whose terms are counted at once, in bytes.
SLICE_BYTES = 8 << 20

#: Bytes of UTF-8 as terms see them: all of ASCII but letters stands between terms, A-Z count as a-z.
_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
_END = "\0"  # ends a term and cannot occur in one


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sparse vectors (term numbers and counts) of each group in a batch.

    Each vector counts as often as ``times`` says.
    """
    for batch in batches:
        group, times, vectors = batch.columns
        numbers, counts = vectors.field("indices"), vectors.field("values")
        lengths = np.diff(numbers.offsets.to_numpy())
        terms = numbers.flatten().to_numpy()
        weights = counts.flatten().to_numpy() * np.repeat(times.to_numpy(), lengths)
        groups, own = np.unique(group.to_numpy(), return_inverse=True)
        keys, places = np.unique(np.repeat(own, lengths) << 32 | terms, return_inverse=True)
        total = np.bincount(places, weights, len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [groups[keys >> 32], (keys & 0xFFFFFFFF).astype(np.int32), total],
            ["group", "number", "n"],
        )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple[str, str, list[bytes]]]]:
    """The lang, source and terms of each text, a slice of texts at a time."""
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            texts = part["text"].cast(pa.binary()).to_pylist()
            names = part["lang"].to_pylist(), part["source"].to_pylist()
            yield ((*own, t.translate(_BYTES).split()) for *own, t in zip(*names, texts, strict=True))


def _lists(rows: Iterable[tuple[str, str, int, Iterable[bytes]]]) -> pa.RecordBatch:
    """Rows of lang, source, times and terms, each term followed by its ``lang`` in hex digits.

    Marking them gives each language its own terms in one vocabulary. All terms are joined in one
    buffer, in which the marks show where they end.
    """
    names, texts, ends, sizes, start = [], [], [np.zeros(1, np.int32)], [0], 0
    for lang, source, times, terms in rows:
        mark = _END.encode() + lang.encode().hex().encode()
        joined = mark.join([*terms, b""])
        found = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0) + len(mark)
        names.append((lang, source, times))
        texts.append(joined)
        ends.append((found + start).astype(np.int32))
        sizes.append(len(found))
        start += len(joined)
    places, data = pa.py_buffer(np.concatenate(ends)), pa.py_buffer(b"".join(texts))
    flat = pa.StringArray.from_buffers(sum(sizes), places, data)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), flat)
    columns = zip(*names, strict=True) if names else ((), (), ())
    types = (pa.string(), pa.string(), pa.int64())
    columns = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, lists], ["lang", "source", "times", "terms"])


def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms, once: enough to count the documents of a term."""
    for texts in _words(batches):
        yield _lists((lang, source, 1, dict.fromkeys(terms)) for lang, source, terms in texts)


def grouped_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of a source's texts, in few rows: one that counts once, one twice, one four times ..."""
    for texts in _words(batches):
        counts, rows = defaultdict(Counter), defaultdict(list)
        for lang, source, terms in texts:
            counts[lang, source].update(terms)
        for group, count in counts.items():
            for term, n in count.items():
                while n:
                    rows[*group, n & -n].append(term)
                    n &= n - 1
        yield _lists((*key, terms) for key, terms in rows.items())


def share(count: Column | int, total: str, terms: str) -> Column:
    """Smoothed share of a term in a group's ``total`` occurrences, in billionths, plus 1."""
    count = F.lit(count) if isinstance(count, int) else count
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = F.col(total) + SMOOTHING * F.col(terms)
    return F.call_function("div", part, whole.cast("decimal(19,0)")) + 1


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For every source of a language: its distance from each other one, and its favourite terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has one row for
    each other source of the language; its value adds up, over all kept terms, how far their shares
    are apart. Part ``term`` lists the TOP_TERMS terms whose share exceeds the
    language's most. Ranks go by value, then by item.

    ``docs`` has text, lang and source, null read as ''; other columns are ignored. A repeated
    row counts again. A language without common terms gives pairs with value 0; an
    empty table gives no rows. The vocabulary reaches the driver: terms of at least ``min_documents``
    documents, not the corpus. Pairs take only what two sources both use from a join; the rest
    follows from how often each source has a term once, twice and so on.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups = docs.groupBy("lang", "source").agg(F.count("*").alias("documents"))
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "groups")

    docs = docs.select("lang", "source", "text")
    schema = "lang string, source string, times long, terms array<string>"
    spread, terms = docs.mapInArrow(distinct_terms, schema), docs.mapInArrow(grouped_terms, schema)
    # a term kept in any case: fitting refuses an empty vocabulary
    marker = spark.range(min_documents).select(F.array(F.lit(_END)).alias("terms"))
    counter = CountVectorizer(
        inputCol="terms", outputCol="vector", minDF=float(min_documents), vocabSize=2**31 - 1
    )
    model = counter.fit(spread.select("terms").union(marker))
    kept = [term.partition(_END) for term in model.vocabulary]
    vocabulary = pa.table({
        "number": pa.array(range(len(kept)), pa.int32()),
        "item": [term for term, _, _ in kept],
        "lang": [bytes.fromhex(lang).decode() for _, _, lang in kept],
    })
    vocabulary = stored(spark.createDataFrame(vocabulary).filter("item != ''"), "vocabulary")

    vectors = model.transform(terms.join(groups, ["lang", "source"])).select("group", "times", "vector")
    counts = vectors.mapInArrow(add_counts, "group long, number int, n long")
    counts = stored(counts.groupBy("group", "number").agg(F.sum("n").alias("n")), "counts")

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    groups = groups.join(sizes, "lang", "left").join(totals, "group", "left")
    groups = groups.fillna(0, ["terms", "total"]).withColumn(
        "unseen", F.when(F.col("terms") > 0, share(0, "total", "terms")).otherwise(0))
    groups = stored(groups, "groups")
    shares = counts.join(groups, "group").select(
        "lang", "group", "number", "n", "unseen", share(F.col("n"), "total", "terms").alias("p"))
    result = _pairs(groups, shares).unionByName(_terms(groups, shares, vocabulary))
    return result.select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.row_number().over(order).alias("rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of |p - q| over all kept terms, for any two sources of a language.

    Were both groups without terms, it would be terms * |unseen - unseen|. Each term that one uses
    changes this by an amount that depends on its share alone, and one that both use by a
    correction, for which the two meet.
    """
    def gap(a: str, b: str) -> Column:
        return F.abs(F.col(a) - F.col(b))

    other = groups.select(
        "lang", F.col("group").alias("other"), F.col("source").alias("item"),
        F.col("unseen").alias("unseen_other"))
    apart = gap("unseen", "unseen_other")
    both_ways = groups.join(other, "lang").filter(F.col("group") != F.col("other"))
    base = both_ways.select("group", "other", (F.col("terms") * apart).alias("value"))

    alike = shares.groupBy("lang", "group", "unseen", "p").agg(F.count("*").alias("alike"))
    alike = alike.join(other, "lang").filter(F.col("group") != F.col("other"))
    alone = alike.groupBy("group", "other").agg(
        F.sum(F.col("alike") * (gap("p", "unseen_other") - apart)).alias("value"))

    mine = shares.select("number", "group", "p", "unseen")
    theirs = mine.toDF("number", "other", "q", "unseen_other")
    shared = mine.join(theirs, "number").filter(F.col("group") < F.col("other"))
    shared = shared.groupBy("group", "other").agg(F.sum(
        gap("p", "q") - gap("p", "unseen_other") - gap("q", "unseen") + apart).alias("value"))

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("other").alias("group"), F.col("group").alias("other"), "value")

    parts = base.union(alone).union(turned(alone)).union(shared).union(turned(shared))
    values = parts.groupBy("group", "other").agg(F.sum("value").alias("value"))
    names = groups.select("group", "lang", "source")
    return _ranked(values.join(names, "group").join(other.select("other", "item"), "other"), "pair")


def _terms(groups: DataFrame, shares: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does."""
    usual = shares.groupBy("lang", "number").agg(F.sum("n").alias("n"))
    whole = groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    usual = usual.join(whole, "lang").select(
        "number", share(F.col("n"), "total", "terms").alias("q"))
    above = shares.select("group", "number", "p").join(usual, "number").filter("p > q")
    above = above.join(vocabulary.select("number", "item"), "number")
    above = above.join(groups.select("group", "lang", "source"), "group")
    return _ranked(above.withColumn("value", F.col("p") - F.col("q")), "term").filter(
        F.col("rank") <= TOP_TERMS)
