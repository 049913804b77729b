"""Helpers the text operators share: Arrow maps, stored steps and stable row picks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text handed to a function at once, in bytes; bounds a Python worker's memory. Functions that
#: keep several numbers for each letter need about fifty times as much.
SLICE_BYTES = 1 << 20


def slices(
    batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each piece holds at most ``limit`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start, held = 0, 0
    for row, length in enumerate(lengths):
        if row > start and held + length > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if batch.num_rows > start:
        yield batch.slice(start)


def annotate(
    docs: DataFrame,
    fields: list[T.StructField],
    make: Callable[[], Callable[[list[str | None]], list]],
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Adds columns computed from whole texts, one output row per input row.

    ``make`` runs once per task and returns the function from a list of texts to
    one list per field. ``keep`` names the columns to carry along (all by
    default); a new field replaces a carried column of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)
    types = [pa_type(f.dataType) for f in fields]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or make()
            for part in slices(batch, text):
                found = compute(part.column(text).to_pylist())
                columns = [part.column(c) for c in kept]
                columns += [pa.array(v, t) for v, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def pa_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a new
    temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _own_folder()


@lru_cache(1)
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="steps-")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a step to the shared folder and reads it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/text-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_training_folds(doc_id: Column) -> Column:
    """Whether a document may be learnt from: four of five folds of its id's checksum."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def broadcast_if_at_most(df: DataFrame, rows: int) -> DataFrame:
    """Marks a stored table for broadcast when its row count is within a bound.

    Beyond the bound the join shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= rows else df


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple]:
    """At most ``per_class`` texts of each label: a list of (text, label).

    ``labels`` has doc_id and ``label``. The pick follows the ids' hashes, so it is the same on
    every run; only ids and labels are sorted for it, and only the picked texts are read.
    """
    labels = labels.select("doc_id", label).dropna()
    classes = sorted(r[0] for r in labels.select(label).distinct().collect())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picks = [labels.filter(F.col(label) == c).orderBy(*order).limit(per_class) for c in classes]
    if not picks:
        return []
    picked = F.broadcast(reduce(DataFrame.union, picks).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")
    rows = texts.select("doc_id", "text", label).limit(per_class * len(classes)).collect()
    return [(r[1], r[2]) for r in sorted(rows)]


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, so that no name clashes with those an operator adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from packed rows."""
    own = ("doc_id", "text")
    return rows.select(*[c if c in own else F.col(f"others.`{c}`").alias(c) for c in docs.columns])
