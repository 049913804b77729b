"""From raw documents to token ids for training, in stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns what it keeps. ``run`` stores every stage's result in the shared folder,
so a lost executor repeats no earlier stage. The tokenizer file is read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletrec.llm import (
    bpe_transducer,
    decontamination,
    near_copies,
    personal_data,
    toxicity,
)
from palletrec.llm.catalog import table, tokenizer_file
from palletrec.llm.shared import broadcast_if_at_most, packed, stored, unpacked

#: Rejected ids that are broadcast at most; more are shuffled with the documents.
BROADCAST_ROWS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are likelier harmless than toxic.

    Null and empty texts stay, repeated rows stay or go together, and an empty table stays empty.
    """
    scored = toxicity.score_toxicity(packed(docs), table(spark, sf_dir, "labels"))
    return unpacked(scored.filter("toxicity < 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of near copies, once.

    Rows that share a doc_id stay or go together; of those with equal texts one stays. Equal texts
    without a doc_id are one group, as are null texts without one. An empty table stays empty.
    """
    links = near_copies.link_near_copies(docs, n=5, percent=80)
    copies = links.groupBy("doc_id").agg(F.min("component_id").alias("first"))
    copies = stored(copies.filter("first < doc_id").select("doc_id"), "copies")
    kept = packed(docs).join(broadcast_if_at_most(copies, BROADCAST_ROWS), "doc_id", "left_anti")
    # only texts whose doc_id repeats can be there twice; the others need no shuffle
    repeated = docs.groupBy(F.col("doc_id").alias("repeated")).count().filter("count > 1")
    repeated = broadcast_if_at_most(stored(repeated.select("repeated"), "repeated"), BROADCAST_ROWS)
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    once = kept.join(repeated, same, "left_semi").withColumn("digest", F.sha2("text", 256))
    once = once.dropDuplicates(["doc_id", "digest"]).drop("digest")
    return unpacked(kept.join(repeated, same, "left_anti").union(once), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without a passage of the benchmark.

    Null and empty texts have none. Repeated rows stay or go together.
    """
    marked = decontamination.mark_contamination(packed(docs), table(spark, sf_dir, "benchmark"))
    return unpacked(marked.filter(~F.col("contaminated")), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kind in brackets.

    All rows stay; null texts stay null.
    """
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to.

    All rows stay; a null or empty text has no tokens.
    """
    kept = [c for c in docs.columns if c != "text"]
    return bpe_transducer.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), kept)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
