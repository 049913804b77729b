"""The text operators over whole tables, by folder.

Each function takes the session and the folder that holds the tables as Parquet
(documents, benchmark, labels, embeddings), applies one operator with production
settings and returns its full result. Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletrec.llm import (
    binary_search,
    bpe_transducer,
    decontamination,
    language_id,
    near_copies,
    personal_data,
    quality,
    sharding,
    source_divergence,
    toxicity,
    vector_codes,
)
from palletrec.llm import token_counts as counts
from palletrec.llm.shared import in_training_folds

#: A context window that a document should fit into.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of each certain kind, and all spans."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, ["doc_id"])

    def written(spans: F.Column) -> F.Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(kind: str) -> F.Column:
        same = F.filter("certain", lambda s: s["kind"] == kind)
        return F.size(same).cast("long").alias(f"n_{kind}")

    place = F.array(*map(F.lit, personal_data.KINDS))
    spans = F.array_sort(
        F.transform(
            F.concat("certain", "selected"),
            lambda s: F.struct(s["start"], F.array_position(place, s["kind"]), s["end"], s["kind"]),
        )
    )
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(written(F.col("certain")), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was kept from training."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    out = toxicity.score_toxicity(docs.select("doc_id", "text"), labels, ["doc_id"])
    return out.select(
        "doc_id",
        (~in_training_folds(F.col("doc_id"))).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes, among all embeddings, of every fiftieth id."""
    return binary_search.nearest_vectors(table(spark, sf_dir, "embeddings"), every=50, k=10)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, and whether it was kept from training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = (~in_training_folds(F.col("doc_id"))).alias("held_out")
    out = language_id.identify_language(docs, ["doc_id"])
    return out.select("doc_id", held_out, "lang_pred", "score")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return near_copies.link_near_copies(table(spark, sf_dir, "documents"), n=4, percent=85)


def decontamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in the benchmark, and the items they come from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    marks = decontamination.mark_contamination(docs, table(spark, sf_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return marks.select("doc_id", "n_words", "n_hit", "n_items", items, "contaminated")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, to plan training budgets and find those over the limit."""
    found = counts.count_tokens(
        table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, sf_dir, "documents")
    out = bpe_transducer.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), ["doc_id"])
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs, shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, and what they lose, by vector and by label."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors)
    lost = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms each of them favours."""
    return source_divergence.source_divergence(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, and whether it was kept from training."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    out = quality.score_quality(docs.select("doc_id", "text"), labels, ["doc_id"])
    return out.select(
        "doc_id",
        (~in_training_folds(F.col("doc_id"))).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
