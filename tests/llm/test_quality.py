"""Quality by nearest neighbours: held-out accuracy, odd texts and missing labels."""

from pyspark.sql import functions as F

from palletrec.llm.quality import score_quality
from palletrec.llm.shared import in_training_folds


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = score_quality(docs.join(labels.select("doc_id"), "doc_id"), labels, ["doc_id"])
    scored = scored.filter(~in_training_folds(F.col("doc_id"))).toDF("doc_id", "score")
    rows = scored.join(labels.withColumnRenamed("quality", "label"), "doc_id")
    right = (F.col("score") >= 0.3) == (F.col("label") == 1)
    for label in (0, 1):
        share = rows.filter(F.col("label") == label).agg(F.avg(right.cast("int"))).first()[0]
        assert share > 0.97, label


def test_odd_texts_and_labels(spark):
    menu, prose = "Home | News | Shop | ", "It was a long and quiet day in the old town. "
    texts = [(i, (menu if i % 2 else prose) * (1 + i % 5), "x") for i in range(60)]
    texts += [(100, None, "x"), (101, "", "x"), (102, menu * 20_000, "x"), (None, prose, None), (None, prose, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, Quality string")
    labels = spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(60)] + [(1, None), (2, 7)], "doc_id long, quality int")
    scored = score_quality(docs, labels)
    assert scored.columns == ["doc_id", "text", "quality"]
    found = [(r.doc_id, r.text, r.quality) for r in scored.collect()]
    assert len(found) == len(texts) and all(0 <= q <= 1 for *_, q in found)
    assert all((q < 0.3) == text.startswith("Home") for _, text, q in found if text)
    none = score_quality(docs, labels.limit(0))
    assert {r.quality for r in none.collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
