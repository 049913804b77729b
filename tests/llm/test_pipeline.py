"""The corpus pipeline from end to end, on made-up documents, and with empty tables."""

import corpus_pipeline
from palletrec.llm import personal_data
from palletrec.llm.boosted_trees import BoostedTrees
from palletrec.llm.decontamination import mark_contamination

CLASHING = ["toxicity", "n_hit", "contaminated", "_text", "_id", "_hash", "digest", "certain"]
PROSE = "the harbour was calm and {} ships waited there for the evening tide to turn again"


def write(spark, folder, docs):
    schema = "doc_id long, text string" + "".join(f", {c} string" for c in CLASHING)
    rows = [(i, t, *CLASHING) for i, t in docs]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("idiot" in t)) for i, t in docs if i is not None and i < 60 and t]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("q", "which river runs through the quiet old town of many small bridges today")] if docs else []
    spark.createDataFrame(items, "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    docs = [(i, PROSE.format(" ".join(f"w{i}x{j}" for j in range(12))) + " you idiot" * (i % 3 == 0))
            for i in range(1, 60)]
    fresh = PROSE.format("nine other tall red and very old sailing training rescue fishing")
    docs += [(100, fresh + " mail a.b@example.com"), (101, fresh + " mail a.b@example.com"),
             (102, "say which river runs through the quiet old town of many small bridges today"),
             (103, None), (103, None), (104, "")]
    write(spark, tmp_path, docs)
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {i for i in range(1, 60) if i % 3} | {100, 103, 104}
    assert "[email]" in out[100].decoded.lower() or "email" in out[100].decoded.lower()
    assert "example" not in out[100].decoded
    assert all(out[100][c] == c for c in CLASHING)


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_clashing_names_in_decontamination(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, _id string, doc string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    row = mark_contamination(docs, items).first()
    assert (row["_id"], row["doc"], row["n_hit"], row["item_ids"]) == ("x", "y", 2, ["q"])


def test_the_trees_decide_on_proposals(spark, monkeypatch):
    # made-up tokens and numbers; the second card fails the check sum
    rows = [(i, f"token={i:02d}f3a9c1e7b2d4f6a8c0 card 4111-1111-1111-1111x 4111111111111112")
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert all([s["kind"] for s in r["selected"]] == ["secret"] for r in found)
    detector = personal_data.Detector(personal_data.gather_examples(docs))
    monkeypatch.setattr(BoostedTrees, "predict", lambda self, x: 0.0 * x[:, 0])
    assert all(detector.find(text)[1] == [] for _, text in rows)
