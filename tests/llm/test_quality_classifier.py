from __future__ import annotations

from pyspark.sql import functions as F

from deskline.llm.quality_classifier import fit_quality_model, score_quality
from deskline.llm.tables import id_remainder


def test_held_out_texts_are_judged_right(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    held = id_remainder("doc_id", 5) == 0
    model = fit_quality_model(docs, labels.where(~held))
    scored = score_quality(docs.join(labels.where(held).select("doc_id", "quality"), "doc_id"), model)
    rates = {r.quality: r.right for r in scored.groupBy("quality").agg(
        F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int")).alias("right")).collect()}
    print(rates)
    assert rates[1] >= 0.97 and rates[0] >= 0.7


def test_strange_rows_missing_labels_and_reruns(spark, strange_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (5, 1), (5, 0), (8, 0), (None, 1), (99, 1), (7, None)], "doc_id long, quality int")
    model = fit_quality_model(strange_docs, labels)
    scores = [r.score for r in score_quality(strange_docs, model).collect()]
    assert len(scores) == strange_docs.count() and all(0 <= s <= 1 for s in scores)
    assert fit_quality_model(strange_docs, labels).pull.tolist() == model.pull.tolist()
    nothing = fit_quality_model(no_docs, labels)
    assert {r.score for r in score_quality(strange_docs, nothing).collect()} == {0.5}
    assert score_quality(no_docs, model).count() == 0
