from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from deskline.llm.language_id import ContextTrees, count_grams, fit_language_trees, predict_language
from deskline.llm.tables import id_remainder


def test_held_out_texts_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 60 and lang is not null")
    held = id_remainder("doc_id", 3) == 1
    found = predict_language(docs.where(held), fit_language_trees(docs.where(~held)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_code_length_equals_a_byte_by_byte_pass():
    learned, order = ["banana band", "bandana"], 2
    trees = ContextTrees({"x": count_grams(learned, order), "y": count_grams(["zzz"], order)})

    def bits(text):
        seen = [{} for _ in range(order + 1)]
        for data in learned:
            data = "\n" * order + data
            for i in range(order, len(data)):
                for k in range(order + 1):
                    kinds = seen[k].setdefault(data[i - k:i], {})
                    kinds[data[i]] = kinds.get(data[i], 0) + 1
        total, text = 0.0, "\n" * order + text
        for i in range(order, len(text)):
            for k in range(order, -1, -1):
                kinds = seen[k].get(text[i - k:i])
                if kinds is None:
                    continue
                weight = sum(kinds.values()) + len(kinds)
                if text[i] in kinds:
                    total -= np.log2(kinds[text[i]] / weight)
                    break
                total -= np.log2(len(kinds) / weight)
            else:
                total += 8
        return total

    for text in ("banana", "band", "xyz", "a", "nab zan"):
        assert abs(trees.code_lengths(text)[0] - bits(text)) < 1e-3


def test_strange_rows(strange_docs, no_docs):
    trees = fit_language_trees(strange_docs)
    rows = predict_language(strange_docs, trees).collect()
    assert len(rows) == strange_docs.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1
    assert {r.lang_pred for r in predict_language(strange_docs, fit_language_trees(no_docs)).collect()} == {"und"}
    assert predict_language(no_docs, trees).count() == 0
