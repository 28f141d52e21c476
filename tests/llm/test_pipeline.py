from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_bears_strange_and_empty_tables(spark, data_root, strange_docs, no_docs, scratch):
    for name, docs in (("strange", strange_docs), ("empty", no_docs)):
        columns = docs.columns
        for step, stage in corpus_pipeline.STAGES:
            stage(spark, docs, f"{data_root}/sf0.001").write.parquet(f"{scratch}/{name}/{step}")
            docs = spark.read.parquet(f"{scratch}/{name}/{step}")
            assert step == "tokens" or docs.columns == columns


def test_clean_documents_reach_the_classifier_and_one_copy_of_each_stays(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    clean = docs.join(labels.where("quality = 1"), "doc_id", "left_semi")
    by_rules = corpus_pipeline.drop_by_rules(spark, docs, "")
    assert clean.join(by_rules, "doc_id", "left_anti").count() <= 0.02 * clean.count()
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.count() == kept.select("doc_id").distinct().count() < docs.count()
    assert kept.where("length(text) > 200").count() == kept.where("length(text) > 200").select("text").distinct().count()


def test_one_changed_word_in_fifty_makes_a_copy(spark):
    # Made-up words.  The texts share 41 of 51 five-word shingles (0.804), but 43 of 51 four-word ones (0.843).
    words = [f"word{i}" for i in range(50)]
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [0]


def test_copies_are_known_by_their_text_where_ids_are_shared_or_missing(spark):
    # Made-up texts without a word in common.
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (None, a), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, a), (2, b), (None, c)], key=repr)


def test_columns_named_like_a_stage_result_keep_their_values(spark, data_root):
    names = ["n_words", "kept", "distance", "score", "size", "target", "source_size", "repeats", "time", "node", "component_id"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names])
    for step, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, f"{data_root}/sf0.001").collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names), step
