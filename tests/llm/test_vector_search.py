from __future__ import annotations

import numpy as np

from deskline.llm.vector_search import nearest_vectors


def exact(ids, vectors, asked, k=10):
    out = {}
    for q in asked:
        apart = np.sqrt(((vectors - vectors[ids.index(q)]) ** 2).sum(1))
        order = sorted((d, i) for d, i in zip(apart, ids) if i != q)[:k]
        out[q] = order
    return out


def test_finds_nine_in_ten_of_the_nearest(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = {r.vec_id: r.embedding for r in table.collect() if r.embedding is not None and any(r.embedding)}
    ids, vectors = list(rows), np.array(list(rows.values()), np.float64)
    truth = exact(ids, vectors, [i for i in ids if i % 100 == 0])
    found = nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()
    hits = sum(r.vec_id in {i for _, i in truth[r.query_id]} for r in found)
    assert hits >= 0.9 * sum(map(len, truth.values()))
    assert len(found) == sum(map(len, truth.values()))
    place = {i: n for n, i in enumerate(ids)}
    for r in found:
        assert abs(r.score - np.linalg.norm(vectors[place[r.query_id]] - vectors[place[r.vec_id]])) < 1e-9


def test_unusable_vectors_ties_and_small_tables(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [0.0, 0.0]), (1, [1.0, 1.0]), (4, None), (5, [nan, 1.0]), (6, [1.0, None]),
            (None, [1.0, 0.0]), (7, [float("inf"), 1.0]), (8, [1.0, 0.0]), (8, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as rank", "2 as score")
    found = nearest_vectors(table, table.where("vec_id in (0, 2, 4)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 8, 0.0), (0, 2, 1, 1.0), (0, 3, 3, 1.0)]
    assert nearest_vectors(table.where("false"), table).count() == 0
    assert nearest_vectors(table, table.where("false")).count() == 0


def test_many_copies_of_one_vector(spark):
    """More equal vectors than the answer has places: the smallest ids win."""
    table = spark.range(3000).selectExpr("id as vec_id", "array(1.0D, if(id < 2500, 0.0D, id * 1.0D)) as embedding")
    found = nearest_vectors(table, table.where("vec_id = 100")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(10))
