from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskline.llm.mixing import mix_sources
from deskline.llm.tables import count_words


def fair_targets(sizes, most=3):
    """Share by weight, and share again what full sources cannot use."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free = {}, set(names)
    while free:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: most * sizes[s] for s in full}
        free -= full
    return targets


def check(docs, slack=0.02):
    sized = docs.withColumn("size", count_words(F.col("text")))
    rows = mix_sources(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r.repeats <= 3 for r in rows)
    sizes, taken, longest = {}, {}, max(r.size for r in rows)
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.repeats
    targets = fair_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest + slack * target, source
    again = mix_sources(sized.repartition(7)).collect()
    assert sorted((repr(r.doc_id), r.size, r.repeats) for r in again) == sorted((repr(r.doc_id), r.size, r.repeats) for r in rows)


def test_sources_reach_their_targets(spark, data_root, stored_docs):
    check(stored_docs)
    check(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_strange_rows_and_a_tiny_source(spark, strange_docs, no_docs):
    check(strange_docs)
    small = spark.range(900).selectExpr("id as doc_id", "repeat('w ', 20) as text", "if(id < 9, 'a', if(id < 600, 'b', null)) as source")
    check(small)
    assert mix_sources(no_docs.withColumn("size", F.lit(0))).count() == 0
