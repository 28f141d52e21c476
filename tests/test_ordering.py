"""Global positions and bucketed ranks equal a plain sort, with a hot key and many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deskline.operators.ordering import global_position, rank_within


def test_global_position_with_hot_key(spark):
    rng = random.Random(3)
    # Made-up rows: a third share one sort value, some values are NULL.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randint(0, 400)}")) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, key string")
    got = global_position(df, [F.col("key").desc_nulls_first(), F.col("id").asc()], partitions=7)
    positions = {r["id"]: r["position"] for r in got.collect()}
    nulls = sorted((r for r in rows if r[1] is None), key=lambda r: r[0])
    keyed = sorted(sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]), key=lambda r: r[1], reverse=True)
    expected_order = nulls + keyed
    assert positions == {r[0]: i + 1 for i, r in enumerate(expected_order)}


def test_rank_within_across_buckets(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(1, 10_000_000), 3000)
    rows = [(s, "26" if i % 2 else ("27" if i % 5 else None)) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "seq bigint, yy string")
    got = {r["seq"]: r["rank"] for r in rank_within(df, ["yy"], "seq", "rank", bucket_width=50_000).collect()}
    expected = {}
    for group in {"26", "27", None}:
        members = sorted(s for s, y in rows if y == group)
        expected.update({s: i + 1 for i, s in enumerate(members)})
    assert got == expected
