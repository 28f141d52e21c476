from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from deskline.llm.quality_rules import CORE_SHARE, LEAST_SPREAD, VECTOR, apply_quality_rules, smallest_determinants


def counts_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_equal_a_plain_reading(stored_docs, strange_docs, no_docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for docs in (stored_docs, strange_docs):
        rows = apply_quality_rules(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert tuple(r[n] for n in names) == counts_of(r.text), r.text[:80]
            assert not (r.kept and r.base_failed)
    assert apply_quality_rules(no_docs).count() == 0


def test_outliers_of_a_source_go_and_its_usual_texts_stay(spark):
    """One source writes prose, another tables full of signs; each is measured against itself."""
    words = F.transform(F.sequence(F.lit(1), 60 + F.col("id") % 90), lambda i: F.conv(F.substring(
        F.md5(F.concat_ws("-", "id", i)), 1, 9), 16, 36))
    prose = spark.range(2000).select(F.col("id").alias("doc_id"), F.lower(F.array_join(words, " ")).alias("text"),
                                     F.lit("en").alias("lang"), F.lit("prose").alias("source"))
    signs = prose.select((F.col("doc_id") + 10_000).alias("doc_id"), F.regexp_replace("text", " ", " # ").alias("text"),
                         "lang", F.when(F.col("doc_id") < 20, "prose").otherwise("tables").alias("source"))
    judged = apply_quality_rules(prose.union(signs)).cache()
    assert judged.where("source = 'prose' and doc_id >= 10000 and kept").isEmpty()
    assert judged.where("not kept and not (source = 'prose' and doc_id >= 10000)").count() <= 4
    judged.unpersist()


def test_junk_in_rare_languages_goes_and_their_usual_texts_stay(spark):
    """Languages of ten documents each are judged together: 300 documents by their own kind, 30 by all documents."""
    words = F.transform(F.sequence(F.lit(1), 60 + F.col("id") % 90), lambda i: F.conv(F.substring(
        F.md5(F.concat_ws("-", "id", i)), 1, 9), 16, 36))
    for rare in (300, 30):
        lang = F.when(F.col("id") < rare, F.concat(F.lit("rare"), F.floor(F.col("id") / 10))).otherwise("en")
        prose = spark.range(1000).select(F.col("id").alias("doc_id"), F.lower(F.array_join(words, " ")).alias("text"),
                                         lang.alias("lang"), F.lit("web").alias("source"))
        junk = prose.where("doc_id < 3").select((F.col("doc_id") + 10_000).alias("doc_id"), F.regexp_replace(
            "text", " ", " # ").alias("text"), F.lit("odd tag").alias("lang"), "source")
        refused = {r.doc_id for r in apply_quality_rules(prose.union(junk)).where("not kept").collect()}
        assert {10_000, 10_001, 10_002} <= refused and len(refused) <= 5


def smallest_by_trial(points: np.ndarray) -> float:
    """Smallest logarithm of a core's determinant, from 200 random starts of five points."""
    rng, found = np.random.default_rng(5), []
    keep = int(np.ceil(CORE_SHARE * len(points)))
    for _ in range(200):
        core = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(30):
            covariance = np.cov(core.T, bias=True) + LEAST_SPREAD ** 2 * np.eye(4)
            away = points - core.mean(axis=0)
            core = points[np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away))[:keep]]
        found.append(np.linalg.slogdet(np.cov(core.T, bias=True) + LEAST_SPREAD ** 2 * np.eye(4))[1])
    return min(found)


def test_determinants_are_as_small_as_by_many_random_starts(spark):
    """Groups of correlated points, a fifth of them in a heap of their own, and one group that is a single point."""
    rng = np.random.default_rng(3)
    groups = {}
    for name in "abc":
        points = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))
        points[:60] = rng.normal(size=(60, 4)) * 0.3 + rng.normal(size=4) * 6
        groups[name] = points
    groups["one"] = np.ones((60, 4))
    rows = [(name, *map(float, point)) for name, points in groups.items() for point in points]
    found = smallest_determinants(spark.createDataFrame(rows, ["__pool", *VECTOR])).collect()
    assert {r["__pool"] for r in found} == set(groups)
    for r in found:
        assert abs(r["__size"] - smallest_by_trial(groups[r["__pool"]])) < 0.1, r["__pool"]


def test_runs_without_python(stored_docs):
    plan = apply_quality_rules(stored_docs).where("kept")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
