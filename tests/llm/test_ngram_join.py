from __future__ import annotations

import random
import re

import numpy as np

from deskline.llm import similar_sets
from deskline.llm.components import connected_components
from deskline.llm.ngram_join import join_similar_texts


def shingle_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def compare_all_pairs(rows):
    """(doc_id, set size, component) by comparing every text with every other."""
    sets, root = [shingle_set(r[1]) for r in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if rows[i][0] is not None and rows[j][0] is not None and a and b \
                    and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                root[top(i)] = top(j)
    members = {}
    for i, r in enumerate(rows):
        members.setdefault(top(i), []).append(r[0])
    return sorted(((r[0], len(sets[i]), min(members[top(i)], key=lambda x: (x is None, x))) for i, r in enumerate(rows)), key=repr)


def check(docs, **settings):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, join_similar_texts(docs, **settings).collect()), key=repr) == compare_all_pairs(rows)


def test_equals_all_pairs_on_stored_and_strange_texts(spark, data_root, stored_docs, strange_docs, no_docs):
    check(stored_docs)
    check(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    check(strange_docs)
    assert join_similar_texts(no_docs).count() == 0


def test_chains_copies_and_borderline_pairs_in_small_blocks(spark):
    """Families whose members differ from the next by a few words, so that links run in chains."""
    draw, texts = random.Random(11), []
    for family in range(6):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(5, 120))]
        for _ in range(12):
            if draw.random() < 0.7:
                words = list(words)
                words[draw.randrange(len(words))] = f"w{draw.randint(0, 300)}"
            texts.append(" ".join(words))
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs)
    check(docs, largest_block=10)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_distant_copies_are_settled_together(monkeypatch):
    """In a family of copies that mostly differ too much to link, the number of comparisons grows with its members, not their square."""
    draw = np.random.default_rng(5)
    base = np.arange(200)
    sets = []
    for i in range(300):
        kept = draw.permutation(base)[:draw.integers(160, 200)]
        sets.append(np.sort(np.r_[kept, 1000 * (i + 1) + np.arange(200 - len(kept))]))
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(a, sets[j]))
            if 100 * shared >= 85 * (400 - shared):
                expected = [expected[j] if e == expected[i] else e for e in expected]
    calls, enough = [], similar_sets.enough
    monkeypatch.setattr(similar_sets, "enough", lambda *args: calls.append(1) or enough(*args))
    found = list(range(len(sets)))
    for a, b in similar_sets.linking_pairs(sets, 85):
        found = [found[b] if f == found[a] else f for f in found]
    assert [found.index(f) for f in found] == [expected.index(e) for e in expected]
    assert len(set(found)) > 100 and len(calls) < 10 * len(sets)
