from __future__ import annotations

import random
import re

import numpy as np
import pytest

from deskline.llm.decontamination import PassageSet, cut_test_passages, find_test_passages, search_texts
from deskline.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def search_plainly(text, items, window):
    """(word count, covered words, item ids) by comparing every place with every passage."""
    words, hit, names = words_of(text), set(), set()
    places = {n: {} for n in range(1, window + 1)}
    for n, found in places.items():
        for at in range(len(words) - n + 1):
            found.setdefault(tuple(words[at:at + n]), []).append(at)
    for name, item in items:
        item_words = words_of(item)
        size = min(window, len(item_words))
        for start in range(len(item_words) - size + 1 if size else 0):
            for at in places[size].get(tuple(item_words[start:start + size]), []) if name is not None else []:
                hit.update(range(at, at + size))
                names.add(str(name))
    return len(words), sorted(hit), sorted(names)


def flat(found):
    return found["n_words"], [w for s in found["spans"] for w in range(s["start"], s["end"])], list(found["items"])


def test_index_finds_every_place_of_every_phrase():
    draw = np.random.default_rng(1)
    for _ in range(100):
        most = int(draw.integers(1, 6))
        codes = np.append(np.tile(draw.integers(0, most + 1, 40), draw.integers(1, 8)), 0)
        lengths = draw.integers(1, 6, 30)
        phrases = np.array([[0] * (5 - n) + draw.integers(1, most + 1, n).tolist() for n in lengths])
        index = FMIndex(codes, most)
        for phrase, first, end in zip(phrases, *index.search(phrases)):
            wanted = phrase[phrase > 0].tolist()
            places = [i for i in range(len(codes)) if codes[i:i + len(wanted)].tolist() == wanted]
            assert sorted(index.locate(np.arange(first, end)).tolist()) == places


@pytest.mark.parametrize("window", [3, 10])
def test_equals_a_plain_search(spark, data_root, strange_docs, no_docs, window):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text")
    # Made-up items: short ones, one without words, one without an id, a repeated one.
    extra = [(900, "one"), (901, "..."), (902, None), (None, "another text"), (903, "another TEXT"), (903, "another TEXT"),
             (904, "same line same line same line same line same line same line")]
    items = items.union(spark.createDataFrame(extra, "item_id long, text string"))
    plain_items = [tuple(r) for r in items.collect()]
    for docs in (stored, strange_docs, no_docs):
        rows = find_test_passages(docs, items, window).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert flat(r.found) == search_plainly(r.text, plain_items, window)
    assert all(r.found["items"] == [] for r in find_test_passages(strange_docs, items.where("false")).collect())


def test_blocks_of_items_give_the_same(spark, strange_docs):
    # Made-up items.
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["same line same", "line same line", "one", "text 12345 67", "word word"])],
                                  "item_id long, text string")
    whole, blocks = (sorted(map(str, find_test_passages(strange_docs, items, 2, block_bytes=size).collect())) for size in (10**6, 10))
    assert whole == blocks


def test_passage_across_the_pieces_of_a_long_text(monkeypatch):
    monkeypatch.setattr("deskline.llm.decontamination.MOST_WORDS", 60)
    draw = random.Random(2)
    text = " ".join(draw.choices("abcd", k=3000))
    items = [(str(i), " ".join(draw.choices("abcd", k=8))) for i in range(40)] + [("long", text[1000:1100])]
    found = search_texts([text.encode(), None, b"a b"], PassageSet.of(items, 6)).to_pylist()
    assert flat(found[0]) == search_plainly(text, items, 6) and found[1]["n_words"] == 0


def test_passages_are_cut_out(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "Keep this. One two THREE four! And this."), (2, None), (3, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four"), (2, "one, two three")], "item_id long, text string")
    assert [r.text for r in cut_test_passages(docs, items, 3).orderBy("doc_id").collect()] == ["Keep this. ! And this.", None, ""]
