from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from deskline.llm.phrase_mining import best_phrases, mine_phrases, score_phrases


def count_plainly(rows):
    """Per language: numbers of all phrases of one to three words, and of all words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for stretch in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", stretch)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def rank_plainly(rows, least, most):
    counts, totals = count_plainly(rows)
    result = []
    for lang, found in counts.items():
        held, scored = Counter(), []
        for phrase, n in found.items():
            words = phrase.split(" ")
            if len(words) == 3 and n >= least:
                for inner in (words[:2], words[1:]):
                    held[" ".join(inner)] = max(held[" ".join(inner)], n)
        for phrase, a in found.items():
            words = phrase.split(" ")
            if len(words) > 1 and a >= least and not (held[phrase] and 100 * held[phrase] >= 50 * a):
                cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Made-up texts over few words, so that many phrases are near the limit and have equal scores."""
    draw = random.Random(4)
    words = ["a", "b", "B", "cc", "é", "日本", "d'e", "x-y", "z\x00"] + [f"w{i}" for i in range(40)]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", ", "]
    rows = [("".join(draw.choice(words[:draw.choice((9, 49))]) + draw.choice(marks) for _ in range(draw.randint(0, 80))),
             draw.choice(["en", "en", "xx", None])) for _ in range(300)]
    return spark.createDataFrame(rows, "text string, lang string").repartition(5)


def test_ranks_equal_a_plain_count(spark, data_root, mixed_docs, strange_docs, no_docs):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for docs, least, most in ((mixed_docs, 10, 2000), (mixed_docs, 3, 50), (stored, 10, 2000), (strange_docs, 10, 2000), (no_docs, 10, 10)):
        rows = [(r.text, r.lang) for r in docs.collect()]
        assert sorted(map(tuple, best_phrases(docs, most, least).collect())) == rank_plainly(rows, least, most)


@pytest.mark.parametrize("sample, most_bits", [(0.0, 1 << 28), (0.05, 1 << 28), (1.0, 64)])
def test_counts_do_not_depend_on_the_sample(mixed_docs, sample, most_bits):
    counts, totals = count_plainly([(r.text, r.lang) for r in mixed_docs.collect()])
    wanted = {(lang, p, n) for lang, found in counts.items() for p, n in found.items() if n >= 5}
    mined = [tuple(r) for r in mine_phrases(mixed_docs, 5, sample, most_bits).collect()]
    assert len(mined) == len(set(mined)) and set(mined) == wanted | {(lang, "", n) for lang, n in totals.items()}


def test_phrases_across_the_chunks_of_a_long_text(spark, monkeypatch):
    from deskline.llm import phrase_mining
    monkeypatch.setattr(phrase_mining, "CHUNK_WORDS", 40)
    monkeypatch.setattr(phrase_mining, "PIECE_BYTES", 30)
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["a", "b", "c", "d."], k=500)).encode() for _ in range(3)]
    found = Counter()
    for chunk in phrase_mining._chunks(texts):
        for size, places, _, _ in phrase_mining.walk_phrases(*chunk, "en", None, None):
            for phrases, n in phrase_mining.name_phrases(*chunk[:2], size, places):
                found.update(dict(zip(phrases, n.tolist())))
    counts, _ = count_plainly([(t.decode(), "en") for t in texts])
    assert found == counts["en"]


def test_large_numbers_are_scored_exactly(spark):
    a, left, right = 3 * 10**14 + 1, 4 * 10**14 + 7, 10**15 + 3
    mined = spark.createDataFrame([("en", "x y", a), ("en", "x", left), ("en", "y", right), ("en", "", 10**16)], "lang string, phrase string, n long")
    assert score_phrases(mined).first().score == 10**6 * a * a // (left * right)
