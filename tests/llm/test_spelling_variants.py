from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from deskline.llm import spelling_variants
from deskline.llm.spelling_variants import count_spellings, group_variants, letter_runs, near_words


def count_plainly(rows, shortest, least, one_in):
    counts = Counter()
    for name, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if name is None else name}:{run}".encode())
            if one_in and h % one_in == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}


def group_plainly(counts):
    """Near words by one missing letter on either side or one gap on both, then forms and roots one by one."""
    gaps = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            gaps[word[:i] + "\0" + word[i + 1:]].add(word)
    near = {w: set() for w in counts}
    for word in counts:
        for i in range(len(word)):
            near[word] |= gaps[word[:i] + "\0" + word[i + 1:]] - {word}
            shorter = word[:i] + word[i + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_equals_plain_comparison(spark, data_root, strange_docs, no_docs):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for docs, shortest, least, one_in in ((stored, 6, 5, 199), (stored, 6, 5, None), (strange_docs, 1, 1, 3), (no_docs, 6, 5, 199)):
        counts = count_plainly([(r.doc_id, r.text) for r in docs.collect()], shortest, least, one_in)
        words = count_spellings(docs, shortest, least, one_in)
        assert {r.word: r.n for r in words.collect()} == counts
        assert sorted(map(tuple, group_variants(words).collect())) == group_plainly(counts)


def test_chains_of_forms_and_ties(spark):
    """Made-up words over few letters: most have several neighbours, and many of these are equally frequent."""
    draw = random.Random(6)
    counts = {"".join(draw.choices("abé", k=draw.randint(2, 7))): 5 ** draw.randint(0, 9) for _ in range(500)}
    chain = {"x" * length: 6 ** length for length in range(1, 20)}
    long = {"".join(draw.choices("ab", k=3)).join(["ab" * 15, "c" * draw.randint(28, 34)]): 5 ** draw.randint(0, 9) for _ in range(60)}
    counts |= chain | long
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, group_variants(words).collect())) == group_plainly(counts)
    assert near_words(words).count() == near_words(words).distinct().count()


def test_pieces_of_a_long_text_hold_whole_words(monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE_LETTERS", 7)
    text = "Some words, ÀÉÿ and averyveryverylongone. " * 5
    pieces = list(letter_runs(text))
    assert len(pieces) > 5 and sum(pieces, []) == [w.replace("Some", "some") for w in re.findall(r"\w+", text)]
