from __future__ import annotations

import re

from deskline.llm.license_notices import NOTICES, PHRASES
from deskline.llm.license_scan import scan_licenses


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text):
    words, places, labels = words_of(text), [], set()
    for label, phrase in PHRASES.items():
        run = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(run)] == run]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def check(docs):
    rows = scan_licenses(docs).collect()
    result = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=repr)
    assert result == sorted(((r.doc_id, *expected(r.text)) for r in docs.collect()), key=repr)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in rows)


def test_phrases_equal_a_word_by_word_search(stored_docs, strange_docs, no_docs):
    check(stored_docs)
    check(strange_docs)
    assert scan_licenses(no_docs).count() == 0


def test_phrases_repeat_overlap_and_mix_case(spark):
    texts = ["Under the MIT License, under the mit license.", "cc-by/nc cc by nc cc by", "apache license, version 2.0",
             "under the the mit license", "x " * 9000 + "CC BY NC"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_altered_notices_are_found_and_other_legal_text_is_not(spark):
    mit, bsd = NOTICES["mit"].split(), NOTICES["bsd"].split()
    texts = {
        "mit": " ".join(["intro"] * 40 + mit[:12] + ["really"] + mit[12:]),
        "bsd": " ".join(bsd[:9] + bsd[10:]),
        "": "Permission is needed to use, copy or sell anything in this shop, and nothing here is free of charge.",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts)


def test_notices_that_differ_by_a_word_get_their_own_label_only(spark):
    docs = spark.createDataFrame([(label, f"Some words before. {notice}. And after it.") for label, notice in NOTICES.items()],
                                 "doc_id string, text string")
    found = {r.doc_id: set(r.labels.split(",")) - set(r.base_labels.split(",")) | {r.doc_id} for r in scan_licenses(docs).collect()}
    assert found == {label: {label} for label in NOTICES}


def test_every_notice_is_found_with_any_one_word_changed_or_left_out(spark):
    rows = []
    telling = {"affero", "lesser", "noncommercial", "noderivatives", "sharealike"}  # without these it is another notice
    for label, notice in NOTICES.items():
        words = words_of(notice)
        for i in range(len(words)):
            if words[i] in telling:
                continue
            rows += [(label, " ".join([*words[:i], "changed", *words[i + 1:]])), (label, " ".join(words[:i] + words[i + 1:]))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs).collect()}
    assert [text for i, (label, text) in enumerate(rows) if label not in found[i]] == []
