from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from deskline.llm.byte_bpe import encode_texts
from deskline.llm.queries import line_token_counts
from deskline.llm.token_counts import allot_tokens, count_section_tokens


def test_a_crossing_token_counts_for_the_section_that_holds_most_of_it():
    # Tokens of 3, 4 and 2 bytes; sections end at bytes 1, 5, 5 and 9.
    assert allot_tokens(np.array([3, 4, 2]), np.array([1, 5, 5, 9])).tolist() == [0, 2, 0, 1]
    assert allot_tokens(np.array([2]), np.array([1, 2])).tolist() == [1, 0]


def test_sections_add_up_to_the_document(stored_docs, strange_docs, no_docs):
    for docs in (stored_docs, strange_docs):
        cut = encode_texts(docs).withColumn("sections", F.split("text", "(?<=[aeiou\n])"))
        for r in count_section_tokens(cut).collect():
            assert sum(r.section_tokens) == r.n_tokens and len(r.section_tokens) == len(r.sections or [])
    assert count_section_tokens(no_docs.withColumn("sections", F.array("text"))).count() == 0


def test_documents_without_text_have_one_line_of_no_tokens(spark, scratch):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one\ntwo")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(map(tuple, line_token_counts(spark, scratch).collect()))
    assert rows[:2] == [(1, 0, 0), (2, 0, 0)] and [r[:2] for r in rows[2:]] == [(3, 0), (3, 1)]
