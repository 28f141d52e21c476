"""Small document tables with everything that a crawl may hold."""

from __future__ import annotations

import pytest

# Made-up texts: the words mean nothing, some characters are deliberately unusual.
STRANGE_TEXTS = [
    None, "", " ", "\n\n\t", "one", "Üben ÄÖ ß", "a" * 30_000, "same line\n" * 400, "#*$%&|<>" * 50, "  x",
    "emoji 👩‍👩‍👧 and 日本語 text, 12345 67", "null\x00byte here", "don't we'll I'm THEY'RE", "word " * 20_000,
]


@pytest.fixture(scope="session")
def strange_docs(spark):
    """Null ids, languages and sources, repeated rows, one id with two texts, and clashing column names."""
    rows = [(i, text, "en" if i % 2 else None, "web" if i % 3 else None, "x", 1.0) for i, text in enumerate(STRANGE_TEXTS)]
    rows += [rows[4], rows[10], (None, "no id on this row", None, None, None, None), (4, "another text", "en", "web", "x", 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string, score double")


@pytest.fixture(scope="session")
def no_docs(strange_docs):
    return strange_docs.where("false")


@pytest.fixture(scope="session")
def stored_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
