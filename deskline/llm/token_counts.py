"""Token counts of a document's sections, from one encoding of the whole text.

Encoding sections one by one counts differently from encoding the document,
because tokens may cross the line between two sections.  Here each text is
encoded once; the tokens' places in the text are joined with the sections'
intervals, and a token that touches several sections counts for the one that
holds most of its bytes, the earlier one if equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.byte_bpe import SPLIT_PATTERN, default_ranks_path, read_ranks
from deskline.session import ship_package

_ENCODINGS: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoding(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the byte length of each token; made once per worker."""
    if id(ranks) not in _ENCODINGS:
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        _ENCODINGS[id(ranks)] = encoder, lengths
    return _ENCODINGS[id(ranks)]


def allot_tokens(token_lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of tokens per section; ``ends`` are the sections' ends in bytes, the first one starting at 0."""
    stops = np.cumsum(token_lengths)
    starts = stops - token_lengths
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, stops - 1, side="right")
    for token in np.flatnonzero(first != last):
        edges = np.clip(ends[first[token]:last[token] + 1], starts[token], stops[token])
        first[token] += int(np.argmax(np.diff(edges, prepend=starts[token])))
    return np.bincount(first, minlength=len(ends))[:len(ends)]


def count_section_tokens(docs: DataFrame, sections: str = "sections", ranks_path: str | None = None) -> DataFrame:
    """Add ``section_tokens``: the tokens of each text in ``sections``, an array whose texts joined are the document.

    The counts add up to the whole document's.  A null array, or one without
    text, gives zeros; empty sections get none.  Null sections count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def count(parts) -> np.ndarray:
        parts = [] if parts is None else [p or "" for p in parts]
        if not any(parts):
            return np.zeros(len(parts), np.int64)
        encoder, lengths = _encoding(ranks.value)
        tokens = np.asarray(encoder.encode_ordinary("".join(parts)), np.int64)
        return allot_tokens(lengths[tokens], np.cumsum([len(p.encode()) for p in parts]))

    @F.pandas_udf("array<long>")
    def count_all(texts: pd.Series) -> pd.Series:
        return pd.Series([count(t) for t in texts], dtype=object)

    return docs.withColumn("section_tokens", count_all(F.col(sections)))
