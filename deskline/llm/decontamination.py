"""Find and cut passages of test items in training texts, with an FM-index per shard of text.

A task gathers its texts into shards of about a million words and indexes each
(:mod:`deskline.llm.fm_index`).  Every run of ``window`` words of a test item is
then searched backwards, located, and merged into spans of the texts.  Words
that no test item holds can't be part of a passage, so a row of them is indexed
as one mark that no phrase crosses.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.fm_index import MOST_WORDS, FMIndex
from deskline.llm.words import alphanumeric_words
from deskline.session import ship_package

# Test items are sent to the workers in blocks of about so many bytes, each searched in a pass of its own.
BLOCK_BYTES = 32_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])


@dataclass
class PassageSet:
    """Distinct phrases of coded words, zeros in front of short ones, and the items that hold each."""

    codes: dict[bytes, int]
    phrases: np.ndarray
    first_item: np.ndarray   # where each phrase's items start in ``items``; one more entry ends the last
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> PassageSet:
        codes, phrases = {}, {}
        for name, text in items:
            words = [codes.setdefault(w, len(codes) + 1) for piece in alphanumeric_words((text or "").encode()) for w in piece]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                phrase = words[start:start + window]
                phrases.setdefault((0,) * (window - len(phrase)) + tuple(phrase), set()).add(name)
        held = [sorted(names) for names in phrases.values()]
        return cls(codes, np.array(list(phrases), np.int64).reshape(-1, window), np.cumsum([0, *map(len, held)]),
                   np.array([name for names in held for name in names], object))


def _shards(texts: list[bytes | None], phrases: PassageSet, n_words: np.ndarray) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Lists of (text, first word, codes) of under MOST_WORDS words each; counts words on the way.

    Long texts are cut into pieces that overlap by as much as a phrase can.
    """
    overlap = phrases.phrases.shape[1] - 1
    shard, room = [], MOST_WORDS
    for row, text in enumerate(texts):
        held = np.empty(0, np.int64)
        for words in alphanumeric_words(text or b"", MOST_WORDS):
            new = np.fromiter(map(phrases.codes.get, words, repeat(0)), np.int64, len(words))
            piece = np.concatenate([held, new])
            if len(piece) + 1 > room:
                yield shard
                shard, room = [], MOST_WORDS
            shard.append((row, n_words[row] - len(held), piece))
            room -= len(piece) + 1
            n_words[row] += len(new)
            held = piece[len(piece) - min(overlap, len(piece)):]
    yield shard


def _search_shard(shard: list[tuple[int, int, np.ndarray]], phrases: PassageSet) -> tuple[np.ndarray, ...]:
    """(text, first word, word after the last, phrase) of every place where a phrase stands."""
    end = np.zeros(1, np.int64)
    codes = np.concatenate([part for _, _, piece in shard for part in (piece, end)])
    rows = np.repeat([row for row, _, _ in shard], [len(piece) + 1 for _, _, piece in shard])
    words = np.concatenate([np.arange(first, first + len(piece) + 1) for _, first, piece in shard])
    marks = codes == 0
    kept = np.flatnonzero(~marks | ~np.r_[False, marks[:-1]])
    index = FMIndex(codes[kept] if marks[kept[-1]] else np.append(codes[kept], 0), len(phrases.codes))
    first, last = index.search(phrases.phrases)
    phrase = np.repeat(np.arange(len(first)), last - first)
    places = np.arange(len(phrase)) + np.repeat(first - (np.cumsum(last - first) - (last - first)), last - first)
    at = kept[index.locate(places)]
    length = (phrases.phrases > 0).sum(axis=1)[phrase]
    return rows[at], words[at], words[at] + length, phrase


def merge_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order of row and start, with those that meet or overlap made one."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    far = int(ends.max(initial=0)) + 1
    reach = np.maximum.accumulate(rows * far + ends)
    new = np.ones(len(rows), bool)
    new[1:] = rows[1:] * far + starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return rows[first], starts[first], reach[np.r_[first[1:], len(rows)][:len(first)] - 1] - rows[first] * far


def search_texts(texts: list[bytes | None], phrases: PassageSet) -> pa.Array:
    """Word count, merged spans and items found, for each text."""
    n_words = np.zeros(len(texts), np.int64)
    found = [_search_shard(shard, phrases) for shard in _shards(texts, phrases, n_words) if shard and phrases.codes]
    rows, starts, ends, phrase = (np.concatenate(part) for part in zip(*found)) if found else np.zeros((4, 0), np.int64)
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for row, start, end in zip(*(a.tolist() for a in merge_spans(rows, starts, ends))):
        spans[row].append({"start": start, "end": end})
    for row, which in np.unique(np.c_[rows, phrase], axis=0).tolist():
        items[row].update(phrases.items[phrases.first_item[which]:phrases.first_item[which + 1]])
    return pa.array([{"n_words": n, "spans": s, "items": sorted(i)} for n, s, i in zip(n_words.tolist(), spans, items)], _FOUND_TYPE)


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", found: str = "found",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``found`` to every row of ``docs``: n_words, spans and items.

    ``items`` has item_id and text.  Every run of ``window`` words of an item is
    a passage; an item with fewer words, but not none, is one as a whole.
    ``spans`` are the words, from 0 and without the end, that passages cover in
    the text; spans that meet are merged.  ``items`` are the ids, as sorted
    strings, of the items with a passage in the text.  Null texts have no words,
    items without an id are left out, and repeated items count once.  A column
    already named ``found`` is replaced.

    Items of over ``block_bytes`` in all are dealt to blocks that are searched
    in passes of their own, so that no worker holds more than one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), F.col("text").alias("item"))
    size = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    searches = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "item"), F.lit(blocks)) == block).collect()
        searches.append(_search_column(spark.sparkContext.broadcast(PassageSet.of(rows, window)))(F.col(text).cast("binary")))
    docs = docs.withColumn(found, searches[0])
    if blocks == 1:
        return docs
    # Equal texts have equal passages, so what later blocks find is joined by the text's hash and length.
    key = F.struct(F.xxhash64(text), F.crc32(F.col(text).cast("binary")), F.length(text))
    more = reduce(DataFrame.union, [docs.select(key.alias("__key"), search.alias("__more")) for search in searches[1:]])
    more = more.where(F.size("__more.items") > 0).groupBy("__key").agg(F.collect_set("__more").alias("__more"))
    joined = docs.withColumn("__key", key).join(more, "__key", "left")
    return joined.withColumn(found, F.arrow_udf(_merge_found, FOUND)(found, "__more")).drop("__key", "__more")


def _search_column(phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return search_texts(texts.to_pylist(), phrases.value)

    return search


def _merge_found(first: pa.Array, more: pa.Array) -> pa.Array:
    """One result from those of several blocks."""
    merged = []
    for result, others in zip(first.to_pylist(), more.to_pylist()):
        both = [result, *(others or [])]
        starts, ends = (np.array([s[end] for r in both for s in r["spans"]], np.int64) for end in ("start", "end"))
        _, starts, ends = merge_spans(np.zeros(len(starts), np.int64), starts, ends)
        spans = [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())]
        merged.append({"n_words": result["n_words"], "spans": spans, "items": sorted({i for r in both for i in r["items"]})})
    return pa.array(merged, _FOUND_TYPE)


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, done = [], 0
    for span in spans:
        kept.append(text[done:places[span["start"]][0]])
        done = places[span["end"] - 1][1]
    return "".join([*kept, text[done:]])


def cut_test_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with every passage of ``items`` cut out of the texts; all rows stay, also those left empty."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    found = find_test_passages(docs, items, window, text, found="__found")
    return found.withColumn(text, cut(text, "__found.spans")).drop("__found")
