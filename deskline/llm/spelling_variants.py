r"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Letters are hashed to a few symbols (their code points modulo a small number), so that a word has a reduced form over a
small alphabet.  One edit of a word is one edit of its reduced form, or none.
So every word's reduced form is joined with the full one-edit neighbourhood of
the others' (over a small alphabet it has only some dozens of members), and
what meets is compared letter by letter.

Neighbourhoods grow with the square of a word's length.  Very long words, which
are no spellings of anything but may occur, are joined by their first or last
half of LONG_WORD letters instead: one edit leaves one of them as it was.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import ensure_checkpoint_dir, ship_package

SYMBOLS = 8                   # of the reduced alphabet
LONG_WORD = 64                # from here on a neighbourhood would take too much room
PIECE_LETTERS = 1_000_000
KEPT_WORDS = 500_000          # words that a task counts before it sends them on
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def letter_runs(text: str) -> Iterator[list[str]]:
    """Maximal runs of Latin letters, A-Z in lower case, as lists that each cover a piece of the text."""
    start = 0
    while start < len(text):
        end = start + PIECE_LETTERS
        while end < len(text) and _RUN.match(text, end):
            end = _RUN.match(text, end).end()
        yield _RUN.findall(text[start:end].translate(_FOLD) if not text.isascii() else text[start:end].lower())
        start = end


def misspell(name: str, runs: list[str], one_in: int) -> list[str]:
    """The runs of document ``name``, one in ``one_in`` of them with a letter left out.

    Which ones, and which letter, follows from the crc32 of name and run.
    """
    start, wrong = zlib.crc32(f"{name}:".encode()), {}
    for run in set(runs):
        h = zlib.crc32(run.encode(), start)
        if h % one_in == 0:
            wrong[run] = run[:h % len(run)] + run[h % len(run) + 1:]
    return [wrong.get(run, run) for run in runs] if wrong else runs


def count_spellings(docs: DataFrame, shortest: int = 6, least: int = 5, one_in: int | None = None) -> DataFrame:
    """(word, n) of words of ``shortest`` letters or more that occur ``least`` times or more in ``docs`` (doc_id, text).

    Null texts have no words; repeated rows count each time.  With ``one_in``,
    every so manieth run of letters loses one before it is counted
    (:func:`misspell`), which gives a corpus with known errors; a null id counts
    as an empty name.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                for runs in letter_runs(text.as_py()):
                    counts.update(runs if one_in is None else misspell(name.as_py(), runs, one_in))
                if len(counts) > KEPT_WORDS:
                    yield send(counts)
        yield send(counts)

    def send(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= shortest]
        batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def reduce_word(word: str) -> bytes:
    return bytes(ord(c) % SYMBOLS for c in word)


def one_edit_forms(reduced: bytes) -> set[bytes]:
    """``reduced`` and everything that one inserted, deleted or replaced symbol makes of it."""
    symbols = [bytes([s]) for s in range(SYMBOLS)]
    forms = {reduced}
    for i in range(len(reduced) + 1):
        before, after = reduced[:i], reduced[i:]
        forms.update([before + s + after for s in symbols])
        if after:
            forms.add(before + after[1:])
            forms.update([before + s + after[1:] for s in symbols])
    return forms


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of ``words`` (word, n) that are one edit apart; each pair stands both ways round."""
    ship_package(words.sparkSession)

    @F.arrow_udf("long")
    def own_form(found: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((xxhash.xxh3_64_intdigest(reduce_word(w)) for w in found.to_pylist()), np.uint64, len(found)).view(np.int64))

    @F.arrow_udf("array<long>")
    def neighbourhood(found: pa.Array) -> pa.Array:
        hashes = [[xxhash.xxh3_64_intdigest(form) for form in one_edit_forms(reduce_word(w))] for w in found.to_pylist()]
        return pa.array([np.array(h, np.uint64).view(np.int64) for h in hashes], pa.list_(pa.int64()))

    length = F.length("word")
    short = words.where(length <= LONG_WORD)
    asking = short.select("word", F.explode(neighbourhood("word")).alias("form"))
    holding = short.select(F.col("word").alias("near"), F.col("n").alias("near_n"), own_form("word").alias("form"))
    found = asking.join(holding, "form").where(F.levenshtein("word", "near", 1) == 1).drop("form")
    # Two words of LONG_WORD letters meet above already.
    long = words.where(length >= LONG_WORD)
    halves = F.explode(F.array(*[F.struct(F.lit(i).alias("end"), end("word", F.lit(LONG_WORD // 2)).alias("half"))
                                 for i, end in enumerate((F.left, F.right))]))
    holding = long.select(F.col("word").alias("near"), F.col("n").alias("near_n"), length.alias("length"), halves.alias("form"))
    asking = long.select("word", length.alias("own"), halves.alias("form")).select(
        "word", "own", F.explode(F.array([F.col("own") + by for by in (-1, 0, 1)])).alias("length"), "form")
    more = asking.join(holding, ["length", "form"]).where(F.greatest("own", "length") > LONG_WORD)
    return found.union(more.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct())


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of ``words`` (word, n), whose words are distinct.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them, the first in code-point order of equals, if it is ``times`` as
    frequent as the word or more; else null.  ``root`` follows forms to the last.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    known = words.join(best, "word", "left").withColumn("is_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                         F.when(F.col("is_form"), F.col("form")).alias("form"), F.when(F.col("is_form"), F.col("form_n")).alias("form_n")).checkpoint()
    # Numbers grow along a chain of forms, so it ends; each round doubles the steps taken.
    steps = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.toDF("root", "next")
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
