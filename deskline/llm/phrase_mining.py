r"""Mine frequent phrases per language by Toivonen's method, and score how well their words stick together.

A sample of the texts proposes phrases.  One pass over all texts then counts
every proposed phrase and the negative border: phrases that were not proposed
although all their parts were.  Where the border holds a frequent phrase, the
proposal was too small: it is expanded, and another pass counts what the larger
one adds, until nothing frequent is left outside.  The sample steers only the
cost, never the result.

These passes know phrases by a 64-bit hash.  Two phrases with one hash would be
counted as one, so no frequent phrase is missed; the last pass counts by their
words what seems frequent and what is left of the border, which gives exact
numbers.  Tasks get
sets of hashes as bit filters of bounded size, which may take others as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.session import ensure_checkpoint_dir, ship_package

LONGEST = 3                     # words in the longest phrase; three local word numbers fit one 64-bit key
CHUNK_WORDS = 1_000_000         # words counted together; with one more piece of text they stay under 1 << WORD_BITS
PIECE_BYTES = 1_000_000
WORD_BITS = 21
BATCH_PHRASES = 100_000         # phrases sent on at a time
FILTER_BITS = 1 << 28           # most bits of a filter (32 MB)

# A-Z are lower-cased; what ends a stretch of words becomes a full stop.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PhraseFilter:
    """A set of phrases, by two bits for each; it may take others, but misses none."""

    bits: np.ndarray  # 64-bit words, a power of two of them

    def holds(self, keys: np.ndarray) -> np.ndarray:
        last = np.uint64(64 * len(self.bits) - 1)
        both = np.ones(len(keys), np.uint64)
        for shift in (2, 34):
            at = keys >> np.uint64(shift) & last
            both &= self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))
        return both.astype(bool)


def filter_of(keys: DataFrame, size: int) -> PhraseFilter:
    """The filter of all values of ``key``, with ``size`` bits, whatever their number."""
    places = keys.select(F.explode(F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(size - 1)) for shift in (2, 34)])).alias("at"))
    words = places.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("mask")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return PhraseFilter(bits)


def _sized(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys that tell a phrase's number of words by their last two bits."""
    return keys & ~np.uint64(3) | np.uint64(size)


def _chunks(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """Texts in a row as numbered words: the words, their numbers, and how many of these the last chunk had already.

    Number 0 stands between stretches.
    """
    numbers, parts, size, seen = _Numbers({b".": 0}), [], 0, 0
    for text in texts:
        text, start = text.translate(_FOLD), 0
        while start < len(text):
            end = min((at for at in (text.find(mark, start + PIECE_BYTES) for mark in (b" ", b".")) if at >= 0), default=len(text))
            words = text[start:end].replace(b".", b" . ").split()
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size, start = size + len(words), end
            if size >= CHUNK_WORDS:
                names, codes = list(numbers), np.concatenate(parts)
                yield names, codes, seen
                numbers = _Numbers({b".": 0})
                parts = [np.array([numbers[names[code]] for code in codes[1 - LONGEST:]], np.int32)]
                size = seen = len(parts[0])
        parts.append(np.zeros(1, np.int32))
        size += 1
    yield list(numbers), np.concatenate(parts), seen


def walk_phrases(words: list[bytes], codes: np.ndarray, seen: int, lang: str, counted: PhraseFilter | None,
                 proposed: PhraseFilter | None, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of words, places, keys, old) of phrases whose parts are all in ``proposed``, or of all if that is None.

    Leaves out phrases that end within the first ``seen`` words.  Those whose
    parts are all in ``counted`` are old: an earlier pass counted them.
    """
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
    places = np.flatnonzero(codes)
    keys, old = _sized(hashes, 1)[codes[places]], np.full(len(places), counted is not None)
    for size in range(1, longest + 1):
        here = places + size > seen
        yield size, places[here], keys[here], old[here]
        if proposed is not None:
            inside = proposed.holds(keys)
            places, keys, old = places[inside], keys[inside], old[inside]
        if counted is not None:
            old = old & counted.holds(keys)
        # Two phrases in a row that start one word apart are the parts of a longer one.
        first = np.flatnonzero(np.diff(places) == 1)
        mixed = (keys[first] * _ODD ^ keys[first + 1]) * _ODD
        places, keys, old = places[first], _sized(mixed ^ mixed >> np.uint64(29), size + 1), old[first] & old[first + 1]


def name_phrases(words: list[bytes], codes: np.ndarray, size: int, places: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """The distinct phrases of ``size`` words at ``places``, and how often each stands there."""
    key = np.zeros(len(places), np.int64)
    for i in range(size):
        key = key << WORD_BITS | codes[places + i]
    key, n = np.unique(key, return_counts=True)
    for at in range(0, len(key), BATCH_PHRASES):
        some = key[at:at + BATCH_PHRASES]
        columns = [(some >> WORD_BITS * i & (1 << WORD_BITS) - 1).tolist() for i in reversed(range(size))]
        yield [b" ".join([words[i] for i in row]).decode() for row in zip(*columns)], n[at:at + BATCH_PHRASES]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _language_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray, int]]:
    by_lang = {}
    for row, lang in enumerate(batch["lang"].to_pylist()):
        by_lang.setdefault(lang, []).append(row)
    for lang, rows in by_lang.items():
        for chunk in _chunks(batch["text"][row].as_py() for row in rows):
            yield lang, *chunk


def _count_keys(docs: DataFrame, counted, proposed, least: int, longest: int = LONGEST) -> DataFrame:
    """(key, n) of phrases found ``least`` times or more, by the keys of :func:`walk_phrases`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [f and f.value for f in (counted, proposed)]
        for batch in batches:
            for lang, words, codes, seen in _language_chunks(batch):
                for _, _, keys, old in walk_phrases(words, codes, seen, lang, *filters, longest):
                    keys, n = np.unique(keys[~old], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    found = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least).checkpoint()


def _count_named(docs: DataFrame, counted, frequent) -> DataFrame:
    """(lang, phrase, n) of phrases whose key is in ``frequent``, and of those that no earlier pass counted.

    The empty phrase stands for all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, codes, seen in _language_chunks(batch):
                named = [([""], np.count_nonzero(codes[seen:], keepdims=True))]
                for size, places, keys, old in walk_phrases(words, codes, seen, lang, counted.value, frequent.value):
                    named.extend(name_phrases(words, codes, size, places[~old | frequent.value.holds(keys)]))
                for phrases, n in named:
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                                      pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def mine_phrases(docs: DataFrame, least: int = 10, sample: float = 0.05, most_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n) of every phrase of one to three words found ``least`` times or more in its language.

    ``docs`` has text and lang.  A-Z are lower-cased, texts are cut into
    stretches at ``.,;:!?`` and line ends and those into words at spaces and
    tabs.  All contiguous occurrences within stretches count, overlaps too.  The
    empty phrase gives a language's number of words.  Null texts have no words;
    rows without a language count as ``und``.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    send = spark.sparkContext.broadcast
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def bits_for(count: int) -> int:
        return min(most_bits, 1 << max(16, (16 * count).bit_length()))

    likely = _count_keys(docs.sample(sample, seed=7), None, None, max(2, int(0.75 * sample * least)), longest=LONGEST - 1)
    size = bits_for(likely.count())
    counted, proposed, passes = None, filter_of(likely, size), []
    while True:
        passes.append(_count_keys(docs, counted and send(counted), send(proposed), least))
        # Only phrases of the greatest length are left when no shorter ones but the next to it were missed.
        larger = PhraseFilter(proposed.bits | filter_of(passes[-1].where(f"key & 3 < {LONGEST - 1}"), size).bits)
        if (larger.bits == proposed.bits).all():
            break
        counted, proposed = proposed, PhraseFilter(larger.bits | filter_of(passes[-1].where(f"key & 3 < {LONGEST}"), size).bits)
    frequent = reduce(DataFrame.union, passes)
    named = _count_named(docs, send(proposed), send(filter_of(frequent, bits_for(frequent.count()))))
    return named.where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()


def score_phrases(mined: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of mined phrases of two words or more.

    Cut in two, a phrase found a times has parts found l and r times, and scores
    floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, the
    first one of equals.  A phrase is left out when half of its occurrences or more stand in one longer phrase.
    """
    phrases = mined.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    longer = phrases.where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    numbers = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(numbers, ["lang", "left"]).join(numbers.toDF("lang", "right", "r"), ["lang", "right"])
    # Whole numbers of up to 38 digits.
    wide = "cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * cast(a as decimal(38,0))"
    score = F.expr(f"({wide}) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    starts = F.sequence(F.lit(1), F.size("words") - 1)
    inner = F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(2), F.size("words") - at + 1), lambda size: F.array_join(F.slice("words", at, size), " "))))
    holders = (longer.where(F.size("words") > 2).select("lang", F.col("phrase").alias("holder"), "n", F.explode(inner).alias("phrase"))
               .where("phrase <> holder").groupBy("lang", "phrase").agg(F.max("n").alias("held")))
    kept = scored.join(holders, ["lang", "phrase"], "left").where("held is null or 100 * held < 50 * a")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, most: int = 2000, least: int = 10) -> DataFrame:
    """The ``most`` best phrases of each language with their rank, by score, then number, then the phrase itself.

    ``n`` is the language's number of words.
    """
    mined = mine_phrases(docs, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(mined).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(mined.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
