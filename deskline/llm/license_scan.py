r"""Find license notices in whole texts by diagonal voting.

Each run of three words in a text is joined, by hash, with the places where the
notices hold it.  A match votes for the diagonal "place in text minus place in
notice": on one diagonal the notice stands word for word from one start.  Words
added or left out move the rest to a neighbouring diagonal, so neighbours are
merged.  A merged span is accepted when its runs cover enough of the notice's words.
Of accepted spans that overlap, only the one that covers most words stays, so that a
word like "NonCommercial" or "Lesser" decides between notices that are alike otherwise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskline.llm.license_notices import NOTICES, PHRASES
from deskline.session import ship_package

RUN = 3            # words hashed together
SHIFT = 4          # words by which neighbouring diagonals may differ
COVERAGE = 0.75    # share of a notice's words that a span's runs must cover

# Words are ASCII letters and digits and everything beyond ASCII; A-Z are lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def run_hashes(text: str | None) -> np.ndarray:
    """Hash of the three words from each word on; texts under three words have none."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split(b" ") if isinstance(text, str) else []
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words if w), np.uint64)
    count = max(0, len(hashes) - RUN + 1)
    return sum((hashes[i:i + count] * _ODD[i] for i in range(RUN)), np.zeros(count, np.uint64)).view(np.int64)


def notice_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(run, notice_at, notice, label, exact, n_runs): one row per word of a notice, a few hundred in all."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for label, text in texts.items():
            runs = run_hashes(text)
            rows += [(int(run), at, f"{label}/{exact}", label, exact, len(runs)) for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, notice_at int, notice string, label string, exact boolean, n_runs int")


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Spans of notices: doc (id and text hash), label, exact, first_word, last_word, coverage.

    Phrases count only where all their words stand in a row.  Phrases and
    notices need three words or more.  Repeated rows give their spans once.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([run_hashes(t) for t in texts], dtype=object)

    runs = docs.select(document_key().alias("doc"), F.posexplode(hashes("text")).alias("at", "run"))
    # The notices are fixed and few, whatever the corpus holds.
    votes = runs.join(F.broadcast(notice_runs(docs.sparkSession, phrases, notices)), "run")
    diagonals = (votes.withColumn("start", F.col("at") - F.col("notice_at"))
                 .groupBy("doc", "notice", "label", "exact", "n_runs", "start")
                 .agg(F.collect_set("notice_at").alias("held"), F.min("at").alias("first_word"),
                      (F.max("at") + RUN - 1).alias("last_word")))
    exact = diagonals.where(F.col("exact") & (F.size("held") == F.col("n_runs")))
    along = Window.partitionBy("doc", "notice").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True))
    merged = (diagonals.where(~F.col("exact")).withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("doc", "notice", "label", "exact", "n_runs", "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
                   F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")))
    # A changed word breaks three runs, but the runs beside it still cover its neighbours.
    covered = F.array_distinct(F.flatten(F.transform("held", lambda at: F.array(*[at + i for i in range(RUN)]))))
    merged = (merged.withColumn("n_covered", F.size(covered))
              .withColumn("coverage", F.col("n_covered") / (F.col("n_runs") + RUN - 1))
              .where(F.col("coverage") >= COVERAGE))
    merged = _best_of_overlapping(merged)
    columns = ["doc", "label", "exact", "first_word", "last_word", "coverage"]
    return exact.withColumn("coverage", F.lit(1.0)).select(*columns).union(merged.select(*columns))


def _best_of_overlapping(spans: DataFrame) -> DataFrame:
    """Of spans of one text that overlap, those that cover most words, and of these the most of their notice."""
    along = Window.partitionBy("doc").orderBy("first_word", "last_word", "notice")
    reached = F.max("last_word").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int")
    placed = spans.withColumn("apart", apart).withColumn("place", F.sum("apart").over(along))
    best = F.max(F.struct("n_covered", "coverage")).over(Window.partitionBy("doc", "place"))
    return placed.withColumn("best", best).where(F.struct("n_covered", "coverage") == F.col("best"))


def document_key():
    """A row's id and text hash: repeated rows share it, different texts with one id do not."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): word count, phrase places and license labels.

    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are
    the smallest and largest of their starts (null without any).  ``base_labels``
    come from phrases, ``labels`` from phrases and notices; both are sorted and
    comma-joined.  ``score`` is the best span's coverage, 0 without spans.
    Null and empty texts have no words and no labels.
    """
    docs = docs.select("doc_id", "text")
    base = F.col("exact")
    found = license_spans(docs, phrases, notices).groupBy("doc").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    key = document_key()
    rows = docs.select("doc_id", F.to_json(key).alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("n_words"))
    found = found.withColumn("key", F.to_json("doc")).drop("doc")
    return (rows.join(found, "key", "left").drop("key")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
