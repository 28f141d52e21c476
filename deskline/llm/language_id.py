"""Language identification by prediction with partial matching.

For every language, a tree of byte contexts counts which byte follows the last
0 to ``order`` bytes.  A byte seen after its longest context costs
-log2(n / (total + kinds)) bits; an unseen one costs an escape,
-log2(kinds / (total + kinds)), and is then looked up after the context that is
one byte shorter, down to a uniform choice among 256 bytes.  The statistics are
frozen after learning, so a text's code length is a plain sum over its bytes.
The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import ship_package

UNDETERMINED = "und"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def grams(data: bytes, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number; line feeds stand before the text."""
    signs = np.frombuffer(b"\n" * order + data, np.uint8).astype(np.uint64)
    keys = signs[order:].copy()
    for back in range(1, order + 1):
        keys |= signs[order - back:len(signs) - back] << np.uint64(8 * back)
    return keys


class KeyTable:
    """Finds the row of each key in a fixed set, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        rows, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(rows):
            free = self.slots[at] < 0
            self.slots[at[free]] = rows[free]
            left = self.slots[at] != rows
            rows, at = rows[left], (at[left] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self.shift).astype(np.int64)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is absent."""
        at = self._home(keys)
        found = self.slots[at]
        if not len(self.keys):
            return found
        other = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(other):
            at[other] = (at[other] + 1) & self.mask
            found[other] = self.slots[at[other]]
            other = other[(found[other] >= 0) & (self.keys[found[other]] != keys[other])]
        return found


class ContextTrees:
    """Frozen context statistics of several languages, as costs in bits."""

    def __init__(self, counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
        """``counts``: per language and order 0, 1, ...: distinct grams and how often each was seen."""
        self.languages = sorted(counts)
        self.order = len(next(iter(counts.values()))) - 1 if counts else -1
        self.levels = []
        for order in range(self.order + 1):
            seen = KeyTable(np.unique(np.concatenate([counts[x][order][0] for x in self.languages])))
            contexts = KeyTable(np.unique(seen.keys >> np.uint64(8)))
            escapes = np.zeros((len(contexts.keys), len(self.languages)), np.float32)
            # Costs start as if the gram were unseen: an escape and the shorter context.
            costs = self._shorter(seen.keys, order)
            for i, language in enumerate(self.languages):
                keys, n = counts[language][order]
                context = contexts.rows(keys >> np.uint64(8))
                total = np.bincount(context, n, len(contexts.keys))
                kinds = np.bincount(context, minlength=len(contexts.keys))
                here = kinds > 0
                escapes[here, i] = -np.log2(kinds[here] / (total + kinds)[here])
                costs[:, i] += escapes[contexts.rows(seen.keys >> np.uint64(8)), i]
                costs[seen.rows(keys), i] = -np.log2(n / (total + kinds)[context])
            self.levels.append((seen, costs, contexts, escapes))

    def _shorter(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(keys), len(self.languages)), 8.0, np.float32)
        return self.costs(keys & np.uint64((1 << 8 * order) - 1), order - 1)

    def costs(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Bits that each language needs for each gram of the given order."""
        seen, costs, contexts, escapes = self.levels[order]
        row = seen.rows(keys)
        out = costs[row]
        new = np.flatnonzero(row < 0)
        if len(new):
            context = contexts.rows(keys[new] >> np.uint64(8))
            out[new] = self._shorter(keys[new], order) + np.where((context >= 0)[:, None], escapes[context], 0)
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """Code length in bits of the lower-cased text for each language, in ``languages`` order."""
        data = text.lower().encode("utf-8", "replace")
        return self.costs(grams(data, self.order), self.order).sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability when all are equally likely beforehand."""
        if not isinstance(text, str) or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def count_grams(texts, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct grams and their counts for orders 0 to ``order``."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    return [np.unique(np.concatenate([grams(x, k) for x in data]), return_counts=True) for k in range(order + 1)]


def fit_language_trees(docs: DataFrame, order: int = 3, texts_per_language: int = 300) -> ContextTrees:
    """Learn from about ``texts_per_language`` documents of each ``lang``, chosen by a hash of their id.

    Rows without text or lang are passed over.  Each language's sample is
    counted in its own task; only the counts come to the driver.  Without any
    labelled text the result knows no language and predicts ``und``.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count()
    # One row per language, small beside any corpus.
    share = sizes.select("lang", (F.lit(float(texts_per_language)) / F.col("count")).alias("__share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(share), "lang").where(place < F.col("__share")).select("lang", "text")

    def count_language(rows: pd.DataFrame) -> pd.DataFrame:
        counted = count_grams(rows["text"], order)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "level": range(order + 1),
                             "keys": [k.astype("<u8").tobytes() for k, _ in counted],
                             "counts": [n.astype("<i8").tobytes() for _, n in counted]})

    counts: dict[str, dict[int, tuple]] = {}
    for r in sample.groupBy("lang").applyInPandas(count_language, "lang string, level int, keys binary, counts binary") \
            .collect():
        counts.setdefault(r["lang"], {})[r["level"]] = (np.frombuffer(r["keys"], "<u8"), np.frombuffer(r["counts"], "<i8"))
    return ContextTrees({lang: [levels[k] for k in sorted(levels)] for lang, levels in counts.items()})


def predict_language(docs: DataFrame, trees: ContextTrees, text: str = "text", language: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and its probability.

    Null texts and texts without a letter get ``und`` and 0.0; equal code
    lengths go to the language first in alphabetical order.  Columns already
    named like the results are replaced; every row is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    return (docs.withColumn("__language", predict(F.col(text)))
            .withColumns({language: F.col("__language.language"), score: F.col("__language.score")})
            .drop("__language"))
