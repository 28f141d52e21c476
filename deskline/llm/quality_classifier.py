"""Quality classifier with learned subword vectors.

A text is the mean of the vectors of its words and of its character n-grams,
both hashed into a fixed number of buckets; a softmax layer turns the mean into
a probability.  Vectors and layer are learned together by stochastic gradient
descent on a bounded sample of labelled texts.  Averaging and the layer are
linear, so after training every bucket's vector is folded into one number and
scoring a text of any length is a mean of those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import ship_package

_MIX = np.uint32(2654435761)
_STEP = np.uint32(0x01000193)


def bucket_ids(text: str, bits: int, sizes: tuple[int, ...] = (3, 4, 5)) -> np.ndarray:
    """Bucket of every word and of every character n-gram of the whole text, repeats included.

    N-grams run across white space, so line breaks and separators count too.
    """
    signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(signs):
        return np.empty(0, np.int64)
    shift = np.uint32(32 - bits)
    found = []
    gram = signs * _STEP
    for n in range(2, max(sizes) + 1):
        if len(signs) < n:
            break
        gram = (gram[:-1] ^ signs[n - 1:]) * _STEP
        if n in sizes:
            found.append(((gram + np.uint32(n)) * _MIX) >> shift)
    inside = signs > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        # A word's hash: its signs weighted by powers of an odd number, summed modulo 2^32.
        place = np.arange(len(signs)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(signs)]))
        weights = np.cumprod(np.full(place.max() + 1, _STEP, np.uint32), dtype=np.uint32)
        sums = np.cumsum(np.where(inside, signs * weights[place], np.uint32(0)), dtype=np.uint32)
        before = np.where(starts > 0, sums[starts - 1], np.uint32(0))
        found.append(((sums[ends - 1] - before) * _MIX) >> shift)
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


@dataclass
class SubwordModel:
    """Per-bucket share of the log-odds of label 1, and the layer's bias."""

    bits: int
    pull: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        ids = bucket_ids(text, self.bits) if isinstance(text, str) else ()
        odds = self.bias + (float(self.pull[ids].mean()) if len(ids) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(texts: list[str], labels: list[int], bits: int = 18, size: int = 8, epochs: int = 4,
          rate: float = 0.5, seed: int = 1) -> SubwordModel:
    """Learn from texts with labels 0 and 1; both labels weigh the same in total.

    With one label only, every text gets that label's side (0.99 or 0.01); with
    no text at all, 0.5.
    """
    y = np.asarray(labels, np.int64)
    if len(set(labels)) < 2:
        odds = 0.0 if not len(y) else 4.6 if y[0] else -4.6
        return SubwordModel(bits, np.zeros(1 << bits, np.float32), odds)
    draw = np.random.default_rng(seed)
    vectors = ((draw.random((1 << bits, size)) - 0.5) / size).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        ids, counts = np.unique(bucket_ids(text, bits), return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    weight = len(y) / (2 * np.bincount(y, minlength=2))
    steps, done = epochs * len(y), 0
    for _ in range(epochs):
        for i in draw.permutation(len(y)):
            ids, share = bags[i]
            pace = rate * (1 - done / steps)
            done += 1
            rows = vectors[ids]
            mean = share @ rows
            out = mean @ layer + bias
            p = np.exp(out - out.max())
            p /= p.sum()
            p[y[i]] -= 1
            error = (p * min(weight[y[i]], 4.0)).astype(np.float32)
            back = layer @ error
            layer -= pace * np.outer(mean, error)
            bias -= pace * error
            # Scaled by the bag's size so that a rare n-gram learns from a long text too.
            vectors[ids] = rows - pace * np.outer(share * min(len(ids), 200), back)
    return SubwordModel(bits, vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_texts: int = 3000) -> SubwordModel:
    """Train, in one task, on at most ``max_texts`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows lacking either, and
    documents without text, are passed over.  A document labelled both ways
    counts as 0, and of documents sharing an id one text is used.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    # At most max_texts rows: small enough to broadcast at any corpus size.
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").cast("int").alias("quality")))
    ship_package(docs.sparkSession)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "quality": []}), *batches]).sort_values("doc_id")
        model = train(sample["text"].tolist(), sample["quality"].astype(int).tolist())
        yield pd.DataFrame({"bits": [model.bits], "pull": [model.pull.tobytes()], "bias": [model.bias]})

    learned = rows.repartition(1).mapInPandas(learn, "bits int, pull binary, bias double").first()
    return train([], []) if learned is None else SubwordModel(learned.bits, np.frombuffer(learned.pull, np.float32), learned.bias)


def score_quality(docs: DataFrame, model: SubwordModel, score: str = "score", text: str = "text") -> DataFrame:
    """Add the probability (0 to 1) that a document is of good quality.

    Null and empty texts get the model's bias alone.  A column already named
    ``score`` is replaced; every row is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score, score_texts(F.col(text)))
