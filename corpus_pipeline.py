"""Turn a raw table of documents into tokenised training data.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

1. quality rules: drop documents that fail a limit or stand far outside their source
2. quality classifier: drop documents that a model trained on ``labels`` refuses
3. near duplicates: keep one document of each group of similar texts
4. source mix: take, drop or repeat documents so that sources reach their target weights
5. tokens: encode what is left
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm import byte_bpe, mixing, ngram_join, quality_classifier, quality_rules
from deskline.llm.queries import REJECT_BELOW
from deskline.llm.tables import count_words, read_corpus_table
from deskline.session import new_run_dir


def with_columns_aside(docs: DataFrame, used: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` keeps of ``docs``, every column as it came.

    Columns that the stage doesn't use are renamed meanwhile, so that it can't
    replace one that is named like a result of its own.
    """
    names = {c: c if c in used else f"aside_{i}" for i, c in enumerate(docs.columns)}
    return stage(docs.withColumnsRenamed(names)).select(*[F.col(new).alias(old) for old, new in names.items()])


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_columns_aside(docs, ("text", "lang", "source"), lambda rows: quality_rules.apply_quality_rules(rows).where("kept"))


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not refuse."""
    model = quality_classifier.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return with_columns_aside(docs, ("text",), lambda rows: quality_classifier.score_quality(rows, model).where(F.col("score") >= REJECT_BELOW))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts are near duplicates when their five-word shingles agree by 80 in a hundred or more.
    A document is known by its id and text, so that different texts may share an id or have
    none; those without an id come last.  Repeated rows stay once.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = ngram_join.join_similar_texts(keyed.select(F.col("__key").alias("doc_id"), "text"), width=5, percent=80)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(others, "__key", "left_anti").dropDuplicates(["__key"]).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""

    def take(rows: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(rows.withColumn("size", count_words(F.col("text"))))
        return mixed.where("repeats > 0").withColumn("time", F.explode(F.sequence(F.lit(1), F.col("repeats"))))

    return with_columns_aside(docs, ("doc_id", "text", "source"), take)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_texts(docs).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is kept in a fresh shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
