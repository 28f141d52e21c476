"""Reads and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage
# return.  Words are the runs between them.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Tables up to this many rows may be broadcast; larger ones are joined by shuffling.
SMALL_TABLE_ROWS = 20_000


def read_corpus_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def broadcast_if_small(table: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a stored or checkpointed table for broadcasting when it has at most ``max_rows`` rows.

    A larger one is returned as it is, for a shuffled join.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def id_remainder(doc_id, modulus: int):
    """crc32 of the id's decimal text, modulo ``modulus``; splits rows into stable folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def count_words(text):
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
