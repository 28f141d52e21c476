"""File-tree reports: scan, export filter, manifest and numbered lines.

The reports read a ``source_files`` table (one row per file of a tree).  For a
tree on a shared file system, read it with
:func:`deskline.sources.filetree.read_tree` and pass that to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import corpus as ops
from deskline.sources.tables import read_table


def _files(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "source_files")


def corpus_scan(spark: SparkSession, location: str) -> DataFrame:
    return ops.corpus_scan(_files(spark, location))


def corpus_filter(spark: SparkSession, location: str) -> DataFrame:
    return ops.corpus_filter(_files(spark, location)).select("path", "kept", "skip_reason")


def corpus_manifest(spark: SparkSession, location: str) -> DataFrame:
    return ops.corpus_manifest(_files(spark, location))


def corpus_lines(spark: SparkSession, location: str) -> DataFrame:
    return ops.corpus_lines(_files(spark, location))
