"""Copying the operational database's tables into columnar snapshots.

Each table is read in parallel ranges of its ``id``: the bounds come from one
``min(id), max(id)`` query that the database answers from its primary-key
index, and Spark's JDBC source splits that span into ``numPartitions``
``WHERE id >= a AND id < b`` reads, one per task.  The copy is written
range-partitioned and sorted by id, so every Parquet file covers a narrow id
range and later lookups by id skip most files from their footer statistics.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.schemas import DESK_TABLES, schema_of
from deskline.sources.tables import read_table


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast a read table to its declared schema, column by column, in the declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str],
                rows_per_partition: int = 1_000_000) -> Callable[[str], DataFrame]:
    """A reader of database tables in parallel id ranges over JDBC."""
    def read(table: str) -> DataFrame:
        bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi, count(*) AS n FROM {table}) b",
                                 properties=properties).first()
        if bounds["lo"] is None:
            return typed(spark.read.jdbc(url, table, properties=properties), table)
        parts = max(1, math.ceil(int(bounds["n"]) / rows_per_partition))
        df = spark.read.jdbc(url, table, column="id", lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=parts, properties=properties)
        return typed(df, table)
    return read


def parquet_reader(spark: SparkSession, location: str) -> Callable[[str], DataFrame]:
    """A reader of stored tables in a folder, for copies between folders."""
    return lambda table: read_table(spark, location, table)


def snapshot_tables(spark: SparkSession, read: Callable[[str], DataFrame], out_dir: str,
                    tables=DESK_TABLES, rows_per_file: int = 1_000_000) -> DataFrame:
    """Copy tables into id-range-partitioned Parquet snapshots.

    Returns, per table, the rows, id span and files of the written copy, read
    back from the snapshot itself.
    """
    reports = None
    for table in tables:
        df = read(table)
        rows = df.count()
        files = max(1, math.ceil(rows / rows_per_file))
        path = os.path.join(out_dir, table)
        df.repartitionByRange(files, "id").sortWithinPartitions("id").write.mode("errorifexists").parquet(path)
        written = spark.read.schema(schema_of(table)).parquet(path)
        report = written.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                             F.min("id").alias("min_id"), F.max("id").alias("max_id"),
                             F.count_distinct(F.col("_metadata.file_path")).alias("files"))
        reports = report if reports is None else reports.unionByName(report)
    return reports
