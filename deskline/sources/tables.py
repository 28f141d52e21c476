"""Typed reads of the desk's stored tables (Parquet folders or files).

A table is read with its declared schema.  Before that, the file footer's schema
is checked so that a missing column or a changed type fails loudly instead of
turning into a column of NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskline.schemas import DESK_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _status(path: str):
    """The path's entry in the file system that Spark reads it from, or None where nothing is stored."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place) if store.exists(place) else None


FINISHED = "finished"   # table below a run's folder that names its finished attempt


def finished_attempt(run_dir: str) -> str | None:
    """Folder of a run's finished attempt, or None before one ended; attempts that broke off are not named."""
    marks = os.path.join(run_dir, FINISHED)
    if not _status(marks):
        return None
    first = SparkSession.active().read.schema("attempt string").parquet(marks).agg(F.min("attempt")).first()[0]
    return os.path.join(run_dir, first) if first else None


def table_path(location: str, table: str) -> str:
    """Path of a table below a location: ``<location>/<table>.parquet`` or ``<location>/<table>``.

    The folder of a finished run is a location as well; its tables lie in the attempt that it names.
    """
    path = os.path.join(location, table)
    if _status(f"{path}.parquet"):
        return f"{path}.parquet"
    attempt = None if _status(path) else finished_attempt(location)
    return os.path.join(attempt, table) if attempt else path


def table_folder(location: str, table: str) -> str | None:
    """Path of a table that is stored as a folder of files, or None for one of loose files."""
    path = table_path(location, table)
    status = _status(path)
    return path if status and status.isDirectory() else None


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, table: str, check: bool = True) -> DataFrame:
    """Read a stored table with its declared schema."""
    declared = schema_of(table)
    path = table_path(location, table)
    if check:
        # Reading the footer schema touches metadata only, no data.
        check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def typed_table_load(spark: SparkSession, location: str, tables=DESK_TABLES) -> DataFrame:
    """Row count of every stored table, each read with its declared schema.

    Fails with :class:`SchemaMismatch` when a table's files disagree with the
    declared schema.  Counting uses Parquet row-group metadata, so no column
    data is decoded.
    """
    parts = []
    for table in tables:
        df = read_table(spark, location, table)
        parts.append(df.select(F.lit(table).alias("table_name")).groupBy("table_name")
                     .agg(F.count(F.lit(1)).alias("row_count")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    # A table with no rows still gets its row.
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
