"""Writing job outputs: new table snapshots, rejects and outboxes.

Every run writes into a fresh folder, so an input snapshot is never
overwritten.  A run that may be repeated writes each attempt aside and names
the finished one last (:func:`finish_attempt`), so its tables appear all at once
and an attempt that broke off is never read.  Reading an output back cuts the lineage of what follows, so a lost
executor only recomputes from the written files.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deskline.sources.tables import FINISHED


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def write_tables(run_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several independent outputs below one run folder, each as ``<run_dir>/<name>``.

    The writes are submitted from parallel driver threads, so Spark runs their
    jobs concurrently instead of leaving the cluster idle between small jobs.
    """
    if len(tables) <= 1:
        return {name: write_table(df, os.path.join(run_dir, name)) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        futures = {name: pool.submit(write_table, df, os.path.join(run_dir, name)) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def finish_attempt(spark: SparkSession, run_dir: str, attempt: str) -> None:
    """Name ``attempt``, a folder below ``run_dir``, as the one that holds the run's tables."""
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(os.path.join(run_dir, FINISHED))


def append_new_rows(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` doesn't hold yet; return the whole table.

    Repeating an append, also one that broke off midway, adds only what is missing.
    """
    spark = rows.sparkSession
    ensure_table(spark, path, rows.schema)
    stored = spark.read.schema(rows.schema).parquet(path)
    rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema) -> bool:
    """Create an empty table with ``schema`` at ``path`` when nothing is stored there.

    Returns True when the table was created.  An existing table is left as it is.
    """
    try:
        spark.read.parquet(path).schema
        return False
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        return True
