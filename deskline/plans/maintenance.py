"""Table maintenance jobs: typed loads, schema upgrades, deletes, account merges and lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import quality
from deskline.operators import workflow as ops
from deskline.schemas import schema_of
from deskline.session import new_run_dir
from deskline.sources.operational import parquet_reader, snapshot_tables
from deskline.sources.snapshots import ensure_table, write_table, write_tables
from deskline.sources.tables import typed_table_load as _typed_table_load


def typed_table_load(spark: SparkSession, location: str) -> DataFrame:
    """Row count of every stored table read with its declared schema; fails on a schema mismatch."""
    return _typed_table_load(spark, location)


def upgrade_schema(spark: SparkSession, tickets: DataFrame, notifications_path: str, out_dir: str) -> DataFrame:
    """Bring stored tables to the current schema, idempotently.

    Adds the attachments column to tickets when missing and creates an empty,
    typed notifications table at ``notifications_path`` when none is there.
    Returns the upgraded tickets, written to ``out_dir``.
    """
    ensure_table(spark, notifications_path, schema_of("notifications"))
    return write_table(quality.upgrade_tickets(tickets), os.path.join(out_dir, "tickets"))


def cascade_delete_tickets(spark: SparkSession, tickets: DataFrame, timeline: DataFrame,
                           notifications: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete tickets with their history rows and notifications; writes the three new snapshots.

    Returns (table_name, id) of every removed row.
    """
    out = ops.cascade_delete(tickets, timeline, notifications, ids)
    return write_tables(new_run_dir(spark, "ticket-delete"), out)["removed"]


def merge_accounts(spark: SparkSession, users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert accounts whose email is not stored yet (first candidate per email wins); never returns hashes."""
    merged = quality.insert_if_absent(users, candidates, "email")
    written = write_table(merged, os.path.join(new_run_dir(spark, "user-merge"), "users"))
    return written.select("id", "name", "email", "role")


def operational_db_snapshot_load(spark: SparkSession, location: str) -> DataFrame:
    """Copy the desk's six tables into id-range-partitioned snapshots and report each copy.

    ``location`` holds the tables to copy.  For the live database use
    :func:`deskline.sources.operational.jdbc_reader` with
    :func:`deskline.sources.operational.snapshot_tables`.
    """
    return snapshot_tables(spark, parquet_reader(spark, location), new_run_dir(spark, "snapshot-load"))
