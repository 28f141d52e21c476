"""JSON export of tickets with their nested history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.operators.tickets import ticket_with_timeline
from deskline.schemas import columns_of
from deskline.session import new_run_dir
from deskline.sources.tables import read_table

# Explicit nulls are kept; instants are written in UTC with microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def ticket_documents(tickets: DataFrame, timeline: DataFrame) -> DataFrame:
    """(id, json): every ticket column plus its history as ``timeline``, oldest first."""
    nested = ticket_with_timeline(tickets, timeline, fields=("id", "ticket_id", "event_text", "created_at"))
    doc = F.struct(*[F.col(c) for c in columns_of("tickets")], F.col("timeline"))
    return nested.select("id", F.to_json(doc, JSON_OPTIONS).alias("json"))


def json_export(spark: SparkSession, location: str) -> DataFrame:
    """Write one JSON document per ticket as JSON lines to a new folder and return them."""
    docs = ticket_documents(read_table(spark, location, "tickets"), read_table(spark, location, "ticket_timeline"))
    path = os.path.join(new_run_dir(spark, "json-export"), "tickets")
    docs.write.mode("errorifexists").parquet(path + "-index")
    written = spark.read.parquet(path + "-index")
    written.select("json").write.mode("errorifexists").text(path)
    return written
