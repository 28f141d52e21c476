"""Dealing tickets that nobody handles to the field agents of their region.

Each ticket goes to the agent with the smallest load at that moment.  Dealt one
by one, that fills the agents' loads like water: every agent up to a common
level gets a ticket for each step of load, lowest step first.  So the places can
be listed beforehand, and the n-th ticket of a region takes its n-th place.
Neither list is ever in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.functions.domain import FIELD_AGENT, is_active
from deskline.functions.text import match_key
from deskline.operators.ordering import global_position


def _numbered(rows: DataFrame, order: list) -> DataFrame:
    """Add ``n``, the row's place within its region, from 1."""
    placed = global_position(rows, [F.col("region"), *order])
    firsts = placed.groupBy("region").agg(F.min("position").alias("_first"))
    return placed.join(firsts, "region").withColumn("n", F.col("position") - F.col("_first") + 1).drop("position", "_first")


def dispatch_stranded(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per active ticket whose agent is unknown: the field agent it goes to, and that agent's load with it.

    Oldest tickets come first, ties between agents go to the lowest id.  Agents
    who share a name start with all of its tickets.  Tickets from a region
    without field agents get none.
    """
    active = tickets.where(is_active(F.col("status"))).select(
        F.col("id").alias("ticket_id"), "created_at", match_key(F.col("customer_region")).alias("region"),
        match_key(F.col("assigned_agent")).alias("name"))
    known = agents.select(match_key(F.col("name")).alias("name")).where("name is not null").distinct()
    stranded = active.join(known, "name", "left_anti").drop("name")
    loads = active.groupBy("name").agg(F.count(F.lit(1)).alias("load"))
    field = (agents.where(match_key(F.col("role")) == FIELD_AGENT.upper())
             .select(F.col("id").alias("agent_id"), F.col("name").alias("agent_name"), match_key(F.col("name")).alias("name"),
                     match_key(F.col("region")).alias("region")).where("region is not null")
             .join(loads, "name", "left").withColumn("load", F.coalesce("load", F.lit(0))).drop("name"))

    # With the k least loaded agents of a region sharing its tickets, none gets beyond (tickets + their loads) / k.
    waiting = stranded.groupBy("region").agg(F.count(F.lit(1)).alias("waiting"))
    upwards = Window.partitionBy("region").orderBy("load")
    steps = (field.groupBy("region", "load").agg(F.count(F.lit(1)).alias("k"))
             .select("region", F.sum("k").over(upwards).alias("k"), F.sum(F.col("k") * F.col("load")).over(upwards).alias("loads")))
    levels = steps.join(waiting, "region").groupBy("region").agg(
        F.min(F.floor((F.col("waiting") + F.col("loads")) / F.col("k"))).alias("level"))
    places = (field.join(levels, "region").where("load <= level")
              .select("region", "agent_id", "agent_name", F.explode(F.sequence("load", "level")).alias("before")))
    places = _numbered(places, [F.col("before"), F.col("agent_id")])
    dealt = _numbered(stranded.where("region is not null"), [F.col("created_at").asc_nulls_last(), F.col("ticket_id")])
    given = dealt.join(places, ["region", "n"]).select(
        "ticket_id", "agent_id", "agent_name", (F.col("before") + 1).cast("bigint").alias("agent_load"))
    return stranded.select("ticket_id").join(given, "ticket_id", "left")


def with_dispatched(tickets: DataFrame, dispatched: DataFrame) -> DataFrame:
    """The tickets with the dispatched ones assigned to their agents."""
    given = dispatched.where("agent_id is not null").select(F.col("ticket_id").alias("id"), F.col("agent_name").alias("_agent"))
    return (tickets.join(given, "id", "left").withColumn("assigned_agent", F.coalesce("_agent", "assigned_agent"))
            .select(*tickets.columns))
