"""Field-agent directory and workload.

Tickets name their agent by text, not by id.  Workload is aggregated per
assigned name first (map-side partial aggregation absorbs a very busy name) and
only then joined to the directory, so the join sees one row per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions.calendar import instant
from deskline.functions.domain import is_active, is_resolved
from deskline.operators.ordering import global_position


def ticket_counts_by_agent_name(tickets: DataFrame) -> DataFrame:
    s = F.col("status")
    return (tickets.where(F.col("assigned_agent").isNotNull())
            .groupBy("assigned_agent")
            .agg(F.count(F.lit(1)).alias("total_tickets"),
                 F.count(F.when(is_resolved(s), 1)).alias("resolved_tickets"),
                 F.count(F.when(is_active(s), 1)).alias("open_tickets")))


def agent_workload(agents: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every agent with the tickets assigned to its exact name: total, resolved and active.

    Agents sharing a name each get the full counts; agents without tickets get zeros.
    """
    counts = ticket_counts_by_agent_name(tickets)
    joined = agents.join(counts, agents["name"] == counts["assigned_agent"], "left").drop("assigned_agent")
    for c in ("total_tickets", "resolved_tickets", "open_tickets"):
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return joined


def agents_by_name(agents: DataFrame) -> DataFrame:
    """The directory in binary name order, ties by id, with positions."""
    return global_position(agents, [F.col("name").asc(), F.col("id").asc()])


def agent_workload_report(agents: DataFrame, tickets: DataFrame) -> DataFrame:
    return agents_by_name(agent_workload(agents, tickets))


def agent_resolution_rate(agents: DataFrame, tickets: DataFrame) -> DataFrame:
    """Resolved share of each agent's tickets in percent, unrounded; 0 without tickets."""
    w = agent_workload(agents, tickets)
    rate = F.when(F.col("total_tickets") > 0,
                  F.lit(100.0) * F.col("resolved_tickets") / F.col("total_tickets")).otherwise(F.lit(0.0))
    return w.select("id", "name", "total_tickets", "resolved_tickets", rate.alias("resolution_rate"))


def agent_name_collisions(agents: DataFrame) -> DataFrame:
    """Names held by two or more agents, with their ids ascending."""
    return (agents.groupBy("name")
            .agg(F.count(F.lit(1)).alias("agent_count"), F.array_sort(F.collect_list("id")).alias("agent_ids"))
            .where(F.col("agent_count") >= 2))


def agent_sla_breach_rate(agents: DataFrame, tickets: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per agent: active tickets assigned to its name, how many breach the SLA, and that share in percent.

    A breach is an active ticket created strictly more than ``days`` before
    ``as_of``.  The share is 0 for an agent without active tickets.
    """
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(days))
    active = tickets.where(is_active(F.col("status")) & F.col("assigned_agent").isNotNull())
    counts = active.groupBy("assigned_agent").agg(
        F.count(F.lit(1)).alias("active_tickets"),
        F.count(F.when(F.col("created_at") < cutoff, 1)).alias("breached_tickets"))
    joined = agents.join(counts, agents["name"] == counts["assigned_agent"], "left")
    active_n = F.coalesce(F.col("active_tickets"), F.lit(0)).cast("bigint")
    breached_n = F.coalesce(F.col("breached_tickets"), F.lit(0)).cast("bigint")
    rate = F.when(active_n > 0, F.lit(100.0) * breached_n / active_n).otherwise(F.lit(0.0))
    return joined.select("id", "name", active_n.alias("active_tickets"), breached_n.alias("breached_tickets"),
                         rate.alias("breach_rate"))
