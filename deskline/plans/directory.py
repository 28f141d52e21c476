"""Agent directory and workload reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import agents as ops
from deskline.sources.tables import read_table


def agent_workload_report(spark: SparkSession, location: str) -> DataFrame:
    """Every agent in name order with total, resolved and active tickets assigned to its name."""
    return ops.agent_workload_report(read_table(spark, location, "agents"), read_table(spark, location, "tickets"))


AGENT_WORKLOAD_SQL = """
WITH c AS (
  SELECT assigned_agent, count(*) AS total,
    count(*) FILTER (WHERE status = 'Resolved') AS resolved,
    count(*) FILTER (WHERE status IN ('Open', 'In Progress', 'Pending')) AS active
  FROM tickets WHERE assigned_agent IS NOT NULL GROUP BY assigned_agent)
SELECT a.id, a.name, a.role, a.region, a.phone, a.channel, a.email, a.created_at,
  coalesce(c.total, 0)::BIGINT AS total_tickets, coalesce(c.resolved, 0)::BIGINT AS resolved_tickets,
  coalesce(c.active, 0)::BIGINT AS open_tickets,
  row_number() OVER (ORDER BY a.name COLLATE "C", a.id)::BIGINT AS position
FROM agents a LEFT JOIN c ON a.name = c.assigned_agent
"""


def agents_by_name(spark: SparkSession, location: str) -> DataFrame:
    """The directory in binary name order with positions."""
    return ops.agents_by_name(read_table(spark, location, "agents")).select("id", "name", "position")


AGENTS_IN_NAME_ORDER_SQL = """
SELECT id, name, row_number() OVER (ORDER BY name COLLATE "C", id)::BIGINT AS position FROM agents
"""


def agent_resolution_rate(spark: SparkSession, location: str) -> DataFrame:
    return ops.agent_resolution_rate(read_table(spark, location, "agents"), read_table(spark, location, "tickets"))


AGENT_RESOLUTION_RATE_SQL = """
WITH c AS (
  SELECT assigned_agent, count(*) AS total, count(*) FILTER (WHERE status = 'Resolved') AS resolved
  FROM tickets WHERE assigned_agent IS NOT NULL GROUP BY assigned_agent)
SELECT a.id, a.name, coalesce(c.total, 0)::BIGINT AS total_tickets,
  coalesce(c.resolved, 0)::BIGINT AS resolved_tickets,
  CASE WHEN coalesce(c.total, 0) > 0 THEN 100.0 * c.resolved / c.total ELSE 0.0 END::DOUBLE AS resolution_rate
FROM agents a LEFT JOIN c ON a.name = c.assigned_agent
"""


def agent_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    return ops.agent_name_collisions(read_table(spark, location, "agents"))


SHARED_AGENT_NAMES_SQL = """
SELECT name, count(*)::BIGINT AS agent_count, list_sort(list(id)) AS agent_ids
FROM agents GROUP BY name HAVING count(*) >= 2
"""
