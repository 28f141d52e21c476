"""Dashboard and ticket statistics reports over a folder of stored tables.

Each report reads what it needs with the declared schemas and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import stats
from deskline.sources.tables import read_table

# Report time of the standard reports; pass the current time for live use.
REPORT_AS_OF = "2027-01-10T00:00:00+00:00"
SLA_DAYS = 7


def _tickets(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "tickets")


def dashboard_snapshot(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF,
                       days: int = SLA_DAYS) -> DataFrame:
    """The one-row support dashboard: counts, mean resolution days, SLA breaches, breakdowns."""
    return stats.dashboard(_tickets(spark, location), as_of, days)


DASHBOARD_SQL = """
WITH t AS (SELECT * FROM tickets),
s AS (
  SELECT count(*)::BIGINT AS total,
    count(*) FILTER (WHERE status = 'Resolved')::BIGINT AS resolved,
    count(*) FILTER (WHERE status = 'Open')::BIGINT AS open,
    count(*) FILTER (WHERE status = 'In Progress')::BIGINT AS in_progress,
    count(*) FILTER (WHERE status = 'Pending')::BIGINT AS pending,
    coalesce(floor(avg(epoch(updated_at) - epoch(created_at)) FILTER (
      WHERE status = 'Resolved' AND created_at IS NOT NULL AND updated_at IS NOT NULL) / 86400 + 0.5), 0)::BIGINT
      AS avg_resolution_days,
    count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Resolved'
      AND created_at < TIMESTAMPTZ '2027-01-10 00:00:00+00' - INTERVAL 7 DAY)::BIGINT AS overdue
  FROM t),
bp AS (SELECT list_sort(list({'value': v, 'count': n})) AS l FROM (SELECT product AS v, count(*)::BIGINT AS n FROM t GROUP BY 1)),
bc AS (SELECT list_sort(list({'value': v, 'count': n})) AS l FROM (SELECT source AS v, count(*)::BIGINT AS n FROM t GROUP BY 1)),
bq AS (SELECT list_sort(list({'value': v, 'count': n})) AS l FROM (SELECT priority AS v, count(*)::BIGINT AS n FROM t GROUP BY 1)),
br AS (SELECT list_sort(list({'value': v, 'count': n})) AS l FROM (SELECT reporter_role AS v, count(*)::BIGINT AS n FROM t GROUP BY 1))
SELECT s.*, coalesce(bp.l, []) AS by_product, coalesce(bc.l, []) AS by_channel,
  coalesce(bq.l, []) AS by_priority, coalesce(br.l, []) AS by_reporter
FROM s, bp, bc, bq, br
"""


def stats_total(spark: SparkSession, location: str) -> DataFrame:
    return stats.stats_total(_tickets(spark, location))


TICKET_TOTAL_SQL = "SELECT count(*)::BIGINT AS total FROM tickets"


def stats_resolved(spark: SparkSession, location: str) -> DataFrame:
    return stats.stats_resolved(_tickets(spark, location))


RESOLVED_TICKETS_SQL = "SELECT count(*) FILTER (WHERE status = 'Resolved')::BIGINT AS resolved FROM tickets"


def stats_active_by_status(spark: SparkSession, location: str) -> DataFrame:
    return stats.stats_active_by_status(_tickets(spark, location))


ACTIVE_TICKETS_PER_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS ticket_count FROM tickets
WHERE status IN ('Open', 'In Progress', 'Pending') GROUP BY status
"""


def stats_active_pivot(spark: SparkSession, location: str) -> DataFrame:
    return stats.stats_active_pivot(_tickets(spark, location))


ACTIVE_STATUS_PIVOT_SQL = """
SELECT count(*) FILTER (WHERE status = 'Open')::BIGINT AS open,
  count(*) FILTER (WHERE status = 'In Progress')::BIGINT AS in_progress,
  count(*) FILTER (WHERE status = 'Pending')::BIGINT AS pending
FROM tickets
"""


def stats_avg_resolution_days(spark: SparkSession, location: str) -> DataFrame:
    return stats.stats_avg_resolution_days(_tickets(spark, location))


MEAN_RESOLUTION_DAYS_SQL = """
SELECT coalesce(floor(avg(epoch(updated_at) - epoch(created_at)) / 86400 + 0.5), 0)::BIGINT AS avg_resolution_days
FROM tickets WHERE status = 'Resolved' AND created_at IS NOT NULL AND updated_at IS NOT NULL
"""


def stats_overdue(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF,
                  days: int = SLA_DAYS) -> DataFrame:
    return stats.stats_overdue(_tickets(spark, location), as_of, days)


SLA_BREACHES_SQL = """
SELECT count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Resolved'
  AND created_at < TIMESTAMPTZ '2027-01-10 00:00:00+00' - INTERVAL 7 DAY)::BIGINT AS overdue
FROM tickets
"""


def stats_by_product(spark: SparkSession, location: str) -> DataFrame:
    return stats.breakdown(_tickets(spark, location), "product")


TICKETS_PER_PRODUCT_SQL = "SELECT product, count(*)::BIGINT AS ticket_count FROM tickets GROUP BY product"


def stats_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return stats.breakdown(_tickets(spark, location), "source")


TICKETS_PER_CHANNEL_SQL = "SELECT source, count(*)::BIGINT AS ticket_count FROM tickets GROUP BY source"


def stats_by_priority(spark: SparkSession, location: str) -> DataFrame:
    return stats.breakdown(_tickets(spark, location), "priority")


TICKETS_PER_PRIORITY_SQL = "SELECT priority, count(*)::BIGINT AS ticket_count FROM tickets GROUP BY priority"


def stats_by_reporter(spark: SparkSession, location: str) -> DataFrame:
    return stats.breakdown(_tickets(spark, location), "reporter_role")


TICKETS_PER_REPORTER_ROLE_SQL = (
    "SELECT reporter_role, count(*)::BIGINT AS ticket_count FROM tickets GROUP BY reporter_role")


def summary_resolution_rate(spark: SparkSession, location: str) -> DataFrame:
    return stats.summary_resolution_rate(_tickets(spark, location))


RESOLUTION_RATE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE status = 'Resolved')::BIGINT AS resolved,
  count(*) FILTER (WHERE status IN ('Open', 'In Progress', 'Pending'))::BIGINT AS active,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'Resolved') / count(*) ELSE 0.0 END::DOUBLE
    AS resolution_rate
FROM tickets
"""


def resolution_days_by_product(spark: SparkSession, location: str) -> DataFrame:
    return stats.resolution_days_by_product(_tickets(spark, location))


MEAN_RESOLUTION_DAYS_PER_PRODUCT_SQL = """
SELECT product, count(*)::BIGINT AS resolved_tickets,
  (avg(epoch(updated_at) - epoch(created_at)) / 86400)::DOUBLE AS avg_resolution_days
FROM tickets WHERE status = 'Resolved' AND created_at IS NOT NULL AND updated_at IS NOT NULL
GROUP BY product
"""


def resolution_days_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return stats.resolution_days_quantiles(_tickets(spark, location))


def approx_distinct_devices_by_product(spark: SparkSession, location: str) -> DataFrame:
    return stats.approx_distinct_devices_by_product(_tickets(spark, location))


def monthly_ticket_volume(spark: SparkSession, location: str) -> DataFrame:
    return stats.monthly_ticket_volume(_tickets(spark, location))


TICKETS_PER_MONTH_AND_PRODUCT_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, product, count(*)::BIGINT AS ticket_count
FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def overdue_by_agent(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF,
                     days: int = SLA_DAYS) -> DataFrame:
    return stats.overdue_by_agent(_tickets(spark, location), as_of, days)


SLA_BREACHES_PER_AGENT_NAME_SQL = """
SELECT assigned_agent, count(*)::BIGINT AS overdue_tickets FROM tickets
WHERE assigned_agent IS NOT NULL AND status IS NOT NULL AND status <> 'Resolved'
  AND created_at < TIMESTAMPTZ '2027-01-10 00:00:00+00' - INTERVAL 7 DAY
GROUP BY assigned_agent
"""
