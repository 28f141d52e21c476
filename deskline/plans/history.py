"""Status history, daily backlog and customer grouping reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import customers, history
from deskline.sources.tables import read_table

# Calendar of the backlog report: the span the stored tables cover.
BACKLOG_FIRST_DAY = date(2024, 1, 1)
BACKLOG_LAST_DAY = date(2026, 10, 31)


def ticket_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Each ticket's status intervals, rebuilt from its free-text history."""
    return history.ticket_status_history(read_table(spark, location, "ticket_timeline"))


STATUS_EVENTS_SQL = """
SELECT id AS event_id, ticket_id, created_at AS valid_from,
  CASE WHEN event_text = 'Ticket successfully logged into CRM.' THEN 'Open'
       WHEN starts_with(event_text, 'Status manually updated to: ')
         THEN nullif(substr(event_text, length('Status manually updated to: ') + 1), 'null')
       WHEN starts_with(event_text, 'Resolution logged and ticket closed: ') THEN 'Resolved'
       WHEN starts_with(event_text, 'Stage 2 Completed: CX Approved.') THEN 'Manager Review'
       WHEN starts_with(event_text, 'Stage 2 Completed: CX Rejected.') THEN 'Rejected'
       WHEN starts_with(event_text, 'Stage 2 Paused: CX requested info.') THEN 'Pending Info' END AS status
FROM ticket_timeline
WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
  AND (event_text = 'Ticket successfully logged into CRM.'
       OR starts_with(event_text, 'Status manually updated to: ')
       OR starts_with(event_text, 'Resolution logged and ticket closed: ')
       OR starts_with(event_text, 'Stage 2 Completed: CX Approved.')
       OR starts_with(event_text, 'Stage 2 Completed: CX Rejected.')
       OR starts_with(event_text, 'Stage 2 Paused: CX requested info.'))
"""

STATUS_INTERVALS_SQL = f"""
SELECT event_id, ticket_id, status, valid_from,
  lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from, event_id) AS valid_to
FROM ({STATUS_EVENTS_SQL})
"""


def daily_open_backlog(spark: SparkSession, location: str, first_day: date = BACKLOG_FIRST_DAY,
                       last_day: date = BACKLOG_LAST_DAY) -> DataFrame:
    """Tickets whose latest status at each day's end is Open, In Progress or Pending."""
    intervals = history.ticket_status_history(read_table(spark, location, "ticket_timeline"))
    return history.daily_open_backlog(spark, intervals, first_day, last_day)


DAILY_BACKLOG_SQL = f"""
WITH i AS ({STATUS_INTERVALS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, count(i.event_id)::BIGINT AS open_backlog
FROM d LEFT JOIN i ON i.status IN ('Open', 'In Progress', 'Pending')
  AND i.valid_from < (d.day + INTERVAL 1 DAY)::TIMESTAMPTZ
  AND (i.valid_to IS NULL OR i.valid_to >= (d.day + INTERVAL 1 DAY)::TIMESTAMPTZ)
GROUP BY d.day
"""


def duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Tickets grouped into customers by shared phone numbers or device serials, transitively."""
    return customers.customer_groups(read_table(spark, location, "tickets"))
