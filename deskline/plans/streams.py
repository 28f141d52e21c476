"""Streaming jobs run over the request-log files of a location until caught up.

Each function starts its streaming queries with an ``availableNow`` trigger
(all files present now, in as many micro-batches as the source allows), waits
for them, and returns the final result read from the written outputs.  Run
with the same ``run_dir`` again and the queries resume from their checkpoints.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from deskline.plans.dashboard import REPORT_AS_OF, SLA_DAYS
from deskline.plans.history import STATUS_INTERVALS_SQL
from deskline.plans.requests import INGEST_COLUMNS
from deskline.plans.workflow import ALERT_RECIPIENT, ALERT_SENDER
from deskline.session import new_run_dir
from deskline.sources.snapshots import write_tables
from deskline.sources.tables import read_table
from deskline.streaming import jobs

LOG_PATTERN = "api_requests*.parquet"


def _run_dir(spark: SparkSession, run_dir: str | None, job: str) -> str:
    return run_dir or new_run_dir(spark, job)


def stream_request_ingest(spark: SparkSession, location: str, run_dir: str | None = None,
                          pattern: str = LOG_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    run_dir = _run_dir(spark, run_dir, "stream-ingest")
    stream = jobs.request_stream(spark, location, pattern, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.ingest_stream(spark, stream, os.path.join(run_dir, "out"),
                                                os.path.join(run_dir, "checkpoint")))
    return jobs.ingested_requests(spark, os.path.join(run_dir, "out")).select(*INGEST_COLUMNS)


def stream_ticket_state(spark: SparkSession, location: str, run_dir: str | None = None,
                        pattern: str = LOG_PATTERN, max_files_per_trigger: int | None = None,
                        tickets_location: str | None = None) -> DataFrame:
    """Ticket state kept current by the streamed commands; history rows and rejects are written too."""
    run_dir = _run_dir(spark, run_dir, "stream-ticket-state")
    tables = tickets_location or location
    tickets = read_table(spark, tables, "tickets")
    out = os.path.join(run_dir, "out")
    state_q = jobs.ticket_state_stream(jobs.request_stream(spark, location, pattern, max_files_per_trigger),
                                       tickets, out, os.path.join(run_dir, "checkpoint-state"))
    log_q = jobs.command_log_stream(jobs.request_stream(spark, location, pattern, max_files_per_trigger),
                                    tickets, out, os.path.join(run_dir, "checkpoint-commands"))
    jobs.run_until_caught_up(state_q)
    jobs.run_until_caught_up(log_q)
    derived = jobs.history_and_rejects(spark, out, read_table(spark, tables, "ticket_timeline"))
    write_tables(os.path.join(run_dir, f"derived-{uuid.uuid4().hex[:12]}"), derived)
    return jobs.current_ticket_state(spark, out, tickets)


def stream_live_breakdowns(spark: SparkSession, location: str, run_dir: str | None = None,
                           pattern: str = LOG_PATTERN, max_files_per_trigger: int | None = None,
                           tickets_location: str | None = None) -> DataFrame:
    run_dir = _run_dir(spark, run_dir, "stream-breakdowns")
    out = os.path.join(run_dir, "out")
    stream = jobs.request_stream(spark, location, pattern, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.breakdown_stream(stream, out, os.path.join(run_dir, "checkpoint")))
    return jobs.live_breakdowns(spark, out, read_table(spark, tickets_location or location, "tickets"))


def stream_status_counts(spark: SparkSession, location: str, run_dir: str | None = None,
                         pattern: str = LOG_PATTERN, max_files_per_trigger: int | None = None,
                         tickets_location: str | None = None) -> DataFrame:
    run_dir = _run_dir(spark, run_dir, "stream-status-counts")
    tickets = read_table(spark, tickets_location or location, "tickets")
    out = os.path.join(run_dir, "out")
    stream = jobs.request_stream(spark, location, pattern, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.status_count_stream(stream, tickets, out, os.path.join(run_dir, "checkpoint")))
    return jobs.live_status_counts(spark, out, tickets)


def stream_manager_alerts(spark: SparkSession, location: str, run_dir: str | None = None,
                          pattern: str = LOG_PATTERN, max_files_per_trigger: int | None = None,
                          tickets_location: str | None = None, recipient: str | None = ALERT_RECIPIENT,
                          sender: str | None = ALERT_SENDER) -> DataFrame:
    run_dir = _run_dir(spark, run_dir, "stream-alerts")
    tickets = read_table(spark, tickets_location or location, "tickets")
    out = os.path.join(run_dir, "out")
    stream = jobs.request_stream(spark, location, pattern, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.alert_stream(stream, tickets, out, os.path.join(run_dir, "checkpoint"),
                                               recipient, sender))
    schema = "seq bigint, ticket_id bigint, sender string, recipient string, subject string, html string"
    return jobs.read_batches(spark, os.path.join(out, "outbox"), spark.createDataFrame([], schema).schema)


def stream_overdue_alerts(spark: SparkSession, location: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None, until: str = REPORT_AS_OF,
                          days: int = SLA_DAYS) -> DataFrame:
    """One alert per ticket from the moment it breaches the SLA, kept current while its history streams in."""
    run_dir = _run_dir(spark, run_dir, "stream-overdue")
    out = os.path.join(run_dir, "out")
    stream = jobs.table_stream(spark, location, "ticket_timeline", max_files_per_trigger=max_files_per_trigger)
    jobs.run_until_caught_up(jobs.overdue_alert_stream(stream, out, os.path.join(run_dir, "checkpoint"), until, days))
    return jobs.overdue_alerts(spark, out)


OVERDUE_ALERTS_SQL = f"""
WITH d AS (SELECT ticket_id, min(created_at) + INTERVAL 168 HOUR AS deadline FROM ticket_timeline
           WHERE event_text = 'Ticket successfully logged into CRM.' AND created_at IS NOT NULL GROUP BY ticket_id),
s AS (SELECT i.ticket_id, greatest(i.valid_from, d.deadline) AS overdue_since, i.status
      FROM ({STATUS_INTERVALS_SQL}) i JOIN d ON i.ticket_id = d.ticket_id
      WHERE i.status <> 'Resolved' AND (i.valid_to IS NULL OR i.valid_to > greatest(i.valid_from, d.deadline)))
SELECT ticket_id, min(overdue_since) AS overdue_since, arg_min(status, overdue_since) AS status
FROM s WHERE overdue_since < TIMESTAMPTZ '2027-01-10 00:00:00+00' GROUP BY ticket_id
"""
