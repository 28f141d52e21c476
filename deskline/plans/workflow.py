"""Batch jobs that apply the request log to the stored tables and write new snapshots.

Each job reads the stored tables of a location, computes the change with the
operators in :mod:`deskline.operators.workflow`, writes the new snapshots,
history rows, outbox and rejects into a fresh run folder (inputs are never
overwritten) and returns its per-request verdicts, read back from the written
files.  The ticket history is append-only: the single-purpose jobs write only
the appended rows (``ticket_timeline_added``; the new history is the stored
table plus those rows), and the daily job writes a whole new snapshot.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions.calendar import utc_month
from deskline.functions.domain import RESOLVED
from deskline.operators import numbering, quality, stats
from deskline.operators import workflow as ops
from deskline.plans.dashboard import REPORT_AS_OF, SLA_DAYS
from deskline.plans.requests import ingest_request_log, load_requests, present_value_sql, scan_requests
from deskline.schemas import columns_of
from deskline.session import new_run_dir, work_root
from deskline.sources.snapshots import append_new_rows, finish_attempt, write_table, write_tables
from deskline.sources.tables import finished_attempt, read_table, table_folder, table_path

# Addresses of the desk's manager alerts.
ALERT_RECIPIENT = "manager@desk.example.org"
ALERT_SENDER = "alerts@desk.example.org"


def _read(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, location, t) for t in tables]


AGENT_ID_MARK = "agents_id_high_water"   # table of the highest agent id ever given out


def _agent_id_mark(spark: SparkSession, location: str, agents: DataFrame) -> DataFrame:
    """One row ``_base``: the highest agent id ever given out, also when that agent was deleted since."""
    base = numbering.max_id(agents)
    if table_folder(location, AGENT_ID_MARK):
        stored = spark.read.schema("id_high_water bigint").parquet(table_path(location, AGENT_ID_MARK))
        base = numbering.max_id(base.unionByName(stored.select(F.col("id_high_water").alias("_base"))), "_base")
    return base


def _timeline_out(history: DataFrame) -> DataFrame:
    return history.select(*columns_of("ticket_timeline"))


# ---------------------------------------------------------------- ticket commands

def apply_ticket_commands(spark: SparkSession, location: str, kinds=("assessment", "status", "resolution", "note"),
                          recipient: str | None = ALERT_RECIPIENT, sender: str | None = ALERT_SENDER,
                          run_dir: str | None = None) -> dict[str, DataFrame]:
    """Replay the log's ticket commands of the given kinds and write the results."""
    tickets, timeline = _read(spark, location, "tickets", "ticket_timeline")
    requests = load_requests(spark, location, *kinds)
    replay = ops.replay_commands(tickets, timeline, requests, recipient, sender)
    run_dir = run_dir or new_run_dir(spark, "ticket-commands")
    written = write_tables(run_dir, {
        "commands": replay.commands,
        "changes": replay.changes,
        "ticket_timeline_added": replay.history,
        "outbox": replay.alerts,
        "rejects": replay.rejects,
    })
    written["tickets"] = write_table(ops.apply_ticket_changes(tickets, written["changes"]),
                                     os.path.join(run_dir, "tickets"))
    return written


def ticket_command_replay(spark: SparkSession, location: str) -> DataFrame:
    """Changed stored tickets after replaying every ticket command: id, status, resolution, updated_at."""
    out = apply_ticket_commands(spark, location)
    return ops.replayed_tickets(read_table(spark, location, "tickets"), out["changes"])


def ticket_assess_batch(spark: SparkSession, location: str) -> DataFrame:
    out = apply_ticket_commands(spark, location, kinds=("assessment",))
    return out["commands"].select("seq", "ticket_id", "accepted", F.col("new_status").alias("next_status"),
                                  "event_text", "alert", "error")


def ticket_status_batch(spark: SparkSession, location: str) -> DataFrame:
    out = apply_ticket_commands(spark, location, kinds=("status",))
    return out["commands"].select("seq", "ticket_id", "accepted", "new_status", "event_text", "error")


def ticket_resolve_batch(spark: SparkSession, location: str) -> DataFrame:
    out = apply_ticket_commands(spark, location, kinds=("resolution",))
    return out["commands"].select("seq", "ticket_id", "accepted", "resolution", "event_text", "error")


def ticket_note_batch(spark: SparkSession, location: str) -> DataFrame:
    out = apply_ticket_commands(spark, location, kinds=("note",))
    return out["commands"].select("seq", "ticket_id", "accepted", "event_text", "error")


def ticket_touch(spark: SparkSession, location: str) -> DataFrame:
    """updated_at of every ticket an accepted updating command touched: its highest-seq command's ts."""
    tickets = read_table(spark, location, "tickets")
    commands = ops.ticket_commands(scan_requests(spark, location, "assessment", "status", "resolution"), tickets)
    return ops.ticket_changes(commands).select("id", "updated_at")


def manager_alert_outbox(spark: SparkSession, location: str, recipient: str | None = ALERT_RECIPIENT,
                         sender: str | None = ALERT_SENDER) -> DataFrame:
    """Alert e-mails for every accepted approval, appended to the lasting outbox table.

    The outbox is shared by all runs and known by location and seq: running again adds nothing.
    """
    tickets = read_table(spark, location, "tickets")
    commands = ops.ticket_commands(scan_requests(spark, location, "assessment"), tickets)
    alerts = ops.manager_alerts(commands, tickets, recipient, sender)
    outbox = os.path.join(work_root(spark), "deskline-outbox")
    return append_alerts(alerts, outbox, location).where(F.col("run") == location).drop("run")


def append_alerts(alerts: DataFrame, outbox: str, run: str) -> DataFrame:
    """Append a run's alerts to the outbox table of all runs, each once however often the run is repeated."""
    return append_new_rows(alerts.select(F.lit(run).alias("run"), "*"), outbox, ["run", "seq"])


# ---------------------------------------------------------------- creations

def ticket_create_batch(spark: SparkSession, location: str) -> DataFrame:
    """Create tickets from the log; writes the new tickets and timeline snapshots and the rejects."""
    tickets, timeline = _read(spark, location, "tickets", "ticket_timeline")
    created = ops.create_tickets(tickets, timeline, load_requests(spark, location, "create_ticket"))
    run_dir = new_run_dir(spark, "ticket-create")
    written = write_tables(run_dir, {"results": created.results, "new_tickets": created.new_rows,
                                     "ticket_timeline_added": created.history})
    write_tables(run_dir, {
        "tickets": tickets.unionByName(written["new_tickets"]),
        "rejects": written["results"].where(~F.col("accepted")).select("seq", "error"),
    })
    return written["results"]


def _agent_creation(spark: SparkSession, location: str):
    agents = read_table(spark, location, "agents")
    return agents, ops.create_agents(agents, load_requests(spark, location, "create_agent"),
                                     _agent_id_mark(spark, location, agents))


def agent_create_batch(spark: SparkSession, location: str) -> DataFrame:
    agents, created = _agent_creation(spark, location)
    run_dir = new_run_dir(spark, "agent-create")
    written = write_tables(run_dir, {"results": created.results, "new_agents": created.new_rows})
    write_tables(run_dir, {"agents": agents.unionByName(written["new_agents"]),
                           "rejects": written["results"].where(~F.col("accepted")).select("seq", "error")})
    return written["results"]


def table_append(spark: SparkSession, location: str) -> DataFrame:
    """Append accepted new agents to a new copy of the agents table; returns the appended rows."""
    agents, created = _agent_creation(spark, location)
    run_dir = new_run_dir(spark, "agent-append")
    new_rows = write_table(created.new_rows, os.path.join(run_dir, "appended"))
    write_table(agents.unionByName(new_rows), os.path.join(run_dir, "agents"))
    return new_rows


def agent_delete_batch(spark: SparkSession, location: str) -> DataFrame:
    agents = read_table(spark, location, "agents")
    deletion = ops.delete_agents(agents, load_requests(spark, location, "delete_agent"))
    run_dir = new_run_dir(spark, "agent-delete")
    written = write_tables(run_dir, {"results": deletion.results})
    write_tables(run_dir, {
        "agents": agents.join(written["results"].where("deleted").select(F.col("agent_id").alias("id")),
                              "id", "left_anti"),
        AGENT_ID_MARK: _agent_id_mark(spark, location, agents).withColumnRenamed("_base", "id_high_water"),
        "rejects": written["results"].where(~F.col("deleted")).select("seq", "error"),
    })
    return written["results"]


def carbon_create_batch(spark: SparkSession, location: str) -> DataFrame:
    credits = read_table(spark, location, "carbon_credits")
    created = ops.create_credits(credits, load_requests(spark, location, "create_credit"))
    run_dir = new_run_dir(spark, "carbon-create")
    written = write_tables(run_dir, {"results": created.results, "new_credits": created.new_rows})
    write_tables(run_dir, {"carbon_credits": credits.unionByName(written["new_credits"]),
                           "rejects": written["results"].where(~F.col("accepted")).select("seq", "error")})
    return written["results"]


def carbon_status_batch(spark: SparkSession, location: str) -> DataFrame:
    credits = read_table(spark, location, "carbon_credits")
    change = ops.set_credit_status(credits, load_requests(spark, location, "credit_status"))
    run_dir = new_run_dir(spark, "carbon-status")
    written = write_tables(run_dir, {"commands": change.commands, "changes": change.changes})
    write_tables(run_dir, {"carbon_credits": change.credits, "rejects": change.rejects})
    return written["changes"]


# ---------------------------------------------------------------- the daily job

DAILY_TABLES = ("tickets", "ticket_timeline", "agents", AGENT_ID_MARK, "carbon_credits", "outbox", "rejects", "dashboard")

def run_daily_job(spark: SparkSession, location: str, run_dir: str, as_of: str = REPORT_AS_OF,
                  days: int = SLA_DAYS, recipient: str | None = ALERT_RECIPIENT,
                  sender: str | None = ALERT_SENDER, log: DataFrame | None = None) -> dict[str, DataFrame]:
    """Ingest the log (``log``, or the location's), apply every change, write new snapshots and report the dashboard.

    Each attempt writes aside and is named in ``run_dir`` when all its tables are
    there; a repeated run that was finished returns them as they are.  ``run_dir``
    can be the location of the next run.

    Ticket commands are checked against the stored tickets, so those naming
    tickets created in the same log are not found.  Agents and credits created
    in the log can be deleted or changed by its later requests only.
    """
    done = finished_attempt(run_dir)
    if done:
        return {name: spark.read.parquet(os.path.join(done, name)) for name in DAILY_TABLES}
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(run_dir, attempt)
    tickets, timeline, agents, credits = _read(spark, location, "tickets", "ticket_timeline", "agents",
                                               "carbon_credits")
    requests = ingest_request_log(spark, location, os.path.join(folder, "ingest"), log)["requests"]
    id_mark = _agent_id_mark(spark, location, agents)
    work = os.path.join(folder, "work")

    # The four changes below read only the ingested log and the stored tables,
    # so their Spark jobs are submitted concurrently from driver threads.
    def ticket_creations():
        created = ops.create_tickets(tickets, timeline, requests)
        return write_tables(os.path.join(work, "create"), {
            "results": created.results, "new_tickets": created.new_rows, "history": created.history})

    def ticket_commands():
        folder = os.path.join(work, "replay")
        commands = write_table(ops.ticket_commands(requests, tickets), os.path.join(folder, "commands"))
        return {"commands": commands, **write_tables(folder, {
            "changes": ops.ticket_changes(commands),
            "outbox": ops.manager_alerts(commands, tickets, recipient, sender)})}

    def agent_changes():
        new_agents = ops.create_agents(agents, requests, id_mark)
        step = write_tables(os.path.join(work, "agents"), {"results": new_agents.results,
                                                           "new_agents": new_agents.new_rows})
        grown = agents.unionByName(step["new_agents"])
        deletion = ops.delete_agents(grown, requests, step["results"])
        deleted = write_tables(os.path.join(work, "agents-deleted"), {"results": deletion.results})
        return step, grown, deletion, deleted["results"]

    def credit_changes():
        new_credits = ops.create_credits(credits, requests)
        step = write_tables(os.path.join(work, "credits"), {"results": new_credits.results,
                                                            "new_credits": new_credits.new_rows})
        return step, ops.set_credit_status(credits.unionByName(step["new_credits"]), requests, step["results"])

    with ThreadPoolExecutor(max_workers=4) as pool:
        runs = [pool.submit(f) for f in (ticket_creations, ticket_commands, agent_changes, credit_changes)]
        step1, step2, (step3, agents_1, deletion, deleted), (step4, status_change) = [r.result() for r in runs]

    # History ids continue after the creation rows, so command history comes second.
    timeline_1 = timeline.unionByName(_timeline_out(step1["history"]))
    accepted = step2["commands"].where(F.col("accepted"))
    command_history = ops.history_rows(accepted, timeline_1)
    tickets_1 = tickets.unionByName(step1["new_tickets"])
    rejects = (step1["results"].where(~F.col("accepted")).select("seq", F.lit("ticket_create").alias("job"), "error")
               .unionByName(step2["commands"].where(~F.col("accepted"))
                            .select("seq", F.lit("ticket_command").alias("job"), "error"))
               .unionByName(step3["results"].where(~F.col("accepted"))
                            .select("seq", F.lit("agent_create").alias("job"), "error"))
               .unionByName(deleted.where(~F.col("deleted"))
                            .select("seq", F.lit("agent_delete").alias("job"), "error"))
               .unionByName(step4["results"].where(~F.col("accepted"))
                            .select("seq", F.lit("credit_create").alias("job"), "error"))
               .unionByName(status_change.rejects.select("seq", F.lit("credit_status").alias("job"), "error")))
    snapshots = write_tables(folder, {
        "tickets": ops.apply_ticket_changes(tickets_1, step2["changes"]),
        "ticket_timeline": timeline_1.unionByName(_timeline_out(command_history)),
        "agents": deletion.agents,
        AGENT_ID_MARK: numbering.max_id(agents_1.select("id").union(id_mark)).withColumnRenamed("_base", "id_high_water"),
        "carbon_credits": status_change.credits,
        "outbox": step2["outbox"],
        "rejects": rejects,
    })
    snapshots["dashboard"] = write_table(stats.dashboard(snapshots["tickets"], as_of, days),
                                         os.path.join(folder, "dashboard"))
    finish_attempt(spark, run_dir, attempt)
    return snapshots


def log_apply_and_report(spark: SparkSession, location: str) -> DataFrame:
    """The daily job; returns the dashboard over the new tickets snapshot."""
    return run_daily_job(spark, location, new_run_dir(spark, "daily"))["dashboard"]


def monthly_logs(log: DataFrame) -> list[tuple[str, DataFrame]]:
    """The log's requests by the UTC month of the run that takes them, in order; late ones join the current run.

    A month begins with the first request of that month or a later one, so the
    months' first requests (one row each) settle where every run starts.
    """
    month = utc_month(F.col("ts"))
    firsts = log.where("ts is not null").groupBy(month.alias("month")).agg(F.min("seq").alias("seq")).orderBy(F.desc("month")).collect()
    runs, end = [], None
    for month, seq in firsts:
        if end is None or seq < end:
            runs.append((month, seq, end))
            end = seq
    # Requests without a time before the first month's belong to it too.
    runs = [(month, None if i == len(runs) - 1 else start, end) for i, (month, start, end) in enumerate(runs)]
    return [(month, log.where((F.lit(start is None) | (F.col("seq") >= F.lit(start))) & (F.lit(end is None) | (F.col("seq") < F.lit(end)))))
            for month, start, end in reversed(runs)]


def run_monthly_jobs(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Run the daily job for each month of the log, each on the tables that the last one left; one row per run.

    Runs are kept below ``folder`` by month, with one outbox for all.  Repeating
    a call that broke off goes on with the first unfinished month.
    """
    outbox, reports = os.path.join(folder, "outbox"), []
    for month, log in monthly_logs(read_table(spark, location, "api_requests")):
        run_dir = os.path.join(folder, f"run-{month}")
        out = run_daily_job(spark, location, run_dir, log=log)
        alerts = append_alerts(out["outbox"], outbox, month)
        location = run_dir
        report = log.agg(F.lit(month).alias("run"), F.count_distinct("seq").alias("requests"))
        for counts in (out["tickets"].agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("status") == RESOLVED).alias("resolved")),
                       out["agents"].agg(F.count(F.lit(1)).alias("agents")),
                       out[AGENT_ID_MARK].agg(F.max("id_high_water").alias("last_agent_id")),
                       out["carbon_credits"].agg(F.count(F.lit(1)).alias("credits")),
                       alerts.where(F.col("run") <= month).agg(F.count(F.lit(1)).alias("alerts"))):
            report = report.crossJoin(counts)  # one row each
        reports.append(report)
    return reduce(DataFrame.union, reports) if reports else spark.createDataFrame([], RUN_REPORT)


RUN_REPORT = ("run string, requests bigint, tickets bigint, resolved bigint, agents bigint, last_agent_id bigint, "
              "credits bigint, alerts bigint")


def successive_log_runs(spark: SparkSession, location: str) -> DataFrame:
    """State of the stored tables after each monthly run over the request log."""
    return run_monthly_jobs(spark, location, new_run_dir(spark, "monthly"))


# ---------------------------------------------------------------- integrity

def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every history and notification row's ticket reference: ok, null or orphan."""
    tickets, timeline, notifications = _read(spark, location, "tickets", "ticket_timeline", "notifications")
    return quality.check_foreign_keys({"ticket_timeline": timeline, "notifications": notifications}, tickets)


TICKET_REFERENCE_CHECK_SQL = """
SELECT 'ticket_timeline' AS table_name, h.id,
  CASE WHEN h.ticket_id IS NULL THEN 'null' WHEN t.id IS NOT NULL THEN 'ok' ELSE 'orphan' END AS outcome
FROM ticket_timeline h LEFT JOIN tickets t ON h.ticket_id = t.id
UNION ALL
SELECT 'notifications', n.id,
  CASE WHEN n.ticket_id IS NULL THEN 'null' WHEN t.id IS NOT NULL THEN 'ok' ELSE 'orphan' END
FROM notifications n LEFT JOIN tickets t ON n.ticket_id = t.id
"""


CREDIT_STATUS_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id, body FROM api_requests
           WHERE method = 'PATCH' AND route = '/api/carbon/:id/status'),
j AS (SELECT seq, target_id, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r),
a AS (SELECT seq, target_id AS id, b->>'$.status' AS status FROM j
      WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND target_id IN (SELECT id FROM carbon_credits))
SELECT id, arg_max_null(status, seq) AS status FROM a GROUP BY id
"""

AGENT_DELETIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id, body FROM api_requests
           WHERE method = 'DELETE' AND route = '/api/agents/:id'),
o AS (SELECT seq, target_id FROM r
      WHERE body IS NULL OR (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body::JSON END) = 'OBJECT')),
f AS (SELECT target_id, min(seq) AS first FROM o WHERE target_id IS NOT NULL GROUP BY target_id),
d AS (SELECT o.seq, o.target_id AS agent_id,
        coalesce(o.target_id IN (SELECT id FROM agents) AND o.seq = f.first, false) AS deleted
      FROM o LEFT JOIN f ON o.target_id = f.target_id)
SELECT seq, agent_id, deleted, CASE WHEN NOT deleted THEN 'Agent not found.' END AS error FROM d
"""


_ACCEPTED_UPDATES_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, method, route, target_id, body FROM api_requests),
k AS (SELECT seq, ts, target_id,
        CASE method || ' ' || route
          WHEN 'PATCH /api/tickets/:id/assessment' THEN 'assessment'
          WHEN 'PATCH /api/tickets/:id/status' THEN 'status'
          WHEN 'PATCH /api/tickets/:id/resolution' THEN 'resolution' END AS kind,
        CASE WHEN json_valid(body) THEN body::JSON END AS b
      FROM r)
SELECT seq, ts, target_id AS id, kind,
  CASE kind WHEN 'status' THEN b->>'$.status' WHEN 'resolution' THEN 'Resolved'
    ELSE CASE b->>'$.decision' WHEN 'Approved for Manager Review' THEN 'Manager Review'
      WHEN 'Rejected' THEN 'Rejected' ELSE 'Pending Info' END END AS new_status,
  CASE WHEN kind = 'resolution' THEN b->>'$.resolution' END AS resolution
FROM k
WHERE kind IS NOT NULL AND b IS NOT NULL AND json_type(b) = 'OBJECT' AND target_id IN (SELECT id FROM tickets)
  AND (kind = 'status'
       OR (kind = 'resolution' AND {present_value_sql('resolution')})
       OR (kind = 'assessment' AND {present_value_sql('decision')} AND json_type(b, '$.decision') = 'VARCHAR'
           AND b->>'$.decision' IN ('Approved for Manager Review', 'Rejected', 'More Information Required')))
"""

TICKET_TOUCH_SQL = f"""
SELECT id, arg_max(ts, seq) AS updated_at FROM ({_ACCEPTED_UPDATES_SQL}) GROUP BY id
"""

REPLAYED_TICKETS_SQL = f"""
WITH u AS ({_ACCEPTED_UPDATES_SQL}),
s AS (SELECT id, arg_max_null(new_status, seq) AS status, arg_max(ts, seq) AS updated_at,
        arg_max(resolution, seq) FILTER (WHERE kind = 'resolution') AS new_resolution
      FROM u GROUP BY id)
SELECT s.id, s.status, coalesce(s.new_resolution, t.resolution) AS resolution, s.updated_at
FROM s JOIN tickets t ON s.id = t.id
"""
