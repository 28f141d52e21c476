"""The daily job's snapshots and dashboard agree with the separate batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import norm

from deskline.operators import stats
from deskline.operators import workflow as ops
from deskline.plans import requests as request_plans
from deskline.plans import workflow as jobs
from deskline.schemas import schema_of
from deskline.sources.tables import read_table


def test_daily_job(spark, data_root, tmp_path):
    location = os.path.join(data_root, "odd")
    out = jobs.run_daily_job(spark, location, str(tmp_path / "run"))
    tickets = read_table(spark, location, "tickets")
    timeline = read_table(spark, location, "ticket_timeline")
    agents = read_table(spark, location, "agents")
    credits = read_table(spark, location, "carbon_credits")
    log = request_plans.load_requests(spark, location)

    created = ops.create_tickets(tickets, timeline, log)
    changes = ops.ticket_changes(ops.ticket_commands(log, tickets))
    want_tickets = ops.apply_ticket_changes(tickets.unionByName(created.new_rows), changes)
    got_rows = sorted((tuple(norm(v) for v in r) for r in out["tickets"].collect()), key=repr)
    want_rows = sorted((tuple(norm(v) for v in r) for r in want_tickets.collect()), key=repr)
    assert got_rows == want_rows

    new_history = out["ticket_timeline"].join(timeline.select("id"), "id", "left_anti")
    accepted_commands = ops.ticket_commands(log, tickets).where("accepted").count()
    assert new_history.count() == created.history.count() + accepted_commands
    assert out["ticket_timeline"].select("id").distinct().count() == out["ticket_timeline"].count()

    new_agents = ops.create_agents(agents, log).new_rows.count()
    created_agents = ops.create_agents(agents, log)
    deleted = ops.delete_agents(agents.unionByName(created_agents.new_rows), log, created_agents.results)
    assert out["agents"].count() == agents.count() + new_agents - deleted.results.where("deleted").count()
    assert out["carbon_credits"].count() == credits.count() + ops.create_credits(credits, log).new_rows.count()

    board = out["dashboard"].first().asDict(recursive=True)
    want = stats.dashboard(want_tickets, "2027-01-10T00:00:00+00:00").first().asDict(recursive=True)
    assert board == want
    assert out["rejects"].groupBy("seq", "job").count().where(F.col("count") > 1).count() == 0


def test_a_broken_run_is_repeated_and_a_finished_one_kept(spark, data_root, tmp_path, monkeypatch):
    location, run = os.path.join(data_root, "odd"), str(tmp_path / "run")

    def fail(*args):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.stats, "dashboard", fail)
        with pytest.raises(RuntimeError):
            jobs.run_daily_job(spark, location, run)
    first = jobs.run_daily_job(spark, location, run)
    again = jobs.run_daily_job(spark, location, run)
    other = jobs.run_daily_job(spark, location, str(tmp_path / "other"))
    for name in ("tickets", "ticket_timeline", "agents", "carbon_credits", "outbox", "rejects", "dashboard"):
        rows = [sorted(map(str, out[name].collect())) for out in (first, again, other)]
        assert rows[0] == rows[1] == rows[2], name
    assert first["tickets"].inputFiles() == again["tickets"].inputFiles()


def test_the_outbox_holds_the_alerts_of_all_runs_once(spark, data_root, tmp_path):
    location, outbox = os.path.join(data_root, "odd"), str(tmp_path / "outbox")
    alerts = jobs.manager_alert_outbox(spark, location)
    assert sorted(alerts.collect()) == sorted(jobs.manager_alert_outbox(spark, location).collect()) and not alerts.isEmpty()
    jobs.append_alerts(alerts.where("seq % 2 = 0"), outbox, "a")
    jobs.append_alerts(alerts, outbox, "a")
    assert jobs.append_alerts(alerts, outbox, "b").count() == 2 * alerts.count()


def test_monthly_runs_go_on_from_each_other(spark, data_root, tmp_path):
    """Each run equals the daily job on its month's requests, and a repeated call changes nothing."""
    location = os.path.join(data_root, "odd")
    report = jobs.run_monthly_jobs(spark, location, str(tmp_path / "runs")).collect()
    assert report == jobs.run_monthly_jobs(spark, location, str(tmp_path / "runs")).collect()
    log = sorted({(r.seq, r.ts) for r in read_table(spark, location, "api_requests").collect()})
    latest, months = log[0][1], {}
    for seq, ts in log:
        latest = max(latest, ts)
        months.setdefault(latest.strftime("%Y-%m"), []).append(seq)
    assert [(r.run, r.requests) for r in report] == [(m, len(s)) for m, s in months.items()] and len(report) > 1
    alerts = 0
    for i, r in enumerate(report):
        requests = read_table(spark, location, "api_requests").where(F.col("seq").isin(months[r.run]))
        before = str(tmp_path / "runs" / f"run-{report[i - 1].run}") if i else location
        out = jobs.run_daily_job(spark, before, str(tmp_path / r.run), log=requests)
        alerts += out["outbox"].count()
        assert (r.tickets, r.agents, r.credits, r.alerts) == (*[out[t].count() for t in ("tickets", "agents", "carbon_credits")], alerts)
        assert r.resolved == out["tickets"].where("status = 'Resolved'").count()
    assert [r.last_agent_id for r in report] == sorted(r.last_agent_id for r in report)


def test_agents_and_credits_follow_the_log(spark, data_root, tmp_path):
    """Made-up requests: a new agent and a new credit are named before and after their creation."""
    source, first, second = os.path.join(data_root, "odd"), str(tmp_path / "first"), str(tmp_path / "second")
    stored = {t: read_table(spark, source, t) for t in ("tickets", "ticket_timeline", "agents", "carbon_credits")}
    agent, credit = [stored[t].agg(F.max("id")).first()[0] + 1 for t in ("agents", "carbon_credits")]
    new_agent = ("POST", "/api/agents", None, '{"name": "New", "role": "Field Agent"}')
    requests = [("DELETE", "/api/agents/:id", agent, None), new_agent, ("DELETE", "/api/agents/:id", agent, None),
                ("PATCH", "/api/carbon/:id/status", credit, '{"status": "Early"}'),
                ("POST", "/api/carbon", None, '{"credits_issued": 1.50}')]
    columns = "seq bigint, ts timestamp, method string, route string, target_id bigint, body string"

    def write_log(folder, rows):
        log = spark.createDataFrame([(i, None, *row) for i, row in enumerate(rows)], columns)
        log.select(*schema_of("api_requests").fieldNames()).write.parquet(f"{folder}/api_requests")

    for table, rows in stored.items():
        rows.write.parquet(f"{first}/{table}")
    write_log(first, requests)
    out = jobs.run_daily_job(spark, first, second)
    assert {(r.seq, r.job) for r in out["rejects"].collect()} == {(0, "agent_delete"), (3, "credit_status")}
    assert out["agents"].where(F.col("id") == agent).isEmpty()
    assert out["carbon_credits"].where(F.col("id") == credit).first().status == "Pending"

    write_log(second, [new_agent])
    assert [r.id for r in jobs.agent_create_batch(spark, second).collect()] == [agent + 1]
