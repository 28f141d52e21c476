"""Hand-built edge cases with results worked out by hand.

All rows are made up for these tests.  Times are UTC and the report time is
2026-03-20 00:00:00.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deskline.operators import agents as agent_ops
from deskline.operators import numbering, stats
from deskline.operators import tickets as ticket_ops
from deskline.operators import workflow as ops
from deskline.schemas import TICKETS_DDL
from deskline.sources.requests import parse_requests

AS_OF = "2026-03-20T00:00:00+00:00"
UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


# id, ref, name, serial, product, source, reporter, agent, priority, status, created, updated
ROWS = [
    (1, "TKT-25-001", "Test One", "GZGY-00001", "ICS Klik", "Phone", "Customer", "Agent A", "High", "Resolved",
     ts(2025, 12, 30), ts(2026, 1, 1)),
    (2, "RPR-26-001", "Test Two", "gpgy-00002", "ICS Singapore", "WhatsApp", "Field Agent", "Agent A", "Medium",
     "Resolved", ts(2026, 3, 1), ts(2026, 3, 4)),
    (3, "RPL-26-002", "Test Three", "GZI-00003", "ECD", "Google Form", "Field Agent", "Agent B", "Low", "Open",
     ts(2026, 3, 13), ts(2026, 3, 13)),
    (4, "TKT-26-003", "Test Four", "GZEP-00004", "EPC", "Manual", "Customer", "Agent B", None, "In Progress",
     ts(2026, 3, 12, 23, 59, 59), ts(2026, 3, 14)),
    (5, "RPR-26-004", "Test 100%", None, None, None, None, "agent a", "High", "Rejected",
     ts(2026, 3, 2), ts(2026, 3, 3)),
    (6, "TKT-26-005", "Test Six", "XX-6", "ICS Klik", "Phone", "Customer", "Agent A", "High", "Pending Info",
     ts(2026, 3, 19), ts(2026, 3, 19)),
    (7, "TKT-26-006", "Test Seven", "GZGY-00007", "ICS Klik", "Phone", "Customer", None, "Medium", None,
     ts(2026, 2, 1), ts(2026, 2, 2)),
    (8, "TKT-26-007", "Test Eight", "GZI-00008", "ECD", "Manual", "Field Agent", "Agent Gone", "Low", "Open",
     None, None),
]


@pytest.fixture(scope="module")
def tickets(spark):
    full = [(i, ref, name, None, None, serial, product, None, None, source, reporter, None, agent, prio, status,
             None, created, updated, None)
            for i, ref, name, serial, product, source, reporter, agent, prio, status, created, updated in ROWS]
    return spark.createDataFrame(full, TICKETS_DDL)


@pytest.fixture(scope="module")
def agents(spark):
    rows = [(1, "Agent A"), (2, "Agent B"), (3, "Agent B"), (4, "Agent C")]
    return spark.createDataFrame([(i, n, "Field Agent", None, None, None, None, None) for i, n in rows],
                                 "id bigint, name string, role string, region string, phone string, "
                                 "channel string, email string, created_at timestamp")


def test_dashboard(tickets):
    row = stats.dashboard(tickets, AS_OF).first().asDict(recursive=True)
    assert (row["total"], row["resolved"], row["open"], row["in_progress"], row["pending"]) == (8, 2, 2, 1, 0)
    assert row["avg_resolution_days"] == 3          # mean of 2 and 3 days is 2.5, rounded up
    assert row["overdue"] == 2                      # ids 4 and 5
    as_map = {r["value"]: r["count"] for r in row["by_product"]}
    assert as_map == {"ICS Klik": 3, "ECD": 2, "ICS Singapore": 1, "EPC": 1, None: 1}
    assert {r["value"]: r["count"] for r in row["by_channel"]} == {
        "Phone": 3, "Manual": 2, "WhatsApp": 1, "Google Form": 1, None: 1}
    assert {r["value"]: r["count"] for r in row["by_priority"]} == {"High": 3, "Medium": 2, "Low": 2, None: 1}
    assert {r["value"]: r["count"] for r in row["by_reporter"]} == {"Customer": 4, "Field Agent": 3, None: 1}


def test_dashboard_of_empty_table(spark):
    row = stats.dashboard(spark.createDataFrame([], TICKETS_DDL), AS_OF).first().asDict()
    assert [row[k] for k in ("total", "resolved", "open", "in_progress", "pending", "avg_resolution_days",
                             "overdue")] == [0] * 7
    assert row["by_product"] == row["by_channel"] == row["by_priority"] == row["by_reporter"] == []


def test_scalar_reports_agree_with_dashboard(tickets):
    assert stats.stats_overdue(tickets, AS_OF).first()["overdue"] == 2
    assert stats.stats_avg_resolution_days(tickets).first()["avg_resolution_days"] == 3
    pivot = stats.stats_active_pivot(tickets).first()
    assert (pivot["open"], pivot["in_progress"], pivot["pending"]) == (2, 1, 0)


def test_rounding_of_negative_half(spark):
    rows = [(1, "R-1", "x", "Resolved", ts(2026, 1, 3, 12), ts(2026, 1, 1))]
    df = spark.createDataFrame(rows, "id bigint, ticket_ref string, customer_name string, status string, "
                                     "created_at timestamp, updated_at timestamp")
    assert stats.stats_avg_resolution_days(df).first()[0] == -2   # -2.5 days rounds up to -2


def test_workload(tickets, agents):
    got = {r["id"]: (r["total_tickets"], r["resolved_tickets"], r["open_tickets"], r["position"])
           for r in agent_ops.agent_workload_report(agents, tickets).collect()}
    assert got == {1: (3, 2, 0, 1), 2: (2, 0, 2, 2), 3: (2, 0, 2, 3), 4: (0, 0, 0, 4)}


def test_newest_first(tickets):
    got = [r["id"] for r in ticket_ops.tickets_newest_first(tickets).orderBy("position").collect()]
    assert got == [8, 6, 3, 4, 5, 2, 7, 1]


@pytest.mark.parametrize("q,expected", [("gzgy", {1, 7}), ("g_gy", {1, 2, 7}), ("rpr", {2, 5}),
                                        ("%", set(range(1, 9))), ("\\%", {5}), ("100\\%", {5}),
                                        ("T\\est", set(range(1, 9)))])
def test_search(tickets, q, expected):
    assert {r["id"] for r in ticket_ops.tickets_search(tickets, q).collect()} == expected


def test_filters_with_all(tickets):
    assert ticket_ops.tickets_by_status(tickets, "All").count() == 8
    assert ticket_ops.tickets_by_product(tickets, "All").count() == 0
    assert ticket_ops.tickets_by_status(tickets, "").count() == 8


def test_year_counts(spark, tickets):
    years = spark.createDataFrame([("25",), ("26",), ("27",)], "yy string")
    credits = spark.createDataFrame([], "cc_ref string")
    got = {(r["kind"], r["yy"]): r["ref_count"] for r in numbering.ref_year_counts(tickets, credits, years).collect()}
    assert got[("ticket", "25")] == 1 and got[("ticket", "26")] == 7 and got[("ticket", "27")] == 0


def _log(spark, rows):
    """Made-up request log rows: (seq, ts, method, route, target_id, body)."""
    raw = spark.createDataFrame(
        rows, "seq bigint, ts timestamp, method string, route string, target_id bigint, body string")
    return parse_requests(raw).checkpoint()


def test_creation_numbers_and_rejects(spark, tickets):
    timeline = spark.createDataFrame([], "id bigint, ticket_id bigint, event_text string, created_at timestamp")
    body = lambda **kw: json.dumps(kw)
    log = _log(spark, [
        (10, ts(2026, 3, 20), "POST", "/api/tickets", None, body(customer_name="A", issue_type="Replacement Request")),
        (11, ts(2026, 3, 20), "POST", "/api/tickets", None, body(customer_name=None, issue_type="Damaged Unit")),
        (12, ts(2026, 3, 20), "POST", "/api/tickets", None, body(customer_name="C", issue_type="Damaged Unit")),
        (13, ts(2027, 1, 2), "POST", "/api/tickets", None, body(customer_name="D")),
        (14, ts(2026, 3, 21), "POST", "/api/tickets", None, body(customer_name="E" * 101)),
        (15, ts(2026, 3, 21), "POST", "/api/tickets", None, body(customer_name="F" + " " * 120)),
    ])
    created = ops.create_tickets(tickets, timeline, log)
    got = {r["seq"]: (r["accepted"], r["ticket_ref"], r["id"]) for r in created.results.collect()}
    assert got == {10: (True, "RPL-26-008", 9), 11: (False, None, None), 12: (True, "RPR-26-009", 10),
                   13: (True, "TKT-27-001", 11), 14: (False, None, None), 15: (True, "TKT-26-010", 12)}
    new = {r["id"]: (r["status"], r["priority"]) for r in created.new_rows.collect()}
    assert new[11] == ("Open", None)
    assert created.history.count() == 4


def test_numbers_past_999_are_not_cut(spark):
    rows = spark.createDataFrame([(i, "26") for i in range(1, 1003)], "seq bigint, yy string")
    stored = spark.createDataFrame([("26", 0)], "yy string, ref_count bigint")
    refs = numbering.number_per_year(rows, stored).select(numbering.credit_ref("yy", "number").alias("r"), "seq")
    got = {r["seq"]: r["r"] for r in refs.collect()}
    assert got[1] == "CC-26-001" and got[999] == "CC-26-999" and got[1000] == "CC-26-1000"


def test_command_replay_rules(spark, tickets):
    body = lambda **kw: json.dumps(kw)
    route = "/api/tickets/:id/"
    log = _log(spark, [
        (20, ts(2026, 3, 21, 1), "PATCH", route + "resolution", 3, body(resolution="fixed")),
        (21, ts(2026, 3, 21, 2), "PATCH", route + "status", 3, body(status="Open")),
        (22, ts(2026, 3, 21, 3), "POST", route + "note", 3, body(text="called")),
        (23, ts(2026, 3, 21, 4), "PATCH", route + "assessment", 4, body(decision="Approved for Manager Review", notes="")),
        (24, ts(2026, 3, 21, 5), "PATCH", route + "assessment", 4, body(decision="Approved for Manager Review")),
        (25, ts(2026, 3, 21, 6), "PATCH", route + "status", 6, body(status=None)),
        (26, ts(2026, 3, 21, 7), "PATCH", route + "assessment", 99, body(decision="Maybe")),
        (27, ts(2026, 3, 21, 8), "PATCH", route + "assessment", 99, body(decision="Rejected")),
        (28, ts(2026, 3, 21, 9), "PATCH", route + "resolution", 3, body(resolution=0)),
        (29, ts(2026, 3, 21, 9), "POST", route + "note", 3, body(text="   ")),
    ])
    timeline = spark.createDataFrame([], "id bigint, ticket_id bigint, event_text string, created_at timestamp")
    replay = ops.replay_commands(tickets, timeline, log, "boss@example.org", "desk@example.org")
    state = {r["id"]: r for r in replay.tickets.collect()}
    assert (state[3]["status"], state[3]["resolution"]) == ("Open", "fixed")
    assert state[3]["updated_at"].astimezone(UTC) == ts(2026, 3, 21, 2)
    assert state[4]["status"] == "Manager Review"
    assert state[6]["status"] is None and state[6]["updated_at"].astimezone(UTC) == ts(2026, 3, 21, 6)
    errors = {r["seq"]: r["error"] for r in replay.rejects.collect()}
    assert errors == {26: "Invalid assessment decision", 27: "Ticket not found", 28: "Resolution text is required."}
    texts = {r["seq"]: r["event_text"] for r in replay.history.collect()}
    assert texts[23] == texts[24] == ('Stage 2 Completed: CX Approved. Notes: "None". '
                                      "Ownership transferred to Carbon Manager.")
    assert texts[25] == "Status manually updated to: null" and texts[29] == "Note added:    "
    alerts = replay.alerts.collect()
    assert sorted(a["seq"] for a in alerts) == [23, 24]
    assert alerts[0]["subject"] == "⚠️ Action Required: TKT-26-003"
    none = ops.replay_commands(tickets, timeline, log, None, None).alerts
    assert none.count() == 0


def test_credit_amounts(spark):
    credits = spark.createDataFrame([], "id bigint, cc_ref string, product string, serial_number string, "
                                        "region string, credits_issued decimal(10,2), status string, "
                                        "created_at timestamp")
    bodies = ['{"credits_issued": 0}', '{"credits_issued": "0"}', '{"credits_issued": "1.005"}',
              '{"credits_issued": -2, "status": ""}', '{"credits_issued": "abc"}', '{"credits_issued": 100000000}',
              '{"credits_issued": " 2.5e1 ", "status": "Verified"}', '{"credits_issued": "NaN"}']
    log = _log(spark, [(i + 1, ts(2026, 5, 1), "POST", "/api/carbon", None, b) for i, b in enumerate(bodies)])
    got = {r["seq"]: (r["accepted"], r["cc_ref"], None if r["credits_issued"] is None else str(r["credits_issued"]),
                      r["status"]) for r in ops.create_credits(credits, log).results.collect()}
    assert got == {1: (False, None, None, None), 2: (True, "CC-26-001", "0.00", "Pending"),
                   3: (True, "CC-26-002", "1.01", "Pending"), 4: (True, "CC-26-003", "-2.00", "Pending"),
                   5: (False, None, None, None), 6: (False, None, None, None),
                   7: (True, "CC-26-004", "25.00", "Verified"), 8: (False, None, None, None)}


def test_agent_delete_then_create_never_reuses_ids(spark, agents):
    log = _log(spark, [(1, ts(2026, 1, 1), "DELETE", "/api/agents/:id", 4, None),
                       (2, ts(2026, 1, 1), "DELETE", "/api/agents/:id", 4, None),
                       (3, ts(2026, 1, 1), "POST", "/api/agents", None, '{"name": "New", "role": "Field Agent"}')])
    deleted = ops.delete_agents(agents, log)
    assert {r["seq"]: r["deleted"] for r in deleted.results.collect()} == {1: True, 2: False}
    high_water = agents.agg({"id": "max"}).withColumnRenamed("max(id)", "_base")
    created = ops.create_agents(deleted.agents, log, id_base=high_water)
    assert [r["id"] for r in created.results.collect()] == [5]
