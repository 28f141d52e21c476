"""The customer directory and the dealing of stranded tickets, compared with plain Python on stored and made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from deskline.operators.customers import customer_groups
from deskline.operators.dispatch import dispatch_stranded
from deskline.operators.repairs import repair_outcomes
from deskline.sources.tables import read_table

ACTIVE = ("Open", "In Progress", "Pending")


def key(text):
    return (text or "").strip().upper() or None


def deal(tickets, agents):
    """Deal the tickets one at a time."""
    names = {key(a.name) for a in agents} - {None}
    active = [t for t in tickets if t.status in ACTIVE]
    counts = Counter(key(t.assigned_agent) for t in active)
    load = {a.id: counts[key(a.name)] if key(a.name) else 0 for a in agents}
    by_region = defaultdict(list)
    for a in agents:
        if key(a.role) == "FIELD AGENT" and key(a.region):
            by_region[key(a.region)].append(a)
    out = {}
    stranded = [t for t in active if key(t.assigned_agent) not in names]
    for t in sorted(stranded, key=lambda t: (t.created_at is None, t.created_at or dt.datetime.min, t.id)):
        free = by_region.get(key(t.customer_region))
        out[t.id] = (None, None, None)
        if free:
            agent = min(free, key=lambda a: (load[a.id], a.id))
            load[agent.id] += 1
            out[t.id] = (agent.id, agent.name, load[agent.id])
    return out


def test_dispatch_fills_uneven_loads(spark):
    # Made-up agents of one region with 5, 0 and 2 tickets of their own, and eight tickets of nobody.
    agents = spark.createDataFrame([(1, "A", "Field Agent", "Coast"), (2, "B", " field agent", "coast "), (3, "C", "Field Agent", "Coast"),
                                    (4, "D", "CX Specialist", "Coast")], "id bigint, name string, role string, region string")
    owners = ["A"] * 5 + ["C"] * 2 + [None, "", "gone", " "] * 2 + ["nobody"]
    rows = [(i, "Open", "Rift" if name == "nobody" else "Coast", name, None) for i, name in enumerate(owners)]
    tickets = spark.createDataFrame(rows, "id bigint, status string, customer_region string, assigned_agent string, created_at timestamp")
    got = {r.ticket_id: (r.agent_id, r.agent_name, r.agent_load) for r in dispatch_stranded(tickets, agents).collect()}
    assert got == deal(tickets.collect(), agents.collect()) and got[15] == (None, None, None)
    assert dispatch_stranded(tickets.where("false"), agents).count() == 0


def test_a_repair_dated_before_its_own_fault_waits_for_the_next_one(spark):
    # Made-up tickets of one device; the first one's clock ran behind.
    at = lambda day: dt.datetime(2026, 10, day, tzinfo=dt.timezone.utc)
    rows = [(1, "gzi-1", at(5), at(3)), (2, " GZI-1", at(9), at(10))]
    tickets = spark.createDataFrame(rows, "id bigint, serial_number string, created_at timestamp, updated_at timestamp").selectExpr(
        "*", "'Damaged Unit' as issue_type", "'Resolved' as status")
    got = sorted(map(tuple, repair_outcomes(tickets, "2026-11-01 00:00:00").collect()))
    assert got == [("ECD", 6, True), ("ECD", 22, False)]
