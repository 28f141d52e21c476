"""JSON export: documents parse back to the ticket and its ordered history with explicit nulls."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

from deskline.plans.export import json_export

TICKET_COLUMNS = ["id", "ticket_ref", "customer_name", "customer_phone", "customer_region", "serial_number",
                  "product", "issue_type", "description", "source", "reporter_role", "reported_by",
                  "assigned_agent", "priority", "status", "resolution", "created_at", "updated_at", "attachments"]


def _iso(v):
    if v is None:
        return None
    return dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc)


def test_export_documents(spark, data_root):
    location = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tickets = {r[0]: r for r in con.execute(f"SELECT * FROM read_parquet('{location}/tickets.parquet')").fetchall()}
    history = {}
    for r in con.execute(f"SELECT id, ticket_id, event_text, created_at FROM read_parquet('{location}/ticket_timeline.parquet') "
                         "WHERE ticket_id IS NOT NULL ORDER BY created_at NULLS LAST, id").fetchall():
        history.setdefault(r[1], []).append(r)
    docs = {r["id"]: json.loads(r["json"]) for r in json_export(spark, location).collect()}
    assert set(docs) == set(tickets)
    for tid, row in tickets.items():
        doc = docs[tid]
        assert set(doc) == set(TICKET_COLUMNS) | {"timeline"}
        for name, value in zip(TICKET_COLUMNS, row):
            if name in ("created_at", "updated_at"):
                assert _iso(doc[name]) == value, (tid, name)
            else:
                assert doc[name] == value, (tid, name)
        want = history.get(tid, [])
        assert [(e["id"], e["ticket_id"], e["event_text"], _iso(e["created_at"])) for e in doc["timeline"]] == want
