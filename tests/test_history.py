"""Status history, backlog and customer groups against SQL and a brute-force union-find."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pytest

from oracle import assert_same

from deskline.operators.history import status_flow
from deskline.plans import history

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_status_history_matches_sql(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    assert_same(history.ticket_status_history(spark, location), location, history.STATUS_INTERVALS_SQL)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_daily_backlog_matches_sql(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    assert_same(history.daily_open_backlog(spark, location), location, history.DAILY_BACKLOG_SQL)


def _union_find_groups(location):
    import re
    rows = duckdb.connect().execute(
        f"SELECT id, customer_phone, serial_number FROM read_parquet('{location}/tickets.parquet')").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for tid, phone, serial in rows:
        keys = []
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 9:
                keys.append("p:" + digits[-9:])
        if serial is not None:
            s = re.sub(r"^\s+|\s+$", "", serial).upper()
            if s:
                keys.append("s:" + s)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(tid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = tid
    groups = {}
    for tid in parent:
        groups.setdefault(find(tid), []).append(tid)
    out = {}
    for members in groups.values():
        for tid in members:
            out[tid] = (min(members), len(members))
    return out


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_customer_groups_match_union_find(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    got = {r["id"]: (r["group_id"], r["group_size"])
           for r in history.duplicate_customer_groups(spark, location).collect()}
    assert got == _union_find_groups(location)


def test_customer_groups_chain_through_keys(spark):
    # Made-up tickets: 1-2 share a phone, 2-3 share a serial (case and spaces differ), 4 is alone.
    from deskline.operators.customers import customer_groups
    rows = [(1, "0711 222 333", "GZGY-1"), (2, "+254-711-222-333", " gzi-9 "), (3, None, "GZI-9"),
            (4, "12345", None), (5, "", "")]
    df = spark.createDataFrame(rows, "id bigint, customer_phone string, serial_number string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in customer_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_customer_groups_long_chain(spark):
    # Made-up tickets forming one long chain: each shares a phone with the next or a serial with the previous.
    from deskline.operators.customers import customer_groups
    n = 300
    rows = []
    for i in range(1, n + 1):
        phone = f"07{(i + 1) // 2:08d}"
        serial = f"GZGY-{i // 2:06d}"
        rows.append((i, phone, serial))
    df = spark.createDataFrame(rows, "id bigint, customer_phone string, serial_number string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in customer_groups(df).collect()}
    assert got == {i: (1, n) for i in range(1, n + 1)}


def test_weekly_region_backlog_covers_the_whole_history(spark):
    # Made-up history: one ticket opened in October 2026 and closed in January 2027, one opened and never closed.
    import datetime as dt
    from deskline.operators.history import weekly_backlog_by_region

    def at(*day):
        return dt.datetime(*day, 12, tzinfo=dt.timezone.utc)

    rows = [(1, 1, "Open", at(2026, 10, 20), at(2027, 1, 5)), (2, 1, "Resolved", at(2027, 1, 5), None),
            (3, 2, "Open", at(2026, 12, 27), None), (4, 3, "Resolved", at(2027, 1, 11), None)]
    intervals = spark.createDataFrame(
        rows, "event_id bigint, ticket_id bigint, status string, valid_from timestamp, valid_to timestamp")
    tickets = spark.createDataFrame([(1, "Coast"), (2, "Coast"), (3, "Rift")], "id bigint, customer_region string")
    got = {r["week_ending"]: r["open_backlog"] for r in weekly_backlog_by_region(intervals, tickets).collect()}
    first = dt.date(2026, 10, 25)
    assert got == {first + dt.timedelta(weeks=i): n for i, n in enumerate([1] * 9 + [2, 2, 1])}
    assert weekly_backlog_by_region(intervals.where("event_id = 4"), tickets).count() == 0
    assert weekly_backlog_by_region(intervals.where("event_id = 1"), tickets).count() == 0
    assert weekly_backlog_by_region(intervals.where("false"), tickets).count() == 0


def test_status_flow_adds_up_times_beyond_64_bits(spark):
    """Forty made-up steps of 9998 years each come to more microseconds than a long holds."""
    timeline = spark.sql("""
        SELECT 2 * t.id + n.id AS id, t.id AS ticket_id,
          IF(n.id = 0, 'Ticket successfully logged into CRM.', 'Status manually updated to: Pending') AS event_text,
          IF(n.id = 0, TIMESTAMP '0001-01-01 00:00:00', TIMESTAMP '9999-01-01 00:00:00') AS created_at
        FROM range(40) t CROSS JOIN range(2) n""")
    days = float((date(9999, 1, 1) - date(1, 1, 1)).days)
    assert [tuple(r) for r in status_flow(timeline).collect()] == [("Open", "Pending", 40, 40, days)]
