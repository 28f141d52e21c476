"""Streaming jobs equal their batch twins, with the log split into out-of-order files and a restart."""

from __future__ import annotations

import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same, norm

from deskline.plans import requests as request_plans
from deskline.plans import streams
from deskline.plans import workflow as jobs
from deskline.sources.tables import read_table
from deskline.streaming import jobs as jobs_of_stream


def _split_log(src: str, dst: str, parts: int, seed: int = 7, name: str = "api_requests") -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(dst, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = table.take(pa.array(order[i::parts]))
        file = f"{name}_part{(parts - i):02d}.parquet"
        pq.write_table(chunk, os.path.join(dst, file))
        names.append(file)
    return names


def _staged(tmp_path, src, parts=4):
    """Log files in two stages: the first half now, the rest after a restart."""
    staging = tmp_path / "staging"
    names = _split_log(src, str(staging), parts)
    live = tmp_path / "log"
    live.mkdir()
    return staging, live, names


def _publish(staging, live, names):
    for n in names:
        os.replace(os.path.join(staging, n), os.path.join(live, n))


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def _run_twice(tmp_path, odd, fn, **kw):
    staging, live, names = _staged(tmp_path, odd)
    run_dir = str(tmp_path / "run")
    _publish(staging, live, names[:2])
    fn(spark_session(), str(live), run_dir=run_dir, max_files_per_trigger=1, **kw)
    _publish(staging, live, names[2:])
    return fn(spark_session(), str(live), run_dir=run_dir, max_files_per_trigger=1, **kw)


def spark_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def test_stream_ingest_equals_batch(spark, tmp_path, odd):
    got = _run_twice(tmp_path, odd, streams.stream_request_ingest)
    want = request_plans.request_log_ingest(spark, odd)
    assert _rows(got) == _rows(want)


def test_stream_ticket_state_equals_replay(spark, tmp_path, odd):
    got = _run_twice(tmp_path, odd, streams.stream_ticket_state, tickets_location=odd)
    want = jobs.ticket_command_replay(spark, odd)
    assert _rows(got) == _rows(want)


def test_stream_alerts_equal_outbox(spark, tmp_path, odd):
    got = _run_twice(tmp_path, odd, streams.stream_manager_alerts, tickets_location=odd)
    want = jobs.manager_alert_outbox(spark, odd)
    assert _rows(got) == _rows(want)


def test_status_changes_of_many_tickets_share_one_state():
    """Late and repeated commands, a status set to null and a second batch, for three made-up tickets in one group."""
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def change(*batches):
        frames = [pd.DataFrame(b, columns=["ticket_id", "seq", "new_status", "stored_status"]) for b in batches]
        return {r.status: r.delta for out in jobs_of_stream._status_deltas((0,), iter(frames), state) for r in out.itertuples()}

    state = State()
    assert change([(1, 5, "Resolved", "Open"), (2, 6, None, "Open")], [(1, 4, "Pending", "Open"), (3, 7, "Open", "Open")]) == {
        "Open": -2, "Resolved": 1, None: 1}
    assert change([(2, 9, "Resolved", "Open"), (1, 3, "Open", "Open"), (3, 7, "Pending", "Open")]) == {None: -1, "Resolved": 1}


def test_stream_status_counts_equal_batch(spark, tmp_path, odd):
    from pyspark.sql import functions as F
    from deskline.operators import workflow as ops
    got = _run_twice(tmp_path, odd, streams.stream_status_counts, tickets_location=odd)
    tickets = read_table(spark, odd, "tickets")
    changes = ops.ticket_changes(ops.ticket_commands(request_plans.load_requests(spark, odd), tickets))
    want = ops.apply_ticket_changes(tickets, changes).groupBy("status").agg(F.count(F.lit(1)).alias("ticket_count"))
    assert _rows(got.select("status", "ticket_count")) == _rows(want)


def test_stream_breakdowns_equal_batch(spark, tmp_path, odd):
    from pyspark.sql import functions as F
    got = _run_twice(tmp_path, odd, streams.stream_live_breakdowns, tickets_location=odd)
    created = jobs.ticket_create_batch(spark, odd).where("accepted").select("seq")
    from deskline.operators import workflow as ops
    cands = ops.ticket_create_candidates(request_plans.load_requests(spark, odd)).join(created, "seq")
    tickets = read_table(spark, odd, "tickets").select("product", "source", "priority", "reporter_role") \
        .unionByName(cands.select("product", "source", "priority", "reporter_role"))
    want = None
    for dim, col in (("product", "product"), ("channel", "source"), ("priority", "priority"),
                     ("reporter", "reporter_role")):
        part = tickets.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("ticket_count")) \
            .select(F.lit(dim).alias("dimension"), "value", "ticket_count")
        want = part if want is None else want.unionByName(part)
    assert _rows(got) == _rows(want)


def test_stream_breakdowns_leave_out_refused_creations(spark, tmp_path):
    """Made-up tickets with a gap: two are stored for 2026, and the third number is taken."""
    import datetime as dt
    from deskline.schemas import schema_of
    stored = [{"id": i, "ticket_ref": ref, "customer_name": "A", "product": "ECD"}
              for i, ref in ((1, "TKT-26-001"), (2, "TKT-26-004"))]
    columns = schema_of("tickets").names
    spark.createDataFrame([tuple(t.get(c) for c in columns) for t in stored], schema_of("tickets")) \
        .write.parquet(str(tmp_path / "tables/tickets"))
    log, run = tmp_path / "log", str(tmp_path / "run")

    def arrive(name, *seqs):
        rows = [(seq, dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), "POST", "/api/tickets", None,
                 f'{{"customer_name": "B", "product": "new {seq}"}}') for seq in seqs]
        frame = spark.createDataFrame(rows, "seq bigint, ts timestamp, method string, route string, target_id bigint, body string")
        frame.coalesce(1).write.parquet(str(tmp_path / "staging" / name))
        log.mkdir(exist_ok=True)
        part = next((tmp_path / "staging" / name).glob("part-*.parquet"))
        os.replace(part, log / f"api_requests_{name}.parquet")
        found = streams.stream_live_breakdowns(spark, str(log), run_dir=run, tickets_location=str(tmp_path / "tables"))
        return {r.value for r in found.where("dimension = 'product'").collect()}

    assert arrive("a", 20, 30) == {"ECD", "new 20"}
    # The late request takes number 3, and 20 moves on to the taken number 4.
    assert arrive("b", 10) == {"ECD", "new 10", "new 30"}


def test_overdue_alerts_follow_late_history(spark, tmp_path, data_root):
    """History rows come in any order, half of them after a restart; a third run finds nothing new."""
    location = os.path.join(data_root, "sf0.001")
    staging, live, run = tmp_path / "staging", tmp_path / "live", str(tmp_path / "run")
    names = _split_log(location, str(staging), 4, name="ticket_timeline")
    live.mkdir()
    _publish(staging, live, names[:2])
    early = {r.ticket_id: r for r in streams.stream_overdue_alerts(spark, str(live), run, max_files_per_trigger=1).collect()}
    _publish(staging, live, names[2:])
    for _ in range(2):
        late = streams.stream_overdue_alerts(spark, str(live), run, max_files_per_trigger=1)
        assert_same(late, location, streams.OVERDUE_ALERTS_SQL)
    late = {r.ticket_id: r for r in late.collect()}
    assert any(late.get(ticket) != alert for ticket, alert in early.items())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_overdue_alerts_match_sql(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    assert_same(streams.stream_overdue_alerts(spark, location), location, streams.OVERDUE_ALERTS_SQL)
