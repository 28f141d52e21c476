"""Structured Streaming versions of the request-log jobs.

The request log arrives as Parquet files in a folder.  Each job is a streaming
query with its own checkpoint, so a stopped job resumes where it left off.
Outputs are written by ``foreachBatch`` into one folder per micro-batch id in
overwrite mode: a batch that is replayed after a failure rewrites the same
folder, so no row is written twice.

Requests delivered twice share a ``seq``; the stateful ``dropDuplicates`` keeps
the first copy.  No watermark evicts that state, because a late request may
arrive any time and must still count once; the RocksDB state store keeps it
on disk.  Order between requests is decided by ``seq``, never by arrival.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from deskline.operators import history, stats, workflow
from deskline.schemas import schema_of
from deskline.session import ship_package
from deskline.sources.requests import parse_requests, quarantine, readable
from deskline.sources.tables import table_folder

BREAKDOWN_DIMENSIONS = (("product", "product"), ("channel", "source"), ("priority", "priority"),
                        ("reporter", "reporter_role"))


def table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing table as a stream: all files of its folder, or the files in ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(schema_of(name))
    table = table_folder(folder, name)
    if table is None:
        reader = reader.option("pathGlobFilter", pattern or f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table or folder)


def request_stream(spark: SparkSession, folder: str, pattern: str = "api_requests*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream."""
    return table_stream(spark, folder, "api_requests", pattern, max_files_per_trigger)


def batch_writer(out_dir: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each named output to ``out_dir/<name>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in outputs(batch).items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch={batch_id}"))
    return write


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch outputs written below ``path`` (empty when none), without the batch column."""
    found = try_read(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _latest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The output of the highest micro-batch (below ``before``) written under ``path``."""
    found = try_read(spark, path)
    if found is None:
        return None
    if before is not None:
        found = found.where(F.col("batch") < before)
    last = found.agg(F.max("batch").alias("batch")).first()["batch"]
    if last is None:
        return None
    return found.where(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- request ingest

def ingest_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, available_now=True):
    """Typed requests and quarantine, once per seq across batches and restarts."""
    parsed = parse_requests(stream)
    writer = batch_writer(out_dir, lambda b: {"requests": b, "quarantine": quarantine(b)})
    q = parsed.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


def ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = parse_requests(spark.createDataFrame([], schema_of("api_requests"))).schema
    return read_batches(spark, os.path.join(out_dir, "requests"), schema)


# ---------------------------------------------------------------- ticket state

def ticket_state_stream(stream: DataFrame, tickets: DataFrame, out_dir: str, checkpoint: str,
                        available_now=True):
    """Per-ticket status, resolution and updated_at, updated as commands stream in.

    The command stream is joined to the stored tickets (stream-static) to
    decide acceptance, and ``max_by`` over ``seq`` in a streaming aggregation
    keeps each ticket's latest state; update mode emits only changed tickets.
    """
    commands = workflow.ticket_commands(parse_requests(stream), tickets)
    state = workflow.ticket_changes(commands)
    writer = batch_writer(out_dir, lambda b: {"state": b})
    q = (state.writeStream.outputMode("update").foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    return q.trigger(availableNow=True).start() if available_now else q.start()


def command_log_stream(stream: DataFrame, tickets: DataFrame, out_dir: str, checkpoint: str,
                       available_now=True):
    """Every deduplicated ticket command with its verdict: the source of history rows and rejects."""
    commands = workflow.ticket_commands(parse_requests(stream), tickets)
    writer = batch_writer(out_dir, lambda b: {"commands": b})
    q = commands.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


def current_ticket_state(spark: SparkSession, out_dir: str, tickets: DataFrame) -> DataFrame:
    """Latest emitted state per ticket (the highest batch wins), shaped like the batch replay."""
    rows = try_read(spark, os.path.join(out_dir, "state"))
    if rows is None:
        return spark.createDataFrame([], "id bigint, status string, resolution string, updated_at timestamp")
    latest = (rows.groupBy("id").agg(F.max_by(F.struct("status", "updated_at", "new_resolution"), "batch")
                                    .alias("s"))
              .select("id", "s.status", "s.updated_at", "s.new_resolution"))
    return workflow.replayed_tickets(tickets, latest)


def history_and_rejects(spark: SparkSession, out_dir: str, timeline: DataFrame) -> dict[str, DataFrame]:
    """History rows (ids above the stored ones, by seq) and rejects from the streamed command log."""
    commands = spark.read.parquet(os.path.join(out_dir, "commands")).drop("batch")
    accepted = commands.where("accepted")
    return {"history": workflow.history_rows(accepted, timeline),
            "rejects": commands.where(~F.col("accepted")).select("seq", "error")}


# ---------------------------------------------------------------- live breakdowns

CANDIDATE_SCHEMA = ("seq bigint, prefix string, yy string, error string, product string, source string, "
                    "priority string, reporter_role string")


def _dimension_values(df: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
                      for d, c in BREAKDOWN_DIMENSIONS])
    return df.select(F.explode(pairs).alias("p")).select("p.dimension", "p.value")


def breakdown_stream(stream: DataFrame, out_dir: str, checkpoint: str, available_now=True):
    """Creation requests that pass validation, as they arrive, with the columns that the breakdowns count.

    Whether a request is accepted also depends on its number within the year,
    which a late request with a lower seq still shifts.  So the verdict waits
    until the counts are read.
    """
    valid = (workflow.ticket_create_candidates(parse_requests(stream, "create_ticket")).where(F.col("error").isNull())
             .select("seq", "prefix", "yy", "error", *[column for _, column in BREAKDOWN_DIMENSIONS]))
    writer = batch_writer(out_dir, lambda b: {"candidates": b})
    q = valid.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


def live_breakdowns(spark: SparkSession, out_dir: str, tickets: DataFrame) -> DataFrame:
    """Ticket counts per (dimension, value): stored tickets and those accepted among all requests so far."""
    schema = spark.createDataFrame([], CANDIDATE_SCHEMA).schema
    judged = workflow.judge_creations(read_batches(spark, os.path.join(out_dir, "candidates"), schema), tickets)
    counts = [_dimension_values(rows).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("ticket_count"))
              for rows in (tickets, judged.where(F.col("error").isNull()))]
    return (counts[0].unionByName(counts[1]).groupBy("dimension", "value")
            .agg(F.sum("ticket_count").cast("bigint").alias("ticket_count")))


# ---------------------------------------------------------------- live status counts

# Tickets are kept in so many groups: calling Python for each ticket costs far more than the change itself.
STATUS_GROUPS = 1024
STATUS_STATE_SCHEMA = "ticket_ids array<long>, seqs array<long>, statuses array<string>"
STATUS_DELTA_SCHEMA = "status string, delta long"


def _text_or_none(value):
    return None if value is None or (not isinstance(value, str) and pd.isna(value)) else value


def _status_deltas(key, frames, state):
    """Per group of tickets: keep each one's highest-seq accepted status; emit how the count of each status changes."""
    known = {ticket: (seq, status) for ticket, seq, status in zip(*state.get)} if state.exists else {}
    deltas = Counter()
    for frame in frames:
        last = frame.sort_values("seq").drop_duplicates("ticket_id", keep="last")
        for ticket, seq, new, stored in zip(*(last[c].tolist() for c in ("ticket_id", "seq", "new_status", "stored_status"))):
            last_seq, old = known.get(ticket) or (-1, _text_or_none(stored))
            if seq > last_seq:
                new = _text_or_none(new)
                known[ticket] = seq, new
                deltas[old] -= 1
                deltas[new] += 1
    if known:
        state.update((list(known), *map(list, zip(*known.values()))))
    changed = [(status, delta) for status, delta in deltas.items() if delta]
    if changed:
        yield pd.DataFrame(changed, columns=["status", "delta"])


def status_count_stream(stream: DataFrame, tickets: DataFrame, out_dir: str, checkpoint: str,
                        available_now=True):
    """Status-count changes as accepted status-setting commands stream in, with retractions.

    A state per group of tickets (``applyInPandasWithState``) remembers the
    status that each was last counted with; a later command moves the ticket
    from that status to the new one.  Each micro-batch adds its deltas to the
    previous counts.  Notes and other requests set no status and are not parsed.
    """
    ship_package(stream.sparkSession)
    commands = workflow.ticket_commands(parse_requests(stream, "assessment", "status", "resolution"), tickets).where("sets_status")
    stored = tickets.select(F.col("id").alias("ticket_id"), F.col("status").alias("stored_status"))
    group = F.pmod(F.hash("ticket_id"), F.lit(STATUS_GROUPS)).alias("ticket_group")
    rows = commands.join(stored, "ticket_id").select(group, "ticket_id", "seq", "new_status", "stored_status")
    deltas = rows.groupBy("ticket_group").applyInPandasWithState(
        _status_deltas, STATUS_DELTA_SCHEMA, STATUS_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts_dir = os.path.join(out_dir, "counts")
        previous = _latest_batch(spark, counts_dir, before=batch_id)
        if previous is None:
            previous = stats.breakdown(tickets, "status").select("status", F.col("ticket_count").alias("delta"))
        else:
            previous = previous.select("status", F.col("ticket_count").alias("delta"))
        merged = (previous.unionByName(batch.select("status", "delta"))
                  .groupBy("status").agg(F.sum("delta").cast("bigint").alias("ticket_count"))
                  .where(F.col("ticket_count") != 0))
        merged.write.mode("overwrite").parquet(os.path.join(counts_dir, f"batch={batch_id}"))

    q = deltas.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


def live_status_counts(spark: SparkSession, out_dir: str, tickets: DataFrame) -> DataFrame:
    """The latest folded status counts; the stored counts when no command was streamed yet."""
    latest = _latest_batch(spark, os.path.join(out_dir, "counts"))
    return stats.breakdown(tickets, "status") if latest is None else latest


# ---------------------------------------------------------------- manager alerts

def alert_stream(stream: DataFrame, tickets: DataFrame, out_dir: str, checkpoint: str,
                 recipient: str | None, sender: str | None, available_now=True):
    """Alert e-mail rows for accepted approvals, appended once per seq to an outbox folder."""
    requests = parse_requests(stream)
    commands = workflow.ticket_commands(readable(requests, "assessment"), tickets)
    alerts = workflow.manager_alerts(commands, tickets, recipient, sender)
    writer = batch_writer(out_dir, lambda b: {"outbox": b})
    q = alerts.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


# ---------------------------------------------------------------- overdue alerts

def overdue_alert_stream(stream: DataFrame, out_dir: str, checkpoint: str, until, days: int, available_now=True):
    """One alert per overdue ticket, corrected as late history rows arrive.

    Each micro-batch stores its status-setting rows and judges anew the tickets
    that it names, from all that is stored of them; other tickets keep their
    alert.  A ticket's newest verdict counts, and one without a time withdraws
    an earlier alert.  A batch that is replayed writes the same folders again.
    """
    sets, _ = history.status_set_by(F.col("event_text"))
    rows = stream.where(sets & F.col("ticket_id").isNotNull())

    def judge(batch: DataFrame, batch_id: int) -> None:
        stored = os.path.join(out_dir, "history")
        batch.write.mode("overwrite").parquet(os.path.join(stored, f"batch={batch_id}"))
        known = batch.sparkSession.read.parquet(stored)
        named = known.where(F.col("batch") == batch_id).select("ticket_id").distinct()
        overdue = history.overdue_tickets(known.join(named, "ticket_id", "left_semi"), until, days)
        named.join(overdue, "ticket_id", "left").write.mode("overwrite").parquet(os.path.join(out_dir, "verdicts", f"batch={batch_id}"))

    q = rows.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start() if available_now else q.start()


def overdue_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold now, one per ticket."""
    verdicts = try_read(spark, os.path.join(out_dir, "verdicts"))
    if verdicts is None:
        return spark.createDataFrame([], "ticket_id bigint, overdue_since timestamp, status string")
    return (verdicts.groupBy("ticket_id").agg(F.max_by(F.struct("overdue_since", "status"), "batch").alias("last"))
            .select("ticket_id", "last.overdue_since", "last.status").where("overdue_since is not null"))
