"""Ticket, agent and credit changes from the request log, as set-based transforms.

A batch of logged requests gives the same tables as sending them to the desk's
service one at a time in ``seq`` order, with the request time ``ts`` as clock.
No action depends on a ticket's current status, so replay needs no sequential
fold: each ticket's new status, resolution and update time are the values of
its highest-``seq`` accepted command, found with ``max_by`` in one
aggregation per ticket (partial aggregation keeps a very busy ticket cheap).

Functions return DataFrames; ``plans.workflow`` writes the snapshots.  A job's
verdict table (one row per request) is checkpointed once, since the new rows,
history rows, outbox and rejects are all derived from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.calendar import utc_year2
from deskline.functions.domain import (
    ALERT_HTML, ALERT_SUBJECT, DECISION_NEXT_STATUS, ERR_AGENT_NOT_FOUND, ERR_AGENT_REQUIRED,
    ERR_CREDIT_NOT_FOUND, ERR_CREDITS_REQUIRED, ERR_DECISION_INVALID, ERR_DECISION_REQUIRED,
    ERR_NOTE_REQUIRED, ERR_RESOLUTION_REQUIRED, ERR_TICKET_NOT_FOUND, EVENT_APPROVED, EVENT_CREATED,
    EVENT_MORE_INFO, EVENT_NOTE, EVENT_REJECTED, EVENT_RESOLVED, EVENT_STATUS, DECISION_APPROVE,
    DECISION_MORE_INFO, DECISION_REJECT, template, ticket_prefix,
)
from deskline.functions.text import over_limit, rounded_amount
from deskline.operators import numbering
from deskline.session import ensure_checkpoint_dir
from deskline.schemas import AGENT_INPUT_COLUMNS, TEXT_LIMITS, TICKET_INPUT_COLUMNS, columns_of
from deskline.sources.requests import TICKET_COMMAND_KINDS, field, readable, truthy

ERR_NOT_NULL = 'null value in column "{column}" violates not-null constraint'
ERR_TOO_LONG = "value too long for type character varying({limit})"
ERR_BAD_AMOUNT = "invalid input syntax for type numeric"
ERR_AMOUNT_OVERFLOW = "numeric field overflow"
ERR_DUPLICATE_REF = 'duplicate key value violates unique constraint on "{column}"'

# A decimal number as text: sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a job's verdict table so that every output derived from it reads it once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _first_error(*pairs: tuple[Column, str]) -> Column:
    expr = None
    for cond, message in pairs:
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr


def _length_errors(table: str, columns) -> list[tuple[Column, str]]:
    limits = TEXT_LIMITS[table]
    return [(F.coalesce(over_limit(field(c), limits[c]), F.lit(False)), ERR_TOO_LONG.format(limit=limits[c]))
            for c in columns if c in limits]


def _exists(rows: DataFrame, key: str, table: DataFrame, flag: str = "_exists") -> DataFrame:
    """Add a flag telling whether ``rows[key]`` is an id of ``table`` (NULL keys: false).

    The commands side may be skewed (one ticket can take a tenth of them);
    adaptive execution splits such a partition or broadcasts the id side when
    it is small.
    """
    ids = table.select(F.col("id").alias("_id_key"), F.lit(True).alias(flag))
    return (rows.join(ids, rows[key] == ids["_id_key"], "left").drop("_id_key")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _with_creation(requests: DataFrame, key: str, created: DataFrame | None) -> DataFrame:
    """Add ``_in_time``: false when the row that ``key`` names was created by a later request of the same log."""
    if created is None:
        return requests.withColumn("_in_time", F.lit(True))
    born = created.where("accepted").select(F.col("id").alias(key), F.col("seq").alias("_born"))
    return (requests.join(born, key, "left")
            .withColumn("_in_time", F.coalesce(F.col("seq") > F.col("_born"), F.lit(True))).drop("_born"))


# ---------------------------------------------------------------- ticket commands

def _notes_text() -> Column:
    return F.when(truthy("notes"), field("notes")).otherwise(F.lit("None"))


def assessment_outcome(requests: DataFrame) -> DataFrame:
    """Next status and alert flag per logged assessment; missing or unknown decisions are errors."""
    d = field("decision")
    error = _first_error((~truthy("decision"), ERR_DECISION_REQUIRED),
                         (~d.isin(*DECISION_NEXT_STATUS), ERR_DECISION_INVALID))
    next_status = None
    for decision, status in DECISION_NEXT_STATUS.items():
        cond = d == F.lit(decision)
        next_status = F.when(cond, F.lit(status)) if next_status is None else next_status.when(cond, F.lit(status))
    return (readable(requests, "assessment")
            .select("seq", F.col("target_id").alias("ticket_id"), "ts", "fields", "truthy",
                    error.alias("error"), next_status.alias("_next"))
            .withColumn("next_status", F.when(F.col("error").isNull(), F.col("_next")))
            .withColumn("alert", F.when(F.col("error").isNull(), field("decision") == F.lit(DECISION_APPROVE)))
            .drop("_next"))


def ticket_commands(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every readable ticket command with its verdict and effects.

    Columns: seq, ts, ticket_id, kind, accepted, error, new_status (the status
    it sets; NULL for notes), sets_status, resolution, event_text, alert.
    Payload checks come before the existence check.
    """
    cmds = readable(requests, *TICKET_COMMAND_KINDS).select(
        "seq", "ts", F.col("target_id").alias("ticket_id"), "kind", "fields", "truthy")
    cmds = _exists(cmds, "ticket_id", tickets)
    kind = F.col("kind")
    d = field("decision")
    payload_error = (
        F.when((kind == "assessment") & ~truthy("decision"), F.lit(ERR_DECISION_REQUIRED))
        .when((kind == "assessment") & ~F.coalesce(d.isin(*DECISION_NEXT_STATUS), F.lit(False)),
              F.lit(ERR_DECISION_INVALID))
        .when((kind == "resolution") & ~truthy("resolution"), F.lit(ERR_RESOLUTION_REQUIRED))
        .when((kind == "note") & ~truthy("text"), F.lit(ERR_NOTE_REQUIRED)))
    error = F.coalesce(payload_error, F.when(~F.col("_exists"), F.lit(ERR_TICKET_NOT_FOUND)))
    assessed = (F.when(d == DECISION_APPROVE, F.lit(DECISION_NEXT_STATUS[DECISION_APPROVE]))
                .when(d == DECISION_REJECT, F.lit(DECISION_NEXT_STATUS[DECISION_REJECT]))
                .when(d == DECISION_MORE_INFO, F.lit(DECISION_NEXT_STATUS[DECISION_MORE_INFO])))
    new_status = (F.when(kind == "assessment", assessed)
                  .when(kind == "status", field("status"))
                  .when(kind == "resolution", F.lit("Resolved")))
    notes = _notes_text()
    event = (F.when((kind == "assessment") & (d == DECISION_APPROVE), template(EVENT_APPROVED, notes=notes))
             .when((kind == "assessment") & (d == DECISION_REJECT), template(EVENT_REJECTED, notes=notes))
             .when((kind == "assessment") & (d == DECISION_MORE_INFO), template(EVENT_MORE_INFO, notes=notes))
             .when(kind == "status", template(EVENT_STATUS, status=F.coalesce(field("status"), F.lit("null"))))
             .when(kind == "resolution", template(EVENT_RESOLVED, resolution=field("resolution")))
             .when(kind == "note", template(EVENT_NOTE, text=field("text"))))
    out = cmds.withColumn("error", error).withColumn("accepted", F.col("error").isNull())
    ok = F.col("accepted")
    return out.select(
        "seq", "ts", "ticket_id", "kind", "accepted", "error",
        F.when(ok, new_status).alias("new_status"),
        (ok & (kind != "note")).alias("sets_status"),
        F.when(ok & (kind == "resolution"), field("resolution")).alias("resolution"),
        F.when(ok, event).alias("event_text"),
        F.when(ok & (kind == "assessment"), d == DECISION_APPROVE).alias("alert"),
        F.when(kind == "assessment", d).alias("decision"))


def ticket_changes(commands: DataFrame) -> DataFrame:
    """Per ticket: the state its accepted commands leave behind.

    status and updated_at come from the highest-seq accepted assessment,
    status change or resolution (a status change may set NULL, so a
    ``matched`` merge is used rather than coalesce); resolution from the
    highest-seq accepted resolution, NULL when there was none.
    """
    updating = commands.where(F.col("sets_status"))
    return updating.groupBy("ticket_id").agg(
        F.max_by(F.struct(F.col("new_status").alias("status"), F.col("ts").alias("updated_at")), "seq").alias("_last"),
        F.max_by("resolution", F.when(F.col("kind") == "resolution", F.col("seq"))).alias("_resolution"),
    ).select(F.col("ticket_id").alias("id"), F.col("_last.status").alias("status"),
             F.col("_last.updated_at").alias("updated_at"), F.col("_resolution").alias("new_resolution"))


def apply_ticket_changes(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """The new tickets snapshot: changed tickets take their new state, others keep every column."""
    c = changes.select(F.col("id").alias("_cid"), F.col("status").alias("_status"),
                       F.col("updated_at").alias("_updated_at"), "new_resolution", F.lit(True).alias("_matched"))
    j = tickets.join(c, tickets["id"] == c["_cid"], "left")
    m = F.coalesce(F.col("_matched"), F.lit(False))
    out = (j.withColumn("status", F.when(m, F.col("_status")).otherwise(F.col("status")))
           .withColumn("updated_at", F.when(m, F.col("_updated_at")).otherwise(F.col("updated_at")))
           .withColumn("resolution", F.coalesce(F.col("new_resolution"), F.col("resolution"))))
    return out.select(*tickets.columns)


def replayed_tickets(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Changed stored tickets only: id, status, resolution, updated_at."""
    stored = tickets.select("id", F.col("resolution").alias("_stored_resolution"))
    return (changes.join(stored, "id", "inner")
            .select("id", "status", F.coalesce("new_resolution", "_stored_resolution").alias("resolution"),
                    "updated_at"))


def history_rows(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """New ticket_timeline rows (ticket_id, event_text, created_at = ts), ids above the stored ones."""
    rows = events.select("seq", "ticket_id", "event_text", F.col("ts").alias("created_at"))
    return numbering.assign_ids(rows, numbering.max_id(timeline)).select(
        "id", "ticket_id", "event_text", "created_at", "seq")


def manager_alerts(commands: DataFrame, tickets: DataFrame, recipient: str | None,
                   sender: str | None) -> DataFrame:
    """One alert e-mail row per accepted approval; none at all without a recipient."""
    approvals = commands.where(F.col("accepted") & F.coalesce(F.col("alert"), F.lit(False)))
    refs = tickets.select(F.col("id").alias("ticket_id"), "ticket_ref")
    rows = approvals.join(refs, "ticket_id", "inner")
    if not recipient:
        rows = rows.where(F.lit(False))
    ref = F.col("ticket_ref")
    return rows.select("seq", "ticket_id", F.lit(sender).cast("string").alias("sender"),
                       F.lit(recipient).cast("string").alias("recipient"),
                       template(ALERT_SUBJECT, ref=ref).alias("subject"),
                       template(ALERT_HTML, ref=ref).alias("html"))


@dataclass
class CommandReplay:
    commands: DataFrame      # every readable command with its verdict
    changes: DataFrame       # per-ticket new state
    tickets: DataFrame       # the new tickets snapshot
    history: DataFrame       # appended ticket_timeline rows
    alerts: DataFrame        # manager alert outbox rows
    rejects: DataFrame       # (seq, error)


def replay_commands(tickets: DataFrame, timeline: DataFrame, requests: DataFrame,
                    recipient: str | None = None, sender: str | None = None) -> CommandReplay:
    """Apply logged assessment, status, resolution and note commands to stored tickets."""
    commands = _cut(ticket_commands(requests, tickets))
    changes = ticket_changes(commands)
    accepted = commands.where(F.col("accepted"))
    return CommandReplay(
        commands=commands,
        changes=changes,
        tickets=apply_ticket_changes(tickets, changes),
        history=history_rows(accepted, timeline),
        alerts=manager_alerts(commands, tickets, recipient, sender),
        rejects=commands.where(~F.col("accepted")).select("seq", "error"),
    )


# ---------------------------------------------------------------- ticket creation

def ticket_create_candidates(requests: DataFrame) -> DataFrame:
    """Readable create_ticket requests with their validation error (NULL when valid) and prefix."""
    reqs = readable(requests, "create_ticket")
    error = _first_error((field("customer_name").isNull(), ERR_NOT_NULL.format(column="customer_name")),
                         *_length_errors("tickets", TICKET_INPUT_COLUMNS))
    return reqs.select("seq", "ts", *[field(c).alias(c) for c in TICKET_INPUT_COLUMNS],
                       error.alias("error"), ticket_prefix(field("issue_type")).alias("prefix"),
                       utc_year2(F.col("ts")).alias("yy"))


def propose_ticket_refs(valid: DataFrame, tickets: DataFrame) -> DataFrame:
    """PREFIX-YY-NNN for valid requests: stored refs of the year plus rank by seq, all prefixes together."""
    stored = numbering.stored_ticket_refs_per_year(tickets, valid)
    numbered = numbering.number_per_year(valid, stored)
    return numbered.withColumn("ticket_ref", numbering.ticket_ref(F.col("prefix"), F.col("yy"), F.col("number")))


def mark_stored_duplicates(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Flag rows whose key is already stored or repeats a lower-seq row's key."""
    firsts = numbering.first_seq_per_key(rows, key)
    known = stored.select(F.col(key).alias("_k"), F.lit(True).alias("_stored")).where(F.col("_k").isNotNull()) \
        .dropDuplicates(["_k"])
    out = (rows.join(firsts, key, "left")
           .join(known, rows[key] == F.col("_k"), "left").drop("_k"))
    dup = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("seq") != F.col("_first_seq"))
    return out.withColumn("duplicate", F.coalesce(dup, F.lit(False))).drop("_stored", "_first_seq")


def _stored_duplicate(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Flag rows whose key is already stored (stored keys are unique, so one left join suffices)."""
    known = (stored.select(F.col(key).alias("_known"), F.lit(True).alias("_stored"))
             .where(F.col("_known").isNotNull()).dropDuplicates(["_known"]))
    return (rows.join(known, rows[key] == known["_known"], "left").drop("_known")
            .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False))))


def _number_and_id(cands: DataFrame, stored_counts: DataFrame, stored: DataFrame, id_base: DataFrame,
                   ref: Callable[[], Column], key: str, dup_error: str) -> DataFrame:
    """Number valid rows per year, reject stored references, and give accepted rows ids.

    One linear chain: a rank inside (valid, year), the stored count of the
    year from a table of at most 100 rows, one lookup of stored references,
    and a rank inside (accepted) for the ids.
    """
    valid = F.col("error").isNull()
    ranked = numbering.rank_within(cands.withColumn("_valid", valid), ["_valid", "yy"], "seq", "_rank")
    numbered = (ranked.join(F.broadcast(stored_counts), "yy", "left")
                .withColumn("number", F.when(F.col("_valid"),
                                             F.coalesce(F.col("ref_count"), F.lit(0)) + F.col("_rank")))
                .drop("ref_count", "_rank"))
    numbered = numbered.withColumn(key, F.when(F.col("_valid"), ref()))
    checked = _stored_duplicate(numbered, stored, key).withColumn(
        "error", F.coalesce(F.col("error"), F.when(F.col("_stored"), F.lit(dup_error))))
    ok = checked.withColumn("_ok", F.col("error").isNull())
    ided = numbering.rank_within(ok, ["_ok"], "seq", "_id_rank").crossJoin(F.broadcast(id_base))
    return (ided.withColumn("id", F.when(F.col("_ok"), (F.col("_base") + F.col("_id_rank")).cast("bigint")))
            .withColumn(key, F.when(F.col("_ok"), F.col(key)))
            .drop("_valid", "_stored", "_ok", "_id_rank", "_base", "number"))


@dataclass
class TicketCreation:
    results: DataFrame   # seq, accepted, ticket_ref, id, error
    new_rows: DataFrame  # accepted tickets as stored
    tickets: DataFrame   # new tickets snapshot
    history: DataFrame   # first history row per accepted ticket
    rejects: DataFrame


def judge_creations(cands: DataFrame, tickets: DataFrame) -> DataFrame:
    """Give creation candidates their reference and id, or the error that refuses them."""
    stored = numbering.stored_ticket_refs_per_year(tickets, cands.where(F.col("error").isNull()))
    return _number_and_id(
        cands, stored, tickets, numbering.max_id(tickets),
        lambda: numbering.ticket_ref(F.col("prefix"), F.col("yy"), F.col("number")),
        "ticket_ref", ERR_DUPLICATE_REF.format(column="ticket_ref"))


def create_tickets(tickets: DataFrame, timeline: DataFrame, requests: DataFrame) -> TicketCreation:
    """Validate, classify, number, id and store new tickets as Open, with their first history row."""
    verdict = _cut(judge_creations(ticket_create_candidates(requests), tickets))
    accepted = verdict.where(F.col("error").isNull())
    results = verdict.select("seq", F.col("error").isNull().alias("accepted"), "ticket_ref", "id", "error")
    new_rows = accepted.select(
        "id", "ticket_ref", *TICKET_INPUT_COLUMNS, F.lit("Open").alias("status"),
        F.lit(None).cast("string").alias("resolution"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.lit(None).cast("string").alias("attachments"))
    new_rows = new_rows.select(*columns_of("tickets"))
    events = accepted.select("seq", "ts", F.col("id").alias("ticket_id"), F.lit(EVENT_CREATED).alias("event_text"))
    return TicketCreation(
        results=results,
        new_rows=new_rows,
        tickets=tickets.select(*columns_of("tickets")).unionByName(new_rows),
        history=history_rows(events, timeline),
        rejects=results.where(~F.col("accepted")).select("seq", "error"),
    )


# ---------------------------------------------------------------- agents

@dataclass
class AgentCreation:
    results: DataFrame   # seq, accepted, id, error
    new_rows: DataFrame  # accepted agents as stored
    agents: DataFrame
    rejects: DataFrame


def create_agents(agents: DataFrame, requests: DataFrame, id_base: DataFrame | None = None) -> AgentCreation:
    """Add agents from create requests; name and role are required, names need not be unique.

    ``id_base`` is the id high-water mark (a one-row ``_base`` table); it
    defaults to the largest stored id.
    """
    reqs = readable(requests, "create_agent")
    error = _first_error((~truthy("name") | ~truthy("role"), ERR_AGENT_REQUIRED),
                         *_length_errors("agents", AGENT_INPUT_COLUMNS))
    cands = reqs.select("seq", "ts", *[field(c).alias(c) for c in AGENT_INPUT_COLUMNS], error.alias("error"))
    base = id_base if id_base is not None else numbering.max_id(agents)
    ok = cands.withColumn("_ok", F.col("error").isNull())
    ided = numbering.rank_within(ok, ["_ok"], "seq", "_rank").crossJoin(F.broadcast(base))
    verdict = _cut(ided.withColumn("id", F.when(F.col("_ok"), (F.col("_base") + F.col("_rank")).cast("bigint")))
                   .drop("_ok", "_rank", "_base"))
    accepted = verdict.where(F.col("error").isNull())
    results = verdict.select("seq", F.col("error").isNull().alias("accepted"), "id", "error")
    new_rows = accepted.select("id", *AGENT_INPUT_COLUMNS, F.col("ts").alias("created_at"))
    return AgentCreation(results=results, new_rows=new_rows,
                         agents=agents.select(*columns_of("agents")).unionByName(new_rows),
                         rejects=results.where(~F.col("accepted")).select("seq", "error"))


@dataclass
class AgentDeletion:
    results: DataFrame   # seq, agent_id, deleted, error
    agents: DataFrame    # survivors
    removed: DataFrame   # removed agent rows


def delete_agents(agents: DataFrame, requests: DataFrame, created: DataFrame | None = None) -> AgentDeletion:
    """Remove agents named by delete requests; only the first request per existing id deletes.

    ``created`` holds the results of agent creations from the same log (seq,
    accepted, id): a request logged before its agent's creation finds no agent.
    """
    reqs = readable(requests, "delete_agent").select("seq", F.col("target_id").alias("agent_id"))
    reqs = _with_creation(reqs, "agent_id", created)
    firsts = numbering.first_seq_per_key(reqs.where("_in_time"), "agent_id")
    flagged = _exists(reqs.join(firsts, "agent_id", "left"), "agent_id", agents)
    deleted = F.col("_exists") & (F.col("seq") == F.col("_first_seq"))
    deleted = F.coalesce(deleted, F.lit(False))
    results = flagged.select("seq", "agent_id", deleted.alias("deleted"),
                             F.when(~deleted, F.lit(ERR_AGENT_NOT_FOUND)).alias("error"))
    gone = results.where("deleted").select(F.col("agent_id").alias("id"))
    return AgentDeletion(results=results,
                         agents=agents.join(gone, "id", "left_anti"),
                         removed=agents.join(gone, "id", "left_semi"))


# ---------------------------------------------------------------- carbon credits

def parse_amount(text: Column) -> tuple[Column, Column]:
    """(amount as DECIMAL(10,2), error) from an amount's text.

    The text, trimmed of spaces, must be a decimal number; it is rounded to
    2 places with halves away from zero and must stay below 1e8 in absolute
    value.  Text is never parsed through a double.
    """
    t = F.trim(text)
    is_number = F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))
    rounded = F.when(is_number, rounded_amount(t))
    fits = F.abs(rounded) < F.lit(100_000_000)
    error = (F.when(~is_number | rounded.isNull(), F.lit(ERR_BAD_AMOUNT))
             .when(~fits, F.lit(ERR_AMOUNT_OVERFLOW)))
    return F.when(error.isNull(), rounded.cast("decimal(10,2)")), error


@dataclass
class CreditCreation:
    results: DataFrame   # seq, accepted, id, cc_ref, credits_issued, status, error
    new_rows: DataFrame
    credits: DataFrame
    rejects: DataFrame


def create_credits(credits: DataFrame, requests: DataFrame) -> CreditCreation:
    """Record credits: check and parse the amount, number per year, assign ids, default the status."""
    reqs = readable(requests, "create_credit")
    amount, amount_error = parse_amount(field("credits_issued"))
    error = F.coalesce(F.when(~truthy("credits_issued"), F.lit(ERR_CREDITS_REQUIRED)), amount_error,
                       _first_error(*_length_errors("carbon_credits", ("product", "serial_number", "region", "status"))))
    status = F.when(field("status").isNull() | (field("status") == ""), F.lit("Pending")).otherwise(field("status"))
    cands = reqs.select("seq", "ts", field("product").alias("product"),
                        field("serial_number").alias("serial_number"), field("region").alias("region"),
                        amount.alias("credits_issued"), status.alias("status"), error.alias("error"),
                        utc_year2(F.col("ts")).alias("yy"))
    stored = numbering.stored_credit_refs_per_year(credits, cands.where(F.col("error").isNull()))
    verdict = _cut(_number_and_id(
        cands, stored, credits, numbering.max_id(credits),
        lambda: numbering.credit_ref(F.col("yy"), F.col("number")),
        "cc_ref", ERR_DUPLICATE_REF.format(column="cc_ref")))
    ok = F.col("error").isNull()
    accepted = verdict.where(ok)
    results = verdict.select("seq", ok.alias("accepted"), "id", "cc_ref",
                             F.when(ok, F.col("credits_issued")).alias("credits_issued"),
                             F.when(ok, F.col("status")).alias("status"), "error")
    new_rows = accepted.select("id", "cc_ref", "product", "serial_number", "region", "credits_issued", "status",
                               F.col("ts").alias("created_at"))
    return CreditCreation(results=results, new_rows=new_rows,
                          credits=credits.select(*columns_of("carbon_credits")).unionByName(new_rows),
                          rejects=results.where(~F.col("accepted")).select("seq", "error"))


@dataclass
class CreditStatusChange:
    commands: DataFrame  # seq, credit_id, accepted, status, error
    changes: DataFrame   # id, status
    credits: DataFrame
    rejects: DataFrame


def set_credit_status(credits: DataFrame, requests: DataFrame, created: DataFrame | None = None) -> CreditStatusChange:
    """Apply logged credit status changes; the highest-seq accepted one per credit wins.

    ``created`` holds the results of credit creations from the same log (seq,
    accepted, id): a change logged before its credit's creation finds no credit.
    """
    cmds = readable(requests, "credit_status").select("seq", F.col("target_id").alias("credit_id"),
                                                      field("status").alias("status"))
    cmds = _exists(_with_creation(cmds, "credit_id", created), "credit_id", credits)
    cmds = cmds.withColumn("_exists", F.col("_exists") & F.col("_in_time"))
    cmds = cmds.select("seq", "credit_id", F.col("_exists").alias("accepted"),
                       F.when(F.col("_exists"), F.col("status")).alias("status"),
                       F.when(~F.col("_exists"), F.lit(ERR_CREDIT_NOT_FOUND)).alias("error"))
    changes = (cmds.where("accepted").groupBy("credit_id").agg(F.max_by("status", "seq").alias("status"))
               .select(F.col("credit_id").alias("id"), "status"))
    c = changes.select(F.col("id").alias("_cid"), F.col("status").alias("_status"), F.lit(True).alias("_m"))
    j = credits.join(c, credits["id"] == c["_cid"], "left")
    new = j.withColumn("status", F.when(F.col("_m").isNotNull(), F.col("_status")).otherwise(F.col("status")))
    return CreditStatusChange(commands=cmds, changes=changes, credits=new.select(*credits.columns),
                              rejects=cmds.where(~F.col("accepted")).select("seq", "error"))


# ---------------------------------------------------------------- deletes

def cascade_delete(tickets: DataFrame, timeline: DataFrame, notifications: DataFrame,
                   ids: DataFrame) -> dict[str, DataFrame]:
    """Remove tickets and, with them, their history and notifications (NULL references stay).

    Returns the surviving tables and ``removed``: (table_name, id) of every removed row.
    """
    gone = ids.select(F.col("id").alias("_gone")).where(F.col("_gone").isNotNull()).distinct()
    t_gone = tickets.join(gone, tickets["id"] == gone["_gone"], "left_semi")
    h_gone = timeline.join(gone, timeline["ticket_id"] == gone["_gone"], "left_semi")
    n_gone = notifications.join(gone, notifications["ticket_id"] == gone["_gone"], "left_semi")
    removed = (t_gone.select(F.lit("tickets").alias("table_name"), "id")
               .unionByName(h_gone.select(F.lit("ticket_timeline").alias("table_name"), "id"))
               .unionByName(n_gone.select(F.lit("notifications").alias("table_name"), "id")))
    return {
        "tickets": tickets.join(gone, tickets["id"] == gone["_gone"], "left_anti"),
        "ticket_timeline": timeline.join(gone, timeline["ticket_id"] == gone["_gone"], "left_anti"),
        "notifications": notifications.join(gone, notifications["ticket_id"] == gone["_gone"], "left_anti"),
        "removed": removed,
    }


# ---------------------------------------------------------------- audit texts

def timeline_events(requests: DataFrame) -> DataFrame:
    """Audit text for every ticket action passing its payload checks (ticket existence unchecked)."""
    kinds = ("create_ticket", *TICKET_COMMAND_KINDS)
    reqs = readable(requests, *kinds)
    kind = F.col("kind")
    d = field("decision")
    notes = _notes_text()
    text = (F.when((kind == "create_ticket") & field("customer_name").isNotNull(), F.lit(EVENT_CREATED))
            .when((kind == "assessment") & truthy("decision") & (d == DECISION_APPROVE),
                  template(EVENT_APPROVED, notes=notes))
            .when((kind == "assessment") & truthy("decision") & (d == DECISION_REJECT),
                  template(EVENT_REJECTED, notes=notes))
            .when((kind == "assessment") & truthy("decision") & (d == DECISION_MORE_INFO),
                  template(EVENT_MORE_INFO, notes=notes))
            .when(kind == "status", template(EVENT_STATUS, status=F.coalesce(field("status"), F.lit("null"))))
            .when((kind == "resolution") & truthy("resolution"), template(EVENT_RESOLVED, resolution=field("resolution")))
            .when((kind == "note") & truthy("text"), template(EVENT_NOTE, text=field("text"))))
    return reqs.select("seq", text.alias("event_text")).where(F.col("event_text").isNotNull())


def ticket_classify(requests: DataFrame) -> DataFrame:
    """Reference prefix of each readable ticket creation request."""
    return readable(requests, "create_ticket").select("seq", ticket_prefix(field("issue_type")).alias("prefix"))
