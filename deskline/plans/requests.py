"""Request-log ingestion, validation, classification and numbering reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions.calendar import utc_year2
from deskline.operators import numbering, quality, workflow
from deskline.session import ensure_checkpoint_dir, new_run_dir
from deskline.sources.requests import (
    KNOWN_KEYS, TICKET_COMMAND_KINDS, parse_requests, quarantine, readable, truthy, typed_requests,
)
from deskline.sources.snapshots import write_table, write_tables
from deskline.sources.tables import read_table

INGEST_COLUMNS = ("seq", "ts", "kind", "target_id", "body_ok", "fields")


def load_requests(spark: SparkSession, location: str, *kinds: str) -> DataFrame:
    """The location's requests of the given kinds (all if none are given), parsed once and checkpointed.

    For jobs that branch several times off the parsed log (validation,
    numbering, verdicts); the checkpoint in the shared checkpoint folder keeps
    the JSON parsing out of each branch and cuts the lineage a retry would replay.
    """
    ensure_checkpoint_dir(spark)
    return scan_requests(spark, location, *kinds).checkpoint(eager=True)


def scan_requests(spark: SparkSession, location: str, *kinds: str) -> DataFrame:
    """The same requests without a checkpoint, for reports that pass over them once."""
    return parse_requests(read_table(spark, location, "api_requests"), *kinds)


def ingest_request_log(spark: SparkSession, location: str, out_dir: str, log: DataFrame | None = None) -> dict[str, DataFrame]:
    """Ingest the log once (``log``, or the location's): the parsed requests, one typed table per kind and the quarantine.

    The parsed log is written first and every other table is cut from the
    written copy, so the JSON bodies are parsed exactly once.
    """
    parsed = write_table(parse_requests(read_table(spark, location, "api_requests") if log is None else log),
                         os.path.join(out_dir, "requests"))
    derived = {"quarantine": quarantine(parsed)}
    derived.update({f"requests_{kind}": typed_requests(parsed, kind) for kind in KNOWN_KEYS})
    return {"requests": parsed, **write_tables(out_dir, derived)}


def request_log_ingest(spark: SparkSession, location: str) -> DataFrame:
    """One typed row per distinct request: kind, target, whether the body is readable, its known fields."""
    tables = ingest_request_log(spark, location, new_run_dir(spark, "request-ingest"))
    return tables["requests"].select(*INGEST_COLUMNS)


def validate_required(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_required(scan_requests(spark, location, "assessment", "resolution", "note", "create_agent", "create_credit"))


def validate_columns(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_columns(scan_requests(spark, location, *quality.REQUEST_COLUMNS))


def ticket_classify(spark: SparkSession, location: str) -> DataFrame:
    return workflow.ticket_classify(scan_requests(spark, location, "create_ticket"))


def assessment_outcome(spark: SparkSession, location: str) -> DataFrame:
    return workflow.assessment_outcome(scan_requests(spark, location, "assessment")).select(
        "seq", "next_status", "alert", "error")


def timeline_events(spark: SparkSession, location: str) -> DataFrame:
    return workflow.timeline_events(scan_requests(spark, location, "create_ticket", *TICKET_COMMAND_KINDS))


def _proposed_ticket_refs(spark: SparkSession, location: str) -> DataFrame:
    cands = workflow.ticket_create_candidates(load_requests(spark, location, "create_ticket"))
    return workflow.propose_ticket_refs(cands.where(F.col("customer_name").isNotNull()),
                                        read_table(spark, location, "tickets"))


def ticket_ref_assign(spark: SparkSession, location: str) -> DataFrame:
    """PREFIX-YY-NNN for every creation request with a customer name, one counter per year."""
    return _proposed_ticket_refs(spark, location).select("seq", "ticket_ref")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Proposed ticket references that are already stored or repeat an earlier one."""
    return quality.check_unique(_proposed_ticket_refs(spark, location).select("seq", "ticket_ref"),
                                read_table(spark, location, "tickets"), "ticket_ref")


def carbon_ref_assign(spark: SparkSession, location: str) -> DataFrame:
    """CC-YY-NNN for every credit request with an amount, from the credits' own yearly counter."""
    reqs = readable(load_requests(spark, location, "create_credit"), "create_credit").where(truthy("credits_issued"))
    rows = reqs.select("seq", utc_year2(F.col("ts")).alias("yy"))
    stored = numbering.stored_credit_refs_per_year(read_table(spark, location, "carbon_credits"), rows)
    numbered = numbering.number_per_year(rows, stored)
    return numbered.select("seq", numbering.credit_ref(F.col("yy"), F.col("number")).alias("cc_ref"))


def surrogate_id_assign(spark: SparkSession, location: str) -> DataFrame:
    """New agent ids above the largest stored id, rising with seq."""
    reqs = readable(load_requests(spark, location, "create_agent"), "create_agent").where(truthy("name") & truthy("role"))
    base = numbering.max_id(read_table(spark, location, "agents"))
    return numbering.assign_ids(reqs.select("seq"), base).select("seq", "id")


SURROGATE_IDS_SQL = """
WITH j AS (
  SELECT DISTINCT seq, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM api_requests
  WHERE method = 'POST' AND route = '/api/agents'),
k AS (
  SELECT seq, json_type(b) AS t, json_type(b, '$.name') AS nt, b->>'$.name' AS nv,
         json_type(b, '$.role') AS rt, b->>'$.role' AS rv FROM j WHERE b IS NOT NULL),
r AS (
  SELECT seq FROM k WHERE t = 'OBJECT'
    AND nt IS NOT NULL AND nt <> 'NULL' AND rt IS NOT NULL AND rt <> 'NULL'
    AND NOT (nt = 'VARCHAR' AND nv = '') AND NOT (rt = 'VARCHAR' AND rv = '')
    AND NOT (nt = 'BOOLEAN' AND nv = 'false') AND NOT (rt = 'BOOLEAN' AND rv = 'false')
    AND NOT (nt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(nv AS DOUBLE) = 0)
    AND NOT (rt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(rv AS DOUBLE) = 0))
SELECT seq, ((SELECT max(id) FROM agents) + row_number() OVER (ORDER BY seq))::BIGINT AS id FROM r
"""

YEARS = ("24", "25", "26", "27")


def ref_year_counts(spark: SparkSession, location: str, years=YEARS) -> DataFrame:
    """Stored ticket and credit references per two-digit year, as used to number new ones."""
    yy = spark.createDataFrame([(y,) for y in years], "yy string")
    return numbering.ref_year_counts(read_table(spark, location, "tickets"),
                                     read_table(spark, location, "carbon_credits"), yy)


REFERENCES_PER_YEAR_SQL = """
WITH y AS (SELECT unnest(['24', '25', '26', '27']) AS yy)
SELECT 'ticket' AS kind, yy, (SELECT count(*) FROM tickets WHERE contains(ticket_ref, '-' || yy || '-'))::BIGINT AS ref_count FROM y
UNION ALL
SELECT 'credit' AS kind, yy, (SELECT count(*) FROM carbon_credits WHERE starts_with(cc_ref, 'CC-' || yy || '-'))::BIGINT FROM y
"""


def reference_audit(spark: SparkSession, location: str) -> DataFrame:
    """Stored references per kind and year: count, highest number and unused numbers below it."""
    return numbering.reference_audit(read_table(spark, location, "tickets"),
                                     read_table(spark, location, "carbon_credits"))


REFERENCE_AUDIT_SQL = """
WITH r AS (
  SELECT 'ticket' AS kind, regexp_extract(ticket_ref, '^[A-Z]{3}-([0-9]{2})-([0-9]+)$', 1) AS yy,
         regexp_extract(ticket_ref, '^[A-Z]{3}-([0-9]{2})-([0-9]+)$', 2) AS num FROM tickets
  UNION ALL
  SELECT 'credit', regexp_extract(cc_ref, '^CC-([0-9]{2})-([0-9]+)$', 1),
         regexp_extract(cc_ref, '^CC-([0-9]{2})-([0-9]+)$', 2) FROM carbon_credits),
n AS (SELECT kind, nullif(yy, '') AS yy, CASE WHEN yy <> '' THEN TRY_CAST(num AS DECIMAL(38,0)) END AS n FROM r)
SELECT kind, yy, count(*)::BIGINT AS ref_count,
  CASE WHEN yy IS NOT NULL THEN max(n)::BIGINT END AS max_number,
  CASE WHEN yy IS NOT NULL THEN (max(n) - count(DISTINCT n) FILTER (WHERE n >= 1))::BIGINT END AS unused_numbers
FROM n GROUP BY kind, yy
"""


TICKET_PREFIX_SQL = """
WITH r AS (SELECT DISTINCT seq, body FROM api_requests WHERE method = 'POST' AND route = '/api/tickets'),
j AS (SELECT seq, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r)
SELECT seq,
  CASE WHEN b->>'$.issue_type' = 'Replacement Request' THEN 'RPL'
       WHEN b->>'$.issue_type' IN ('Damaged Unit', 'Technical Malfunction', 'Stove Not Igniting') THEN 'RPR'
       ELSE 'TKT' END AS prefix
FROM j WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
"""

ASSESSMENT_OUTCOME_SQL = """
WITH r AS (SELECT DISTINCT seq, body FROM api_requests
           WHERE method = 'PATCH' AND route = '/api/tickets/:id/assessment'),
j AS (SELECT seq, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r),
k AS (SELECT seq, json_type(b, '$.decision') AS t, b->>'$.decision' AS d FROM j
      WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'),
v AS (SELECT seq, t, d,
        (t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND d = '') OR (t = 'BOOLEAN' AND d = 'false')
         OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(d AS DOUBLE) = 0)) AS missing,
        t = 'VARCHAR' AND d IN ('Approved for Manager Review', 'Rejected', 'More Information Required') AS known
      FROM k)
SELECT seq,
  CASE WHEN NOT missing AND known THEN
    CASE d WHEN 'Approved for Manager Review' THEN 'Manager Review' WHEN 'Rejected' THEN 'Rejected'
           ELSE 'Pending Info' END END AS next_status,
  CASE WHEN NOT missing AND known THEN d = 'Approved for Manager Review' END AS alert,
  CASE WHEN missing THEN 'Assessment decision is required'
       WHEN NOT known THEN 'Invalid assessment decision' END AS error
FROM v
"""


def present_value_sql(key: str) -> str:
    """SQL test that a JSON body value is present and not null, '', 0 or false."""
    t, v = f"json_type(b, '$.{key}')", f"b->>'$.{key}'"
    return (f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} = 'VARCHAR' AND {v} = '') "
            f"AND NOT ({t} = 'BOOLEAN' AND {v} = 'false') "
            f"AND NOT ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({v} AS DOUBLE) = 0))")


MISSING_REQUIRED_VALUES_SQL = f"""
WITH r AS (SELECT DISTINCT seq, method, route, body FROM api_requests),
k AS (SELECT seq,
        CASE method || ' ' || route
          WHEN 'PATCH /api/tickets/:id/assessment' THEN 'assessment'
          WHEN 'PATCH /api/tickets/:id/resolution' THEN 'resolution'
          WHEN 'POST /api/tickets/:id/note' THEN 'note'
          WHEN 'POST /api/agents' THEN 'create_agent'
          WHEN 'POST /api/carbon' THEN 'create_credit' END AS kind,
        CASE WHEN json_valid(body) THEN body::JSON END AS b
      FROM r)
SELECT seq, kind,
  CASE WHEN kind = 'assessment' AND NOT {present_value_sql('decision')} THEN 'Assessment decision is required'
       WHEN kind = 'resolution' AND NOT {present_value_sql('resolution')} THEN 'Resolution text is required.'
       WHEN kind = 'note' AND NOT {present_value_sql('text')} THEN 'Note text is required.'
       WHEN kind = 'create_agent' AND NOT ({present_value_sql('name')} AND {present_value_sql('role')})
         THEN 'Name and role are required.'
       WHEN kind = 'create_credit' AND NOT {present_value_sql('credits_issued')} THEN 'Credits amount is required.'
  END AS error
FROM k WHERE kind IS NOT NULL AND b IS NOT NULL AND json_type(b) = 'OBJECT'
"""


AUDIT_TEXTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, method, route, body FROM api_requests),
k AS (SELECT seq,
        CASE method || ' ' || route
          WHEN 'POST /api/tickets' THEN 'create_ticket'
          WHEN 'PATCH /api/tickets/:id/assessment' THEN 'assessment'
          WHEN 'PATCH /api/tickets/:id/status' THEN 'status'
          WHEN 'PATCH /api/tickets/:id/resolution' THEN 'resolution'
          WHEN 'POST /api/tickets/:id/note' THEN 'note' END AS kind,
        CASE WHEN json_valid(body) THEN body::JSON END AS b
      FROM r),
o AS (SELECT seq, kind, b,
        CASE WHEN {present_value_sql('notes')} THEN b->>'$.notes' ELSE 'None' END AS n,
        CASE WHEN json_type(b, '$.decision') = 'VARCHAR' THEN b->>'$.decision' END AS d
      FROM k WHERE kind IS NOT NULL AND b IS NOT NULL AND json_type(b) = 'OBJECT'),
t AS (SELECT seq,
  CASE WHEN kind = 'create_ticket' AND coalesce(json_type(b, '$.customer_name'), 'NULL') <> 'NULL'
         THEN 'Ticket successfully logged into CRM.'
       WHEN kind = 'assessment' AND d = 'Approved for Manager Review'
         THEN 'Stage 2 Completed: CX Approved. Notes: "' || n || '". Ownership transferred to Carbon Manager.'
       WHEN kind = 'assessment' AND d = 'Rejected' THEN 'Stage 2 Completed: CX Rejected. Reason: "' || n || '".'
       WHEN kind = 'assessment' AND d = 'More Information Required'
         THEN 'Stage 2 Paused: CX requested info. Requirements: "' || n || '".'
       WHEN kind = 'status' THEN 'Status manually updated to: ' || coalesce(b->>'$.status', 'null')
       WHEN kind = 'resolution' AND {present_value_sql('resolution')}
         THEN 'Resolution logged and ticket closed: "' || (b->>'$.resolution') || '"'
       WHEN kind = 'note' AND {present_value_sql('text')} THEN 'Note added: ' || (b->>'$.text')
  END AS event_text FROM o)
SELECT seq, event_text FROM t WHERE event_text IS NOT NULL
"""


NEW_TICKET_REFS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, body FROM api_requests WHERE method = 'POST' AND route = '/api/tickets'),
j AS (SELECT seq, ts, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r),
v AS (SELECT seq, lpad(CAST(year(ts AT TIME ZONE 'UTC') % 100 AS VARCHAR), 2, '0') AS yy,
        CASE WHEN b->>'$.issue_type' = 'Replacement Request' THEN 'RPL'
             WHEN b->>'$.issue_type' IN ('Damaged Unit', 'Technical Malfunction', 'Stove Not Igniting') THEN 'RPR'
             ELSE 'TKT' END AS prefix
      FROM j WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
        AND coalesce(json_type(b, '$.customer_name'), 'NULL') <> 'NULL'),
n AS (SELECT *, row_number() OVER (PARTITION BY yy ORDER BY seq) AS rk FROM v)
SELECT seq, printf('%s-%s-%03d', prefix, yy,
  (SELECT count(*) FROM tickets WHERE contains(ticket_ref, '-' || n.yy || '-')) + rk) AS ticket_ref
FROM n
"""

NEW_CREDIT_REFS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, body FROM api_requests WHERE method = 'POST' AND route = '/api/carbon'),
j AS (SELECT seq, ts, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r),
v AS (SELECT seq, lpad(CAST(year(ts AT TIME ZONE 'UTC') % 100 AS VARCHAR), 2, '0') AS yy
      FROM j WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND {present_value_sql('credits_issued')}),
n AS (SELECT *, row_number() OVER (PARTITION BY yy ORDER BY seq) AS rk FROM v)
SELECT seq, printf('CC-%s-%03d', yy,
  (SELECT count(*) FROM carbon_credits WHERE starts_with(cc_ref, 'CC-' || n.yy || '-')) + rk) AS cc_ref
FROM n
"""


DUPLICATE_TICKET_REFS_SQL = f"""
WITH p AS ({NEW_TICKET_REFS_SQL})
SELECT seq, ticket_ref,
  (ticket_ref IN (SELECT ticket_ref FROM tickets WHERE ticket_ref IS NOT NULL)
   OR row_number() OVER (PARTITION BY ticket_ref ORDER BY seq) > 1) AS duplicate
FROM p
"""
