"""Ticket list, search, lookup and detail reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.operators import tickets as ops
from deskline.sources.tables import read_table

# Filter values of the standard list reports.
STATUS_FILTER = "Pending Info"
PRODUCT_FILTER = "ICS Klik"
PRIORITY_FILTER = "High"
SEARCH_TEXT = "gz_y"
LIST_FILTERS = {"status": "Open", "product": None, "priority": "High", "q": "ka"}


def _tickets(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "tickets")


def tickets_by_status(spark: SparkSession, location: str, status: str | None = STATUS_FILTER) -> DataFrame:
    return ops.tickets_by_status(_tickets(spark, location), status).select("id", "ticket_ref", "status")


TICKETS_WITH_STATUS_SQL = "SELECT id, ticket_ref, status FROM tickets WHERE status = 'Pending Info'"


def tickets_by_product(spark: SparkSession, location: str, product: str | None = PRODUCT_FILTER) -> DataFrame:
    return ops.tickets_by_product(_tickets(spark, location), product).select("id", "ticket_ref", "product")


TICKETS_WITH_PRODUCT_SQL = "SELECT id, ticket_ref, product FROM tickets WHERE product = 'ICS Klik'"


def tickets_by_priority(spark: SparkSession, location: str, priority: str | None = PRIORITY_FILTER) -> DataFrame:
    return ops.tickets_by_priority(_tickets(spark, location), priority).select("id", "ticket_ref", "priority")


TICKETS_WITH_PRIORITY_SQL = "SELECT id, ticket_ref, priority FROM tickets WHERE priority = 'High'"


def tickets_search(spark: SparkSession, location: str, q: str | None = SEARCH_TEXT) -> DataFrame:
    return ops.tickets_search(_tickets(spark, location), q).select("id", "ticket_ref")


TICKETS_MATCHING_TEXT_SQL = """
SELECT id, ticket_ref FROM tickets
WHERE customer_name ILIKE '%gz_y%' ESCAPE '\\' OR ticket_ref ILIKE '%gz_y%' ESCAPE '\\'
   OR serial_number ILIKE '%gz_y%' ESCAPE '\\'
"""


def ticket_list_query(spark: SparkSession, location: str, **filters) -> DataFrame:
    """The ticket list for status, product, priority and search text, newest first."""
    chosen = {**LIST_FILTERS, **filters}
    return ops.tickets_list(_tickets(spark, location), **chosen).select(
        "id", "ticket_ref", "status", "priority", "created_at", "position")


TICKET_LIST_SQL = """
SELECT id, ticket_ref, status, priority, created_at,
  row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC)::BIGINT AS position
FROM tickets
WHERE status = 'Open' AND priority = 'High'
  AND (customer_name ILIKE '%ka%' ESCAPE '\\' OR ticket_ref ILIKE '%ka%' ESCAPE '\\'
       OR serial_number ILIKE '%ka%' ESCAPE '\\')
"""


def tickets_newest_first(spark: SparkSession, location: str) -> DataFrame:
    return ops.tickets_newest_first(_tickets(spark, location)).select("id", "created_at", "position")


TICKETS_NEWEST_FIRST_SQL = """
SELECT id, created_at, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC)::BIGINT AS position
FROM tickets
"""


def requested_ticket_ids(requests: DataFrame) -> DataFrame:
    """Distinct ticket ids named by ticket routes of the request log."""
    return (requests.where(F.col("route").startswith("/api/tickets/:id") & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("id")).distinct())


def ticket_by_id(spark: SparkSession, location: str) -> DataFrame:
    """The stored tickets that the request log's ticket routes name; unknown ids give no row."""
    ids = requested_ticket_ids(read_table(spark, location, "api_requests"))
    return ops.tickets_by_ids(_tickets(spark, location), ids).select(
        "id", "ticket_ref", "customer_name", "status", "resolution", "created_at", "updated_at")


TICKETS_NAMED_BY_REQUESTS_SQL = """
SELECT id, ticket_ref, customer_name, status, resolution, created_at, updated_at FROM tickets
WHERE id IN (SELECT target_id FROM api_requests WHERE starts_with(route, '/api/tickets/:id'))
"""


def ticket_detail(spark: SparkSession, location: str) -> DataFrame:
    """Every ticket with its whole history nested, oldest event first."""
    detail = ops.ticket_with_timeline(_tickets(spark, location), read_table(spark, location, "ticket_timeline"))
    return detail.select("id", "ticket_ref", "status", "updated_at", "timeline")


TICKETS_WITH_HISTORY_SQL = """
WITH h AS (
  SELECT ticket_id, list({'id': id, 'event_text': event_text, 'created_at': created_at}
                         ORDER BY created_at ASC NULLS LAST, id) AS timeline
  FROM ticket_timeline WHERE ticket_id IS NOT NULL GROUP BY ticket_id)
SELECT t.id, t.ticket_ref, t.status, t.updated_at, coalesce(h.timeline, []) AS timeline
FROM tickets t LEFT JOIN h ON t.id = h.ticket_id
"""


def product_from_serial(spark: SparkSession, location: str) -> DataFrame:
    return ops.with_detected_product(_tickets(spark, location)).select(
        "id", "serial_number", "product", "detected_product")


PRODUCT_FROM_SERIAL_SQL = """
SELECT id, serial_number, product,
  CASE WHEN starts_with(upper(serial_number), 'GZGY') THEN 'ICS Klik'
       WHEN starts_with(upper(serial_number), 'GPGY') THEN 'ICS Singapore'
       WHEN starts_with(upper(serial_number), 'GZEP') THEN 'EPC'
       WHEN starts_with(upper(serial_number), 'GZI') THEN 'ECD' END AS detected_product
FROM tickets
"""


def serial_product_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return ops.serial_product_mismatch(_tickets(spark, location)).select(
        "id", "serial_number", "product", "detected_product")


SERIAL_PRODUCT_MISMATCH_SQL = f"""
SELECT * FROM ({PRODUCT_FROM_SERIAL_SQL})
WHERE detected_product IS NOT NULL AND (product IS NULL OR product <> detected_product)
"""


def repeat_device_tickets(spark: SparkSession, location: str) -> DataFrame:
    return ops.repeat_device_tickets(_tickets(spark, location))


REPEAT_DEVICES_SQL = """
SELECT device, count(*)::BIGINT AS ticket_count, min(created_at) AS first_created, max(created_at) AS last_created
FROM (SELECT upper(regexp_replace(serial_number, '^\\s+|\\s+$', '', 'g')) AS device, created_at FROM tickets)
WHERE device IS NOT NULL AND device <> '' GROUP BY device HAVING count(*) >= 2
"""
