"""Ticket list, search, lookups and ticket history.

Filters are plain column predicates, so Catalyst pushes the equality ones into
the Parquet scan; an absent parameter adds no predicate at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions.domain import product_from_serial
from deskline.functions.text import contains_text, device_key
from deskline.operators.ordering import global_position

SEARCHED_COLUMNS = ("customer_name", "ticket_ref", "serial_number")


def tickets_by_status(tickets: DataFrame, status: str | None) -> DataFrame:
    """Exact status match; empty, absent or 'All' means no filter."""
    if not status or status == "All":
        return tickets
    return tickets.where(F.col("status") == F.lit(status))


def tickets_by_product(tickets: DataFrame, product: str | None) -> DataFrame:
    """Exact product match; empty or absent means no filter ('All' is an ordinary value)."""
    if not product:
        return tickets
    return tickets.where(F.col("product") == F.lit(product))


def tickets_by_priority(tickets: DataFrame, priority: str | None) -> DataFrame:
    """Exact priority match; empty or absent means no filter."""
    if not priority:
        return tickets
    return tickets.where(F.col("priority") == F.lit(priority))


def tickets_search(tickets: DataFrame, q: str | None) -> DataFrame:
    """Tickets whose name, reference or serial contains ``q`` (case-insensitive, live wildcards)."""
    if not q:
        return tickets
    cond = None
    for c in SEARCHED_COLUMNS:
        one = contains_text(F.col(c), q)
        cond = one if cond is None else (cond | one)
    return tickets.where(cond)


def newest_first_order():
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


def tickets_newest_first(tickets: DataFrame) -> DataFrame:
    """Every ticket with its position, newest first, undated tickets on top, then id descending."""
    return global_position(tickets, newest_first_order())


def tickets_list(tickets: DataFrame, status=None, product=None, priority=None, q=None) -> DataFrame:
    """The ticket list for any combination of filters, newest first, with positions; no paging."""
    filtered = tickets_search(
        tickets_by_priority(tickets_by_product(tickets_by_status(tickets, status), product), priority), q)
    return global_position(filtered, newest_first_order())


def tickets_by_ids(tickets: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Tickets whose id is in ``ids``; each once, misses give no row (a semi join)."""
    keys = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return tickets.join(keys, "id", "left_semi")


def timeline_for_tickets(timeline: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """History rows of the chosen tickets, by ticket then oldest first (NULL times last), with positions."""
    keys = ids.select(F.col(id_col).alias("ticket_id")).where(F.col("ticket_id").isNotNull())
    chosen = timeline.join(keys, "ticket_id", "left_semi")
    order = [F.col("ticket_id").asc(), F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    return global_position(chosen, order).select("id", "ticket_id", "event_text", "created_at", "position")


def ticket_with_timeline(tickets: DataFrame, timeline: DataFrame,
                         fields=("id", "event_text", "created_at")) -> DataFrame:
    """Each ticket with its history nested as an array of structs, oldest first.

    History is aggregated per ticket before the join, so a ticket without
    history gets an empty array rather than one all-NULL element.  The sort
    key (created_at with NULL last, then id) is placed first in each struct
    so that ``array_sort`` orders by it, and dropped afterwards.
    """
    h = timeline.where(F.col("ticket_id").isNotNull())
    keyed = F.struct(
        F.col("created_at").isNull().alias("_late"),
        F.col("created_at").alias("_at"),
        F.col("id").alias("_id"),
        F.struct(*[F.col(c) for c in fields]).alias("_row"))
    nested = (h.groupBy("ticket_id").agg(F.array_sort(F.collect_list(keyed)).alias("_events"))
              .select(F.col("ticket_id").alias("id"),
                      F.transform("_events", lambda e: e["_row"]).alias("timeline")))
    joined = tickets.join(nested, "id", "left")
    return joined.withColumn("timeline", F.coalesce(F.col("timeline"), F.array().cast(nested.schema["timeline"].dataType)))


def with_detected_product(tickets: DataFrame) -> DataFrame:
    """Adds the product implied by the serial prefix, leaving ``product`` as stated."""
    return tickets.withColumn("detected_product", product_from_serial(F.col("serial_number")))


def serial_product_mismatch(tickets: DataFrame) -> DataFrame:
    """Tickets whose stated product is NULL or differs from the serial's implied product."""
    t = with_detected_product(tickets)
    return t.where(F.col("detected_product").isNotNull()
                   & ~F.coalesce(F.col("product") == F.col("detected_product"), F.lit(False)))


def repeat_device_tickets(tickets: DataFrame) -> DataFrame:
    """Devices (trimmed, upper-cased serials) with two or more tickets, and their first and last dates."""
    keyed = tickets.select(device_key(F.col("serial_number")).alias("device"), "created_at")
    return (keyed.where(F.col("device").isNotNull())
            .groupBy("device")
            .agg(F.count(F.lit(1)).alias("ticket_count"),
                 F.min("created_at").alias("first_created"),
                 F.max("created_at").alias("last_created"))
            .where(F.col("ticket_count") >= 2))
