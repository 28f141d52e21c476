"""Ticket status over time, rebuilt from the free-text history.

A window partitioned by ticket alone would send a very busy ticket's whole
history to one task.  :func:`next_event_time` splits each ticket's history by
UTC day, finds the next event inside a day with a window over (ticket, day),
and takes the next event across days from a small per-(ticket, day) table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskline.functions.calendar import MICROS_PER_DAY, instant, utc_wall
from deskline.functions.domain import ACTIVE_STATUSES, EVENT_CREATED, RESOLVED

RESOLUTION_PREFIX = "Resolution logged and ticket closed: "

# Leading texts of history rows that set a status, and the status each sets.
STATUS_TEXT_PREFIXES = (
    (RESOLUTION_PREFIX, "Resolved"),
    ("Stage 2 Completed: CX Approved.", "Manager Review"),
    ("Stage 2 Completed: CX Rejected.", "Rejected"),
    ("Stage 2 Paused: CX requested info.", "Pending Info"),
)
STATUS_CHANGE_PREFIX = "Status manually updated to: "


def status_set_by(text: Column) -> tuple[Column, Column]:
    """(sets_status, status) for a history text; a manual change to 'null' sets NULL."""
    manual = text.startswith(STATUS_CHANGE_PREFIX)
    rest = F.substr(text, F.lit(len(STATUS_CHANGE_PREFIX) + 1))
    status = F.when(text == F.lit(EVENT_CREATED), F.lit("Open")) \
        .when(manual, F.when(rest != "null", rest))
    sets = (text == F.lit(EVENT_CREATED)) | manual
    for prefix, value in STATUS_TEXT_PREFIXES:
        status = status.when(text.startswith(prefix), F.lit(value))
        sets = sets | text.startswith(prefix)
    return F.coalesce(sets, F.lit(False)), status


def next_event_time(events: DataFrame, key: str, ts: str, order_id: str, name: str = "next_at") -> DataFrame:
    """Add the time of the same key's next event in (ts, id) order; NULL for the last one."""
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("bigint")
    e = events.withColumn("_day", day)
    inside = e.withColumn("_next_inside", F.lead(ts).over(Window.partitionBy(key, "_day").orderBy(ts, order_id)))
    firsts = e.groupBy(key, "_day").agg(F.min(ts).alias("_first"))
    later = firsts.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))
                          .alias("_next_day_first"))
    return (inside.join(later, [key, "_day"], "left")
            .withColumn(name, F.coalesce("_next_inside", "_next_day_first"))
            .drop("_day", "_next_inside", "_next_day_first"))


def ticket_status_history(timeline: DataFrame) -> DataFrame:
    """One row per status-setting history row with the interval it holds: [valid_from, valid_to)."""
    sets, status = status_set_by(F.col("event_text"))
    events = (timeline.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
              .select(F.col("id").alias("event_id"), "ticket_id", status.alias("status"),
                      F.col("created_at").alias("valid_from"), sets.alias("_sets"))
              .where("_sets").drop("_sets"))
    return next_event_time(events, "ticket_id", "valid_from", "event_id", "valid_to").select(
        "event_id", "ticket_id", "status", "valid_from", "valid_to")


def daily_open_backlog(spark: SparkSession, history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per UTC day, the tickets whose latest status at the day's end is active.

    Each active interval adds +1 on its first counted day and -1 after its
    last; a running sum over the calendar (one row per day) gives the
    backlog, so no (ticket, day) pair is ever produced.
    """
    active = history.where(F.col("status").isin(*ACTIVE_STATUSES))
    start = F.to_date(utc_wall(F.col("valid_from")))
    end = F.date_sub(F.to_date(utc_wall(F.col("valid_to"))), 1)
    lo, hi = F.lit(first_day), F.lit(last_day)
    spans = (active.select(F.greatest(start, lo).alias("d0"), F.coalesce(end, hi).alias("d1"))
             .where((F.col("d0") <= F.col("d1")) & (F.col("d0") <= hi) & (F.col("d1") >= lo)))
    deltas = (spans.select(F.col("d0").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.where(F.col("d1") < hi)
                           .select(F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    n_days = (last_day - first_day).days + 1
    calendar = spark.range(n_days).select(F.date_add(lo, F.col("id").cast("int")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(deltas, "day", "left")
            .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("open_backlog")))


def first_response_hours(tickets: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per product: tickets answered after logging and the mean hours to the first later history row.

    A ticket's logging time is its earliest 'Ticket successfully logged' row;
    its first response is the earliest later history row of the same ticket.
    Both are per-ticket minimums, aggregated map-side, so a ticket with a huge
    history costs no more than its partial minimums.
    """
    h = timeline.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
    logged = (h.where(F.col("event_text") == F.lit(EVENT_CREATED))
              .groupBy("ticket_id").agg(F.min("created_at").alias("_logged")))
    later = (h.join(logged, "ticket_id").where(F.col("created_at") > F.col("_logged"))
             .groupBy("ticket_id").agg(F.min("created_at").alias("_first"), F.min("_logged").alias("_logged")))
    hours = (F.unix_micros("_first") - F.unix_micros("_logged")) / F.lit(3_600_000_000.0)
    per_ticket = later.select(F.col("ticket_id").alias("id"), hours.alias("_hours"))
    return (tickets.select("id", "product").join(per_ticket, "id")
            .groupBy("product").agg(F.count(F.lit(1)).alias("answered_tickets"),
                                    F.avg("_hours").alias("avg_first_response_hours")))


def weekly_backlog_by_region(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer region and week (ending Sunday), the tickets whose latest status at the week's end is active.

    The weeks are those that end between the history's first and last status event.
    An active interval counts at every Sunday it covers: +1 at the first such
    Sunday and -1 at the first Sunday after it, summed per (region, week)
    and run forward over each region's weeks.  History rows of tickets that
    are gone count under a NULL region, so the regions add up to the daily
    backlog of each Sunday.
    """
    regions = tickets.select(F.col("id").alias("ticket_id"), "customer_region")
    active = history.where(F.col("status").isin(*ACTIVE_STATUSES)).join(regions, "ticket_id", "left")

    def week_of(time):  # the first Sunday on or after the UTC day of ``time``
        return F.next_day(F.date_sub(F.to_date(utc_wall(time)), 1), "Sun")

    last_day = F.to_date(utc_wall(F.max("valid_from")))
    weeks = F.broadcast(history.agg(week_of(F.min("valid_from")).alias("first_sunday"),
                                    F.date_sub(F.next_day(last_day, "Sun"), 7).alias("last_sunday")))  # one row
    spans = (active.select("customer_region", week_of(F.col("valid_from")).alias("w0"),
                           week_of(F.col("valid_to")).alias("w1"))
             .where(F.col("w1").isNull() | (F.col("w0") < F.col("w1")))
             .join(weeks, F.col("w0") <= F.col("last_sunday")))
    deltas = (spans.select("customer_region", F.col("w0").alias("week_ending"), F.lit(1).alias("delta"))
              .unionByName(spans.where(F.col("w1") <= F.col("last_sunday"))
                           .select("customer_region", F.col("w1").alias("week_ending"), F.lit(-1).alias("delta")))
              .groupBy("customer_region", "week_ending").agg(F.sum("delta").alias("delta")))
    # A history of a few days may end no week.
    sundays = F.when(F.col("first_sunday") <= F.col("last_sunday"),
                     F.sequence("first_sunday", "last_sunday", F.expr("INTERVAL 7 DAYS")))
    grid = (deltas.select("customer_region").distinct().crossJoin(weeks)
            .select("customer_region", F.explode(sundays).alias("week_ending")))
    d = deltas.select(F.col("customer_region").alias("_r"), F.col("week_ending").alias("_w"), "delta")
    joined = grid.join(d, F.col("customer_region").eqNullSafe(F.col("_r")) & (F.col("week_ending") == F.col("_w")),
                       "left").drop("_r", "_w")
    running = Window.partitionBy("customer_region").orderBy("week_ending").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("customer_region", "week_ending",
                         F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("open_backlog"))


def status_flow(timeline: DataFrame) -> DataFrame:
    """How often each status follows another in a ticket's history, for how many tickets, and after how many days.

    As in :func:`next_event_time`, the next event is looked up within a day and
    then across days, so that a ticket with a huge history is shared by many tasks.
    Times are added up as decimals: the microseconds of a few million steps can pass 64 bits.
    """
    sets, status = status_set_by(F.col("event_text"))
    day = F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_DAY)).alias("day")
    events = (timeline.where(sets & F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
              .select("ticket_id", day, F.struct("created_at", "id", status.alias("status")).alias("event")))
    inside = events.withColumn("later", F.lead("event").over(Window.partitionBy("ticket_id", "day").orderBy("event")))
    firsts = events.groupBy("ticket_id", "day").agg(F.min("event").alias("first"))
    across = firsts.select("ticket_id", "day", F.lead("first").over(Window.partitionBy("ticket_id").orderBy("day")).alias("next_day"))
    steps = (inside.join(across, ["ticket_id", "day"]).withColumn("later", F.coalesce("later", "next_day")).where("later is not null")
             .select("ticket_id", F.col("event.status").alias("from_status"), F.col("later.status").alias("to_status"),
                     (F.unix_micros("later.created_at") - F.unix_micros("event.created_at")).cast("decimal(20,0)").alias("micros")))
    per_ticket = steps.groupBy("from_status", "to_status", "ticket_id").agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"))
    return per_ticket.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("step_count"), F.count(F.lit(1)).alias("ticket_count"),
        (F.sum("micros").cast("double") / F.sum("n") / F.lit(float(MICROS_PER_DAY))).alias("mean_days"))


def reconcile_with_history(tickets: DataFrame, timeline: DataFrame) -> DataFrame:
    """Tickets whose stored status or resolution differs from what their history last recorded, or that have none.

    The latest row is the one with the highest id, whatever its clock said.
    """
    sets, status = status_set_by(F.col("event_text"))
    text = F.col("event_text")
    # The resolution stands in quotes behind the leading text.
    quoted = F.substr(text, F.lit(len(RESOLUTION_PREFIX) + 2), F.greatest(F.char_length(text) - len(RESOLUTION_PREFIX) - 2, F.lit(0)))
    recorded = (timeline.where(sets & F.col("ticket_id").isNotNull()).groupBy(F.col("ticket_id").alias("id"))
                .agg(F.max_by(F.struct(status.alias("status")), "id").alias("last"),
                     F.max_by(quoted, F.when(text.startswith(RESOLUTION_PREFIX), F.col("id"))).alias("recorded_resolution")))
    compared = tickets.select("id", "status", "resolution").join(recorded, "id", "left").select(
        "id", F.col("last").isNotNull().alias("has_history"), "status", F.col("last.status").alias("recorded_status"),
        "resolution", "recorded_resolution")
    agrees = F.col("status").eqNullSafe(F.col("recorded_status")) & F.col("resolution").eqNullSafe(F.col("recorded_resolution"))
    return compared.where(~F.col("has_history") | ~agrees)


def overdue_tickets(timeline: DataFrame, until, days: int) -> DataFrame:
    """Tickets that were unresolved at some moment from ``days`` after their logging on, with the first such moment and the status then.

    A ticket that was resolved in time and reopened later is overdue from its
    reopening.  Without a logging row that has a time there is no deadline.
    """
    deadlines = (timeline.where((F.col("event_text") == EVENT_CREATED) & F.col("ticket_id").isNotNull()).groupBy("ticket_id")
                 .agg((F.min("created_at") + F.make_dt_interval(F.lit(days))).alias("deadline")).where("deadline is not null"))
    unresolved = ticket_status_history(timeline).where(F.col("status") != RESOLVED).join(deadlines, "ticket_id")
    since = F.greatest("valid_from", "deadline")
    # A status that was replaced at the moment it was set never held.
    held = unresolved.where(F.col("valid_to").isNull() | (F.col("valid_to") > since)).where(since < instant(until))
    return (held.groupBy("ticket_id").agg(F.min(F.struct(since.alias("overdue_since"), "status")).alias("first"))
            .select("ticket_id", "first.overdue_since", "first.status"))
