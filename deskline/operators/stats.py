"""Ticket counts, resolution times, SLA breaches and breakdowns: the support dashboard.

All counts of the dashboard come from one scan of one tickets snapshot: a
grouping-sets aggregate gives the four breakdowns together with the per-group
partial sums of every scalar, and a global aggregate over that small result
adds them up.  A global aggregate returns a row even for an empty table, so
the dashboard then shows zeros and empty lists.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.calendar import MICROS_PER_DAY, fractional_days, instant, round_half_up, utc_month
from deskline.functions.domain import ACTIVE_STATUSES, RESOLVED, is_active, is_resolved
from deskline.functions.text import device_key

BREAKDOWNS = (("by_product", "product"), ("by_channel", "source"),
              ("by_priority", "priority"), ("by_reporter", "reporter_role"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _resolution_micros(t: DataFrame) -> Column:
    """Creation-to-last-update time of a resolved ticket in microseconds, else NULL."""
    return F.when(is_resolved(t["status"]) & t["created_at"].isNotNull() & t["updated_at"].isNotNull(),
                  F.unix_micros(t["updated_at"]) - F.unix_micros(t["created_at"]))


def _overdue(t: DataFrame, as_of, days: int) -> Column:
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(days))
    return (t["status"].isNotNull() & (t["status"] != F.lit(RESOLVED))
            & t["created_at"].isNotNull() & (t["created_at"] < cutoff))


def stats_total(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.count(F.lit(1)).alias("total"))


def stats_resolved(tickets: DataFrame) -> DataFrame:
    return tickets.agg(_count_if(is_resolved(tickets["status"])).alias("resolved"))


def stats_active_by_status(tickets: DataFrame) -> DataFrame:
    """Tickets per active status; a status without tickets has no row."""
    return (tickets.where(tickets["status"].isin(*ACTIVE_STATUSES))
            .groupBy("status").agg(F.count(F.lit(1)).alias("ticket_count")))


def stats_active_pivot(tickets: DataFrame) -> DataFrame:
    """Open, in-progress and pending counts as one zero-filled row."""
    s = tickets["status"]
    return tickets.agg(_count_if(s == "Open").alias("open"),
                       _count_if(s == "In Progress").alias("in_progress"),
                       _count_if(s == "Pending").alias("pending"))


def stats_avg_resolution_days(tickets: DataFrame) -> DataFrame:
    """Mean creation-to-last-update time of resolved tickets in whole days, halves up; 0 if none."""
    micros = _resolution_micros(tickets)
    mean_days = F.sum(micros.cast("decimal(20,0)")) / F.count(micros) / F.lit(MICROS_PER_DAY)
    return tickets.agg(F.coalesce(round_half_up(mean_days.cast("double")), F.lit(0))
                       .cast("bigint").alias("avg_resolution_days"))


def stats_overdue(tickets: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Tickets not Resolved and created strictly more than ``days`` before ``as_of``."""
    return tickets.agg(_count_if(_overdue(tickets, as_of, days)).alias("overdue"))


def breakdown(tickets: DataFrame, column: str) -> DataFrame:
    """Tickets per exact value of a column, NULL being its own group."""
    return tickets.groupBy(column).agg(F.count(F.lit(1)).alias("ticket_count"))


def summary_resolution_rate(tickets: DataFrame) -> DataFrame:
    """Total, resolved and active tickets and the resolved share in percent (0 for no tickets)."""
    counts = tickets.agg(F.count(F.lit(1)).alias("total"),
                         _count_if(is_resolved(tickets["status"])).alias("resolved"),
                         _count_if(is_active(tickets["status"])).alias("active"))
    return counts.withColumn(
        "resolution_rate",
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("resolved") / F.col("total")).otherwise(F.lit(0.0)))


def dashboard(tickets: DataFrame, as_of: str | datetime, days: int = 7) -> DataFrame:
    """The support dashboard as one row (see module docstring for the plan)."""
    t = tickets
    dims = [c for _, c in BREAKDOWNS]
    micros = _resolution_micros(t)
    s = t["status"]
    grouped = (t.groupingSets([[c] for c in dims], *dims)
               .agg(F.grouping_id().alias("_gid"),
                    F.count(F.lit(1)).alias("_n"),
                    _count_if(is_resolved(s)).alias("_resolved"),
                    _count_if(s == "Open").alias("_open"),
                    _count_if(s == "In Progress").alias("_in_progress"),
                    _count_if(s == "Pending").alias("_pending"),
                    _count_if(_overdue(t, as_of, days)).alias("_overdue"),
                    F.count(micros).alias("_res_n"),
                    F.sum(micros.cast("decimal(20,0)")).alias("_res_micros")))
    # grouping_id sets a bit for every column that a grouping set leaves out;
    # the first column is the most significant bit.
    gid = {c: (1 << len(dims)) - 1 - (1 << (len(dims) - 1 - i)) for i, c in enumerate(dims)}
    first = gid[dims[0]]

    def total_of(col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_gid") == first, F.col(col))), F.lit(0)).cast("bigint")

    mean_days = (F.sum(F.when(F.col("_gid") == first, F.col("_res_micros")))
                 / F.sum(F.when(F.col("_gid") == first, F.col("_res_n"))) / F.lit(MICROS_PER_DAY))
    lists = []
    for out_name, c in BREAKDOWNS:
        element = F.struct(F.col(c).alias("value"), F.col("_n").alias("count"))
        lists.append(F.array_sort(F.collect_list(F.when(F.col("_gid") == gid[c], element))).alias(out_name))
    return grouped.agg(
        total_of("_n").alias("total"),
        total_of("_resolved").alias("resolved"),
        total_of("_open").alias("open"),
        total_of("_in_progress").alias("in_progress"),
        total_of("_pending").alias("pending"),
        F.coalesce(round_half_up(mean_days.cast("double")), F.lit(0)).cast("bigint").alias("avg_resolution_days"),
        total_of("_overdue").alias("overdue"),
        *lists)


def resolution_days_by_product(tickets: DataFrame) -> DataFrame:
    """Unrounded mean resolution days and resolved-ticket count per product."""
    micros = _resolution_micros(tickets)
    return (tickets.where(micros.isNotNull())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"),
                 (F.sum(micros.cast("decimal(20,0)")) / F.count(F.lit(1)) / F.lit(MICROS_PER_DAY))
                 .cast("double").alias("avg_resolution_days")))


def resolution_days_quantiles(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per product.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    product holding most tickets is summarised in parallel; its rank error is
    at most n / accuracy.
    """
    days = fractional_days(tickets["updated_at"], tickets["created_at"])
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (tickets.where(_resolution_micros(tickets).isNotNull())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"), q.alias("_q"))
            .select("product", "resolved_tickets", F.col("_q")[0].alias("p50_days"),
                    F.col("_q")[1].alias("p90_days")))


def approx_distinct_devices_by_product(tickets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per product from HLL sketches.

    The sketch counts small sets exactly and keeps the relative error near
    1.04 / sqrt(2^lg_config_k) (under 1% for the default) for large ones.
    """
    key = device_key(tickets["serial_number"])
    return (tickets.groupBy("product")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("bigint").alias("devices")))


def monthly_ticket_volume(tickets: DataFrame) -> DataFrame:
    """Tickets per UTC calendar month ('yyyy-MM') and product."""
    return (tickets.where(tickets["created_at"].isNotNull())
            .groupBy(utc_month(tickets["created_at"]).alias("month"), "product")
            .agg(F.count(F.lit(1)).alias("ticket_count")))


def overdue_by_agent(tickets: DataFrame, as_of, days: int = 7) -> DataFrame:
    """SLA breaches per exact assigned-agent name."""
    return (tickets.where(tickets["assigned_agent"].isNotNull() & _overdue(tickets, as_of, days))
            .groupBy("assigned_agent").agg(F.count(F.lit(1)).alias("overdue_tickets")))
