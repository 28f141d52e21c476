"""How long repaired devices stay free of a new fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.functions.calendar import MICROS_PER_DAY, instant
from deskline.functions.domain import REPAIR_ISSUES, REPLACEMENT_ISSUES, is_resolved, product_from_serial
from deskline.functions.text import device_key
from deskline.operators.history import next_event_time


def repair_outcomes(tickets: DataFrame, end) -> DataFrame:
    """Per repair: the device's product, whole days until its next fault or until ``end``, and whether it failed.

    The next fault is looked up within the day of the repair and then across
    days, so that a device with very many tickets is shared by many tasks.
    """
    faults = (tickets.where(F.col("issue_type").isin(*REPLACEMENT_ISSUES, *REPAIR_ISSUES) & F.col("created_at").isNotNull())
              .select("id", device_key(F.col("serial_number")).alias("device"), "created_at",
                      F.when(is_resolved(F.col("status")) & (F.col("updated_at") < instant(end)), F.col("updated_at")).alias("repaired_at"))
              .where("device is not null"))
    # A clock that ran behind may date a repair before its own fault; the fault after that one then ends it.
    faults = next_event_time(faults, "device", "created_at", "id", "fault_after")
    began = faults.where(F.col("created_at") < instant(end)).select(
        "device", F.unix_micros("created_at").alias("at"), F.struct(F.unix_micros("created_at").alias("at"), "id").alias("fault"),
        F.lit(None).cast("bigint").alias("repair"), F.lit(None).cast("bigint").alias("after"))
    repaired = faults.where("repaired_at is not null").select(
        "device", F.unix_micros("repaired_at").alias("at"), F.lit(None).cast("struct<at:bigint,id:bigint>").alias("fault"),
        F.col("id").alias("repair"), F.unix_micros("fault_after").alias("after"))
    events = began.unionByName(repaired).withColumn("day", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)))
    later = Window.partitionBy("device", "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("device").orderBy(-F.col("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("device", "day").agg(F.min("fault").alias("first"))
    days = days.select("device", "day", F.min("first").over(later_days).alias("across"))
    found = (events.withColumn("inside", F.min("fault").over(later)).where("repair is not null").join(days, ["device", "day"])
             .withColumn("next", F.coalesce("inside", "across")))
    stop = F.unix_micros(instant(end))
    failed_at = F.when(F.col("next.id") == F.col("repair"), F.when(F.col("after") < stop, F.col("after"))).otherwise(F.col("next.at"))
    return found.select(product_from_serial(F.col("device")).alias("product"),
                        F.floor((F.coalesce(failed_at, stop) - F.col("at")) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("days"),
                        failed_at.isNotNull().alias("failed"))


def survival_curve(outcomes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per product at every number of days with a failure."""
    counts = outcomes.groupBy("product", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("failed").alias("failures"))
    from_here = Window.partitionBy("product").orderBy(F.col("days").desc())
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(from_here)).where("failures > 0")
    share = F.product(1 - F.col("failures") / F.col("at_risk")).over(Window.partitionBy("product").orderBy("days"))
    return at_risk.select("product", "days", "at_risk", "failures", share.alias("survival"))
