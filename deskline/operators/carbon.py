"""Carbon-credit ledger reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions.calendar import MICROS_PER_DAY, utc_month
from deskline.functions.domain import REPAIR_ISSUES, REPLACEMENT_ISSUES, RESOLVED
from deskline.functions.text import device_key
from deskline.operators.ordering import global_position


def carbon_ledger(credits: DataFrame) -> DataFrame:
    """The whole ledger, newest first (undated entries on top, then id descending), with positions."""
    return global_position(credits, [F.col("created_at").desc_nulls_first(), F.col("id").desc()])


def carbon_totals_by_product(credits: DataFrame) -> DataFrame:
    """Exact decimal sum of credits per product over every status, with the entry count."""
    return (credits.groupBy("product")
            .agg(F.sum("credits_issued").cast("decimal(20,2)").alias("total_credits"),
                 F.count(F.lit(1)).alias("entry_count")))


def carbon_monthly_by_status(credits: DataFrame) -> DataFrame:
    """Entries and total credits per UTC month, product and status."""
    return (credits.where(F.col("created_at").isNotNull())
            .groupBy(utc_month(F.col("created_at")).alias("month"), "product", "status")
            .agg(F.count(F.lit(1)).alias("entry_count"),
                 F.sum("credits_issued").cast("decimal(20,2)").alias("total_credits")))


def device_reconciliation(tickets: DataFrame, credits: DataFrame) -> DataFrame:
    """Devices seen in tickets, in the credit ledger, or both, keyed by trimmed upper-cased serial.

    Each side is aggregated to one row per device before the full outer join,
    so a device with very many tickets or entries costs one row in the join.
    """
    t = (tickets.select(device_key(F.col("serial_number")).alias("device")).where(F.col("device").isNotNull())
         .groupBy("device").agg(F.count(F.lit(1)).alias("ticket_count")))
    c = (credits.select(device_key(F.col("serial_number")).alias("device"), "credits_issued")
         .where(F.col("device").isNotNull())
         .groupBy("device").agg(F.count(F.lit(1)).alias("credit_entries"),
                                F.sum("credits_issued").cast("decimal(20,2)").alias("total_credits")))
    j = t.join(c, "device", "full")
    presence = (F.when(F.col("ticket_count").isNull(), F.lit("credits only"))
                .when(F.col("credit_entries").isNull(), F.lit("tickets only")).otherwise(F.lit("both")))
    return j.select("device", F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
                    F.coalesce("credit_entries", F.lit(0)).cast("bigint").alias("credit_entries"),
                    "total_credits", presence.alias("presence"))


def credits_during_faults(credits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Credits issued while a fault reported on their device was unresolved, with the number of such faults.

    A fault lasts from its ticket's creation up to the resolved ticket's last
    update, or until now.  Credits and faults meet by device, and a device's
    faults are cut down to their times and ids before that.
    """
    fault = F.col("issue_type").isin(*REPLACEMENT_ISSUES, *REPAIR_ISSUES) & F.col("created_at").isNotNull()
    resolved = F.coalesce(F.col("status") == RESOLVED, F.lit(False))
    faults = tickets.where(fault & (~resolved | F.col("updated_at").isNotNull())).select(
        device_key(F.col("serial_number")).alias("device"), F.col("id").alias("ticket_id"),
        F.col("created_at").alias("begins"), F.when(resolved, F.col("updated_at")).alias("ends")).where("device is not null")
    dated = credits.where("created_at is not null").select(
        "id", device_key(F.col("serial_number")).alias("device"), "credits_issued", "created_at").where("device is not null")
    during = (F.col("begins") <= F.col("created_at")) & (F.col("ends").isNull() | (F.col("created_at") < F.col("ends")))
    return (dated.join(faults, "device").where(during).groupBy("id", "device", "credits_issued")
            .agg(F.count(F.lit(1)).alias("fault_tickets"), F.min("ticket_id").alias("first_ticket_id")))


def verification_lag(credits: DataFrame, changes: DataFrame) -> DataFrame:
    """Days from each credit's creation to its first change to Verified, negative where a clock ran behind."""
    verified = (changes.where((F.col("status") == "Verified") & F.col("changed_at").isNotNull())
                .groupBy(F.col("credit_id").alias("id")).agg(F.min("changed_at").alias("verified_at")))
    lag = (F.unix_micros("verified_at") - F.unix_micros("created_at")) / F.lit(float(MICROS_PER_DAY))
    return (credits.where("created_at is not null").select("id", "created_at").join(verified, "id")
            .select("id", "verified_at", lag.alias("lag_days")))
