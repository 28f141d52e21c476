"""Checks and repairs of incoming rows: required values, column constraints,
key references, uniqueness, defaults, account merges and schema upgrades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.calendar import instant
from deskline.functions.domain import (
    ERR_AGENT_REQUIRED, ERR_CREDITS_REQUIRED, ERR_DECISION_REQUIRED, ERR_NOTE_REQUIRED,
    ERR_RESOLUTION_REQUIRED,
)
from deskline.functions.text import over_limit, rounded_amount
from deskline.operators import numbering
from deskline.operators.workflow import DECIMAL_TEXT, mark_stored_duplicates
from deskline.schemas import COLUMN_DEFAULTS, NOW, TEXT_LIMITS, columns_of, schema_of
from deskline.sources.requests import field, readable, truthy

# Kinds of create request and the stored table each one fills.
CREATE_KIND_TABLES = (("create_ticket", "tickets"), ("create_agent", "agents"),
                      ("create_credit", "carbon_credits"))
NOT_NULL_FIELDS = {"create_ticket": ("customer_name",), "create_agent": ("name", "role")}
REQUEST_COLUMNS = {
    "create_ticket": ("customer_name", "customer_phone", "customer_region", "serial_number", "product",
                      "issue_type", "reported_by", "assigned_agent", "source", "reporter_role", "priority"),
    "create_agent": ("name", "role", "region", "phone", "channel", "email"),
    "create_credit": ("product", "serial_number", "region", "status"),
}


def validate_required(requests: DataFrame) -> DataFrame:
    """The service's error for a request lacking a required value, else NULL; one row per request."""
    kind = F.col("kind")
    error = (F.when((kind == "assessment") & ~truthy("decision"), F.lit(ERR_DECISION_REQUIRED))
             .when((kind == "resolution") & ~truthy("resolution"), F.lit(ERR_RESOLUTION_REQUIRED))
             .when((kind == "note") & ~truthy("text"), F.lit(ERR_NOTE_REQUIRED))
             .when((kind == "create_agent") & (~truthy("name") | ~truthy("role")), F.lit(ERR_AGENT_REQUIRED))
             .when((kind == "create_credit") & ~truthy("credits_issued"), F.lit(ERR_CREDITS_REQUIRED)))
    return (readable(requests, "assessment", "resolution", "note", "create_agent", "create_credit")
            .select("seq", "kind", error.alias("error")))


def validate_columns(requests: DataFrame) -> DataFrame:
    """One row per broken column rule of a create request: 'not null', 'too long' or 'bad amount'."""
    kind = F.col("kind")
    checks: list[Column] = []

    def rule(cond: Column, column: str, violation: str) -> None:
        checks.append(F.when(F.coalesce(cond, F.lit(False)),
                             F.struct(F.lit(column).alias("column_name"), F.lit(violation).alias("violation"))))

    for k, table in CREATE_KIND_TABLES:
        for c in NOT_NULL_FIELDS.get(k, ()):
            rule((kind == k) & field(c).isNull(), c, "not null")
        limits = TEXT_LIMITS[table]
        for c in REQUEST_COLUMNS[k]:
            rule((kind == k) & over_limit(field(c), limits[c]), c, "too long")
    amount = F.trim(field("credits_issued"))
    rounded = F.when(amount.rlike(DECIMAL_TEXT), rounded_amount(amount))
    bad = rounded.isNull() | (F.abs(rounded) >= F.lit(100_000_000))
    rule((kind == "create_credit") & field("credits_issued").isNotNull() & bad, "credits_issued", "bad amount")
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (readable(requests, *[k for k, _ in CREATE_KIND_TABLES])
            .select("seq", F.explode(broken).alias("_v"))
            .select("seq", "_v.column_name", "_v.violation"))


def check_foreign_keys(children: dict[str, DataFrame], parents: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Outcome per child row: 'null' (no reference, legal), 'ok' (target exists) or 'orphan'."""
    ids = parents.select(F.col("id").alias("_pid"), F.lit(True).alias("_found"))
    out = None
    for name, child in children.items():
        part = (child.select(F.lit(name).alias("table_name"), "id", key)
                .join(ids, F.col(key) == F.col("_pid"), "left")
                .select("table_name", "id",
                        F.when(F.col(key).isNull(), F.lit("null"))
                        .when(F.col("_found"), F.lit("ok")).otherwise(F.lit("orphan")).alias("outcome")))
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Flag proposed keys already stored or repeating a lower-seq row's key."""
    return mark_stored_duplicates(rows, stored, key).select("seq", key, "duplicate")


def apply_defaults(rows: DataFrame, table: str, now: str | datetime) -> DataFrame:
    """Fill columns absent from ``rows`` with the table's defaults; explicit NULLs stay NULL."""
    declared = schema_of(table)
    present = set(rows.columns)
    out = rows
    for name, default in COLUMN_DEFAULTS.get(table, {}).items():
        if name in present:
            continue
        value = instant(now) if default is NOW else F.lit(default)
        out = out.withColumn(name, value.cast(declared[name].dataType))
    return out


def upgrade_tickets(tickets: DataFrame) -> DataFrame:
    """Add the attachments column when missing; the stored column order is kept. Idempotent."""
    out = tickets
    if "attachments" not in tickets.columns:
        out = out.withColumn("attachments", F.lit(None).cast("string"))
    return out.select(*columns_of("tickets"))


def user_lookup(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Accounts whose email equals a looked-up email exactly; never the password hash."""
    keys = emails.select(F.col("email")).where(F.col("email").isNotNull())
    return users.join(keys, "email", "left_semi").select("id", "name", "role", "email")


def insert_if_absent(stored: DataFrame, candidates: DataFrame, key: str = "email") -> DataFrame:
    """Insert candidates whose key is not stored, keeping the lowest-seq one per key.

    Inserted rows get ids above the largest stored id, rising with seq.
    Running it again on its output with the same candidates adds nothing.
    """
    firsts = numbering.first_seq_per_key(candidates, key)
    first_rows = candidates.join(firsts, key).where(F.col("seq") == F.col("_first_seq")).drop("_first_seq")
    new = first_rows.join(stored.select(key), key, "left_anti")
    cols = [c for c in stored.columns if c != "id"]
    inserted = numbering.assign_ids(new.drop("id"), numbering.max_id(stored)).select("id", *cols)
    return stored.unionByName(inserted)
