"""The desk's fixed vocabulary as column expressions.

Values here must equal what the desk's service writes and reads: statuses,
decisions, reference prefixes, serial prefixes and audit-trail texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket statuses counted as active work.
ACTIVE_STATUSES = ("Open", "In Progress", "Pending")
RESOLVED = "Resolved"

# Agents who visit customers.
FIELD_AGENT = "Field Agent"

# Assessment decisions and the status each one leads to.
DECISION_APPROVE = "Approved for Manager Review"
DECISION_REJECT = "Rejected"
DECISION_MORE_INFO = "More Information Required"
DECISION_NEXT_STATUS = {
    DECISION_APPROVE: "Manager Review",
    DECISION_REJECT: "Rejected",
    DECISION_MORE_INFO: "Pending Info",
}

# Reference prefixes by issue type: replacements, repairs, everything else.
REPLACEMENT_ISSUES = ("Replacement Request",)
REPAIR_ISSUES = ("Damaged Unit", "Technical Malfunction", "Stove Not Igniting")

# Serial-number prefixes and the product each one implies.
SERIAL_PREFIX_PRODUCTS = (
    ("GZGY", "ICS Klik"),
    ("GPGY", "ICS Singapore"),
    ("GZEP", "EPC"),
    ("GZI", "ECD"),
)

# Audit-trail texts written for each ticket action.
EVENT_CREATED = "Ticket successfully logged into CRM."
EVENT_APPROVED = 'Stage 2 Completed: CX Approved. Notes: "{notes}". Ownership transferred to Carbon Manager.'
EVENT_REJECTED = 'Stage 2 Completed: CX Rejected. Reason: "{notes}".'
EVENT_MORE_INFO = 'Stage 2 Paused: CX requested info. Requirements: "{notes}".'
EVENT_STATUS = "Status manually updated to: {status}"
EVENT_RESOLVED = 'Resolution logged and ticket closed: "{resolution}"'
EVENT_NOTE = "Note added: {text}"

# Error messages of the desk's service.
ERR_DECISION_REQUIRED = "Assessment decision is required"
ERR_DECISION_INVALID = "Invalid assessment decision"
ERR_RESOLUTION_REQUIRED = "Resolution text is required."
ERR_NOTE_REQUIRED = "Note text is required."
ERR_AGENT_REQUIRED = "Name and role are required."
ERR_CREDITS_REQUIRED = "Credits amount is required."
ERR_TICKET_NOT_FOUND = "Ticket not found"
ERR_AGENT_NOT_FOUND = "Agent not found."
ERR_CREDIT_NOT_FOUND = "Carbon entry not found."

# Manager alert e-mail.
ALERT_SUBJECT = "⚠️ Action Required: {ref}"
ALERT_HTML = "<h3>Manager Review Needed</h3><p>Ticket <strong>{ref}</strong> requires your approval.</p>"


def template(pattern: str, **values: Column) -> Column:
    """Fill ``{name}`` slots of a text template with column values."""
    parts: list[Column] = []
    rest = pattern
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(values[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*parts)


def ticket_prefix(issue_type: Column) -> Column:
    """Reference prefix from the issue type: RPL, RPR or TKT (exact, case-sensitive)."""
    return (F.when(issue_type.isin(*REPLACEMENT_ISSUES), F.lit("RPL"))
            .when(issue_type.isin(*REPAIR_ISSUES), F.lit("RPR"))
            .otherwise(F.lit("TKT")))


def product_from_serial(serial: Column) -> Column:
    """Product implied by a serial-number prefix, ignoring case; NULL when unknown."""
    upper = F.upper(serial)
    expr = None
    for prefix, product in SERIAL_PREFIX_PRODUCTS:
        cond = upper.startswith(prefix)
        expr = F.when(cond, F.lit(product)) if expr is None else expr.when(cond, F.lit(product))
    return expr


def is_active(status: Column) -> Column:
    return F.coalesce(status.isin(*ACTIVE_STATUSES), F.lit(False))


def is_resolved(status: Column) -> Column:
    return F.coalesce(status == F.lit(RESOLVED), F.lit(False))
