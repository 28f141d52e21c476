"""Declared schemas of the desk's tables, their column limits and defaults.

Tables are always read with these schemas; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKETS_DDL = (
    "id BIGINT, ticket_ref STRING, customer_name STRING, customer_phone STRING, "
    "customer_region STRING, serial_number STRING, product STRING, issue_type STRING, "
    "description STRING, source STRING, reporter_role STRING, reported_by STRING, "
    "assigned_agent STRING, priority STRING, status STRING, resolution STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, attachments STRING"
)
TIMELINE_DDL = "id BIGINT, ticket_id BIGINT, event_text STRING, created_at TIMESTAMP"
AGENTS_DDL = (
    "id BIGINT, name STRING, role STRING, region STRING, phone STRING, channel STRING, "
    "email STRING, created_at TIMESTAMP"
)
CARBON_DDL = (
    "id BIGINT, cc_ref STRING, product STRING, serial_number STRING, region STRING, "
    "credits_issued DECIMAL(10,2), status STRING, created_at TIMESTAMP"
)
CREDIT_STATUS_CHANGES_DDL = "id BIGINT, credit_id BIGINT, status STRING, changed_at TIMESTAMP"
NOTIFICATIONS_DDL = "id BIGINT, message STRING, ticket_id BIGINT, is_read BOOLEAN, created_at TIMESTAMP"
USERS_DDL = (
    "id BIGINT, name STRING, email STRING, password_hash STRING, role STRING, "
    "created_at TIMESTAMP_NTZ"
)
API_REQUESTS_DDL = "seq BIGINT, ts TIMESTAMP, method STRING, route STRING, target_id BIGINT, body STRING"
SOURCE_FILES_DDL = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"

TABLE_DDL = {
    "tickets": TICKETS_DDL,
    "ticket_timeline": TIMELINE_DDL,
    "agents": AGENTS_DDL,
    "carbon_credits": CARBON_DDL,
    "credit_status_changes": CREDIT_STATUS_CHANGES_DDL,
    "notifications": NOTIFICATIONS_DDL,
    "users": USERS_DDL,
    "api_requests": API_REQUESTS_DDL,
    "source_files": SOURCE_FILES_DDL,
}

# The six tables of the desk's operational database.
DESK_TABLES = ("tickets", "ticket_timeline", "agents", "carbon_credits", "notifications", "users")


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return T._parse_datatype_string(TABLE_DDL[table])


def columns_of(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]


# The twelve fields a ticket-creation request may carry, in table order.
TICKET_INPUT_COLUMNS = (
    "customer_name", "customer_phone", "customer_region", "serial_number", "product",
    "issue_type", "description", "source", "reporter_role", "reported_by",
    "assigned_agent", "priority",
)
AGENT_INPUT_COLUMNS = ("name", "role", "region", "phone", "channel", "email")
CREDIT_INPUT_COLUMNS = ("credits_issued", "product", "serial_number", "region", "status")

# VARCHAR(n) limits of the stored tables, in characters.
TEXT_LIMITS = {
    "tickets": {
        "ticket_ref": 20, "customer_name": 100, "customer_phone": 30, "customer_region": 100,
        "serial_number": 50, "product": 50, "issue_type": 100, "source": 50,
        "reporter_role": 50, "reported_by": 100, "assigned_agent": 100, "priority": 20,
        "status": 30,
    },
    "agents": {"name": 100, "role": 50, "region": 100, "phone": 30, "channel": 30, "email": 100},
    "carbon_credits": {"cc_ref": 20, "product": 50, "serial_number": 50, "region": 100, "status": 30},
    "users": {"name": 100, "email": 100, "password_hash": 255, "role": 50},
}

# NOT NULL columns that a request can leave empty.
REQUIRED_NOT_NULL = {
    "tickets": ("customer_name",),
    "agents": ("name", "role"),
}

# Column defaults of the stored tables. "now" stands for the load time.
NOW = object()
COLUMN_DEFAULTS = {
    "tickets": {"priority": "Medium", "status": "Open", "created_at": NOW, "updated_at": NOW},
    "ticket_timeline": {"created_at": NOW},
    "agents": {"created_at": NOW},
    "carbon_credits": {"status": "Pending", "created_at": NOW},
    "notifications": {"is_read": False, "created_at": NOW},
    "users": {"created_at": NOW},
}
