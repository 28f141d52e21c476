"""Credits during faults on made-up rows: stored devices hardly have both."""

from __future__ import annotations

from datetime import datetime, timedelta

from deskline.operators.carbon import credits_during_faults


def test_faults_hold_from_creation_to_resolution(spark):
    start = datetime(2026, 1, 1)
    day = [start + timedelta(days=i) for i in range(10)]
    tickets = spark.createDataFrame([
        (1, " gzi-1 ", "Damaged Unit", "Resolved", day[2], day[5]),
        (2, "GZI-1", "Technical Malfunction", None, day[4], day[4]),
        (3, "GZI-1", "Other", "Open", day[0], None),
        (4, "GZI-2", "Damaged Unit", "Resolved", day[1], None),
        (5, "", "Damaged Unit", "Open", day[0], None)],
        "id bigint, serial_number string, issue_type string, status string, created_at timestamp, updated_at timestamp")
    credits = spark.createDataFrame([(i, "GZI-1", "1.00", at) for i, at in enumerate([*day, None])] + [(20, "GZI-2", None, day[3]), (21, " ", None, day[3])],
                                    "id bigint, serial_number string, credits_issued string, created_at timestamp")
    found = {r.id: (r.device, r.fault_tickets, r.first_ticket_id) for r in credits_during_faults(credits, tickets).collect()}
    assert found == {i: ("GZI-1", 2 if i == 4 else 1, 1 if i < 5 else 2) for i in range(2, 10)}
