"""Reports compared with their SQL statements on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os
import random

import pytest

from oracle import assert_same

from deskline.plans import dashboard, directory, ledger, ticket_reads

CASES = [
    (dashboard.dashboard_snapshot, dashboard.DASHBOARD_SQL),
    (dashboard.stats_total, dashboard.TICKET_TOTAL_SQL),
    (dashboard.stats_resolved, dashboard.RESOLVED_TICKETS_SQL),
    (dashboard.stats_active_by_status, dashboard.ACTIVE_TICKETS_PER_STATUS_SQL),
    (dashboard.stats_active_pivot, dashboard.ACTIVE_STATUS_PIVOT_SQL),
    (dashboard.stats_avg_resolution_days, dashboard.MEAN_RESOLUTION_DAYS_SQL),
    (dashboard.stats_overdue, dashboard.SLA_BREACHES_SQL),
    (dashboard.stats_by_product, dashboard.TICKETS_PER_PRODUCT_SQL),
    (dashboard.stats_by_channel, dashboard.TICKETS_PER_CHANNEL_SQL),
    (dashboard.stats_by_priority, dashboard.TICKETS_PER_PRIORITY_SQL),
    (dashboard.stats_by_reporter, dashboard.TICKETS_PER_REPORTER_ROLE_SQL),
    (dashboard.summary_resolution_rate, dashboard.RESOLUTION_RATE_SUMMARY_SQL),
    (dashboard.resolution_days_by_product, dashboard.MEAN_RESOLUTION_DAYS_PER_PRODUCT_SQL),
    (dashboard.monthly_ticket_volume, dashboard.TICKETS_PER_MONTH_AND_PRODUCT_SQL),
    (dashboard.overdue_by_agent, dashboard.SLA_BREACHES_PER_AGENT_NAME_SQL),
    (directory.agent_workload_report, directory.AGENT_WORKLOAD_SQL),
    (directory.agents_by_name, directory.AGENTS_IN_NAME_ORDER_SQL),
    (directory.agent_resolution_rate, directory.AGENT_RESOLUTION_RATE_SQL),
    (directory.agent_name_collisions, directory.SHARED_AGENT_NAMES_SQL),
    (ticket_reads.tickets_by_status, ticket_reads.TICKETS_WITH_STATUS_SQL),
    (ticket_reads.tickets_by_product, ticket_reads.TICKETS_WITH_PRODUCT_SQL),
    (ticket_reads.tickets_by_priority, ticket_reads.TICKETS_WITH_PRIORITY_SQL),
    (ticket_reads.tickets_search, ticket_reads.TICKETS_MATCHING_TEXT_SQL),
    (ticket_reads.ticket_list_query, ticket_reads.TICKET_LIST_SQL),
    (ticket_reads.tickets_newest_first, ticket_reads.TICKETS_NEWEST_FIRST_SQL),
    (ticket_reads.ticket_by_id, ticket_reads.TICKETS_NAMED_BY_REQUESTS_SQL),
    (ticket_reads.ticket_detail, ticket_reads.TICKETS_WITH_HISTORY_SQL),
    (ticket_reads.product_from_serial, ticket_reads.PRODUCT_FROM_SERIAL_SQL),
    (ticket_reads.serial_product_mismatch, ticket_reads.SERIAL_PRODUCT_MISMATCH_SQL),
    (ticket_reads.repeat_device_tickets, ticket_reads.REPEAT_DEVICES_SQL),
    (ledger.carbon_ledger_list, ledger.CARBON_LEDGER_SQL),
    (ledger.carbon_totals_by_product, ledger.CREDITS_PER_PRODUCT_SQL),
    (ledger.carbon_monthly_by_status, ledger.CREDITS_PER_MONTH_PRODUCT_STATUS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, table_set, report, sql):
    location = os.path.join(data_root, table_set)
    assert_same(report(spark, location), location, sql, unordered_lists=report is dashboard.dashboard_snapshot)


MORE_CASES = [
    ("ref_year_counts", "REFERENCES_PER_YEAR_SQL"),
    ("reference_audit", "REFERENCE_AUDIT_SQL"),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_name", MORE_CASES)
def test_reference_reports_match_sql(spark, data_root, table_set, name, sql_name):
    from deskline.plans import requests
    location = os.path.join(data_root, table_set)
    assert_same(getattr(requests, name)(spark, location), location, getattr(requests, sql_name))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_foreign_key_check_matches_sql(spark, data_root, table_set):
    from deskline.plans import workflow
    location = os.path.join(data_root, table_set)
    assert_same(workflow.check_foreign_keys(spark, location), location, workflow.TICKET_REFERENCE_CHECK_SQL)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_name", [("ticket_classify", "TICKET_PREFIX_SQL"),
                                           ("assessment_outcome", "ASSESSMENT_OUTCOME_SQL"),
                                           ("validate_required", "MISSING_REQUIRED_VALUES_SQL"),
                                           ("timeline_events", "AUDIT_TEXTS_SQL"),
                                           ("ticket_ref_assign", "NEW_TICKET_REFS_SQL"),
                                           ("carbon_ref_assign", "NEW_CREDIT_REFS_SQL"),
                                           ("check_unique", "DUPLICATE_TICKET_REFS_SQL")])
def test_request_reports_match_sql(spark, data_root, table_set, name, sql_name):
    from deskline.plans import requests
    location = os.path.join(data_root, table_set)
    assert_same(getattr(requests, name)(spark, location), location, getattr(requests, sql_name))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_name", [("carbon_status_batch", "CREDIT_STATUS_CHANGES_SQL"),
                                           ("agent_delete_batch", "AGENT_DELETIONS_SQL"),
                                           ("ticket_touch", "TICKET_TOUCH_SQL"),
                                           ("ticket_command_replay", "REPLAYED_TICKETS_SQL")])
def test_change_jobs_match_sql(spark, data_root, table_set, name, sql_name):
    from deskline.plans import workflow
    location = os.path.join(data_root, table_set)
    assert_same(getattr(workflow, name)(spark, location), location, getattr(workflow, sql_name))
