"""Plan shape: batch reports and jobs stay JVM-side, and scans read only the columns they need."""

from __future__ import annotations

import os

import pytest

from deskline.plans import dashboard, directory, history, ticket_reads, workflow

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [dashboard.dashboard_snapshot, directory.agent_workload_report,
                                    ticket_reads.ticket_list_query, ticket_reads.ticket_detail,
                                    history.ticket_status_history, history.daily_open_backlog,
                                    workflow.check_foreign_keys, workflow.ticket_touch])
def test_no_python_in_plan(spark, data_root, report):
    plan = _final_plan(report(spark, os.path.join(data_root, "sf0.01")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_dashboard_reads_only_its_columns(spark, data_root):
    plan = _final_plan(dashboard.dashboard_snapshot(spark, os.path.join(data_root, "sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read = [c.strip().split("#")[0] for c in scan.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")]
    assert sorted(read) == sorted(["product", "source", "priority", "reporter_role", "status",
                                   "created_at", "updated_at"])
    assert plan.count("FileScan parquet") == 1


def test_status_filter_reaches_the_scan(spark, data_root):
    plan = _final_plan(ticket_reads.tickets_by_status(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Pending Info)]" in plan
