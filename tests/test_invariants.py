"""Invariants: breakdowns add up, verdicts cover every request, replayed batches do not duplicate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskline.operators import stats
from deskline.operators import workflow as ops
from deskline.plans import requests as request_plans
from deskline.sources.tables import read_table
from deskline.streaming.jobs import batch_writer


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_breakdowns_sum_to_total(spark, data_root, table_set):
    row = stats.dashboard(read_table(spark, os.path.join(data_root, table_set), "tickets"),
                          "2027-01-10T00:00:00+00:00").first().asDict(recursive=True)
    for name in ("by_product", "by_channel", "by_priority", "by_reporter"):
        assert sum(e["count"] for e in row[name]) == row["total"], name


def test_every_command_gets_one_verdict(spark, data_root):
    location = os.path.join(data_root, "odd")
    log = request_plans.load_requests(spark, location)
    commands = ops.ticket_commands(log, read_table(spark, location, "tickets"))
    readable = log.where(F.col("body_ok") & F.col("kind").isin("assessment", "status", "resolution", "note"))
    assert commands.count() == readable.count() == commands.select("seq").distinct().count()
    accepted = commands.where("accepted")
    assert accepted.where(F.col("event_text").isNull()).count() == 0
    assert commands.where(~F.col("accepted") & F.col("error").isNull()).count() == 0


def test_replayed_batch_rewrites_its_output(spark, tmp_path):
    out = str(tmp_path / "out")
    write = batch_writer(out, lambda b: {"rows": b})
    # Made-up rows standing for one micro-batch.
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "seq bigint, v string")
    write(batch, 5)
    write(batch, 5)
    write(spark.createDataFrame([(3, "c")], "seq bigint, v string"), 6)
    rows = sorted((r["seq"], r["batch"]) for r in spark.read.parquet(os.path.join(out, "rows")).collect())
    assert rows == [(1, 5), (2, 5), (3, 6)]
