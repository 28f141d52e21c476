"""Request bodies are read exactly, and only the kinds that a job asks for.  All bodies are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskline.sources.requests import parse_requests
from deskline.sources.tables import read_table

LOG = "seq bigint, ts timestamp, method string, route string, target_id bigint, body string"


def _notes(spark, *bodies):
    rows = [(i, None, "POST", "/api/tickets/:id/note", 1, body) for i, body in enumerate(bodies)]
    return {bodies[r.seq]: r for r in parse_requests(spark.createDataFrame(rows, LOG)).collect()}


def test_values_keep_their_text(spark):
    long = r'\"7\" ' * 20_000
    values = {"1.10": "1.10", "1e2": "1e2", "1e400": "1e400", "-0.50": "-0.50", "12": "12", "true": "true",
              "null": None, '"1.10 \\"2\\" -3"': '1.10 "2" -3', f'"{long}"': '"7" ' * 20_000}
    bodies = {f'{{"n1": 2.50, "text": {written} , "z": [1, "a"]}}': text for written, text in values.items()}
    found = _notes(spark, *bodies)
    assert {body: r.fields for body, r in found.items()} == {body: {"text": text} for body, text in bodies.items()}
    assert [r.truthy["text"] for r in found.values()].count(False) == 1


@pytest.mark.parametrize("body", [
    "{'text': 'x'}", '{"text": NaN}', '{"text": "x"} trailing', '{"text": "x"}]', '{"text": "x"}}', '{"text": "x"', "",
    '[{"text": "x"}]', '"text"', "null", "7", '{"text": "x"}, {"text": "y"}',
    '{"text": "x"},{}] junk', '{"text": "x"}} junk', '{"text": "x"},"c":{}', None])
def test_other_bodies_are_quarantined(spark, body):
    row = _notes(spark, body)[body]
    assert not row.body_ok and row.fields is None and row.reason


def test_other_kinds_are_left_out_before_parsing(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "api_requests")
    some = parse_requests(raw, "note", "create_agent")
    columns = ["seq", "kind", "target_id", "body_ok", "reason", F.to_json("fields"), F.to_json("truthy")]
    rows = lambda requests: sorted(map(tuple, requests.select(*columns).collect()))
    assert rows(some) == rows(parse_requests(raw).where(F.col("kind").isin("note", "create_agent")))
    scan = some._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "EqualTo(method,POST)" in scan and "EqualTo(route,/api/tickets/:id/note)" in scan


def test_each_body_is_parsed_once_in_every_form(spark, data_root):
    """As texts, as variants, as the value of a key and with its numbers in quotes."""
    parsed = parse_requests(spark.read.parquet(os.path.join(data_root, "sf0.001", "api_requests.parquet")))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 4
