from __future__ import annotations

import json

from deskline.llm.tool_calls import link_tool_calls

MESSAGES = ("conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, "
            "call_id string, status string")
TOOLS = [("add", '{"type":"object","required":["a"],"properties":{"a":{"type":"integer"}}}')]


def link(spark, rows):
    tools = spark.createDataFrame(TOOLS, "name string, schema string")
    return link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools)


def test_results_follow_their_calls_and_calls_what_they_use(spark):
    # Made-up turns: the second call uses the first one's result, which was logged late.
    rows = [(1, 1, "user", "add", None, None, "x"),
            (1, 2, "assistant", None, [("b", "add", '{"a":{"$from":"a"}}'), ("a", "add", '{"z":1, "a":2}')], None, "x"),
            (1, 3, "tool", "4", None, "b", "x"), (1, 4, "tool", "2", None, "a", "x")]
    found = link(spark, rows).orderBy("ready_turn", "depth", "turn", "position").collect()
    assert [(r.kind, r.call_id, r.status) for r in found] == [
        ("message", None, "ok"), ("call", "a", "ok"), ("result", "a", "ok"), ("call", "b", "ok"), ("result", "b", "ok")]
    assert found[1].json == '{"role":"assistant","tool_calls":[{"arguments":{"a":2,"z":1},"id":"a","name":"add"}]}'


def test_faults_are_named_and_nothing_is_lost(spark):
    # Made-up calls, each wrong in its own way.
    calls = [("a", "add", '{"a":"2"}'), ("b", "sub", "{}"), ("c", "add", "{"), ("d", "add", '{"a":1}'), (None, None, None),
             ("e", "add", '{"a":{"$from":"f"}}'), ("f", "add", '{"a":{"$from":"e"}}')]
    rows = [(1, 1, "assistant", "hm", calls, None, None), (1, 2, "tool", "?", None, "zz", None), (None, None, None, None, None, None, None)]
    rows += [(1, 3, "tool", i, None, i, None) for i in "abcef"] + [(1, 3, "tool", "a", None, "a", None)]
    found = link(spark, rows).collect()
    assert len(found) == 2 + len(calls) + 7
    status = {(r.kind, r.call_id): r.status for r in found if r.status != "repeated id"}
    assert status["call", "a"] == "$.a is not of type integer" and status["call", "b"] == "unknown tool"
    assert status["call", "c"] == "arguments are not JSON" and status["call", "d"] == "no result"
    assert status["result", "zz"] == "no call" and sum(r.status == "repeated id" for r in found) == 1
    assert {r.call_id for r in found if r.depth is None} == {"e", "f"}
    assert all(json.loads(r.json) for r in found)
    assert link(spark, []).count() == 0


def test_deep_arguments_and_malformed_schemas_get_a_status(spark):
    # Made-up calls: arguments nested too deeply to be read, half a surrogate pair, and tools whose schemas are of no use.
    deep = "[" * 50_000 + "]" * 50_000
    schemas = ["{", "7", '{"properties":["a"]}', '{"properties":{"a":{"minimum":"x"}}}', '{"required":3}']
    tools = spark.createDataFrame([*TOOLS, *((f"t{i}", schema) for i, schema in enumerate(schemas))], "name string, schema string")
    calls = [("deep", "add", deep), ("half", "add", '{"a":1,"b":"\\ud800"}')] + [(f"t{i}", f"t{i}", '{"a":1}') for i in range(5)]
    rows = [(1, 1, "assistant", None, calls, None, None)] + [(1, 2, "tool", "", None, c[0], None) for c in calls]
    found = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).where("kind = 'call'").collect()}
    assert found["deep"].status == "arguments are nested too deeply"
    assert json.loads(found["deep"].json)["tool_calls"][0]["arguments"] == deep
    assert found["half"].status == "ok" and "\\ud800" in found["half"].json
    assert {found[f"t{i}"].status for i in range(5)} == {"the tool's schema is malformed"}
