"""Link tool calls with their results and write them as canonical JSON lines.

Calls and results meet by conversation and identifier.  A result follows its
call, and a call whose arguments take a value from an earlier call, written
``{"$from": "<id>"}``, follows that call's result.  Parts are ordered so that
nothing stands before what it needs, and otherwise by turn.  Arguments are
checked against the tool's schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.tables import broadcast_if_small
from deskline.session import ensure_checkpoint_dir, ship_package

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}


def schema_error(value, schema: dict, path: str = "$") -> str | None:
    """First breach of a schema: type, enum, minimum, maximum, required, properties, additionalProperties, items."""
    kind = schema.get("type")
    if kind in _TYPES and (not isinstance(value, _TYPES[kind])
                           or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{path} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is not one of the allowed values"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{path} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known:
                if schema.get("additionalProperties") is False:
                    return f"{path}.{name} is unknown"
            elif not (isinstance(value[name], dict) and "$from" in value[name]):
                error = schema_error(value[name], known[name], f"{path}.{name}")
                if error:
                    return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{path}[{i}]"))), None)
    return None


def canonical_json(value) -> str:
    """Sorted keys, no spare white space, letters as they are; half of a surrogate pair stays an escape."""
    written = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return written.encode("utf-8", "backslashreplace").decode("utf-8")


def argument_error(arguments, schema: str | None) -> str | None:
    """What is wrong with a call's arguments, or with the schema that should describe them."""
    if schema is None:
        return "unknown tool"
    try:
        return schema_error(arguments, json.loads(schema))
    except (ValueError, TypeError, AttributeError):
        return "the tool's schema is malformed"


def write_part(kind: str, role: str | None, text: str | None, call_id: str | None, tool: str | None,
               schema: str | None) -> tuple[str | None, str]:
    """Error (or None) and canonical line of one part."""
    if kind == "message":
        return None, canonical_json({"role": role, "content": text})
    if kind == "result":
        return None, canonical_json({"role": "tool", "content": text, "tool_call_id": call_id})

    def line(arguments) -> str:
        return canonical_json({"role": role, "tool_calls": [{"id": call_id, "name": tool, "arguments": arguments}]})

    try:
        arguments = json.loads(text or "")
        return argument_error(arguments, schema), line(arguments)
    except ValueError:
        return "arguments are not JSON", line(text)
    except RecursionError:
        return "arguments are nested too deeply", line(text)


def _place(parts: DataFrame) -> DataFrame:
    """Add ready_turn and depth; one round for each link of the longest chain of needs."""
    name = F.concat("kind", F.lit(":"), "call_id")
    needs = parts.where("kind = 'result'").select(
        "part", "conv_id", F.concat(F.lit("call:"), "call_id").alias("need")).union(
        parts.where("kind = 'call'").select("part", "conv_id", F.explode(F.transform(
            F.regexp_extract_all("text", F.lit(r'"\$from"\s*:\s*"([^"\\]+)"')), lambda x: F.concat(F.lit("result:"), x)))))
    owners = parts.where("kind <> 'message'").groupBy("conv_id", name.alias("need")).agg(F.min("part").alias("needed"))
    links = needs.join(owners, ["conv_id", "need"]).where("part <> needed").select("part", "needed").distinct().checkpoint()
    waiting = links.groupBy("part").agg(F.count(F.lit(1)).alias("open"))
    placed = (parts.join(waiting, "part", "left_anti")
              .select("part", F.col("turn").alias("ready_turn"), F.lit(0).alias("depth")).checkpoint())
    while True:
        met = (links.join(placed.withColumnRenamed("part", "needed"), "needed").groupBy("part")
               .agg(F.count(F.lit(1)).alias("met"), F.max("ready_turn").alias("after"), F.max("depth").alias("below")))
        new = (waiting.join(met, "part").where("open = met").join(placed.select("part"), "part", "left_anti")
               .join(parts.select("part", "turn"), "part")
               .select("part", F.greatest("turn", "after").alias("ready_turn"), (F.col("below") + 1).alias("depth"))
               .checkpoint())
        if new.isEmpty():
            return parts.join(placed, "part", "left")
        placed = placed.union(new).checkpoint()


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result, with its place and its canonical JSON.

    ``messages`` has conv_id, turn, role, text, calls (array of id, name,
    arguments) and call_id (of the call a tool message answers); ``tools`` has
    name and schema.  Sorting a conversation by ready_turn, depth, turn and
    position gives an order in which everything follows what it needs.  Parts
    that need each other in a circle have a null depth.  ``status`` is ``ok``,
    ``no result``, ``no call``, ``repeated id``, or what is wrong with the
    arguments or the tool's schema; arguments that can't be read stay text.  Nothing is dropped: repeated rows give repeated parts.
    """
    ship_package(messages.sparkSession)
    ensure_checkpoint_dir(messages.sparkSession)
    base = messages.select("conv_id", "turn", "role", "text", "calls", "call_id")
    no_tool = F.lit(None).cast("string").alias("tool")
    kind = F.when(F.col("call_id").isNotNull(), "result").otherwise("message")
    spoken = base.where("call_id is not null or text is not null or calls is null or size(calls) = 0").select(
        "conv_id", "turn", F.lit(0).alias("position"), kind.alias("kind"), "role", "text", "call_id", no_tool)
    calls = base.select("conv_id", "turn", "role", F.posexplode("calls").alias("at", "call")).select(
        "conv_id", "turn", (F.col("at") + 1).alias("position"), F.lit("call").alias("kind"), "role",
        F.col("call.arguments").alias("text"), F.col("call.id").alias("call_id"), F.col("call.name").alias("tool"))
    parts = spoken.union(calls).withColumn("part", F.monotonically_increasing_id()).checkpoint()
    same = Window.partitionBy("conv_id", "kind", "call_id").orderBy("turn", "position", "part")
    tagged = parts.where("kind <> 'message' and call_id is not null").select(
        "part", "conv_id", "call_id", "kind", F.row_number().over(same).alias("time"))
    pairs = tagged.groupBy("conv_id", "call_id").agg(F.count_if(F.col("kind") == "call").alias("n_calls"),
                                                     F.count_if(F.col("kind") == "result").alias("n_results"))
    links = tagged.join(pairs, ["conv_id", "call_id"]).select("part", "time", "n_calls", "n_results")

    @F.pandas_udf("error string, json string")
    def write(kind: pd.Series, role: pd.Series, text: pd.Series, call_id: pd.Series, tool: pd.Series,
              schema: pd.Series) -> pd.DataFrame:
        columns = [c.astype(object).where(c.notna(), None) for c in (kind, role, text, call_id, tool, schema)]
        return pd.DataFrame([write_part(*row) for row in zip(*columns)], columns=["error", "json"])

    schemas = broadcast_if_small(tools.groupBy(F.col("name").alias("tool")).agg(F.min("schema").alias("schema")))
    written = (_place(parts).join(links, "part", "left").join(schemas, "tool", "left")
               .withColumn("out", write("kind", "role", "text", "call_id", "tool", "schema")))
    status = (F.when(F.col("kind") == "message", "ok").when(F.col("time") > 1, "repeated id")
              .when((F.col("kind") == "result") & (F.coalesce("n_calls", F.lit(0)) == 0), "no call")
              .when(F.col("out.error").isNotNull(), F.col("out.error"))
              .when((F.col("kind") == "call") & (F.coalesce("n_results", F.lit(0)) == 0), "no result").otherwise("ok"))
    return written.select("conv_id", "ready_turn", "depth", "turn", "position", "kind", "call_id",
                          status.alias("status"), F.col("out.json").alias("json"))
