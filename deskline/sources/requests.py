"""The raw API request log as typed request rows.

Each log row is one HTTP request the desk's service received: method, route,
the ``:id`` of the route, and the JSON body as text.  Reading it:

* rows delivered twice share a ``seq``; one row per ``seq`` is kept;
* ``kind`` names the action from method and route;
* body values are kept as text: strings unescaped, numbers and booleans as
  written (``1.10`` stays ``1.10``), explicit null as NULL.  Their JSON types
  decide the service's truthiness rule: a value is missing when absent, null,
  ``""``, the number 0 or ``false`` (whitespace and the string "0" are
  present);
* a body that is not a JSON object makes the request unreadable; such rows
  are kept with ``body_ok = false`` and go to a quarantine table with a reason.

Only keys the action knows are kept in ``fields``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.schemas import AGENT_INPUT_COLUMNS, CREDIT_INPUT_COLUMNS, TICKET_INPUT_COLUMNS

# (method, route) of each action the service offers.
ROUTE_KINDS = (
    ("POST", "/api/tickets", "create_ticket"),
    ("PATCH", "/api/tickets/:id/assessment", "assessment"),
    ("PATCH", "/api/tickets/:id/status", "status"),
    ("PATCH", "/api/tickets/:id/resolution", "resolution"),
    ("POST", "/api/tickets/:id/note", "note"),
    ("POST", "/api/agents", "create_agent"),
    ("DELETE", "/api/agents/:id", "delete_agent"),
    ("POST", "/api/carbon", "create_credit"),
    ("PATCH", "/api/carbon/:id/status", "credit_status"),
)

# Body keys each action reads.
KNOWN_KEYS = {
    "create_ticket": TICKET_INPUT_COLUMNS,
    "assessment": ("decision", "notes"),
    "status": ("status",),
    "resolution": ("resolution",),
    "note": ("text",),
    "create_agent": AGENT_INPUT_COLUMNS,
    "delete_agent": (),
    "create_credit": CREDIT_INPUT_COLUMNS,
    "credit_status": ("status",),
}

TICKET_COMMAND_KINDS = ("assessment", "status", "resolution", "note")

_NUMBER_SQL = """(schema_of_variant(v) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')
    OR schema_of_variant(v) LIKE 'DECIMAL%')"""

_TRUTHY_SQL = f"""
transform_values(_vm, (k, v) -> CASE
  WHEN v IS NULL OR is_variant_null(v) THEN false
  WHEN schema_of_variant(v) = 'STRING' THEN variant_get(v, '$', 'string') <> ''
  WHEN schema_of_variant(v) = 'BOOLEAN' THEN variant_get(v, '$', 'boolean')
  WHEN {_NUMBER_SQL} THEN variant_get(v, '$', 'double') <> 0
  ELSE true END)
"""

# Numbers as written, other values by their parsed text.  Most bodies hold no number.
_VALUES_SQL = """
CASE WHEN size(_numbers) > 0 THEN map_from_entries(transform(map_entries(_m), e -> struct(e.key,
  CASE WHEN map_contains_key(_numbers, e.key) THEN _quoted[e.key] ELSE e.value END))) ELSE _m END
"""

# A number outside of strings, after whatever stands before it.
_BARE_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def request_kind(method: Column, route: Column) -> Column:
    expr = None
    for m, r, kind in ROUTE_KINDS:
        cond = (method == F.lit(m)) & (route == F.lit(r))
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def _known_keys_filter(kind: Column, m: Column) -> Column:
    """Keep only the keys the request's kind reads."""
    allowed = None
    for k, keys in KNOWN_KEYS.items():
        arr = F.array(*[F.lit(x) for x in keys]) if keys else F.array().cast("array<string>")
        allowed = F.when(kind == F.lit(k), arr) if allowed is None else allowed.when(kind == F.lit(k), arr)
    allowed = allowed.otherwise(F.array().cast("array<string>"))
    return F.map_filter(m, lambda key, _v: F.array_contains(allowed, key))


def _sent_as(kinds: tuple[str, ...]) -> Column:
    """Whether method and route are those of one of the kinds; a plain comparison that reaches the scan."""
    return reduce(or_, [(F.col("method") == m) & (F.col("route") == r) for m, r, kind in ROUTE_KINDS if kind in kinds])


def _with_json_objects(rows: DataFrame) -> DataFrame:
    """Add the JSON object of ``body`` as maps of texts (_m) and of variants (_vm), null for anything else.

    The parser stops at the end of the first value.  Read as the first of two
    elements, a body followed by other text is refused, unless that text closes
    the list itself; such a body can't also be the value of a key.

    The parsed lists are columns of their own, so that each is parsed once
    although its size and its first element are both asked for.
    """
    both = F.concat(F.lit("["), F.col("body"), F.lit(",{}]"))
    inside = F.from_json(F.concat(F.lit('{"b":'), F.col("body"), F.lit("}")), "map<string,map<string,string>>", _STRICT_JSON)
    lists = rows.select("*", inside["b"].isNotNull().alias("_whole"),
                        F.from_json(both, "array<map<string,string>>", _STRICT_JSON).alias("_texts"),
                        F.from_json(both, "array<map<string,variant>>", _STRICT_JSON).alias("_variants"))
    first = {name: F.when((F.size(found) == 2) & F.col("_whole"), F.get(found, F.lit(0)))
             for name, found in (("_m", "_texts"), ("_vm", "_variants"))}
    return lists.withColumns(first).drop("_whole", "_texts", "_variants")


def parse_requests(raw: DataFrame, *kinds: str) -> DataFrame:
    """One typed row per distinct ``seq`` of the raw log; only requests of the given kinds, if any are given.

    Other kinds are left out before repeated deliveries are dropped and bodies
    are parsed.  Repeated deliveries are identical, so the order is free.

    Columns: seq, ts, kind, target_id, body_ok, fields (map<string,string>),
    truthy (map<string,boolean> over the kept keys), reason (why an
    unreadable row is quarantined, else NULL).
    """
    once = (raw.where(_sent_as(kinds)) if kinds else raw).dropDuplicates(["seq"])
    kind = request_kind(F.col("method"), F.col("route"))
    parsed = _with_json_objects(once.select("seq", "ts", kind.alias("kind"), "target_id", "body")).select(
        "*", F.from_json(F.regexp_replace("body", _BARE_NUMBER, '$1"$2"'), "map<string,string>").alias("_quoted"))
    parsed = parsed.withColumn("_numbers", F.expr(f"map_filter(_vm, (k, v) -> {_NUMBER_SQL})"))
    body_ok = (F.col("_m").isNotNull()
               | ((F.col("kind") == "delete_agent") & F.col("body").isNull()))
    fields = F.when(F.col("kind") == "delete_agent", F.create_map().cast("map<string,string>")) \
        .otherwise(_known_keys_filter(F.col("kind"), F.expr(_VALUES_SQL)))
    truthy = F.map_filter(F.expr(_TRUTHY_SQL), lambda k, _v: F.map_contains_key(F.col("fields"), k))
    reason = (F.when(F.col("body").isNull(), F.lit("missing body"))
              .otherwise(F.lit("body is not a JSON object")))
    return (parsed.withColumn("body_ok", F.coalesce(body_ok, F.lit(False)))
            .withColumn("fields", F.when(F.col("body_ok"), fields))
            .withColumn("truthy", F.when(F.col("body_ok"), F.coalesce(truthy, F.create_map().cast("map<string,boolean>"))))
            .withColumn("reason", F.when(~F.col("body_ok"), reason))
            .select("seq", "ts", "kind", "target_id", "body_ok", "fields", "truthy", "reason"))


def readable(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds whose body could be read."""
    return requests.where(F.col("body_ok") & F.col("kind").isin(*kinds))


def field(name: str) -> Column:
    """A body value as text (NULL when absent or null)."""
    return F.col("fields")[name]


def truthy(name: str) -> Column:
    """True when the body value is present and not null, '', 0 or false."""
    return F.coalesce(F.col("truthy")[name], F.lit(False))


def typed_requests(requests: DataFrame, kind: str) -> DataFrame:
    """The readable requests of one kind with one text column per key the kind reads."""
    keys = KNOWN_KEYS[kind]
    return readable(requests, kind).select(
        "seq", "ts", "target_id", *[field(k).alias(k) for k in keys], "truthy")


def quarantine(requests: DataFrame) -> DataFrame:
    """Unreadable requests with the reason."""
    return requests.where(~F.col("body_ok")).select("seq", "ts", "kind", "target_id", "reason")
