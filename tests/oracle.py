"""Compare a Spark result with the same result stated in SQL and run by DuckDB.

Rows are compared as multisets after normalising values: instants to UTC,
decimals exactly, floats to 9 significant digits, lists and structs
recursively.  Lists whose order carries no meaning are sorted by the caller's
SQL (``list_sort``) and by the operator (``array_sort``).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from deskline.schemas import TABLE_DDL


def norm(v, unordered=False):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, unordered)) for k, x in v.asDict().items())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, norm(x, unordered)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        items = tuple(norm(x, unordered) for x in v)
        return tuple(sorted(items, key=repr)) if unordered else items
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(sf_dir: str, sql: str, tables=None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables or TABLE_DDL:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, sf_dir: str, sql: str, tables=None, unordered_lists=False):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck(sf_dir, sql, tables)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    sc = Counter(tuple(norm(v, unordered_lists) for v in r) for r in s_rows)
    dc = Counter(tuple(norm(v, unordered_lists) for v in r) for r in d_rows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in spark: {only_s}; only in sql: {only_d}")
