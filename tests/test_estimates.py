"""Sketch-based reports against exact answers: quantile ranks and distinct device counts."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pytest

from deskline.plans import dashboard
from deskline.sources.filetree import FileTreeReader


def _resolved_days(location):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT product, (epoch_us(updated_at) - epoch_us(created_at)) / 86400000000.0
        FROM read_parquet('{location}/tickets.parquet')
        WHERE status = 'Resolved' AND created_at IS NOT NULL AND updated_at IS NOT NULL""").fetchall()
    groups = {}
    for product, x in rows:
        groups.setdefault(product, []).append(x)
    return {k: sorted(v) for k, v in groups.items()}


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_quantiles_within_rank_error(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    groups = _resolved_days(location)
    got = {r["product"]: r for r in dashboard.resolution_days_quantiles(spark, location).collect()}
    assert set(got) == set(groups)
    for product, xs in groups.items():
        n = len(xs)
        assert got[product]["resolved_tickets"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            est = got[product][col]
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - est) < 1e-9]
            assert ranks, (product, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (product, col)


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_distinct_devices_close_to_exact(spark, data_root, table_set):
    location = os.path.join(data_root, table_set)
    rows = duckdb.connect().execute(
        f"SELECT product, serial_number FROM read_parquet('{location}/tickets.parquet')").fetchall()
    exact = {}
    for product, serial in rows:
        exact.setdefault(product, set())
        if serial is not None:
            key = re.sub(r"^\s+|\s+$", "", serial).upper()
            if key:
                exact[product].add(key)
    got = {r["product"]: r["devices"] for r in dashboard.approx_distinct_devices_by_product(spark, location).collect()}
    assert set(got) == set(exact)
    for product, devices in exact.items():
        n = len(devices)
        if n < 100:
            assert got[product] == n, product
        else:
            assert abs(got[product] - n) <= 0.05 * n, product


def test_tree_reader_splits_by_top_level_folder(tmp_path):
    for folder in ("a", "b", "c"):
        (tmp_path / folder / "deep").mkdir(parents=True)
        (tmp_path / folder / "deep" / "f.txt").write_text("x")
    (tmp_path / "top.txt").write_text("y")
    parts = FileTreeReader(str(tmp_path), files_per_partition=256).partitions()
    assert sorted(tuple(p.entries) for p in parts) == [("a",), ("b",), ("c",), ("top.txt",)]
