"""File-tree operators against a plain-Python version of the export rules, and the tree reader round trip."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from deskline.operators import corpus as ops
from deskline.plans import corpus
from deskline.sources.filetree import read_tree

FOLDERS = {"node_modules", ".next", ".nest", "__pycache__", ".git", ".venv", "venv", "env", ".env", "dist",
           "build", "coverage", ".turbo", ".cache", ".idea", ".vscode", "out", "target", ".pytest_cache",
           ".mypy_cache"}
NAMES = {".DS_Store", "package-lock.json", "pnpm-lock.yaml", "yarn.lock", "Thumbs.db", ".gitignore"}
EXTS = set(".png .jpg .jpeg .gif .webp .bmp .ico .svg .woff .woff2 .ttf .eot .otf .mp4 .mov .avi .webm .mp3 "
           ".wav .zip .tar .gz .rar .7z .pdf .docx .xlsx .pptx .exe .dll .so .dylib .bin .pyc .class .o .map "
           ".lock .db .sqlite .sqlite3".split())


def reason(path, length):
    parts = path.split("/")
    if any(p in FOLDERS for p in parts):
        return "folder"
    if parts[-1] in NAMES:
        return "name"
    m = re.match(r"^.+(\.[^.]*)$", parts[-1], re.S)
    if m and m.group(1).lower() in EXTS:
        return "extension"
    if length > 512 * 1024:
        return "size"
    return None


def files(location):
    return duckdb.connect().execute(
        f"SELECT path, length, content FROM read_parquet('{location}/source_files.parquet')").fetchall()


@pytest.fixture(params=["sf0.01", "sf0.1"])
def location(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_decodes_like_python(spark, location):
    got = {r["path"]: (r["length"], r["text"], r["valid_utf8"]) for r in corpus.corpus_scan(spark, location).collect()}
    for path, length, content in files(location):
        content = bytes(content)
        try:
            content.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[path] == (length, content.decode("utf-8", "replace"), valid), path


def test_filter_manifest_and_lines(spark, location):
    rows = files(location)
    expected = {p: reason(p, n) for p, n, _ in rows}
    got = {r["path"]: (r["kept"], r["skip_reason"]) for r in corpus.corpus_filter(spark, location).collect()}
    assert got == {p: (r is None, r) for p, r in expected.items()}
    kept = sorted((p for p, r in expected.items() if r is None), key=lambda p: (p.lower(), p))
    manifest = {r["path"]: (r["position"], r["header"]) for r in corpus.corpus_manifest(spark, location).collect()}
    assert manifest == {p: (i + 1, p.replace("/", " > ")) for i, p in enumerate(kept)}
    lines = {}
    for r in corpus.corpus_lines(spark, location).collect():
        lines[(r["path"], r["line_no"])] = (r["line"], r["numbered"])
    want = {}
    for p, _, content in rows:
        if expected[p] is None:
            for i, line in enumerate(re.split(r"\r?\n", bytes(content).decode("utf-8", "replace"))):
                want[(p, i + 1)] = (line, f"[{i + 1}] {line}")
    assert lines == want


def test_rules_on_made_up_paths(spark):
    rows = [("a/node_modules/x.js", 10), ("a/build", 3), ("yarn.lock", 5), ("LOGO.PNG", 9), ("pkg/__init__.py", 0),
            ("big.txt", 524288), ("bigger.txt", 524289), (".env", 1), (".hidden", 2), ("notes.", 1), ("a.tar.GZ", 1)]
    df = spark.createDataFrame(rows, "path string, length bigint")
    got = {r["path"]: r["skip_reason"] for r in ops.corpus_filter(df).collect()}
    assert got == {"a/node_modules/x.js": "folder", "a/build": "folder", "yarn.lock": "name",
                   "LOGO.PNG": "extension", "pkg/__init__.py": None, "big.txt": None, "bigger.txt": "size",
                   ".env": "folder", ".hidden": None, "notes.": None, "a.tar.GZ": "extension"}


def test_tree_reader_finds_every_file(spark, data_root, tmp_path):
    location = os.path.join(data_root, "sf0.01")
    root = tmp_path / "tree"
    for path, _, content in files(location):
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(content))
    got = {r["path"]: (r["length"], bytes(r["content"])) for r in read_tree(spark, str(root)).collect()}
    assert got == {p: (len(bytes(c)), bytes(c)) for p, _, c in files(location)}
    assert all(isinstance(r["modification_time"], dt.datetime) for r in read_tree(spark, str(root)).collect())
