"""Reading a file tree into rows, listing subtrees in parallel on the executors.

Spark's ``binaryFile`` source skips empty files and names starting with ``_``
or ``.`` (``__init__.py``, ``.env``).  This Python data source misses no file:
the driver lists only the root's immediate entries, and each top-level
subtree becomes one input partition that an executor walks and reads.
Paths are relative to the root and ``/``-separated.

    ship_package(spark)
    spark.dataSource.register(FileTreeDataSource)
    files = spark.read.format("filetree").load("/shared/project")
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from deskline.schemas import SOURCE_FILES_DDL
from deskline.session import ship_package


class SubtreePartition(InputPartition):
    def __init__(self, root: str, entries: list[str]):
        super().__init__(entries)
        self.root = root
        self.entries = entries


class FileTreeReader(DataSourceReader):
    def __init__(self, root: str, files_per_partition: int):
        self.root = root
        self.files_per_partition = files_per_partition

    def partitions(self):
        entries = sorted(os.listdir(self.root))
        subtrees = [e for e in entries if os.path.isdir(os.path.join(self.root, e))]
        top_files = [e for e in entries if not os.path.isdir(os.path.join(self.root, e))]
        parts = [SubtreePartition(self.root, [d]) for d in subtrees]
        for i in range(0, len(top_files), self.files_per_partition):
            parts.append(SubtreePartition(self.root, top_files[i:i + self.files_per_partition]))
        return parts or [SubtreePartition(self.root, [])]

    def read(self, partition):
        root = partition.root
        for entry in partition.entries:
            full = os.path.join(root, entry)
            if os.path.isdir(full):
                for dirpath, dirnames, filenames in os.walk(full):
                    dirnames.sort()
                    for name in sorted(filenames):
                        yield _file_row(root, os.path.join(dirpath, name))
            else:
                yield _file_row(root, full)


def _file_row(root: str, full: str):
    st = os.stat(full)
    with open(full, "rb") as fh:
        content = fh.read()
    rel = os.path.relpath(full, root).replace(os.sep, "/")
    modified = dt.datetime.fromtimestamp(st.st_mtime, tz=dt.timezone.utc)
    return (rel, modified, st.st_size, content)


class FileTreeDataSource(DataSource):
    """``spark.read.format("filetree").load(root)``: one row per file below root."""

    @classmethod
    def name(cls):
        return "filetree"

    def schema(self):
        return SOURCE_FILES_DDL

    def reader(self, schema):
        root = self.options.get("path")
        return FileTreeReader(root, int(self.options.get("filesPerPartition", "256")))


def read_tree(spark, root: str):
    """All files below ``root`` as (path, modification_time, length, content)."""
    ship_package(spark)
    spark.dataSource.register(FileTreeDataSource)
    return spark.read.format("filetree").load(root)
