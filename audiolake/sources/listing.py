"""Listing of a storage root as a table, one Spark partition per top-level folder.

Spark's ``binaryFile`` source skips hidden files, names starting with ``_``
and empty folders, all of which matter for storage accounting. This Python
data source walks the root itself: the driver only lists the top level, each
dataset folder becomes one input partition walked by an executor, and loose
files at the root form one more partition. Rows match the ``stored_files``
table: relative ``path`` (folders end in ``/``), ``length``, ``modified_at``
(UTC, zone-less) and ``entry_kind``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTING_SCHEMA = "path string, length bigint, modified_at timestamp_ntz, entry_kind string"


def _mtime(stat: os.stat_result) -> dt.datetime:
    return dt.datetime.fromtimestamp(stat.st_mtime, dt.timezone.utc).replace(tzinfo=None)


class _Folder(InputPartition):
    def __init__(self, name: str | None):
        super().__init__(name)
        self.name = name


class _ListingReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self):
        names = sorted(e.name for e in os.scandir(self.root) if e.is_dir(follow_symlinks=False))
        return [_Folder(None)] + [_Folder(n) for n in names]

    def read(self, partition):
        root = self.root
        if partition.name is None:
            for e in os.scandir(root):
                if not e.is_dir(follow_symlinks=False):
                    st = e.stat(follow_symlinks=False)
                    yield (e.name, st.st_size, _mtime(st), "file")
            return
        top = os.path.join(root, partition.name)
        for folder, dirs, files in os.walk(top):
            rel = os.path.relpath(folder, root).replace(os.sep, "/")
            yield (rel + "/", 0, _mtime(os.stat(folder)), "dir")
            for f in files:
                st = os.stat(os.path.join(folder, f), follow_symlinks=False)
                yield (f"{rel}/{f}", st.st_size, _mtime(st), "file")


class StorageListing(DataSource):
    """``spark.read.format("storage_listing").load(root)``."""

    @classmethod
    def name(cls) -> str:
        return "storage_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self.options["path"])


def list_storage(spark: SparkSession, root: str) -> DataFrame:
    """The listing of ``root`` (a path every executor can read)."""
    spark.dataSource.register(StorageListing)
    return spark.read.format("storage_listing").load(root[len("file:"):]
                                                     if root.startswith("file:") else root)
