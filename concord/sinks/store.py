"""Versioned Parquet tables in a shared folder.

A table is a folder of numbered versions::

    <root>/<table>/v00000001/   part files + _SUCCESS
    <root>/<table>/v00000002/

Writers never touch the version they read: a reset or a rewrite goes to the
next number, and the current version is the highest one whose ``_SUCCESS``
marker shows a committed write.  An interrupted write leaves no marker and is
ignored, so reruns are safe.  An append is a folder of its own beside its
version (``v00000002-a00000001``) with its own marker, so half of one never
shows.  Old versions are kept (they are what a
rerun reads); prune them with the storage's own retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v"
_WIDTH = 8


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_dir(table)}/{_PREFIX}{version:0{_WIDTH}d}"

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first (one glob over the commit markers)."""
        markers = self._fs.globStatus(self._Path(f"{self.table_dir(table)}/{_PREFIX}*/_SUCCESS")) or []
        found = []
        for status in markers:
            name = status.getPath().getParent().getName()
            if name[len(_PREFIX) :].isdigit():
                found.append(int(name[len(_PREFIX) :]))
        return sorted(found)

    def current_version(self, table: str) -> int | None:
        found = self.versions(table)
        return found[-1] if found else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        version = self.current_version(table) if version is None else version
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        path = self.version_path(table, version)
        return self.spark.read.parquet(path, *(f"{path}-a{n:0{_WIDTH}d}" for n in self._appends(table, version, "/_SUCCESS")))

    def _appends(self, table: str, version: int, marker: str = "") -> list[int]:
        """Numbers of the version's appends that have the marker, in order."""
        found = self._fs.globStatus(self._Path(f"{self.version_path(table, version)}-a*{marker}")) or []
        paths = (s.getPath().getParent() if marker else s.getPath() for s in found)
        return sorted(int(p.getName().rpartition("-a")[2]) for p in paths)

    def _next_version(self, table: str) -> int:
        base = self._Path(self.table_dir(table))
        highest = 0
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                name = status.getPath().getName()
                if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit():
                    highest = max(highest, int(name[len(_PREFIX) :]))
        return highest + 1

    def write(self, table: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or as the given version, replacing an uncommitted or equal one)."""
        version = self._next_version(table) if version is None else version
        df.write.mode("overwrite").parquet(self.version_path(table, version))
        return version

    def reset(self, table: str, schema: T.StructType) -> int:
        """Start ``table`` over as an empty version with the declared schema."""
        return self.write(table, self.spark.createDataFrame([], schema))

    def append(self, table: str, df: DataFrame) -> int:
        """Add ``df``'s rows to the current version, all or none."""
        version = self.current_version(table)
        if version is None:
            return self.write(table, df)
        number = max(self._appends(table, version), default=0) + 1
        df.write.parquet(f"{self.version_path(table, version)}-a{number:0{_WIDTH}d}")
        return version
