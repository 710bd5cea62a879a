"""Raw register lines from zipped CSV snapshot archives.

The register is published as zip archives holding one or more CSV members
with a header line.  A compressed member cannot be split, so each archive is
read by one task: Spark lists the archives (file names only, never their
content as a column), spreads them over tasks, and each task streams its
archive's members through Arrow's CSV reader, block by block.
All fields stay text; typing and cleaning happen later in Spark
(``operators.conform``).  The output has the raw-line layout
(``source_file``, ``line_no`` and the raw column names), so archives and
already-landed line tables load the same way.

An archive that can't be read, holds no CSV file or an empty one, lacks a mapped
header, or has a record with more or fewer fields than its header fails the job.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from concord.schemas import ARCHIVE_HEADERS, RAW_REGISTER_TEXT_COLUMNS

# The reading functions travel to the executors whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16 << 20  # read at once; a record may not be longer
RAW_COLUMNS = ["source_file", "line_no", *RAW_REGISTER_TEXT_COLUMNS]
RAW_DDL = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_REGISTER_TEXT_COLUMNS)


class ArchiveLayoutError(ValueError):
    """An archive holds no usable CSV file, or one that lacks a mapped header."""


def _open(path: str):
    """A seekable binary file for a Spark-listed path (local or any filesystem pyarrow knows)."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem().open_input_file(local)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _member_lines(name: str, open_member: Callable[[], BinaryIO]) -> Iterator[pa.RecordBatch]:
    with open_member() as raw:
        header = next(csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")), None)
    if not header:
        raise ArchiveLayoutError(f"{name}: the file is empty")
    columns = [ARCHIVE_HEADERS.get(h.strip()) for h in header]
    missing = set(ARCHIVE_HEADERS.values()) - set(columns)
    if missing:
        raise ArchiveLayoutError(f"{name}: missing columns {sorted(missing)}")
    places = [str(i) for i in range(len(columns))]
    at = {c: i for i, c in enumerate(columns) if c}
    with open_member() as raw:
        if not raw.read(BLOCK_BYTES).partition(b"\n")[2]:
            return  # a header alone
    with open_member() as raw:
        reader = arrow_csv.open_csv(
            raw,
            read_options=arrow_csv.ReadOptions(column_names=places, skip_rows=1, block_size=BLOCK_BYTES, use_threads=False),
            parse_options=arrow_csv.ParseOptions(newlines_in_values=True),
            convert_options=arrow_csv.ConvertOptions(column_types=dict.fromkeys(places, pa.string()), strings_can_be_null=False),
        )
        line = 2
        for batch in reader:
            # A record takes one line more than it has line breaks in its fields.
            taken = 1 + sum(pc.count_substring(c, "\n").to_numpy() for c in batch.columns).astype(np.int64)
            ends = line + np.cumsum(taken)
            texts = [batch.column(at[c]) if c in at else pa.nulls(len(batch), pa.string()) for c in RAW_REGISTER_TEXT_COLUMNS]
            yield pa.record_batch([pa.repeat(name, len(batch)), pa.array(ends - taken), *texts], RAW_COLUMNS)
            line = int(ends[-1]) if len(ends) else line


def _archive_lines(name: str, handle) -> Iterator[pa.RecordBatch]:
    """The lines of an archive's CSV members; ``source_file`` names the archive too, as members may share names."""
    with zipfile.ZipFile(handle) as archive:
        members = [m for m in archive.infolist() if not m.is_dir() and m.filename.lower().endswith(".csv")]
        if not members:
            raise ArchiveLayoutError(f"{name}: no CSV file")
        for member in members:
            yield from _member_lines(f"{name}/{member.filename}", partial(archive.open, member))


def _unpack_content(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in archives:
        for name, content in zip(batch.column("archive_name"), batch.column("content")):
            yield from _archive_lines(name.as_py(), io.BytesIO(content.as_py()))


def _unpack(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in paths:
        for path in batch.column("path").to_pylist():
            with _open(path) as handle:
                yield from _archive_lines(path, handle)


def read_register_archives(spark: SparkSession, location: str, pattern: str = "*.zip") -> DataFrame:
    """Raw register lines of every archive under ``location`` matching ``pattern``."""
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path")
    )
    n = max(1, archives.count())
    return archives.repartition(n).mapInArrow(_unpack, RAW_DDL)


def archive_table_lines(archives: DataFrame) -> DataFrame:
    """Raw register lines of a table of archives (archive_name, content), dealt out evenly to tasks."""
    n = max(1, archives.select("archive_name").count())
    return archives.select("archive_name", "content").repartition(n).mapInArrow(_unpack_content, RAW_DDL)
