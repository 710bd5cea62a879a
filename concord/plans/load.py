"""Register loads: full reset-and-load, trial (prefix) load, and checked append.

A load validates the whole batch before it writes a single row: repeated
company numbers and non-numeric counts make it fail with a
``RegisterLoadError`` and the table stays as it was.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.text import NA_TOKENS
from concord.operators.conform import (
    KEY,
    LINE,
    conform_lines,
    load_violations,
    rows_per_key,
    typed_lines,
)
from concord.operators.prefix import prefix_cutoff, up_to
from concord.schemas import REGISTER_COLUMNS
from concord.session import shared_dir
from concord.sinks.store import TableStore
from concord.sources.archive import read_register_archives

log = logging.getLogger("concord.load")

REGISTER_TABLE = "register_companies"
VIOLATIONS_SCHEMA = "source_file string, line_no bigint, company_number string, violation string"
TRIAL_LINES = 400
# Violating lines quoted in a load error message.
ERROR_SAMPLE = 20


class RegisterLoadError(ValueError):
    """The batch breaks the register's rules; nothing was loaded."""

    def __init__(self, message: str, sample: list):
        super().__init__(message)
        self.sample = sample


def _fail(lines: DataFrame) -> None:
    violations = load_violations(lines.distinct())
    kinds = {r["violation"]: r["n"] for r in violations.groupBy("violation").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = violations.orderBy(*LINE, "violation").limit(ERROR_SAMPLE).collect()
    raise RegisterLoadError(f"register load refused: {kinds}; first lines: {[tuple(r) for r in sample]}", sample)


def _load_lines(store: TableStore, table: str, lines: DataFrame) -> DataFrame:
    """Validate ``lines`` as a whole, then replace ``table`` with one row per key; a refused load changes nothing."""
    per_key = rows_per_key(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not per_key.where(F.col("repeated_key") | F.col("invalid_count")).isEmpty():
            _fail(lines)
        version = store.write(table, per_key.select("row.*").select(*REGISTER_COLUMNS))
    finally:
        per_key.unpersist()
    log.info("register table %s loaded as version %d", table, version)
    return store.read(table, version)


def load_register_snapshot(
    store: TableStore, rows: DataFrame, table: str = REGISTER_TABLE, na_tokens: tuple[str, ...] = NA_TOKENS
) -> DataFrame:
    """Reset the register table and load every distinct raw line into it, or fail writing nothing."""
    return _load_lines(store, table, typed_lines(rows, na_tokens))


def checked_register(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """The register that a load of ``rows`` would store, without storing it; fails where the load would."""
    lines = typed_lines(rows, na_tokens)
    per_key = checkpointed(rows_per_key(lines))
    if not per_key.where(F.col("repeated_key") | F.col("invalid_count")).isEmpty():
        _fail(lines)
    return per_key.select("row.*").select(*REGISTER_COLUMNS)


def register_prefix_load(
    store: TableStore,
    rows: DataFrame,
    n: int | None = TRIAL_LINES,
    table: str = REGISTER_TABLE,
    na_tokens: tuple[str, ...] = NA_TOKENS,
) -> DataFrame:
    """Trial load of the first ``n`` distinct lines in (source_file, line_no) order; 0 or None loads all.

    Lines after the first ``n`` are never validated.  The position of the
    ``n``-th distinct line is found from the two position columns alone, the
    raw lines up to it are kept by a map-side filter, and the load's per-key
    aggregate absorbs copies -- so a trial load never shuffles whole lines of
    the rest of the delivery.
    """
    cutoff = prefix_cutoff(rows, LINE, n) if n else None
    kept = rows if cutoff is None else rows.where(up_to(LINE, cutoff))
    return _load_lines(store, table, typed_lines(kept, na_tokens))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the session's checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def append_register_batch(
    store: TableStore,
    rows: DataFrame,
    table: str = REGISTER_TABLE,
    na_tokens: tuple[str, ...] = NA_TOKENS,
    base: DataFrame | None = None,
) -> DataFrame:
    """Check a batch against itself and the stored keys; append it only when no line violates.

    Returns the violations (empty after a successful append).  On any
    violation the table is left exactly as it was.  With ``base``, the stored
    rows are those, and ``table`` begins with them when the batch is clean.
    """
    lines = conform_lines(rows, na_tokens).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = store.read(table) if base is None else base
        violations = load_violations(lines, stored.select(KEY))
        found = checkpointed(violations)
        if not found.isEmpty():
            return found
        new = lines.select(*REGISTER_COLUMNS)
        version = store.append(table, new) if base is None else store.write(table, base.select(*REGISTER_COLUMNS).union(new))
    finally:
        lines.unpersist()
    log.info("appended batch to %s version %d", table, version)
    return rows.sparkSession.createDataFrame([], VIOLATIONS_SCHEMA)


def seed_table(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Start ``table`` in the store from an existing table's rows (a new version)."""
    version = store.write(table, df)
    return store.read(table, version)


def load_register_archives(
    store: TableStore, location: str, pattern: str = "*.zip", table: str = REGISTER_TABLE,
    na_tokens: tuple[str, ...] = NA_TOKENS,
) -> DataFrame:
    """Reset the register table and load it from zipped CSV snapshot archives under ``location``.

    Each archive is unpacked by one task into raw lines; cleaning, validation
    and the write are those of ``load_register_snapshot``.
    """
    return load_register_snapshot(store, read_register_archives(store.spark, location, pattern), table, na_tokens)
