"""Live-table jobs: full refresh for the register's keys, capped refresh, and merge (upsert).

The live table is rebuilt from landed responses rather than fetched: each
company keeps the record of its latest accepted attempt.  Rejected attempts
are written aside with their reasons and never stop other companies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.json import as_variant
from concord.operators.details import filled
from concord.operators.fetches import ACCEPTED, attempt_outcomes, latest_attempts, records_of, rejected_fetches
from concord.operators.ordered import numbered_changes
from concord.operators.prefix import first_rows
from concord.plans.load import REGISTER_TABLE, checkpointed
from concord.schemas import LIVE_COLUMNS, LIVE_SCHEMA, REGISTER_COLUMNS
from concord.session import shared_dir
from concord.sinks.store import TableStore

log = logging.getLogger("concord.refresh")

KEY = "company_number"
LIVE_TABLE = "live_companies"
REJECTED_TABLE = "rejected_fetches"
REJECTION_HISTORY_TABLE = "rejected_fetch_history"
REJECTION_COLUMNS = ["run_id", "fetch_id", KEY, "fetched_at", "reason"]
TRIAL_KEYS = 20


def stored_live(live: DataFrame) -> DataFrame:
    """A live table in the stored layout, JSON text parsed to VARIANT (invalid JSON becomes NULL)."""
    return live.select(
        KEY,
        F.col("company_status"),
        as_variant(live, "profile_data").alias("profile_data"),
        as_variant(live, "filing_history").alias("filing_history"),
    )


def first_keys_to_enrich(register: DataFrame, n: int | None = TRIAL_KEYS) -> DataFrame:
    """The ``n`` smallest register keys in binary text order; 0 or None gives every key."""
    return first_rows(register.select(KEY), [KEY], n)


def _judged(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejects, winners) of landed attempts: those set aside with their reasons, and each company's latest accepted one.

    The outcomes are checkpointed without any document, and documents are read
    again for the winners alone.
    """
    shared_dir(fetches.sparkSession)
    outcomes = attempt_outcomes(fetches).checkpoint()
    rejects = outcomes.where(F.col("outcome") != ACCEPTED).select("fetch_id", KEY, "fetched_at", F.col("outcome").alias("reason"))
    return rejects, latest_attempts(outcomes)


def refresh_live_profiles(
    store: TableStore,
    keys: DataFrame,
    fetches: DataFrame,
    table: str = LIVE_TABLE,
    rejected_table: str = REJECTED_TABLE,
    max_keys: int | None = None,
) -> DataFrame:
    """Reset the live table and rebuild it for ``keys`` from their latest accepted attempts.

    Winners are picked per company before the join with the keys, so the
    join sees one row per company whatever its number of attempts, and it
    reuses the aggregate's partitioning on the key.  Rejected attempts are
    de-duplicated on narrow columns before their join with the keys; a busy
    company's rejects make one skewed join partition, which adaptive
    execution splits.

    ``max_keys`` marks a capped refresh: the attempts of other companies are
    dropped before any body is parsed, so a small refresh never parses the
    whole landing table.
    """
    store.reset(table, LIVE_SCHEMA)
    keys = keys.select(KEY)
    if max_keys:
        fetches = fetches.join(keys, KEY, "left_semi")
    rejects, winners = _judged(fetches)
    store.write(rejected_table, rejects.join(keys, KEY, "left_semi"))
    records = records_of(fetches, winners.join(keys, KEY, "left_semi"))
    version = store.write(table, records.select(*LIVE_COLUMNS))
    log.info("live table %s rebuilt as version %d", table, version)
    return store.read(table, version)


def refresh_first_keys(
    store: TableStore, register: DataFrame, fetches: DataFrame, n: int | None = TRIAL_KEYS, table: str = LIVE_TABLE
) -> DataFrame:
    """Capped refresh: rebuild the live table for the ``n`` smallest register keys only."""
    return refresh_live_profiles(store, first_keys_to_enrich(register, n), fetches, table, max_keys=n or None)


def upsert_live_profiles(
    store: TableStore,
    fetches: DataFrame,
    table: str = LIVE_TABLE,
    rejected_table: str = REJECTED_TABLE,
    base: DataFrame | None = None,
) -> DataFrame:
    """Merge one batch of landed responses into the stored live table, as a new table version.

    Each company with an accepted attempt takes its latest one; every other
    stored row is kept as it was.  The version read is never overwritten, so
    a rerun after a stop merges the same batch into the same base again.  With
    ``base``, the stored rows are those, and ``table`` gets the merged ones only.
    """
    current = store.read(table) if base is None else base
    rejects, winners = _judged(fetches)
    store.write(rejected_table, rejects)
    kept = stored_live(current).join(winners.select(KEY), KEY, "left_anti")
    version = store.write(table, kept.unionByName(records_of(fetches, winners).select(*LIVE_COLUMNS)))
    log.info("live table %s merged as version %d", table, version)
    return store.read(table, version)


def enrich_register_statuses(store: TableStore, register: DataFrame, live: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge ``fetches`` into ``live``, then store ``register`` with the merged statuses as a new version.

    A live status replaces the register's when it is filled and differs in more
    than letter case and outer whitespace.  Returns the register with
    status_updated; a second run on the stored result updates nothing.
    """
    merged = upsert_live_profiles(store, fetches, base=live)
    statuses = merged.select(KEY, filled("company_status").alias("_live"))
    differs = F.col("_live").isNotNull() & ~F.lower("_live").eqNullSafe(F.lower("company_status"))
    found = checkpointed(
        register.join(statuses, KEY, "left")
        .withColumn("status_updated", differs)
        .withColumn("company_status", F.when(F.col("status_updated"), F.col("_live")).otherwise(F.col("company_status")))
        .select(*REGISTER_COLUMNS, "status_updated")
    )
    version = store.write(REGISTER_TABLE, found.select(*REGISTER_COLUMNS))
    log.info("register table %s enriched as version %d", REGISTER_TABLE, version)
    return found


def extend_rejection_history(store: TableStore, history: DataFrame, fetches: DataFrame, run_id: str) -> DataFrame:
    """Write ``history`` with this run's rejected attempts as a new version, and number each company's failures.

    Rows that ``history`` already has for ``run_id`` are replaced, so a rerun
    changes nothing.  failure_no counts a company's distinct failed attempts in
    fetch order; an attempt that several runs set aside has one number.
    """
    others = history.where(~F.col("run_id").eqNullSafe(F.lit(run_id))).dropDuplicates(["run_id", "fetch_id"])
    found = rejected_fetches(fetches).withColumn("run_id", F.lit(run_id))
    version = store.write(REJECTION_HISTORY_TABLE, others.select(*REJECTION_COLUMNS).unionByName(found.select(*REJECTION_COLUMNS)))
    attempt = F.struct("fetched_at", "fetch_id")
    failures = store.read(REJECTION_HISTORY_TABLE, version).withColumn("_attempt", attempt)
    numbered = numbered_changes(failures, KEY, ["fetched_at", "fetch_id"], "_attempt")
    return numbered.select(*REJECTION_COLUMNS, (F.col("change_no") + 1).alias("failure_no"))
