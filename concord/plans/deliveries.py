"""Jobs over successive deliveries of the register: what they change in its records and in the checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.pairing import KEY
from concord.operators.versions import add_delivery
from concord.plans import load, reconcile, refresh
from concord.sinks.store import TableStore

VERSIONS_TABLE = "register_versions"


def register_version_history(store: TableStore, stored: DataFrame, deliveries: list[DataFrame]) -> DataFrame:
    """Write every version of each company's record: ``stored`` is delivery 1, raw ``deliveries`` follow.

    All deliveries are checked as a load would check them before anything is
    written, so one that can't be loaded leaves the stored history as it was.
    """
    registers = [stored, *map(load.checked_register, deliveries)]
    history = None
    for number, register in enumerate(registers, start=1):
        history = add_delivery(history, register, number)
    return store.read(VERSIONS_TABLE, store.write(VERSIONS_TABLE, history))


def discrepancy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per check and company that mismatches before or after: both verdicts, and what became of the discrepancy.

    Both sides are rows of (check, company_number, is_match).  A company that one
    side has several times matches there only if all its rows do.
    """
    unknown = F.lit(None).cast("boolean")
    verdicts = (
        before.select("check", KEY, F.col("is_match").alias("match_before"), unknown.alias("match_after"))
        .unionByName(after.select("check", KEY, unknown.alias("match_before"), F.col("is_match").alias("match_after")))
        .groupBy("check", KEY)
        .agg(F.bool_and("match_before").alias("match_before"), F.bool_and("match_after").alias("match_after"))
    )
    was, now = ~F.col("match_before"), ~F.col("match_after")
    change = (
        F.when(was & now, F.lit("open"))
        .when(now, F.lit("new"))
        .when(was & F.col("match_after"), F.lit("resolved"))
        .when(was, F.lit("unpaired"))
    )
    return verdicts.withColumn("change", change).where(F.col("change").isNotNull())


def reconcile_next_delivery(
    store: TableStore, register: DataFrame, live: DataFrame, rows: DataFrame, fetches: DataFrame, texts: dict[str, str], out_dir: str
) -> DataFrame:
    """Load the delivery ``rows``, rebuild the live table for it, run the checks, and compare with the stored state.

    ``texts`` hold the SQL that selects each check's rows, for both states.
    """
    new_register = load.load_register_snapshot(store, rows)
    new_live = refresh.refresh_live_profiles(store, new_register, fetches)
    after = reconcile.run_checks_from_sql(new_register, new_live, texts, out_dir)
    return discrepancy_changes(reconcile.checks_from_sql(register, live, texts), after)
