"""Name and address filings held in the live filing histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.json import (
    KEPT_FILING_CATEGORIES,
    field_text,
    item_category,
    items_array,
    latest_name_change_position,
    name_change_candidates,
)
from concord.operators.fetches import classify
from concord.operators.pairing import KEY, live_documents, pair


def name_change_filings(register: DataFrame, live: DataFrame) -> DataFrame:
    """One row per change-of-name item of each paired company, or one empty row when it has none.

    The items are filtered inside the array first and then exploded, so
    address filings never become rows.
    """
    docs = live_documents(live, profile=False, history=True).select(
        KEY, name_change_candidates(items_array(F.col("history"))).alias("cands")
    )
    paired = pair(register.select(KEY), docs)
    return paired.select(KEY, F.explode_outer("cands").alias("c")).select(
        KEY,
        F.col("c.pos").cast("int").alias("item_position"),
        F.col("c.date").alias("change_date"),
        F.col("c.new_name").alias("new_name"),
    )


def latest_name_change(live: DataFrame) -> DataFrame:
    """Each live company's latest change-of-name filing (position, date, new name), or NULLs."""
    docs = live_documents(live, profile=False, history=True).select(KEY, items_array(F.col("history")).alias("items"))
    positioned = docs.select(KEY, "items", latest_name_change_position(F.col("items")).alias("pos"))
    event = positioned.select(KEY, "pos", F.get(F.col("items"), F.col("pos")).alias("event"))
    return event.select(
        KEY,
        F.col("pos").cast("int").alias("change_position"),
        field_text(F.col("event"), "$.date").alias("last_name_change_date"),
        field_text(F.col("event"), "$.description_values.description").alias("new_name_from_api"),
    )


def filing_ledger(live: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every name and address filing that the live table holds or an accepted attempt brought, once per company.

    Filings of one company are the same if their transaction_id is; without one,
    if they are equal as JSON.  The latest attempt's text counts, and the stored one
    only where no attempt has the filing.  first_seen and last_seen are the fetch
    times of the first and last attempt that has it.  Filings repeated in each of a
    busy company's attempts are merged before they are shuffled.
    """
    stored = live_documents(live, profile=False, history=True).select(
        KEY, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("fetch_id"), items_array(F.col("history")).alias("items")
    )
    accepted = classify(fetches.where(F.col("profile_status") == 200)).where(F.col("reason").isNull())
    held = stored.unionByName(accepted.select(KEY, "fetched_at", "fetch_id", "items"))
    filings = held.select(KEY, "fetched_at", "fetch_id", F.posexplode("items").alias("position", "filing"))
    kept = filings.where(item_category(F.col("filing")).isin(*KEPT_FILING_CATEGORIES)).withColumn(
        "transaction_id", field_text(F.col("filing"), "$.transaction_id")
    )
    latest = F.struct("fetched_at", "fetch_id", -F.col("position"))
    return (
        kept.withColumn("_json", F.when(F.col("transaction_id").isNull(), F.to_json("filing")))
        .groupBy(KEY, "transaction_id", "_json")
        .agg(F.max_by("filing", latest).alias("filing"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
        .drop("_json")
    )
