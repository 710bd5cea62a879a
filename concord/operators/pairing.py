"""Pairing of register and live records by company number, and the live fields the checks read.

Pairs are an inner equi-join on the exact key text.  Both keys are unique, so
the join is at most one-to-one; Spark shuffles both sides on the key (or
broadcasts one when adaptive execution measures it small) and no side is
assumed small up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.json import as_variant, field_text, first_sic_code, items_array

KEY = "company_number"


def live_documents(live: DataFrame, *, profile: bool = True, history: bool = False) -> DataFrame:
    """Live rows with ``profile`` and/or ``history`` as VARIANT (text that is not JSON becomes NULL)."""
    cols = [F.col(KEY), F.col("company_status")]
    if profile:
        cols.append(as_variant(live, "profile_data").alias("profile"))
    if history:
        cols.append(as_variant(live, "filing_history").alias("history"))
    return live.select(*cols)


def pair(register: DataFrame, live: DataFrame) -> DataFrame:
    """Inner join on the company key; companies in only one table drop out."""
    return register.join(live, KEY, "inner")


def paired_companies(register: DataFrame, live: DataFrame) -> DataFrame:
    """The raw values the three checks compare, one row per pair."""
    reg = register.select(
        KEY,
        F.col("company_name").alias("name_csv"),
        F.col("company_status").alias("status_csv"),
        F.col("sic_code").alias("sic_csv"),
    )
    docs = live_documents(live)
    liv = docs.select(
        KEY,
        field_text(F.col("profile"), "$.company_name").alias("name_api"),
        F.col("company_status").alias("status_api"),
        first_sic_code(F.col("profile")).alias("sic_api"),
    )
    return pair(reg, liv).select(KEY, "name_csv", "status_csv", "sic_csv", "name_api", "status_api", "sic_api")


def live_profile_fields(live: DataFrame) -> DataFrame:
    """Profile name, profile status, first industry code and history size per live row."""
    docs = live_documents(live, history=True)
    items = items_array(F.col("history"))
    return docs.select(
        KEY,
        field_text(F.col("profile"), "$.company_name").alias("profile_name"),
        field_text(F.col("profile"), "$.company_status").alias("profile_status"),
        first_sic_code(F.col("profile")).alias("first_sic_code"),
        F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int").alias("filing_items"),
    )


def unpaired_companies(register: DataFrame, live: DataFrame) -> DataFrame:
    """Keys present in only one table, with the side they are on.

    One full outer join on the key (both sides unique) finds both kinds.
    """
    reg = register.select(KEY, F.lit(True).alias("_in_register"))
    liv = live.select(KEY, F.lit(True).alias("_in_live"))
    joined = reg.join(liv, KEY, "full")
    side = F.when(F.col("_in_live").isNull(), F.lit("register_only")).when(
        F.col("_in_register").isNull(), F.lit("live_only")
    )
    return joined.select(KEY, side.alias("side")).where(F.col("side").isNotNull())
