"""Checks of details that the three main checks leave out: post town, incorporation date and charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.json import ADDRESS, field_text, item_category, items_array
from concord.functions.text import NA_TOKENS, clean_text, is_missing, strip_ws
from concord.operators.conform import LINE
from concord.operators.pairing import KEY, live_documents, pair
from concord.schemas import REGISTER_TEXT_LIMITS

INCORPORATION_DATE, CHARGES = "incorporation_date", "charges"


def filled(text: Column | str) -> Column:
    """``text`` without outer Unicode whitespace; NULL when nothing is left."""
    return F.nullif(strip_ws(text), F.lit(""))


def address_check(rows: DataFrame, live: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Each delivered line that has a live record: its post town, the live office's, and the latest address filing.

    Towns match when both are known and equal after Unicode lower-casing.  The
    delivery's lines are compared, as the register table doesn't hold the town.
    A line landed twice counts once; lines that share a number are all kept.
    """
    town = "reg_address_post_town"
    lines = rows.select(
        *LINE,
        clean_text(KEY, REGISTER_TEXT_LIMITS[KEY], na_tokens).alias(KEY),
        F.when(~is_missing(town, na_tokens), filled(town)).alias("town_csv"),
    ).distinct()
    moves = F.filter(items_array(F.col("history")), lambda item: item_category(item) == ADDRESS)
    offices = live_documents(live, history=True).select(
        KEY,
        filled(field_text(F.col("profile"), "$.registered_office_address.locality")).alias("town_api"),
        F.array_max(F.transform(moves, lambda item: field_text(item, "$.date"))).alias("last_address_change_date"),
    )
    is_match = F.coalesce(F.lower("town_csv") == F.lower("town_api"), F.lit(False))
    return pair(lines, offices).select(*LINE, KEY, "town_csv", "town_api", is_match.alias("is_match"), "last_address_change_date")


def date_and_charge_checks(register: DataFrame, live: DataFrame) -> DataFrame:
    """Two rows for each pair, (check, company_number, value_csv, value_api, is_match), from one join.

    Values are compared as text, exactly; an unknown one never matches.
    """
    stored = register.select(
        KEY,
        F.col("incorporation_date").cast("string").alias("date_csv"),
        F.when(F.col("no_mortgages") > 0, F.lit("true")).otherwise(F.lit("false")).alias("charges_csv"),
    )
    profiles = live_documents(live).select(
        KEY,
        field_text(F.col("profile"), "$.date_of_creation").alias("date_api"),
        field_text(F.col("profile"), "$.has_charges").alias("charges_api"),
    )
    compared = [
        F.struct(F.lit(check).alias("check"), F.col(csv).alias("value_csv"), F.col(api).alias("value_api"))
        for check, csv, api in ((INCORPORATION_DATE, "date_csv", "date_api"), (CHARGES, "charges_csv", "charges_api"))
    ]
    is_match = F.coalesce(F.col("value_csv") == F.col("value_api"), F.lit(False))
    return pair(stored, profiles).select(KEY, F.inline(F.array(*compared))).select("check", KEY, "value_csv", "value_api", is_match.alias("is_match"))
