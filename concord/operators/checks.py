"""The three reconciliation checks -- status, industry code, name -- and their summaries.

Each check pairs the tables (see ``pairing``), derives its two comparison
values and a non-NULL ``is_match`` flag, and is summarised by counts,
grouped counts and top-ten lists.  Everything is a built-in expression or an
aggregate with map-side partial aggregation; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.format import share_pct
from concord.functions.json import field_text, first_sic_code, items_array, latest_name_change_position
from concord.functions.text import strip_ws, text_or_none
from concord.operators.pairing import KEY, live_documents, pair

MISSING = "MISSING"
# Live industry codes that mean "no code" after stripping.
NO_CODE_TEXTS = ("", "nan", "None")
# First run of decimal digits (any script's decimal digits, as in Unicode Nd).
DIGIT_RUN = r"(?U)\d+"

STATUS, SIC, NAME = "status", "sic", "name"
CHECKS = (STATUS, SIC, NAME)


# --- comparison values -------------------------------------------------------


def status_match(status_csv: Column, status_api: Column) -> Column:
    """Equal after Unicode lower-casing; NULL on either side is a mismatch.  Nothing is trimmed."""
    return F.coalesce(F.lower(status_csv) == F.lower(status_api), F.lit(False))


def sic_csv_clean(sic_csv: Column) -> Column:
    """First run of decimal digits in the register label, else 'MISSING'."""
    return F.coalesce(F.regexp_substr(sic_csv, F.lit(DIGIT_RUN)), F.lit(MISSING))


def sic_api_clean(sic_api: Column) -> Column:
    """Stripped live code; NULL, '', 'nan' and 'None' become 'MISSING'."""
    s = strip_ws(sic_api)
    return F.when(s.isNull() | s.isin(*NO_CODE_TEXTS), F.lit(MISSING)).otherwise(s)


def sic_label(sic_csv: Column) -> Column:
    """The register's full industry text; only NULL becomes 'MISSING' ('' stays '')."""
    return F.coalesce(sic_csv, F.lit(MISSING))


def name_value(name: Column) -> Column:
    """Name as compared: NULL becomes 'None', then leading/trailing Unicode whitespace is stripped."""
    return strip_ws(text_or_none(name))


# --- per-pair check rows ------------------------------------------------------


def comparison_values(register: DataFrame, live: DataFrame) -> DataFrame:
    """One row per pair with every value the three checks compare, and no whole JSON documents.

    company_number, status_csv, status_api, sic_csv, sic_api, name_csv_raw,
    name_api_raw, full_change_event.  A query that uses one check selects
    its columns and Catalyst prunes the rest (a status-only query never
    parses JSON); a run of all three checks persists this narrow frame once
    and shares one join.  The latest change-of-name filing is chosen inside
    each row's history array, so it costs no shuffle beyond the join.
    """
    reg = register.select(
        KEY,
        F.col("company_status").alias("status_csv"),
        F.col("sic_code").alias("sic_csv"),
        F.col("company_name").alias("name_csv_raw"),
    )
    docs = live_documents(live, history=True).select(
        KEY,
        F.col("company_status").alias("status_api"),
        first_sic_code(F.col("profile")).alias("sic_api"),
        field_text(F.col("profile"), "$.company_name").alias("name_api_raw"),
        items_array(F.col("history")).alias("_items"),
    )
    event = F.get(F.col("_items"), latest_name_change_position(F.col("_items")))
    liv = docs.select(KEY, "status_api", "sic_api", "name_api_raw", event.alias("full_change_event"))
    return pair(reg, liv)


def status_check(values: DataFrame) -> DataFrame:
    """company_number, status_csv, status_api, is_match."""
    return values.select(
        KEY, "status_csv", "status_api", status_match(F.col("status_csv"), F.col("status_api")).alias("is_match")
    )


def sic_check(values: DataFrame) -> DataFrame:
    """company_number, sic_csv, sic_api, sic_csv_clean, sic_api_clean, sic_label, is_match."""
    cleaned = values.select(
        KEY,
        "sic_csv",
        "sic_api",
        sic_csv_clean(F.col("sic_csv")).alias("sic_csv_clean"),
        sic_api_clean(F.col("sic_api")).alias("sic_api_clean"),
        sic_label(F.col("sic_csv")).alias("sic_label"),
    )
    return cleaned.withColumn("is_match", F.col("sic_csv_clean") == F.col("sic_api_clean"))


def name_check(values: DataFrame) -> DataFrame:
    """company_number, name_csv, name_api, is_match, last_name_change_date, new_name_from_api, full_change_event."""
    names = values.select(
        KEY,
        name_value(F.col("name_csv_raw")).alias("name_csv"),
        name_value(F.col("name_api_raw")).alias("name_api"),
        "full_change_event",
    )
    return names.select(
        KEY,
        "name_csv",
        "name_api",
        (F.col("name_csv") == F.col("name_api")).alias("is_match"),
        field_text(F.col("full_change_event"), "$.date").alias("last_name_change_date"),
        field_text(F.col("full_change_event"), "$.description_values.description").alias("new_name_from_api"),
        "full_change_event",
    )


def selected_name_check(rows: DataFrame) -> DataFrame:
    """The name check on rows that hold the names as stored and the date of the latest change."""
    names = rows.select(
        KEY,
        name_value(F.col("name_csv")).alias("name_csv"),
        name_value(F.col("name_api")).alias("name_api"),
        "last_name_change_date",
    )
    return names.withColumn("is_match", F.col("name_csv") == F.col("name_api"))


def status_rows(register: DataFrame, live: DataFrame) -> DataFrame:
    return status_check(comparison_values(register, live))


def sic_rows(register: DataFrame, live: DataFrame) -> DataFrame:
    return sic_check(comparison_values(register, live))


def name_rows(register: DataFrame, live: DataFrame) -> DataFrame:
    return name_check(comparison_values(register, live))


def verdicts(values: DataFrame) -> DataFrame:
    """All three verdicts per pair, plus how many failed."""
    flags = values.select(
        KEY,
        status_match(F.col("status_csv"), F.col("status_api")).alias("status_match"),
        (sic_csv_clean(F.col("sic_csv")) == sic_api_clean(F.col("sic_api"))).alias("sic_match"),
        (name_value(F.col("name_csv_raw")) == name_value(F.col("name_api_raw"))).alias("name_match"),
    )
    failed = sum((~F.col(c)).cast("int") for c in ("status_match", "sic_match", "name_match"))
    return flags.withColumn("failed_checks", failed.cast("int"))


def discrepancy_flags(register: DataFrame, live: DataFrame) -> DataFrame:
    """All three verdicts per pair from one shared join."""
    return verdicts(comparison_values(register, live))


# --- summaries -----------------------------------------------------------------


def totals_rows(counts: DataFrame) -> DataFrame:
    """check, total, matches -> the totals columns with mismatches and percentages; no row when total is 0."""
    mism = F.col("total") - F.col("matches")
    return counts.where(F.col("total") > 0).select(
        "check",
        F.col("total").cast("bigint").alias("total"),
        F.col("matches").cast("bigint").alias("matches"),
        mism.cast("bigint").alias("mismatches"),
        share_pct("matches", "total").alias("match_pct"),
        share_pct(mism, F.col("total")).alias("mismatch_pct"),
    )


def all_totals(flags: DataFrame) -> DataFrame:
    """Totals of the three checks from the shared verdicts: one aggregate, then one row per check."""
    agg = flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("status_match").alias("status"),
        F.count_if("sic_match").alias("sic"),
        F.count_if("name_match").alias("name"),
    )
    long = agg.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("matches")) for c in CHECKS])
        ).alias("c"),
    ).select("c.check", "total", "c.matches")
    return totals_rows(long)


def group_counts(rows: DataFrame, groups: list[str], where: Column | None = None) -> DataFrame:
    """Rows per distinct group value (NULL is a group of its own), as ``count``."""
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("count"))


def summary_order(groups: list[str]) -> list[Column]:
    """Count descending, then group values ascending in binary order with NULL last."""
    return [F.col("count").desc()] + [F.col(g).asc_nulls_last() for g in groups]


def top_groups(counts: DataFrame, groups: list[str], n: int = 10) -> DataFrame:
    """The ``n`` largest groups, ranked from 1 in summary order.

    The limit is taken first (a per-partition top-n, then a final top-n), so
    the ranking window only ever sees ``n`` rows.
    """
    order = summary_order(groups)
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *groups, "count")


def name_mismatch_explained_counts(register: DataFrame, live: DataFrame) -> DataFrame:
    """Name mismatches split by whether the live history records a change of name.

    A history records one exactly when the name check found a latest
    change-of-name item.
    """
    rows = name_rows(register, live)
    has_change = F.col("full_change_event").isNotNull().alias("has_name_change")
    return rows.where(~F.col("is_match")).groupBy(has_change).agg(F.count(F.lit(1)).alias("companies"))
