"""How the three checks' totals moved, day by day, as live responses came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.format import share_pct
from concord.functions.json import field_text, first_sic_code
from concord.operators.checks import CHECKS, name_value, sic_api_clean, sic_csv_clean, status_match
from concord.operators.fetches import accepted_records
from concord.operators.pairing import KEY, live_documents

MICROS_A_DAY = 86_400_000_000


def _compared(live: DataFrame) -> DataFrame:
    """The live values that the checks compare, for rows with ``profile``."""
    return live.withColumns({"name_api": field_text(F.col("profile"), "$.company_name"), "sic_api": first_sic_code(F.col("profile"))}).drop("profile")


def reconciliation_trend(register: DataFrame, live: DataFrame, fetches: DataFrame) -> DataFrame:
    """day, check, total, matches, mismatches, match_pct for each UTC day with an accepted attempt.

    A day's totals are those of ``live`` with the latest attempts made by its end.
    They are found by counting differences: a company's last attempt of a day adds
    or takes away a pair and its matches, compared with the state before, and a
    running sum over the days gives the totals.  So no day's live table is built,
    and however many attempts a company has, it counts once a day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / MICROS_A_DAY).cast("int"))
    attempts = _compared(accepted_records(fetches).select(KEY, day.alias("day"), "fetched_at", "fetch_id", "company_status", F.col("profile_data").alias("profile")))
    values = F.struct("company_status", "name_api", "sic_api")
    daily = attempts.groupBy(KEY, "day").agg(F.max_by(values, F.struct("fetched_at", "fetch_id")).alias("live"))
    stored = _compared(live_documents(live)).select(KEY, F.lit(None).cast("date").alias("day"), values.alias("live"))

    verdicts = {
        "status": status_match(F.col("r.company_status"), F.col("live.company_status")),
        "sic": sic_csv_clean(F.col("r.sic_code")) == sic_api_clean(F.col("live.sic_api")),
        "name": name_value(F.col("r.company_name")) == name_value(F.col("live.name_api")),
    }
    states = (
        daily.union(stored)
        .join(register.alias("r"), KEY)
        .select(KEY, "day", F.lit(1).alias("total"), *(verdicts[c].cast("int").alias(c) for c in CHECKS))
    )
    counted = ["total", *CHECKS]
    earlier = Window.partitionBy(KEY).orderBy(F.col("day").asc_nulls_first())
    steps = states.select("day", *((F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in counted))
    # Days without a pair count too; one row for each day from here on.
    days = steps.union(daily.select("day", *(F.lit(0) for _ in counted)))
    by_day = days.groupBy("day").agg(*(F.sum(c).alias(c) for c in counted))
    so_far = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select("day", *(F.sum(c).over(so_far).alias(c) for c in counted)).where("day IS NOT NULL AND total > 0")
    each = F.inline(F.array(*(F.struct(F.lit(c).alias("check"), F.col(c).alias("matches")) for c in CHECKS)))
    mismatches = F.col("total") - F.col("matches")
    return totals.select("day", "total", each).select("day", "check", "total", "matches", mismatches.alias("mismatches"), share_pct("matches", "total").alias("match_pct"))
