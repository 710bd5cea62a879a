"""Reconciliation jobs: run a check, write its reports, report totals and top groups.

A job checkpoints (or, when checks share one frame, persists) its narrow
per-pair rows once, then derives the report files, the totals and the
top-ten lists from them, so the pairing join runs once per check.  Only
totals (one row) and top-ten lists (ten rows) are brought to the driver,
for the run log.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from concord.operators import checks, details
from concord.operators.pairing import KEY
from concord.plans.compare import sql_comparison
from concord.session import shared_dir
from concord.sinks import reports as rp

log = logging.getLogger("concord.reconcile")

NAME_REPORT_COLUMNS = [KEY, "name_csv", "name_api", "last_name_change_date"]
FIRST_MISMATCHES = 10


@dataclass
class CheckRun:
    """What one check produced: its per-pair rows (lazy), totals, top groups and report paths."""

    check: str
    rows: DataFrame
    totals: Row | None
    top_matches: list[Row] = field(default_factory=list)
    top_mismatches: list[Row] = field(default_factory=list)
    reports: dict[str, str | None] = field(default_factory=dict)


# --- report contents ------------------------------------------------------------

STATUS_GROUPS = ["status_csv", "status_api"]
SIC_GROUPS = ["sic_label", "sic_api_clean"]


def grouped_counts(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Rows per (groups, is_match): the one pass over a check's rows that its summaries share."""
    return rows.groupBy(*groups, "is_match").agg(F.count(F.lit(1)).alias("count"))


def rollup(counts: DataFrame, groups: list[str], matching: bool) -> DataFrame:
    """Grouped counts of matching (or mismatching) rows, summed up to ``groups``."""
    side = F.col("is_match") if matching else ~F.col("is_match")
    return counts.where(side).groupBy(*groups).agg(F.sum("count").cast("bigint").alias("count"))


def totals_from_counts(counts: DataFrame, check: str) -> DataFrame:
    """The check's totals row from its grouped counts (no row when there are no pairs)."""
    agg = counts.agg(
        F.sum("count").alias("total"),
        F.sum(F.when(F.col("is_match"), F.col("count")).otherwise(F.lit(0))).alias("matches"),
    )
    return checks.totals_rows(agg.select(F.lit(check).alias("check"), "total", "matches"))


def status_discrepancy_report(status: DataFrame) -> DataFrame:
    return status.where(~F.col("is_match")).select(KEY, "status_csv", "status_api")


def sic_matches_summary(counts: DataFrame) -> DataFrame:
    """From the industry check's grouped counts: matches per register label, largest first."""
    return rollup(counts, ["sic_label"], True).orderBy(*checks.summary_order(["sic_label"]))


def sic_mismatches_summary(counts: DataFrame) -> DataFrame:
    """From the industry check's grouped counts: mismatches per label and live code, largest first."""
    return rollup(counts, SIC_GROUPS, False).orderBy(*checks.summary_order(SIC_GROUPS))


def name_mismatches_summary(name: DataFrame) -> DataFrame:
    return name.where(~F.col("is_match")).select(*NAME_REPORT_COLUMNS).orderBy(KEY)


def first_name_mismatches(name: DataFrame, n: int = FIRST_MISMATCHES) -> DataFrame:
    """The first ``n`` name mismatches in key order, ranked from 1."""
    first = name.where(~F.col("is_match")).select(*NAME_REPORT_COLUMNS).orderBy(KEY).limit(n)
    return first.select(F.row_number().over(Window.orderBy(KEY)).cast("int").alias("rank"), *NAME_REPORT_COLUMNS)


def report_frames(register: DataFrame, live: DataFrame, values: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four reports of the stored tables, each in its file order."""
    values = checks.comparison_values(register, live) if values is None else values
    sic_counts = grouped_counts(checks.sic_check(values), SIC_GROUPS)
    return {
        rp.STATUS_DISCREPANCY_REPORT: status_discrepancy_report(checks.status_check(values)),
        rp.SIC_MATCHES_SUMMARY: sic_matches_summary(sic_counts),
        rp.SIC_MISMATCHES_SUMMARY: sic_mismatches_summary(sic_counts),
        rp.NAME_MISMATCHES_SUMMARY: name_mismatches_summary(checks.name_check(values)),
    }


def write_reconciliation_reports(register: DataFrame, live: DataFrame, out_dir: str, skip_empty: bool = False) -> DataFrame:
    """Write the four reports under ``out_dir`` and return their data lines as (report, line).

    The pairing join runs once: its narrow comparison values are
    checkpointed to the session's checkpoint folder, and both the report
    files and the returned lines are read from there.
    """
    shared_dir(register.sparkSession)
    values = checks.comparison_values(register, live).checkpoint()
    frames = report_frames(register, live, values)
    lines = None
    for report, df in frames.items():
        rp.write_report(df, out_dir, report, skip_empty=skip_empty)
        part = rp.report_lines(report, df)
        lines = part if lines is None else lines.unionByName(part)
    return lines


# --- check jobs -------------------------------------------------------------------


def _first_row(df: DataFrame) -> Row | None:
    rows = df.take(1)
    return rows[0] if rows else None


def _log_totals(check: str, t: Row | None) -> None:
    if t is None:
        log.info("%s check: no pairs to compare", check)
        return
    log.info(
        "%s check: %d pairs, %d matches (%s%%), %d discrepancies (%s%%)",
        check,
        t["total"],
        t["matches"],
        t["match_pct"],
        t["mismatches"],
        t["mismatch_pct"],
    )


def _run(check: str, rows: DataFrame, out_dir: str | None, skip_empty: bool, groups: list[str],
         reports, top: tuple[list[str], list[str]] | None = None, first_mismatches: bool = False,
         shared: bool = False) -> CheckRun:
    """Persist the check's rows, count them once by ``groups`` and ``is_match``, then report.

    ``reports`` maps report names to functions of (rows, grouped counts).
    Totals and top lists come from the small grouped counts, so the rows
    are scanned once for them plus once per row-level report.  Rows of a
    single check are checkpointed to the session's checkpoint folder, so the
    returned rows are read back rather than recomputed; ``shared`` rows are a
    projection of an already persisted comparison frame and are used as is.
    """
    if not shared:
        shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
    counts = grouped_counts(rows, groups).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t = _first_row(totals_from_counts(counts, check))
        _log_totals(check, t)
        paths: dict[str, str | None] = {}
        if out_dir is not None:
            for report, build in reports.items():
                skip = skip_empty or (report == rp.SIC_MISMATCHES_SUMMARY)  # a summary of nothing says nothing
                paths[report] = rp.write_report(build(rows, counts), out_dir, report, skip_empty=skip)
        run = CheckRun(check, rows, t, reports=paths)
        if top is not None and t is not None:
            match_groups, mismatch_groups = top
            run.top_matches = checks.top_groups(rollup(counts, match_groups, True), match_groups).collect()
            run.top_mismatches = checks.top_groups(rollup(counts, mismatch_groups, False), mismatch_groups).collect()
            for r in run.top_matches:
                log.info("%s match #%d: %s", check, r["rank"], r.asDict())
            for r in run.top_mismatches:
                log.info("%s discrepancy #%d: %s", check, r["rank"], r.asDict())
        if first_mismatches and t is not None:
            for r in first_name_mismatches(rows).collect():
                log.info("%s discrepancy #%d: %s", check, r["rank"], r.asDict())
        return run
    finally:
        counts.unpersist()


def run_status_check(register: DataFrame, live: DataFrame, out_dir: str | None, skip_empty: bool = False,
                     values: DataFrame | None = None) -> CheckRun:
    """Status check: discrepancy report, totals, ten largest matching and mismatching status pairs."""
    rows = checks.status_check(checks.comparison_values(register, live) if values is None else values)
    reports = {rp.STATUS_DISCREPANCY_REPORT: lambda r, c: status_discrepancy_report(r)}
    return _run(checks.STATUS, rows, out_dir, skip_empty, STATUS_GROUPS, reports, (STATUS_GROUPS, STATUS_GROUPS),
                shared=values is not None)


def run_sic_check(register: DataFrame, live: DataFrame, out_dir: str | None, skip_empty: bool = False,
                  values: DataFrame | None = None) -> CheckRun:
    """Industry-code check: match and mismatch summaries, totals, top groups."""
    rows = checks.sic_check(checks.comparison_values(register, live) if values is None else values)
    reports = {
        rp.SIC_MATCHES_SUMMARY: lambda r, c: sic_matches_summary(c),
        rp.SIC_MISMATCHES_SUMMARY: lambda r, c: sic_mismatches_summary(c),
    }
    return _run(checks.SIC, rows, out_dir, skip_empty, SIC_GROUPS, reports, (["sic_label"], SIC_GROUPS),
                shared=values is not None)


def run_name_check(register: DataFrame, live: DataFrame, out_dir: str | None, skip_empty: bool = False,
                   values: DataFrame | None = None) -> CheckRun:
    """Name check: mismatch report in key order, totals, and the first ten mismatches by key."""
    rows = checks.name_check(checks.comparison_values(register, live) if values is None else values)
    reports = {rp.NAME_MISMATCHES_SUMMARY: lambda r, c: name_mismatches_summary(r)}
    return _run(checks.NAME, rows, out_dir, skip_empty, [], reports, None, first_mismatches=True,
                shared=values is not None)


TOTALS_SCHEMA = "check string, total bigint, matches bigint, mismatches bigint, match_pct string, mismatch_pct string"


def run_all_checks(register: DataFrame, live: DataFrame, out_dir: str | None, skip_empty: bool = False) -> DataFrame:
    """Run the three checks with their reports; return one totals row per check that had pairs.

    The pairing join runs once: its narrow comparison values are persisted
    and shared by the three checks.
    """
    values = checks.comparison_values(register, live).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = [
            run_status_check(register, live, out_dir, skip_empty, values),
            run_sic_check(register, live, out_dir, skip_empty, values),
            run_name_check(register, live, out_dir, skip_empty, values),
        ]
    finally:
        values.unpersist()
    # At most three rows, one per check, already on the driver for the run log.
    return register.sparkSession.createDataFrame([r.totals for r in runs if r.totals is not None], TOTALS_SCHEMA)


COMPARED_VALUES = {
    checks.STATUS: ("status_csv", "status_api"),
    checks.SIC: ("sic_csv_clean", "sic_api_clean"),
    checks.NAME: ("name_csv", "name_api"),
}


def _compared_values(rows: dict[str, DataFrame]) -> DataFrame:
    """The rows of each check as (check, company_number, value_csv, value_api, is_match)."""
    found = None
    for check, (csv, api) in COMPARED_VALUES.items():
        part = rows[check].select(F.lit(check).alias("check"), KEY, F.col(csv).alias("value_csv"), F.col(api).alias("value_api"), "is_match")
        found = part if found is None else found.unionByName(part)
    return found


def checks_from_sql(register: DataFrame, live: DataFrame, texts: dict[str, str]) -> DataFrame:
    """What ``run_checks_from_sql`` returns, without reports or totals."""
    rows = {check: sql_comparison(register, live, texts[check]) for check in checks.CHECKS}
    judged = {checks.STATUS: checks.status_check, checks.SIC: checks.sic_check, checks.NAME: checks.selected_name_check}
    return _compared_values({check: judge(rows[check]) for check, judge in judged.items()})


def run_checks_from_sql(register: DataFrame, live: DataFrame, texts: dict[str, str], out_dir: str) -> DataFrame:
    """Run each check on the rows that its SQL text in ``texts`` ('status', 'sic', 'name') selects.

    Writes the four reports under ``out_dir``, logs totals, and returns
    (check, company_number, value_csv, value_api, is_match) for every selected row.
    """
    status, sic, name = (sql_comparison(register, live, texts[check]) for check in checks.CHECKS)
    name_reports = {rp.NAME_MISMATCHES_SUMMARY: lambda r, c: name_mismatches_summary(r)}
    shared_dir(register.sparkSession)
    runs = [
        run_status_check(register, live, out_dir, values=status.checkpoint()),
        run_sic_check(register, live, out_dir, values=sic.checkpoint()),
        _run(checks.NAME, checks.selected_name_check(name), out_dir, False, [], name_reports, first_mismatches=True),
    ]
    log.info("reports written to %s", out_dir)
    return _compared_values({run.check: run.rows for run in runs})


def run_address_check(rows: DataFrame, live: DataFrame, out_dir: str | None) -> CheckRun:
    """Address check of a delivery's lines: mismatch report and totals."""
    reports = {rp.ADDRESS_MISMATCHES: lambda r, c: r.where(~F.col("is_match")).drop("is_match")}
    return _run("address", details.address_check(rows, live), out_dir, False, [], reports)


def run_date_and_charge_checks(register: DataFrame, live: DataFrame, out_dir: str | None) -> DataFrame:
    """Incorporation-date and charges checks: a mismatch report and totals for each; returns the rows of both."""
    shared_dir(register.sparkSession)
    rows = details.date_and_charge_checks(register, live).checkpoint()
    mismatches = lambda r, c: r.where(~F.col("is_match")).select(KEY, "value_csv", "value_api")
    for check, report in ((details.INCORPORATION_DATE, rp.DATE_MISMATCHES), (details.CHARGES, rp.CHARGES_MISMATCHES)):
        _run(check, rows.where(F.col("check") == check), out_dir, False, [], {report: mismatches}, shared=True)
    return rows
