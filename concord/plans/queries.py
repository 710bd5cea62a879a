"""Named queries over a folder of stored tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``: the raw snapshot
delivery ``register_rows``, the stored ``register_companies`` and
``live_companies`` tables, and the landed ``profile_fetches``.  Queries that
write (loads, refreshes, reports) work in a fresh run folder under the
session's shared working folder and return what they wrote or computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import checks, conform, fetches, filings, pairing, similar_names, trend
from concord.plans import compare, deliveries, load, reconcile, refresh
from concord.session import new_run_dir
from concord.sinks.store import TableStore
from concord.sources import tables
from concord.sources.archive import archive_table_lines

# --- helpers ------------------------------------------------------------------------


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.register_companies(spark, data_dir), tables.live_companies(spark, data_dir)


def _run_store(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    run_dir = new_run_dir(spark, label)
    return TableStore(spark, f"{run_dir}/tables"), f"{run_dir}/reports"


def _reports_dir(spark: SparkSession, label: str, out_dir: str | None) -> str:
    """The caller's folder for reports, or a new one in the shared working folder."""
    return out_dir or _run_store(spark, label)[1]


# --- pairing and live fields -----------------------------------------------------------


def paired_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw values the three checks compare, per paired company."""
    return pairing.paired_companies(*_stored(spark, data_dir))


def unpaired_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies in only one of the stored tables, which the totals leave out."""
    return pairing.unpaired_companies(*_stored(spark, data_dir))


def live_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile name, status, first industry code and history size per live company."""
    return pairing.live_profile_fields(tables.live_companies(spark, data_dir))


def name_change_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-of-name filings of each paired company (one empty row when none)."""
    return filings.name_change_filings(*_stored(spark, data_dir))


def latest_name_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live company's latest change-of-name filing, or none."""
    return filings.latest_name_change(tables.live_companies(spark, data_dir))


def sql_comparison(spark: SparkSession, data_dir: str, sql_text: str | None = None) -> DataFrame:
    """Caller-supplied SQL over the stored tables; the status comparison by default."""
    text = sql_text if sql_text is not None else compare.comparison_sql("status_comparison")
    return compare.sql_comparison(*_stored(spark, data_dir), text)


# --- check rows, counts and summaries ---------------------------------------------------


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair status comparison, without writing reports."""
    return checks.status_rows(*_stored(spark, data_dir))


def sic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair industry-code comparison, without writing reports."""
    return checks.sic_rows(*_stored(spark, data_dir))


def name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair name comparison with the latest change of name, without writing reports."""
    return checks.name_rows(*_stored(spark, data_dir))


def reconcile_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status check with its discrepancy report, totals and top groups; returns the per-pair rows."""
    out_dir = _reports_dir(spark, "reconcile_status", out_dir)
    return reconcile.run_status_check(*_stored(spark, data_dir), out_dir).rows


def reconcile_sic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Industry-code check with its summaries and totals; returns the per-pair rows."""
    out_dir = _reports_dir(spark, "reconcile_sic", out_dir)
    return reconcile.run_sic_check(*_stored(spark, data_dir), out_dir).rows


def reconcile_name(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Name check with its mismatch report and totals; returns the per-pair rows."""
    out_dir = _reports_dir(spark, "reconcile_name", out_dir)
    return reconcile.run_name_check(*_stored(spark, data_dir), out_dir).rows


def reconcile_from_sql(
    spark: SparkSession, data_dir: str, texts: dict[str, str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """The three checks on rows that SQL texts select; by default every register company, with or without a live row."""
    texts = {check: compare.comparison_sql(f"{check}_comparison", every_company=True) for check in checks.CHECKS} | (texts or {})
    return reconcile.run_checks_from_sql(*_stored(spark, data_dir), texts, _reports_dir(spark, "reconcile_from_sql", out_dir))


def reconcile_address(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post town of each delivered line against the live office address, with the latest address filing."""
    out_dir = _reports_dir(spark, "reconcile_address", out_dir)
    return reconcile.run_address_check(tables.register_rows(spark, data_dir), tables.live_companies(spark, data_dir), out_dir).rows


def reconcile_dates_and_charges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incorporation date and charges of each pair, as the register and the live profile have them."""
    out_dir = _reports_dir(spark, "reconcile_dates_and_charges", out_dir)
    return reconcile.run_date_and_charge_checks(*_stored(spark, data_dir), out_dir)


def link_live_only_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each live company that the register lacks, the register company with the most similar name."""
    return similar_names.similar_register_names(*_stored(spark, data_dir))


def reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, matches, mismatches and percentages of the three checks, from one shared pairing."""
    return checks.all_totals(checks.discrepancy_flags(*_stored(spark, data_dir)))


def status_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching status pairs counted by their original spelling."""
    rows = status_rows(spark, data_dir)
    return checks.group_counts(rows, ["status_csv", "status_api"], rows["is_match"])


def status_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status disagreements counted by pair; a missing live status is its own group."""
    rows = status_rows(spark, data_dir)
    return checks.group_counts(rows, ["status_csv", "status_api"], ~rows["is_match"])


def status_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register status against live status over all pairs, with the shared match flag."""
    return checks.group_counts(status_rows(spark, data_dir), ["status_csv", "status_api", "is_match"]).select(
        "status_csv", "status_api", "is_match", "count"
    )


def sic_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-code matches counted by the register's full industry label."""
    rows = sic_rows(spark, data_dir)
    return checks.group_counts(rows, ["sic_label"], rows["is_match"])


def sic_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-code disagreements counted by register label and cleaned live code."""
    rows = sic_rows(spark, data_dir)
    return checks.group_counts(rows, ["sic_label", "sic_api_clean"], ~rows["is_match"])


def top_status_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common matching status pairs."""
    return checks.top_groups(status_match_counts(spark, data_dir), ["status_csv", "status_api"])


def top_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common status disagreements."""
    return checks.top_groups(status_mismatch_counts(spark, data_dir), ["status_csv", "status_api"])


def top_sic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten industry labels with the most code matches."""
    return checks.top_groups(sic_match_counts(spark, data_dir), ["sic_label"])


def top_sic_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common industry-code disagreements."""
    return checks.top_groups(sic_mismatch_counts(spark, data_dir), ["sic_label", "sic_api_clean"])


def status_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose statuses disagree, as in the status discrepancy report."""
    return reconcile.status_discrepancy_report(status_rows(spark, data_dir))


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose trimmed names differ, with the latest name-change date."""
    rows = name_rows(spark, data_dir)
    return rows.where(~rows["is_match"]).select(*reconcile.NAME_REPORT_COLUMNS)


def first_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten name mismatches in company-number order."""
    return reconcile.first_name_mismatches(name_rows(spark, data_dir))


def company_discrepancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three verdicts per pair and how many failed."""
    return checks.discrepancy_flags(*_stored(spark, data_dir))


def discrepancy_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs counted by their combination of verdicts."""
    flags = company_discrepancy_flags(spark, data_dir)
    verdicts = ["status_match", "sic_match", "name_match"]
    return flags.groupBy(*verdicts).count().withColumnRenamed("count", "companies")


def name_mismatch_explained_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name mismatches split by whether the history records a change of name."""
    return checks.name_mismatch_explained_counts(*_stored(spark, data_dir))


def reconciliation_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four reports for the stored tables; return their data lines."""
    out_dir = _reports_dir(spark, "reconciliation_reports", out_dir)
    return reconcile.write_reconciliation_reports(*_stored(spark, data_dir), out_dir)


# --- register loads ---------------------------------------------------------------------


def conform_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned register columns per distinct raw line, without validating."""
    return conform.conform_register_rows(tables.register_rows(spark, data_dir))


def register_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that would make a full register load fail."""
    return conform.register_load_violations(tables.register_rows(spark, data_dir))


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column of the snapshot delivery is filled."""
    return conform.register_column_profile(tables.register_rows(spark, data_dir))


def register_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies added, removed or changed in the snapshot delivery against the stored register."""
    return conform.register_snapshot_changes(tables.register_rows(spark, data_dir), tables.register_companies(spark, data_dir))


def load_register_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the register table and load the whole delivery, or fail writing nothing."""
    store, _ = _run_store(spark, "load_register_snapshot")
    return load.load_register_snapshot(store, tables.register_rows(spark, data_dir))


def register_prefix_load(spark: SparkSession, data_dir: str, n: int | None = load.TRIAL_LINES) -> DataFrame:
    """Trial load of the first n delivery lines (400 unless given; 0 means all)."""
    store, _ = _run_store(spark, "register_prefix_load")
    return load.register_prefix_load(store, tables.register_rows(spark, data_dir), n)


def register_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register from published zip archives; every record counts, and a refused load changes nothing."""
    store, _ = _run_store(spark, "register_archive_load")
    return load.load_register_snapshot(store, archive_table_lines(tables.register_archives(spark, data_dir)))


def append_register_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the snapshot delivery against the stored register and append it when clean."""
    store, _ = _run_store(spark, "append_register_batch")
    return load.append_register_batch(store, tables.register_rows(spark, data_dir), base=tables.register_companies(spark, data_dir))


def register_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each company's record: the stored register, then the snapshot, then the archives."""
    store, _ = _run_store(spark, "register_version_history")
    later = [tables.register_rows(spark, data_dir), archive_table_lines(tables.register_archives(spark, data_dir))]
    return deliveries.register_version_history(store, tables.register_companies(spark, data_dir), later)


# --- fetch attempts and live refresh -------------------------------------------------------


def rejected_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed attempts that cannot become live rows, with the first failing check."""
    return fetches.rejected_fetches(tables.profile_fetches(spark, data_dir))


def rejected_fetch_history(spark: SparkSession, data_dir: str, run_id: str = "this-run") -> DataFrame:
    """Rejected attempts of all runs, this one's added, with each company's failures numbered."""
    store, _ = _run_store(spark, "rejected_fetch_history")
    return refresh.extend_rejection_history(store, tables.fetch_rejects(spark, data_dir), tables.profile_fetches(spark, data_dir), run_id)


def accepted_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live record each accepted attempt would store."""
    return fetches.accepted_live_records(tables.profile_fetches(spark, data_dir))


def latest_fetch_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning accepted attempt per company and its attempt counts."""
    return fetches.latest_fetch_per_company(tables.profile_fetches(spark, data_dir))


def fetch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and companies per outcome."""
    return fetches.fetch_outcome_counts(tables.profile_fetches(spark, data_dir))


def snapshot_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register company: attempts, accepted attempts, outcome and last rejection."""
    register = tables.register_companies(spark, data_dir)
    return fetches.snapshot_fetch_status(register, tables.profile_fetches(spark, data_dir))


def first_keys_to_enrich(spark: SparkSession, data_dir: str, n: int | None = refresh.TRIAL_KEYS) -> DataFrame:
    """The n smallest register keys a capped refresh covers (20 unless given)."""
    return refresh.first_keys_to_enrich(tables.register_companies(spark, data_dir), n)


def refresh_live_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset and rebuild the live table for every register key from landed responses."""
    store, _ = _run_store(spark, "refresh_live_profiles")
    keys = tables.register_companies(spark, data_dir)
    return refresh.refresh_live_profiles(store, keys, tables.profile_fetches(spark, data_dir))


def refresh_first_keys(spark: SparkSession, data_dir: str, n: int | None = refresh.TRIAL_KEYS) -> DataFrame:
    """Reset and rebuild the live table for the n smallest register keys only."""
    store, _ = _run_store(spark, "refresh_first_keys")
    register = tables.register_companies(spark, data_dir)
    return refresh.refresh_first_keys(store, register, tables.profile_fetches(spark, data_dir), n)


def live_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's accepted attempts in fetch order, with every change of status."""
    return fetches.live_status_timeline(tables.profile_fetches(spark, data_dir))


def reconciliation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the three checks at the end of each day on which live responses came in."""
    return trend.reconciliation_trend(*_stored(spark, data_dir), tables.profile_fetches(spark, data_dir))


def live_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies a merge of the landed responses would add or replace, with their status before and after."""
    return fetches.live_merge_preview(tables.live_companies(spark, data_dir), tables.profile_fetches(spark, data_dir))


def upsert_live_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed responses into the stored live table as a new version."""
    store, _ = _run_store(spark, "upsert_live_profiles")
    return refresh.upsert_live_profiles(store, tables.profile_fetches(spark, data_dir), base=tables.live_companies(spark, data_dir))


def enrich_register_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed responses, then bring the register's statuses up to date from the live table."""
    store, _ = _run_store(spark, "enrich_register_statuses")
    return refresh.enrich_register_statuses(store, *_stored(spark, data_dir), tables.profile_fetches(spark, data_dir))


def filing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name and address filing ever received, with when it was first and last seen."""
    store, _ = _run_store(spark, "filing_ledger")
    found = filings.filing_ledger(tables.live_companies(spark, data_dir), tables.profile_fetches(spark, data_dir))
    return store.read("filing_ledger", store.write("filing_ledger", found))


# --- end-to-end runs --------------------------------------------------------------------------


def _end_to_end(spark: SparkSession, data_dir: str, label: str, n_lines: int | None, out_dir: str | None) -> DataFrame:
    store, new_dir = _run_store(spark, label)
    rows = tables.register_rows(spark, data_dir)
    if not n_lines:
        register = load.load_register_snapshot(store, rows)
    else:
        register = load.register_prefix_load(store, rows, n_lines)
    # A trial load holds at most n_lines companies: a proven bound for the refresh's key list.
    live = refresh.refresh_live_profiles(store, register, tables.profile_fetches(spark, data_dir), max_keys=n_lines or None)
    return reconcile.run_all_checks(register, live, out_dir or new_dir)


def reconcile_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the whole snapshot, rebuild the live table for its keys, run all checks; return totals."""
    return _end_to_end(spark, data_dir, "reconcile_all", None, out_dir)


def trial_reconcile(spark: SparkSession, data_dir: str, n: int | None = load.TRIAL_LINES, out_dir: str | None = None) -> DataFrame:
    """The trial run: first n snapshot lines (400 unless given; 0 means all), their live records, all checks; return totals."""
    return _end_to_end(spark, data_dir, "trial_reconcile", n, out_dir)


def reconcile_next_delivery(
    spark: SparkSession, data_dir: str, texts: dict[str, str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the whole cycle on the published archives; return new, resolved and open discrepancies since the stored state."""
    store, new_dir = _run_store(spark, "reconcile_next_delivery")
    texts = {check: compare.comparison_sql(f"{check}_comparison") for check in checks.CHECKS} | (texts or {})
    lines = archive_table_lines(tables.register_archives(spark, data_dir))
    return deliveries.reconcile_next_delivery(store, *_stored(spark, data_dir), lines, tables.profile_fetches(spark, data_dir), texts, out_dir or new_dir)
