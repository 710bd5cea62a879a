"""The three checks on hand-made pairs, their summaries, totals and the report files."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from concord.functions.format import share_pct
from concord.operators import checks, filings, pairing
from concord.plans import compare, reconcile
from concord.sinks import reports as rp

# Companies below are invented for the test.
CASES = [
    ("00000001", ("ALPHA LTD", "Active", "62012 - Software"),
     {"company_name": "ALPHA LTD", "company_status": "active", "sic_codes": ["62012"]}, []),
    ("00000002", ("BETA LTD", "Active", "62012 - Software"),
     {"company_name": "BETA TWO LTD", "company_status": "dissolved", "sic_codes": ["70100", "62012"]},
     [{"category": "change-of-name", "date": "2020-01-05"}, {"category": "address", "date": "2026-03-09"},
      {"category": "change-of-name", "date": "2026-03-04", "description_values": {"description": "renamed"}}]),
    ("SC000003", ("GAMMA LTD", "Active - Proposal to Strike off", "None Supplied"),
     {"company_name": "Gamma Ltd", "company_status": "active", "sic_codes": []}, [{"category": "address", "date": "2024-01-01"}]),
    ("00000004", ("DELTA LTD", "Active", ""), {}, []),
    ("00000005", ("ECHO LTD", "Liquidation", "01110 - Cereals"),
     {"company_name": "\tECHO LTD\u00a0", "company_status": "liquidation", "sic_codes": ["1110"]},
     [{"category": "change-of-name"}, {"category": "change-of-name", "date": "2019-07-01"}]),
    ("00000006", ('FOX; "F" LTD', "Active", "None Supplied"),
     {"company_name": "FOX LTD", "company_status": "active ", "sic_codes": [None]},
     [{"category": "change-of-name", "date": "2025-05-05", "description_values": {"description": "first"}},
      {"category": "change-of-name", "date": "2025-05-05", "description_values": {"description": "second"}}]),
    ("00000007", ("GOLF LTD", "Active", "62012 - Software"), None, None),
    ("00000008", None, {"company_name": "HOTEL LTD", "company_status": "active"}, []),
]

EXPECTED = {  # status, sic, name, last_name_change_date, new_name_from_api
    "00000001": (True, True, True, None, None),
    "00000002": (False, False, False, "2026-03-04", "renamed"),
    "SC000003": (False, True, False, None, None),
    "00000004": (False, True, False, None, None),
    "00000005": (True, False, True, "2019-07-01", None),
    "00000006": (False, True, False, "2025-05-05", "first"),
}


@pytest.fixture(scope="module")
def tables(spark):
    reg_rows, live_rows = [], []
    for key, csv, profile, items in CASES:
        if csv is not None:
            reg_rows.append((key, csv[0], csv[1], csv[2]))
        if profile is not None:
            live_rows.append((key, profile.get("company_status"), json.dumps(profile), json.dumps({"items": items})))
    register = spark.createDataFrame(reg_rows, "company_number string, company_name string, company_status string, sic_code string")
    live = spark.createDataFrame(
        live_rows, "company_number string, company_status string, profile_data string, filing_history string"
    )
    return register, live


def test_verdicts_and_latest_change(tables):
    register, live = tables
    status = {r["company_number"]: r["is_match"] for r in checks.status_rows(register, live).collect()}
    sic = {r["company_number"]: r["is_match"] for r in checks.sic_rows(register, live).collect()}
    names = {r["company_number"]: r for r in checks.name_rows(register, live).collect()}
    got = {k: (status[k], sic[k], names[k]["is_match"], names[k]["last_name_change_date"], names[k]["new_name_from_api"])
           for k in status}
    assert got == EXPECTED
    assert names["00000004"]["name_api"] == "None"
    assert json.loads(names["00000006"]["full_change_event"].toJson())["description_values"]["description"] == "first"


def test_sic_cleaning(tables):
    register, live = tables
    rows = {r["company_number"]: r for r in checks.sic_rows(register, live).collect()}
    assert (rows["00000005"]["sic_csv_clean"], rows["00000005"]["sic_api_clean"]) == ("01110", "1110")
    assert rows["00000004"]["sic_label"] == ""
    assert (rows["00000006"]["sic_api"], rows["00000006"]["sic_api_clean"]) == (None, "MISSING")
    assert rows["00000002"]["sic_api"] == "70100"


def test_flags_totals_and_laws(tables):
    register, live = tables
    flags = checks.discrepancy_flags(register, live)
    assert {r["company_number"]: r["failed_checks"] for r in flags.collect()}["00000002"] == 3
    totals = {r["check"]: (r["total"], r["matches"], r["mismatches"], r["match_pct"], r["mismatch_pct"])
              for r in checks.all_totals(flags).collect()}
    assert totals == {
        "status": (6, 2, 4, "33.3", "66.7"),
        "sic": (6, 4, 2, "66.7", "33.3"),
        "name": (6, 2, 4, "33.3", "66.7"),
    }
    unpaired = {r["company_number"]: r["side"] for r in pairing.unpaired_companies(register, live).collect()}
    assert unpaired == {"00000007": "register_only", "00000008": "live_only"}


def test_no_pairs_gives_no_totals(tables):
    register, live = tables
    assert checks.all_totals(checks.discrepancy_flags(register.limit(0), live)).count() == 0


def test_percent_text(spark):
    row = spark.range(1).select(
        share_pct(F.lit(1), F.lit(16)), share_pct(F.lit(2), F.lit(3)), share_pct(F.lit(5), F.lit(5)), share_pct(F.lit(1), F.lit(8))
    ).first()
    assert tuple(row) == ("6.2", "66.7", "100.0", "12.5")


def test_top_groups_break_ties_by_value(spark):
    counts = spark.createDataFrame(
        [("b", 2), ("a", 2), (None, 2), ("c", 5)] + [(f"z{i:02d}", 1) for i in range(12)], "g string, count bigint"
    )
    top = checks.top_groups(counts, ["g"]).collect()
    assert [(r["rank"], r["g"]) for r in top[:4]] == [(1, "c"), (2, "a"), (3, "b"), (4, None)]
    assert len(top) == 10


def test_name_change_filings(tables):
    register, live = tables
    rows = sorted(
        (r["company_number"], r["item_position"], r["change_date"], r["new_name"])
        for r in filings.name_change_filings(register, live).collect()
    )
    assert ("SC000003", None, None, None) in rows
    assert [r for r in rows if r[0] == "00000006"] == [("00000006", 0, "2025-05-05", "first"), ("00000006", 1, "2025-05-05", "second")]
    latest = {r["company_number"]: r["change_position"] for r in filings.latest_name_change(live).collect()}
    assert (latest["00000002"], latest["00000005"], latest["00000006"], latest["00000001"]) == (2, 1, 0, None)


def test_reports_written_quoted_and_ordered(spark, tables, scratch):
    register, live = tables
    lines = reconcile.write_reconciliation_reports(register, live, scratch)
    by_report = {}
    for r in lines.collect():
        by_report.setdefault(r["report"], set()).add(r["line"])
    assert '00000006;"FOX; ""F"" LTD";FOX LTD;2025-05-05' in by_report[rp.NAME_MISMATCHES_SUMMARY]
    assert "00000004;Active;" in by_report[rp.STATUS_DISCREPANCY_REPORT]
    assert ";2" in by_report[rp.SIC_MATCHES_SUMMARY] or "None Supplied;2" in by_report[rp.SIC_MATCHES_SUMMARY]
    # The files hold a header and the same data lines, the name report in key order.
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/{rp.NAME_MISMATCHES_SUMMARY}/run-000001/part-*")))
    data = [ln for ln in text.splitlines() if ln != "company_number;name_csv;name_api;last_name_change_date"]
    assert data == sorted(data) and set(data) == by_report[rp.NAME_MISMATCHES_SUMMARY]


def test_empty_report_is_header_only(spark, tables, scratch):
    register, live = tables
    empty = checks.status_rows(register, live).where("false").select("company_number", "status_csv", "status_api")
    path = rp.write_report(empty, scratch, "empty.csv")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*"))
    assert text.strip() == "company_number;status_csv;status_api"
    assert rp.write_report(empty, scratch, "skipped.csv", skip_empty=True) is None


def test_check_runs_report_totals(tables, scratch):
    register, live = tables
    run = reconcile.run_status_check(register, live, scratch)
    assert run.totals["total"] == 6 and run.totals["match_pct"] == "33.3"
    assert [r["rank"] for r in run.top_mismatches] == list(range(1, len(run.top_mismatches) + 1))
    totals = reconcile.run_all_checks(register, live, f"{scratch}/all")
    assert sorted(r["check"] for r in totals.collect()) == ["name", "sic", "status"]


def test_report_parts_join_to_one_file(spark, scratch):
    rows = spark.createDataFrame([("#1 LTD", "a;b"), ("B", None), ("C", " c ")], "name string, value string")
    path = rp.write_report(rows.repartition(3), scratch, "parts.csv")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    header, *lines = text.splitlines()
    assert header == "name;value" and sorted(lines) == ["#1 LTD;\"a;b\"", "B;", "C; c "]


def test_second_run_replaces_the_report(spark, scratch):
    old = spark.createDataFrame([(str(i), "old") for i in range(40)], "name string, value string").repartition(6)
    odd = [(' "A"; LTD ', "two\nlines"), ("#", None), ("é", " padded ")]
    rp.write_report(old, scratch, "twice.csv")
    assert rp.read_report(spark, scratch, "twice.csv").count() == 40  # no part's first row is taken for a header
    rp.write_report(spark.createDataFrame(odd, old.schema).repartition(3), scratch, "twice.csv")
    assert sorted(map(tuple, rp.read_report(spark, scratch, "twice.csv").collect())) == sorted(odd)


def test_no_summary_of_mismatches_without_any(tables, scratch):
    register, live = tables
    run = reconcile.run_sic_check(register.where("company_number = '00000001'"), live, scratch)
    assert run.totals["mismatches"] == 0 and run.reports[rp.SIC_MISMATCHES_SUMMARY] is None
    assert [p.rpartition("/")[2] for p in glob.glob(f"{scratch}/*")] == [rp.SIC_MATCHES_SUMMARY]


def test_checks_from_sql_cover_every_register_company(tables, scratch):
    register, live = tables
    texts = {c: compare.comparison_sql(f"{c}_comparison", every_company=True) for c in checks.CHECKS}
    texts["status"] += " WHERE r.company_number RLIKE '^.{8}$'"
    rows = reconcile.run_checks_from_sql(register, live, texts, scratch).collect()
    got = {(r["check"], r["company_number"]): r["is_match"] for r in rows}
    expected = {(c, key): verdicts[i] for key, verdicts in EXPECTED.items() for i, c in enumerate(checks.CHECKS)}
    assert got == expected | {(c, "00000007"): False for c in checks.CHECKS} and len(rows) == 21
    assert ("name", "00000007", "GOLF LTD", "None", False) in [tuple(r) for r in rows]
    assert len(glob.glob(f"{scratch}/*.csv")) == 4


def test_grouped_counts(tables):
    register, live = tables
    status, sic = checks.status_rows(register, live), checks.sic_rows(register, live)

    def counted(rows, groups, matching):
        return sorted(map(tuple, checks.group_counts(rows, groups, rows["is_match"] == matching).collect()), key=str)

    assert counted(status, ["status_csv", "status_api"], True) == [("Active", "active", 1), ("Liquidation", "liquidation", 1)]
    assert counted(status, ["status_csv", "status_api"], False) == [
        ("Active - Proposal to Strike off", "active", 1), ("Active", "active ", 1), ("Active", "dissolved", 1), ("Active", None, 1)
    ]
    assert counted(sic, ["sic_label"], True) == [("", 1), ("62012 - Software", 1), ("None Supplied", 2)]
    assert counted(sic, ["sic_label", "sic_api_clean"], False) == [("01110 - Cereals", "1110", 1), ("62012 - Software", "70100", 1)]
    first = reconcile.first_name_mismatches(checks.name_rows(register, live)).collect()
    assert [(r["rank"], r["company_number"]) for r in first] == [(1, "00000002"), (2, "00000004"), (3, "00000006"), (4, "SC000003")]
