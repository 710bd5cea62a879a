"""Physical plans stay JVM-side and push work into the scans; prefixes and SQL comparisons agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from concord.operators import checks, fetches, prefix
from concord.plans import compare, refresh
from concord.plans import queries as q
from concord.sinks.store import TableStore
from concord.sources import tables

PYTHON_OR_PAIRS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "reconciliation_totals",
        "company_discrepancy_flags",
        "name_mismatches",
        "top_status_mismatches",
        "name_change_filings",
        "unpaired_companies",
        "snapshot_fetch_status",
        "latest_fetch_per_company",
        "conform_register_rows",
        "register_load_violations",
        "accepted_live_records",
    ],
)
def test_no_python_rows_or_cartesian_products(spark, sf001, name):
    text = plan(getattr(q, name)(spark, sf001))
    assert not [p for p in PYTHON_OR_PAIRS if p in text], text


def test_status_check_reads_two_columns_per_side(spark, sf001):
    text = plan(q.status_rows(spark, sf001))
    assert "ReadSchema: struct<company_number:string,company_status:string>" in text
    assert "parse" not in text.lower()


def test_accepted_filter_reaches_the_scan(spark, sf001):
    text = plan(fetches.accepted_records(tables.profile_fetches(spark, sf001)))
    assert "EqualTo(profile_status,200)" in text


def test_winners_are_picked_without_documents(spark, sf001):
    fetched, live = tables.profile_fetches(spark, sf001), tables.live_companies(spark, sf001)
    for found in (fetches.latest_attempts(fetches.attempt_outcomes(fetched)), fetches.live_merge_preview(live, fetched)):
        text = plan(found)
        shuffled = [line for line in text.splitlines() if "partial_max" in line]
        assert shuffled and not [line for line in shuffled if "profile" in line or "history" in line], text


def test_ranked_prefix_equals_top_n(spark):
    df = spark.range(0, 200).select(((F.col("id") * 37) % 200).alias("k"), F.col("id"))
    small = {r["k"] for r in prefix.first_rows(df, ["k"], 25).collect()}
    ranked = {r["k"] for r in prefix.first_rows(df, ["k"], 25, top_n_limit=10).collect()}
    assert small == ranked == set(range(25))
    assert prefix.first_rows(df, ["k"], 0).count() == 200


def test_sql_comparisons_match_checks(spark, sf001):
    register, live = tables.register_companies(spark, sf001), tables.live_companies(spark, sf001)
    status = compare.sql_comparison(register, live, compare.comparison_sql("status_comparison"))
    assert status.columns == ["company_number", "status_csv", "status_api"]
    assert status.count() == checks.status_rows(register, live).count()
    sic = compare.sql_comparison(register, live, compare.comparison_sql("sic_comparison"))
    expected = checks.sic_rows(register, live).select("company_number", "sic_csv", "sic_api")
    assert sic.exceptAll(expected).count() == 0 and expected.exceptAll(sic).count() == 0
    name = compare.sql_comparison(register, live, compare.comparison_sql("name_comparison"))
    expected = checks.name_rows(register, live).select("company_number", "last_name_change_date", "new_name_from_api")
    got = name.select("company_number", "last_name_change_date", "new_name_from_api")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        compare.comparison_sql("nope")


def test_capped_refresh_filters_attempts_before_parsing(spark, sf001, scratch):
    register = tables.register_companies(spark, sf001)
    fetched = tables.profile_fetches(spark, sf001)
    keys = refresh.first_keys_to_enrich(register, 20)
    small = refresh.refresh_live_profiles(TableStore(spark, f"{scratch}/a"), keys, fetched, max_keys=20)
    full = refresh.refresh_live_profiles(TableStore(spark, f"{scratch}/b"), keys, fetched)
    assert sorted(r["company_number"] for r in small.collect()) == sorted(r["company_number"] for r in full.collect())
    filtered = fetched.join(F.broadcast(keys), "company_number", "left_semi")
    assert "BroadcastHashJoin" in plan(fetches.classify(filtered))


def test_prefix_cutoff_skips_copies(spark):
    # Line 2 is landed 50 times: the first three distinct lines still end at line 4.
    rows = [("a.csv", 2)] * 50 + [("a.csv", ln) for ln in range(3, 40)] + [("b.csv", 1)]
    df = spark.createDataFrame(rows, "source_file string, line_no long")
    assert prefix.prefix_cutoff(df, ["source_file", "line_no"], 3, top_n_limit=8) == ("a.csv", 4)
    assert prefix.prefix_cutoff(df, ["source_file", "line_no"], 39) == ("b.csv", 1)
    assert prefix.prefix_cutoff(df, ["source_file", "line_no"], 40) is None
    kept = df.where(prefix.up_to(["source_file", "line_no"], ("a.csv", 4))).distinct().count()
    assert kept == 3


def test_caller_sql_may_hold_braces(spark):
    register = spark.createDataFrame([("00000001",), ("SC000002",)], "company_number string")
    text = "SELECT company_number FROM {register_companies} WHERE company_number RLIKE '^[0-9]{8}$'"
    assert [r[0] for r in compare.sql_comparison(register, register, text).collect()] == ["00000001"]
