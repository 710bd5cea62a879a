"""Ordered histories that span several tasks, and the daily totals they lead to."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from concord.operators.ordered import numbered_changes
from concord.operators.trend import reconciliation_trend
from concord.plans import queries
from concord.operators import checks
from concord.schemas import FETCH_SCHEMA
from concord.sources import tables


@pytest.mark.parametrize("values", ["ab", "a", [None, "a"], [None]])
def test_numbered_changes_of_a_busy_key(spark, values):
    rng = random.Random(len(values))
    rows = [("busy" if rng.random() < 0.8 else f"k{rng.randrange(40)}", i, rng.choice(values)) for i in range(3000)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered_changes(spark.createDataFrame(rows, "k string, at int, v string"), "k", ["at"], "v")
        got = {(r["k"], r["at"]): (r["previous"], r["changed"], r["change_no"]) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected, last, count = {}, {}, Counter()
    for key, at, value in sorted(rows, key=lambda r: r[1]):
        changed = key in last and last[key] != value
        count[key] += changed
        expected[key, at] = (last.get(key), changed, count[key])
        last[key] = value
    assert got == expected


def test_trend_by_hand(spark):
    # Invented companies: A is stored and turns dissolved, B is new on the second day, C isn't in the register.
    register = spark.createDataFrame([("A", "A LTD", "Active", "1 - x"), ("B", "B LTD", "Active", "")], "company_number string, company_name string, company_status string, sic_code string")
    body = lambda name, status: json.dumps({"company_name": name, "company_status": status, "sic_codes": ["1"]})
    live = spark.createDataFrame([("A", "active", body("A LTD", "active"), "{}")], "company_number string, company_status string, profile_data string, filing_history string")

    def attempt(fetch_id, key, day, hour, name, status, http=200):
        at = dt.datetime(2026, 11, day, hour)
        return (fetch_id, key, at, at, http, body(name, status), 200, "{}")

    fetched = [
        attempt(1, "C", 1, 0, "C LTD", "active"),
        attempt(2, "B", 2, 23, "B LTD", "active"), attempt(2, "B", 2, 23, "B LTD", "active"), attempt(3, "B", 2, 5, "OLD LTD", "open"),
        attempt(4, "A", 3, 1, "A LTD", "dissolved"), attempt(5, "A", 4, 1, "A LTD", "x", http=500),
    ]
    found = reconciliation_trend(register, live, spark.createDataFrame(fetched, FETCH_SCHEMA)).collect()
    assert {(r["day"].day, r["check"]): (r["total"], r["matches"], r["mismatches"], r["match_pct"]) for r in found} == {
        (1, "status"): (1, 1, 0, "100.0"), (1, "sic"): (1, 1, 0, "100.0"), (1, "name"): (1, 1, 0, "100.0"),
        (2, "status"): (2, 2, 0, "100.0"), (2, "sic"): (2, 1, 1, "50.0"), (2, "name"): (2, 2, 0, "100.0"),
        (3, "status"): (2, 1, 1, "50.0"), (3, "sic"): (2, 1, 1, "50.0"), (3, "name"): (2, 2, 0, "100.0"),
    }


def test_trend_ends_at_the_merged_tables_totals(spark, sf001):
    found = queries.reconciliation_trend(spark, sf001).orderBy("day").collect()
    for check in checks.CHECKS:
        totals = [r["total"] for r in found if r["check"] == check]
        assert totals == sorted(totals) and len(totals) > 20
    merged = checks.all_totals(checks.discrepancy_flags(tables.register_companies(spark, sf001), queries.upsert_live_profiles(spark, sf001)))
    columns = ["check", "total", "matches", "mismatches", "match_pct"]
    assert sorted(tuple(r[c] for c in columns) for r in found[-3:]) == sorted(map(tuple, merged.select(columns).collect()))
