"""Successive deliveries: versions of records, changed discrepancies, renamed companies, ledgers and statuses."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from concord.functions.text import UNICODE_WHITESPACE
from concord.operators import checks
from concord.operators.filings import filing_ledger
from concord.operators.similar_names import compared_names, parts, similar_register_names, with_parts
from concord.operators.versions import add_delivery
from concord.plans import load, queries, refresh
from concord.plans.deliveries import register_version_history
from concord.schemas import FETCH_SCHEMA, RAW_REGISTER_SCHEMA, REGISTER_COLUMNS, REGISTER_SCHEMA
from concord.sinks.reports import ADDRESS_MISMATCHES, read_report
from concord.sinks.store import TableStore
from concord.sources import tables


def register_of(spark, rows):
    """A register of invented companies, given (number, name, status, date)."""
    full = [(number, name, "Private", status, "Wales", date, None, 0, 0, 0, 0) for number, name, status, date in rows]
    return spark.createDataFrame(full, REGISTER_SCHEMA)


def versions_of(history):
    return sorted((r["company_number"], r["first_delivery"], r["last_delivery"], r["company_name"]) for r in history.collect())


def test_versions_by_hand(spark):
    day = dt.date(2020, 1, 2)
    deliveries = [
        [("A", "A LTD", "Active", None), ("B", "B LTD", "Active", day), ("C", "C LTD", "Active", day)],
        [("A", "A LTD", "Active", None), ("B", "b LTD", "Active", day)],
        [("A", "A LTD", "Active", day), ("B", "B LTD", "Active", day), ("C", "C LTD", "Active", day)],
    ]
    history = None
    for number, rows in enumerate(deliveries, start=1):
        history = add_delivery(history, register_of(spark, rows), number)
    expected = [
        ("A", 1, 2, "A LTD"), ("A", 3, 3, "A LTD"),
        ("B", 1, 1, "B LTD"), ("B", 2, 2, "b LTD"), ("B", 3, 3, "B LTD"),
        ("C", 1, 1, "C LTD"), ("C", 3, 3, "C LTD"),
    ]
    assert versions_of(history) == expected
    assert versions_of(add_delivery(history, register_of(spark, deliveries[-1]), 3)) == expected


def test_versions_cover_each_delivery(spark, sf001):
    history = queries.register_version_history(spark, sf001)
    given = {1: tables.register_companies(spark, sf001), 2: queries.load_register_snapshot(spark, sf001), 3: queries.register_archive_load(spark, sf001)}
    for number, register in given.items():
        covered = history.where(f"{number} between first_delivery and last_delivery").select(*REGISTER_COLUMNS)
        assert sorted(map(str, covered.collect())) == sorted(map(str, register.select(*REGISTER_COLUMNS).collect()))


def test_refused_delivery_leaves_the_history(spark, scratch):
    store = TableStore(spark, scratch)
    stored = register_of(spark, [("A", "A LTD", "Active", None)])
    register_version_history(store, stored, [])
    line = {"source_file": "x.csv", "line_no": 1, "company_number": "A", "num_mort_charges": "many"}
    bad = spark.createDataFrame([tuple(line.get(f.name) for f in RAW_REGISTER_SCHEMA)], RAW_REGISTER_SCHEMA)
    with pytest.raises(load.RegisterLoadError):
        register_version_history(store, stored, [bad])
    assert store.versions("register_versions") == [1]


def test_changed_discrepancies_add_up(spark, sf001, scratch):
    found = queries.reconcile_next_delivery(spark, sf001, out_dir=scratch).collect()
    before = {r["check"]: r["mismatches"] for r in queries.reconciliation_totals(spark, sf001).collect()}
    for check in checks.CHECKS:
        changes = [r["change"] for r in found if r["check"] == check]
        assert sum(c != "new" for c in changes) == before[check]
    after = read_report(spark, scratch, "status_discrepancy_report.csv").count()
    assert after == sum(r["check"] == "status" and r["change"] in ("open", "new") for r in found)
    assert {r["change"] for r in found} == {"new", "open", "resolved", "unpaired"}


def test_similar_names_match_a_full_comparison(spark):
    rng = random.Random(7)
    words = ["Ash", "Belmore", "Münz", "Carwick", "Dell", "Trading", "Group", "Systems", "Properties"]
    name = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(1, 4))) + rng.choice([" LTD", " LIMITED", "", " ltd "])
    register = [(f"{n:04d}", name()) for n in range(300)] + [("0900", "AB"), ("0901", ""), ("0902", "😀😀😀")]
    live = [(f"L{n:03d}", name()) for n in range(80)] + [("L900", None), ("L901", "ab"), ("L902", "zzzzqqq"), ("L903", "x😀😀😀"), ("0001", "Ash")]
    bodies = [(k, None, json.dumps({"company_name": v}), None) for k, v in live]
    got = similar_register_names(
        register_of(spark, [(k, v, "Active", None) for k, v in register]),
        spark.createDataFrame(bodies, "company_number string, company_status string, profile_data string, filing_history string"),
    )

    def parts(text):
        text = re.sub(f"[{UNICODE_WHITESPACE}]+", " ", (text or "").lower()).strip()
        return {text[i : i + 3] for i in range(len(text) - 2)}

    expected = []
    for key, text in live[:-1]:
        mine = parts(text)
        scored = [(len(mine & parts(n)) / len(mine | parts(n)), k, n) for k, n in register if mine & parts(n)]
        top = max((s for s, _, _ in scored), default=0)
        best = sorted((k, n) for s, k, n in scored if s == top) if top >= 0.5 else []
        expected.append((key, text, *(best[0] if best else (None, None)), top if best else None, len(best)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(e[5] > 1 for e in expected)


def test_few_dissimilar_names_are_compared(spark):
    # Invented names of five syllables: most pairs share some part, few are similar.
    rng = random.Random(3)
    name = lambda: "".join(rng.choice(["nox", "ulm", "fen", "tor", "gar", "bel", "sel", "pim"]) for _ in range(5)) + " limited"
    known = spark.createDataFrame([(name(), f"{n:04d}", 1) for n in range(1000)], "text string, company string, companies long").dropDuplicates(["text"])
    counts = known.select(F.explode(parts("text")).alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    wanted = spark.createDataFrame([(name(),) for _ in range(50)], "text string").distinct()
    compared = {least: compared_names(with_parts(wanted, counts), with_parts(known, counts), least).select("live_text", "company") for least in (80, 50)}
    assert all(pairs.count() == pairs.distinct().count() for pairs in compared.values())
    assert 0 < compared[80].count() < compared[50].count() / 3 < 50 * 1000 / 9


def test_ledger_keeps_replaced_filings(spark):
    # Invented filings: T1 is stored and comes twice, changed; one without an id is the same in any key order.
    stored = '{"items":[{"transaction_id":"T1","category":"address","v":0},{"category":"address","a":1,"b":2},{"transaction_id":"T0","category":"other"}]}'
    live = spark.createDataFrame([("A", None, None, stored), ("B", None, None, "not json")], "company_number string, company_status string, profile_data string, filing_history string")
    at = lambda day: dt.datetime(2026, 5, day)
    attempt = lambda n, day, items: (n, "A", at(day), at(9), 200, "{}", 200, json.dumps({"items": items}))
    fetched = [
        attempt(2, 2, [{"transaction_id": "T1", "category": "address", "v": 2}, {"transaction_id": "T1", "category": "address", "v": 3}]),
        attempt(1, 1, [{"transaction_id": "T1", "category": "address", "v": 1}, {"b": 2, "category": "address", "a": 1}]),
        attempt(3, 3, [{"transaction_id": "T2", "category": "change-of-name"}, {"transaction_id": "T3", "category": "Address"}]),
    ]
    found = filing_ledger(live, spark.createDataFrame(fetched + fetched[:1], FETCH_SCHEMA)).collect()
    assert {(r["transaction_id"], json.loads(r["filing"].toJson()).get("v"), r["first_seen"], r["last_seen"]) for r in found} == {
        ("T1", 2, at(1), at(2)), (None, None, at(1), at(1)), ("T2", None, at(3), at(3)),
    }
    assert len(found) == 3


def test_enriched_statuses_settle(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    live, fetched = tables.live_companies(spark, sf001), tables.profile_fetches(spark, sf001)
    first = refresh.enrich_register_statuses(store, tables.register_companies(spark, sf001), live, fetched)
    assert first.where("status_updated").count() > 0
    again = refresh.enrich_register_statuses(store, store.read("register_companies"), live, fetched)
    assert again.where("status_updated").count() == 0 and again.count() == first.count()


def test_address_report_holds_the_mismatches(spark, sf001, scratch):
    rows = queries.reconcile_address(spark, sf001, out_dir=scratch)
    assert read_report(spark, scratch, ADDRESS_MISMATCHES).count() == rows.where("not is_match").count() > 0
