"""Landed fetch attempts: acceptance, rejection reasons, stored records, winners and merges."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from concord.functions.json import parse_json
from concord.operators import fetches as fx
from concord.plans import load, refresh
from concord.schemas import FETCH_SCHEMA
from concord.sinks.store import TableStore

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)

# Profiles and histories below are invented for the test.
PROFILE = json.dumps({"company_name": "ALPHA LTD", "company_status": "active", "sic_codes": ["62012"], "other": {"x": 1}})
ITEMS = [
    {"category": "address", "date": "2024-01-01"},
    {"category": "accounts", "date": "2024-02-01"},
    {"category": "change-of-name", "date": "2024-03-01", "description_values": {"description": "renamed"}},
]
HISTORY = json.dumps({"items": ITEMS, "total_count": 3, "start_index": 0})


def attempt(fetch_id, key="00000001", minutes=0, status=200, profile=PROFILE, history=HISTORY, landed_minutes=None):
    landed = T0 + dt.timedelta(minutes=minutes if landed_minutes is None else landed_minutes)
    return (fetch_id, key, T0 + dt.timedelta(minutes=minutes), landed, status, profile, 200, history)


def frame(spark, rows):
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def winning_records(fetched):
    return fx.records_of(fetched, fx.latest_attempts(fx.attempt_outcomes(fetched)))


def reasons(spark, rows):
    got = {r["fetch_id"]: r["reason"] for r in fx.rejected_fetches(frame(spark, rows)).collect()}
    return [got.get(r[0]) for r in rows]


def test_rejection_reasons(spark):
    rows = [
        attempt(1),
        attempt(2, status=None),
        attempt(3, status=404),
        attempt(4, status=429),
        attempt(5, profile='{"company_name": "ALPHA'),  # truncated body
        attempt(6, profile='{"company_status": "a", "company_status": "b"}'),  # repeated key
        attempt(7, profile=None),
        attempt(8, profile="[]"),
        attempt(9, profile="null"),
        attempt(10, profile=json.dumps({"company_status": "x" * 51})),
        attempt(11, profile=json.dumps({"company_status": "x" * 50})),
        attempt(12, history=None),
        attempt(13, history="<html>busy</html>"),
        attempt(14, history='{"items": null}'),
        attempt(15, history='{"items": "none"}'),
        attempt(16, history='{"items": [1]}'),
        attempt(17, history='{"items": [{"category": "address"}, null]}'),
        attempt(18, history="{}"),
        attempt(19, history="null"),
        attempt(20, history='{"error": "x"}'),
        attempt(21, history="[1, 2]"),
        attempt(22, profile="{}", history='{"items": []}'),
    ]
    assert reasons(spark, rows) == [
        None,
        "transport_failure",
        "profile_http_status",
        "profile_http_status",
        "profile_not_json",
        "profile_not_json",
        "profile_not_json",
        "profile_not_object",
        "profile_not_object",
        "status_too_long",
        None,
        "history_missing",
        "history_not_json",
        "items_not_array",
        "items_not_array",
        "item_not_object",
        "item_not_object",
        None,
        None,
        None,
        None,
        None,
    ]


def _json(v):
    return json.loads(v.toJson()) if v is not None else None


def test_stored_record(spark):
    rows = [
        attempt(1),
        attempt(2, key="00000002", history=json.dumps({"items": [{"date": "2020-01-01"}, {"category": "Address"}]})),
        attempt(3, key="00000003", history='{"error": "x"}'),
        attempt(4, key="00000004", profile="{}", history='{"items": []}'),
    ]
    got = {r["company_number"]: r for r in fx.accepted_live_records(frame(spark, rows)).collect()}
    assert _json(got["00000001"]["filing_history"]) == {"items": [ITEMS[0], ITEMS[2]]}
    assert _json(got["00000001"]["profile_data"]) == json.loads(PROFILE)
    assert got["00000001"]["company_status"] == "active"
    assert _json(got["00000002"]["filing_history"]) == {"items": []}
    assert _json(got["00000003"]["filing_history"]) == {"items": []}
    assert got["00000004"]["company_status"] is None


def test_latest_accepted_attempt_wins(spark):
    newer = json.dumps({"company_name": "ALPHA LTD", "company_status": "dissolved"})
    rows = [
        attempt(1, minutes=0),
        attempt(2, minutes=10, profile=newer),
        attempt(2, minutes=10, profile=newer),  # the same attempt landed twice
        attempt(3, minutes=20, status=429),  # a later failure leaves the success in place
        attempt(5, key="00000002", minutes=5),
        attempt(4, key="00000002", minutes=5, profile=newer),  # same time: the greater fetch_id wins
    ]
    df = frame(spark, rows)
    latest = {r["company_number"]: r.asDict() for r in fx.latest_fetch_per_company(df).collect()}
    assert (latest["00000001"]["fetch_id"], latest["00000001"]["accepted_attempts"], latest["00000001"]["attempts"]) == (2, 2, 3)
    assert latest["00000002"]["fetch_id"] == 5
    winners = {r["company_number"]: r["company_status"] for r in winning_records(df).collect()}
    assert winners == {"00000001": "dissolved", "00000002": "active"}


def test_outcome_counts_and_snapshot_status(spark):
    rows = [attempt(1), attempt(1), attempt(2, status=429), attempt(3, key="00000002", status=404), attempt(4, key="00000009")]
    df = frame(spark, rows)
    counts = {r["outcome"]: (r["attempts"], r["companies"]) for r in fx.fetch_outcome_counts(df).collect()}
    assert counts == {"accepted": (2, 2), "profile_http_status": (2, 2)}
    register = spark.createDataFrame([("00000001",), ("00000002",), ("00000003",)], "company_number string")
    status = {r["company_number"]: (r["attempts"], r["accepted_attempts"], r["outcome"], r["last_reason"])
              for r in fx.snapshot_fetch_status(register, df).collect()}
    assert status == {
        "00000001": (2, 1, "accepted", None),
        "00000002": (1, 0, "rejected", "profile_http_status"),
        "00000003": (0, 0, "not_fetched", None),
    }


def test_refresh_and_upsert(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [attempt(1), attempt(2, key="00000002"), attempt(3, key="00000003", status=404), attempt(4, key="OUTSIDE")]
    register = spark.createDataFrame([("00000001",), ("00000002",), ("00000003",)], "company_number string")
    live = refresh.refresh_live_profiles(store, register, frame(spark, rows))
    assert sorted(r["company_number"] for r in live.collect()) == ["00000001", "00000002"]
    assert [r["reason"] for r in store.read("rejected_fetches").collect()] == ["profile_http_status"]

    capped = refresh.refresh_live_profiles(store, refresh.first_keys_to_enrich(register, 1), frame(spark, rows))
    assert [r["company_number"] for r in capped.collect()] == ["00000001"]

    # Merge: a new accepted attempt replaces its row, a failed one changes nothing, others stay.
    newer = json.dumps({"company_name": "ALPHA LTD", "company_status": "dissolved"})
    batch = frame(spark, [attempt(7, minutes=30, profile=newer), attempt(8, key="00000002", status=500), attempt(9, key="00000004")])
    base = store.current_version("live_companies")
    merged = {r["company_number"]: r["company_status"] for r in refresh.upsert_live_profiles(store, batch).collect()}
    assert merged == {"00000001": "dissolved", "00000004": "active"}
    assert store.current_version("live_companies") == base + 1
    again = {r["company_number"]: r["company_status"] for r in refresh.upsert_live_profiles(store, batch).collect()}
    assert again == merged


def test_upsert_keeps_stored_rows_exactly(spark, scratch):
    store = TableStore(spark, scratch)
    stored = spark.createDataFrame(
        [("00000001", "Active ", '{"company_name": "A"}', '{"items": []}'), ("00000002", None, "{}", None)],
        "company_number string, company_status string, profile_data string, filing_history string",
    )
    load.seed_table(store, "live_companies", refresh.stored_live(stored))
    out = {r["company_number"]: r for r in refresh.upsert_live_profiles(store, frame(spark, [attempt(1, key="00000009")])).collect()}
    assert out["00000001"]["company_status"] == "Active "
    assert _json(out["00000001"]["profile_data"]) == {"company_name": "A"}
    assert out["00000002"]["filing_history"] is None
    assert set(out) == {"00000001", "00000002", "00000009"}


def test_merge_preview(spark):
    stored = spark.createDataFrame(
        [("00000001", "active", "{}", None), ("00000002", "dissolved", "{}", None)],
        "company_number string, company_status string, profile_data string, filing_history string",
    )
    batch = frame(spark, [attempt(3), attempt(4, key="00000002"), attempt(5, key="00000005"), attempt(6, key="00000009", status=404)])
    got = {r["company_number"]: (r["change"], r["status_before"], r["status_after"], r["status_changed"], r["fetch_id"])
           for r in fx.live_merge_preview(stored, batch).collect()}
    assert got == {
        "00000001": ("replaced", "active", "active", False, 3),
        "00000002": ("replaced", "dissolved", "active", True, 4),
        "00000005": ("added", None, "active", True, 5),
    }


def test_hot_company_matches_brute_force(spark):
    # Generated attempts: a third belong to one company, mostly rate-limited; some land twice.
    rng = random.Random(7)
    rows = []
    for fid in range(1, 601):
        key = "00000007" if fid % 3 == 0 else f"{rng.randrange(1, 60):08d}"
        status = 429 if key == "00000007" and rng.random() < 0.8 else rng.choice([200, 200, 200, 404, None])
        rows.append(attempt(fid, key=key, minutes=rng.randrange(0, 500), status=status,
                            profile=json.dumps({"company_status": f"s{fid}"})))
    rows += rows[:20]
    df = frame(spark, rows)

    distinct = {r[0]: r for r in rows}
    expected = {}
    for fid, key, fetched, _landed, status, *_ in distinct.values():
        best = expected.setdefault(key, {"attempts": 0, "accepted": 0, "win": None})
        best["attempts"] += 1
        if status == 200:
            best["accepted"] += 1
            if best["win"] is None or (fetched, fid) > best["win"]:
                best["win"] = (fetched, fid)
    want = {k: (v["win"][1], v["accepted"], v["attempts"]) for k, v in expected.items() if v["accepted"]}
    got = {r["company_number"]: (r["fetch_id"], r["accepted_attempts"], r["attempts"])
           for r in fx.latest_fetch_per_company(df).collect()}
    assert got == want
    winners = {r["company_number"]: r["company_status"] for r in winning_records(df).collect()}
    assert winners == {k: f"s{v[0]}" for k, v in want.items()}


@pytest.mark.parametrize(
    "text, whole",
    [('{"a": 1}', True), (" [1, 2] ", True), ("null", True), ('"x"', True), ('{"a": 1}<html>', False), ('{"a": 1} {"b": 2}', False),
     ('{"a": 1},', False), ('{"a": 1}, 2', False), ("1], [2", False), ("", False), (None, False)],
)
def test_only_whole_documents_are_json(spark, text, whole):
    found = spark.createDataFrame([(text,)], "t string").select(parse_json("t").isNotNull()).first()[0]
    assert found is whole


def test_status_timeline(spark):
    # Invented attempts: fetch_id, company, minute, status; the third lands last and repeats.
    def row(fetch_id, key, minute, status, http=200):
        at = dt.datetime(2026, 11, 1, 12, minute)
        body = json.dumps({"company_status": status} if status != "absent" else {})
        return (fetch_id, key, at, at, http, body, 200, '{"items": []}')

    rows = [row(1, "A", 0, "active"), row(2, "A", 5, None), row(4, "A", 9, "absent"), row(5, "A", 9, "Active"), row(6, "B", 1, "open"),
            row(7, "A", 7, "x", http=429), row(3, "A", 2, "active"), row(3, "A", 2, "active")]
    got = fx.live_status_timeline(spark.createDataFrame(rows, FETCH_SCHEMA)).orderBy("company_number", "fetched_at", "fetch_id")
    assert [tuple(r)[1:2] + tuple(r)[3:] for r in got.collect()] == [
        (1, "active", None, False, 0),
        (3, "active", "active", False, 0),
        (2, None, "active", True, 1),
        (4, None, None, False, 1),
        (5, "Active", None, True, 2),
        (6, "open", None, False, 0),
    ]
