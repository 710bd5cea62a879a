"""The live-table stream: arrival order, late and repeated attempts, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from oracle import spark_rows

from concord.operators.fetches import accepted_records
from concord.plans import load, refresh
from concord.schemas import FETCH_SCHEMA
from concord.sinks.store import TableStore
from concord.streaming.live_stream import APPLIED, LiveStream, changed_companies, run_live_stream, write_changes

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
JSON = {"profile_data", "filing_history"}
HISTORY = json.dumps({"items": [{"category": "change-of-name", "date": "2026-01-01"}]})


def profile(status):
    # An invented profile for the test.
    return json.dumps({"company_name": "ALPHA LTD", "company_status": status})


def attempt(fetch_id, key, minutes, status_text, http=200, landed=None):
    fetched = T0 + dt.timedelta(minutes=minutes)
    return (fetch_id, key, fetched, landed or fetched, http, profile(status_text), 200, HISTORY)


# Arrival groups, in landing order.  Attempt 3 is older than attempt 2 but lands later;
# attempt 2 lands twice; attempt 6 is rejected after an accepted one.
ARRIVALS = [
    [attempt(1, "00000001", 0, "active"), attempt(2, "00000001", 30, "dissolved")],
    [attempt(3, "00000001", 10, "liquidation", landed=T0 + dt.timedelta(days=2)), attempt(4, "00000002", 5, "active")],
    [attempt(2, "00000001", 30, "dissolved"), attempt(5, "00000003", 1, "active"), attempt(6, "00000002", 50, "x", http=429)],
]


def seed(spark):
    stored = [("00000001", "Active", profile("Active"), None), ("00000009", "active", profile("active"), "{}")]
    return spark.createDataFrame(stored, "company_number string, company_status string, profile_data string, filing_history string")


def land(spark, folder, groups):
    for i, rows in enumerate(groups):
        spark.createDataFrame(rows, FETCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival={i:04d}")


def upserted(spark, scratch, rows):
    store = TableStore(spark, f"{scratch}/batch")
    load.seed_table(store, "live_companies", refresh.stored_live(seed(spark)))
    return refresh.upsert_live_profiles(store, spark.createDataFrame(rows, FETCH_SCHEMA))


def test_stream_equals_batch_merge(spark, scratch):
    land(spark, f"{scratch}/landing", ARRIVALS)
    stream = LiveStream(TableStore(spark, f"{scratch}/tables"), f"{scratch}/checkpoint")
    stream.seed(seed(spark))
    live = run_live_stream(spark, f"{scratch}/landing/*", stream, max_files_per_trigger=1)
    got = {r["company_number"]: r["company_status"] for r in live.collect()}
    assert got == {"00000001": "dissolved", "00000002": "active", "00000003": "active", "00000009": "active"}
    everything = [r for group in ARRIVALS for r in group]
    assert spark_rows(live, JSON) == spark_rows(upserted(spark, scratch, everything), JSON)
    assert sorted(r["reason"] for r in stream.rejected().collect()) == ["profile_http_status"]


def test_state_holds_no_documents(spark, scratch):
    landing = f"{scratch}/landed 50%+more"  # documents are read again by the names of their files
    land(spark, landing, ARRIVALS)
    kept = changed_companies(spark.readStream.schema(FETCH_SCHEMA).parquet(f"{landing}/*"))
    assert kept.columns == ["company_number", *APPLIED, "file"]
    stream = LiveStream(TableStore(spark, f"{scratch}/tables"), f"{scratch}/checkpoint")
    stream.seed(seed(spark))
    live = run_live_stream(spark, f"{landing}/*", stream)
    everything = [r for group in ARRIVALS for r in group]
    assert spark_rows(live, JSON) == spark_rows(upserted(spark, scratch, everything), JSON)


def test_state_has_its_own_number_of_parts(spark, scratch):
    land(spark, f"{scratch}/landing", ARRIVALS)
    stream = LiveStream(TableStore(spark, f"{scratch}/tables"), f"{scratch}/checkpoint", state_partitions=3)
    stream.seed(seed(spark))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        live = run_live_stream(spark, f"{scratch}/landing/*", stream)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert live.count() == 4
    parts = Path(stream.checkpoint_dir.removeprefix("file:"), "changes", "state", "0").iterdir()
    assert sorted(p.name for p in parts if p.name.isdigit()) == ["0", "1", "2"]


def test_restart_applies_only_new_arrivals(spark, scratch):
    landing = f"{scratch}/landing"
    stream = LiveStream(TableStore(spark, f"{scratch}/tables"), f"{scratch}/checkpoint")
    stream.seed(seed(spark))
    land(spark, landing, ARRIVALS[:2])
    run_live_stream(spark, f"{landing}/*", stream, max_files_per_trigger=1)
    first = stream.changes(stream.state_table).count()
    # Stop, then more responses land and the stream resumes from its checkpoint.
    spark.createDataFrame(ARRIVALS[2], FETCH_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival=0002")
    stream.seed(seed(spark))  # already seeded: no effect
    live = run_live_stream(spark, f"{landing}/*", stream, max_files_per_trigger=1)
    assert stream.changes(stream.state_table).count() == first + 1  # one company is new; the copy changes nothing
    assert stream.store.versions(stream.state_table) == [0]  # the starting table isn't written again
    everything = [r for group in ARRIVALS for r in group]
    assert spark_rows(live, JSON) == spark_rows(upserted(spark, scratch, everything), JSON)


def test_replayed_batch_changes_nothing(spark, scratch):
    stream = LiveStream(TableStore(spark, f"{scratch}/tables"), f"{scratch}/checkpoint")
    register = spark.createDataFrame(
        [("00000001", "ALPHA LTD", "Dissolved", "")], "company_number string, company_name string, company_status string, sic_code string"
    )
    stream.seed(seed(spark), register)
    latest = accepted_records(spark.createDataFrame(ARRIVALS[0][1:], FETCH_SCHEMA)).withColumnsRenamed({"fetched_at": APPLIED[0], "fetch_id": APPLIED[1]})
    write_changes(stream, latest, "one", 0, register)
    once = spark_rows(stream.live_table(), JSON)
    write_changes(stream, latest, "one", 0, register)
    assert spark_rows(stream.live_table(), JSON) == once and stream.changes(stream.state_table).count() == 1
    assert [(r["status_api"], r["is_match"]) for r in stream.status_check().collect()] == [("dissolved", True)]


def test_new_checkpoint_continues_the_state(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    first = LiveStream(store, f"{scratch}/checkpoint-1")
    first.seed(seed(spark))
    land(spark, f"{scratch}/landing-1", ARRIVALS[:2])
    run_live_stream(spark, f"{scratch}/landing-1/*", first, max_files_per_trigger=1)
    # The checkpoint is lost; a new one starts over the same state.
    second = LiveStream(store, f"{scratch}/checkpoint-2")
    second.seed(seed(spark))
    land(spark, f"{scratch}/landing-2", [[attempt(9, "00000001", 90, "open"), attempt(10, "00000002", 91, "x", http=500)], ARRIVALS[2]])
    live = run_live_stream(spark, f"{scratch}/landing-2/*", second, max_files_per_trigger=1)
    got = {r["company_number"]: r["company_status"] for r in live.collect()}
    assert got == {"00000001": "open", "00000002": "active", "00000003": "active", "00000009": "active"}
    assert sorted(r["fetch_id"] for r in second.rejected().collect()) == [6, 10]


def test_new_checkpoint_keeps_earlier_rejects(spark, scratch):
    # The first stream ends with batches that hold rejects only.
    store = TableStore(spark, f"{scratch}/tables")
    for number, ids in enumerate(([1, 50, 51], [60, 61])):
        stream = LiveStream(store, f"{scratch}/checkpoint-{number}")
        stream.seed(seed(spark))
        land(spark, f"{scratch}/landing-{number}", [[attempt(i, "00000001", i, "open", http=200 if i == 1 else 500)] for i in ids])
        run_live_stream(spark, f"{scratch}/landing-{number}/*", stream, max_files_per_trigger=1)
    assert sorted(r["fetch_id"] for r in stream.rejected().collect()) == [50, 51, 60, 61]


def test_late_attempt_under_a_new_checkpoint_changes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    for number, minutes in enumerate((90, 20)):
        stream = LiveStream(store, f"{scratch}/checkpoint-{number}")
        stream.seed(seed(spark))
        land(spark, f"{scratch}/landing-{number}", [[attempt(number, "00000001", minutes, f"after {minutes}")]])
        live = run_live_stream(spark, f"{scratch}/landing-{number}/*", stream)
    assert {r["company_number"]: r["company_status"] for r in live.collect()} == {"00000001": "after 90", "00000009": "active"}


def test_rejection_history_keeps_other_runs(spark, scratch):
    schema = "run_id string, fetch_id long, company_number string, fetched_at timestamp, reason string"
    old = ("run-1", 6, "00000002", T0 + dt.timedelta(minutes=50), "profile_http_status")
    history = spark.createDataFrame([old, old, ("run-1", 1, "00000002", T0, "history_missing"), ("now", 77, "x", T0, "stale")], schema)
    fetched = spark.createDataFrame([r for group in ARRIVALS for r in group], FETCH_SCHEMA)
    store = TableStore(spark, scratch)
    once = refresh.extend_rejection_history(store, history, fetched, "now")
    expected = [("now", 6, 2), ("run-1", 1, 1), ("run-1", 6, 2)]
    assert sorted((r["run_id"], r["fetch_id"], r["failure_no"]) for r in once.collect()) == expected
    again = refresh.extend_rejection_history(store, once, fetched, "now")
    assert sorted((r["run_id"], r["fetch_id"], r["failure_no"]) for r in again.collect()) == expected
