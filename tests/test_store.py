"""Versioned tables: committed versions only, safe reruns, resets and appends; the shared working folder."""

from __future__ import annotations

import os

from concord.schemas import REGISTER_SCHEMA
from concord.session import new_run_dir, shared_dir
from concord.sinks.store import TableStore


def test_versions_reset_write_append(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.versions("t") == [] and not store.exists("t")
    assert store.reset("t", REGISTER_SCHEMA) == 1
    assert store.read("t").count() == 0 and store.read("t").schema.names == REGISTER_SCHEMA.names
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert store.write("t", df) == 2
    assert store.append("t", df.limit(1)) == 2
    assert store.read("t").count() == 3
    assert store.read("t", 1).count() == 0


def test_uncommitted_version_is_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "id int"))
    os.makedirs(f"{scratch}/t/v00000002")  # an interrupted write: no commit marker
    assert store.versions("t") == [1]
    assert store.write("t", spark.createDataFrame([(5,)], "id int")) == 3
    assert store.current_version("t") == 3
    assert store.write("t", spark.createDataFrame([(7,)], "id int"), version=2) == 2
    assert store.versions("t") == [1, 2, 3]


def test_shared_dir_comes_from_the_session(spark):
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert named and shared_dir(spark) == named
    run = new_run_dir(spark, "job")
    assert run.startswith(named.rstrip("/") + "/runs/job-")
    assert new_run_dir(spark, "job") != run


def test_uncommitted_append_is_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "id int"))
    store.append("t", spark.createDataFrame([(2,)], "id int"))
    os.remove(f"{scratch}/t/v00000001-a00000001/_SUCCESS")  # as if the append had stopped before its end
    assert [r["id"] for r in store.read("t").collect()] == [1]
    store.append("t", spark.createDataFrame([(2,), (3,)], "id int"))
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 2, 3]
