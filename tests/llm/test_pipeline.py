"""The corpus pipeline's stages on tables with odd ids, and from end to end."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(400)]


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, rows):
    """Rows (doc_id, text, source) with a column whose name needs quoting."""
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, `my col` int")


def texts(df):
    return Counter(r["text"] for r in df.collect())


def test_one_copy_of_every_text_stays(spark):
    a, b = prose(1), prose(2)
    near = a.replace(a.split()[-1], "other")
    docs = table(spark, [(7, a, "x"), (7, b, "x"), (5, a, "x"), (9, b, "x"), (None, b, "y"), (None, near, "y"), (3, None, "x"), (3, None, "x"), (4, "", "x")])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    found = texts(kept)
    assert kept.columns == docs.columns
    assert found[a] + found[near] == 1 and found[b] == 1 and found[None] == 2 and found[""] == 1


def test_mix_meets_targets_without_ids(spark):
    rows = [(None if i % 2 else i % 50, prose(i, 20), "ab"[i % 10 == 0]) for i in range(2000)]
    docs = table(spark, rows)
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(r["source"] for r in mixed.collect())
    assert taken["b"] == pytest.approx(600, abs=2)  # 200 texts, at most three times each
    assert taken["a"] == pytest.approx(1400, abs=2)


def test_every_stage_in_turn(spark, scratch, monkeypatch):
    good = [(i, prose(i), "ab"[i % 2]) for i in range(60)]
    leaked = prose(900, 12)
    rows = [*good, (60, good[1][1], "a"), (61, f"{prose(901)} {leaked}", "b"), (62, "too short", "a"), (None, prose(902), None), (63, None, "a")]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source", "my col"], name
    assert texts(docs) == Counter([t for _, t, _ in good] + [prose(902)])
    placed = pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in placed} <= {None, *range(61)}
    ends = sorted((r["start"], r["start"] + r["n_tokens"]) for r in placed)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
