"""Prepare the documents table for training, stage by stage.

Each stage works on everything that the one before kept, and is written as Parquet
and read again, so a lost executor or a stopped run costs one stage at most.
All but the last return documents with all their columns; the last writes the
token files and returns where each document stands in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import decontaminate, mixing, near_duplicates, quality, token_files
from concord.llm.running import written
from concord.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"


def _as_ids(docs: DataFrame) -> DataFrame:
    """Documents with their whole row in place of the id, so that it comes back with an operator's verdict."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike those labelled good."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return quality.quality_report(_as_ids(docs), trusted, "doc_id.doc_id").where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, whether or not rows share a doc_id; texts without words all stay.

    Rows go by a hash of id and text, so nothing has to be stored to number them.  A
    second hash tells apart texts that happen to share the first.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    hashed = docs.where(has_words).select(
        F.struct(*docs.columns).alias("document"),
        "text",
        F.xxhash64("doc_id", "text").alias("doc_id"),
        F.xxhash64(F.lit(1), "doc_id", "text").alias("check"),
    )
    kept = near_duplicates.near_duplicate_groups(hashed).where("kept").select("doc_id")
    rows = hashed.select("doc_id", "check").join(kept, "doc_id", "left_semi").distinct()
    chosen = hashed.select("document", "doc_id", "check").dropDuplicates(["doc_id", "check"]).join(rows, ["doc_id", "check"])
    return chosen.select("document.*").union(docs.where(~has_words))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.contamination(_as_ids(docs), benchmark).where("NOT contaminated").select("doc_id.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    path = new_run_dir(spark, "training-tokens")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return token_files.token_manifest(token_files.read_token_files(spark, path))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
