"""Each operator applied to a folder's whole tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import (
    backoff_model,
    decontaminate,
    licenses,
    merkle,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    repeated_strings,
    spelling,
    token_counts,
    token_files,
    toxicity,
)
from concord.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    copies = mixing.document_copies(_table(spark, data_dir, "documents"))
    return copies.selectExpr("doc_id", "size", "source_size", "target", "copies * size AS taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files, and return where each stands in them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_files.token_manifest(token_files.read_token_files(spark, path))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document; those labelled good are the trusted ones."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.quality_report(_table(spark, data_dir, "documents"), trusted)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = backoff_model.score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document's bytes without the long strings that occur more than once."""
    kept = repeated_strings.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return kept.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word with the far more frequent one that it may misspell, after a known share of words lost a letter."""
    return spelling.spelling_variants(spelling.count_words(_table(spark, data_dir, "documents"), lose_one_in=31))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset; a third of them arrive in lower case."""
    documents = _table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = {"text": F.when(tampered, lowered).otherwise(F.col("text"))}
    return merkle.manifest(documents, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", received)
