"""Readers for the stored tables and landed deliveries kept as Parquet in one folder.

Each reader selects only the columns the caller asks for, so Catalyst prunes
the Parquet scan (``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_ROWS = "register_rows"
REGISTER_COMPANIES = "register_companies"
LIVE_COMPANIES = "live_companies"
PROFILE_FETCHES = "profile_fetches"
REGISTER_ARCHIVES = "register_archives"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot delivery: one row per CSV line as landed, every field as text."""
    return read_table(spark, data_dir, REGISTER_ROWS)


def register_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed register table stored by an earlier load."""
    return read_table(spark, data_dir, REGISTER_COMPANIES)


def live_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table stored by an earlier refresh (JSON as text or VARIANT)."""
    return read_table(spark, data_dir, LIVE_COMPANIES)


def profile_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses of the live profile service, one row per fetch attempt."""
    return read_table(spark, data_dir, PROFILE_FETCHES)


def fetch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected fetch attempts that earlier runs set aside."""
    return read_table(spark, data_dir, "fetch_rejects")


def register_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """A snapshot delivery as published: one zip archive per row."""
    return read_table(spark, data_dir, REGISTER_ARCHIVES)
