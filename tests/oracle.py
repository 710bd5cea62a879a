"""Compare a Spark query with DuckDB SQL that states the same result, over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from importlib import resources

import duckdb

TABLES = ("register_rows", "register_companies", "live_companies", "profile_fetches")


def duckdb_sql(package: str, name: str) -> str:
    """Text of ``<package>/duckdb/<name>.sql`` inside the library."""
    return resources.files(package).joinpath("duckdb", f"{name}.sql").read_text(encoding="utf-8")


def _canonical_json(value):
    if value is None:
        return None
    return json.dumps(json.loads(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _norm(value, json_column: bool):
    if value is None:
        return None
    if json_column:
        text = value.toJson() if hasattr(value, "toJson") else str(value)
        return _canonical_json(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, False) for v in value)
    return value


def spark_rows(df, json_columns: set[str]) -> Counter:
    cols = df.columns
    out = Counter()
    for row in df.collect():
        out[tuple(_norm(row[c], c in json_columns) for c in cols)] += 1
    return out


def duckdb_rows(sql: str, data_dir: str, json_columns: set[str]) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    out = Counter()
    for row in rel.fetchall():
        out[tuple(_norm(v, c in json_columns) for c, v in zip(cols, row))] += 1
    return cols, out


def compare(df, sql: str, data_dir: str, json_columns: set[str] = frozenset()) -> list[str]:
    """Problems found (empty when the Spark result equals the DuckDB result as a multiset)."""
    problems = []
    got = spark_rows(df, json_columns)
    cols, want = duckdb_rows(sql, data_dir, json_columns)
    if list(df.columns) != list(cols):
        problems.append(f"columns differ: spark {df.columns} vs duckdb {cols}")
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
    return problems
