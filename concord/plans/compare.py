"""Caller-supplied SQL over the stored register and live tables.

A check's rows can come from any Spark SQL text that names the tables as
``{register_companies}`` and ``{live_companies}``.  Each placeholder becomes a
private view of the given DataFrame, so concurrent runs never clash; other
braces in the text are left as they are.  The three built-in comparison texts sit beside this module.
"""

from __future__ import annotations

import uuid
from importlib import resources

from pyspark.sql import DataFrame

COMPARISONS = ("status_comparison", "sic_comparison", "name_comparison")


def comparison_sql(name: str, every_company: bool = False) -> str:
    """The text of a built-in comparison query (``status_comparison``, ``sic_comparison``, ``name_comparison``).

    With ``every_company`` it also selects register companies that have no live row.
    """
    if name not in COMPARISONS:
        raise ValueError(f"unknown comparison {name!r}; expected one of {COMPARISONS}")
    text = resources.files("concord.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("\nJOIN ", "\nLEFT JOIN ") if every_company else text


def sql_comparison(register: DataFrame, live: DataFrame, sql_text: str) -> DataFrame:
    """Run ``sql_text`` with the two tables bound to its placeholders."""
    spark = register.sparkSession
    views = {"register_companies": register, "live_companies": live}
    names = {table: f"{table}_{uuid.uuid4().hex}" for table in views}
    for table, name in names.items():
        views[table].createOrReplaceTempView(name)
        sql_text = sql_text.replace(f"{{{table}}}", name)
    try:
        return spark.sql(sql_text)
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
