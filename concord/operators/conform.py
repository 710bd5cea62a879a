"""Raw register lines to typed register columns, and the checks a load must pass.

Cleaning is one projection of built-in expressions.  Lines landed twice
(same archive member and line number) are exact copies and count once.
A load fails on two kinds of line: one whose cleaned company number another
line shares, and one whose mortgage count is neither missing nor a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.convert import count_is_invalid, parse_count, parse_dayfirst_date
from concord.functions.text import NA_TOKENS, clean_text
from concord.schemas import COUNT_COLUMNS, REGISTER_COLUMNS, REGISTER_SOURCE_COLUMNS, REGISTER_TEXT_LIMITS

KEY = "company_number"
LINE = ["source_file", "line_no"]

DUPLICATE_KEY = "duplicate_key"
INVALID_COUNT = "invalid_count"
EXISTING_KEY = "existing_key"


def _typed_columns(na_tokens: tuple[str, ...]) -> list[Column]:
    cols = []
    for name in REGISTER_COLUMNS:
        src = F.col(REGISTER_SOURCE_COLUMNS[name])
        if name in REGISTER_TEXT_LIMITS:
            cols.append(clean_text(src, REGISTER_TEXT_LIMITS[name], na_tokens).alias(name))
        elif name == "incorporation_date":
            cols.append(parse_dayfirst_date(src, na_tokens).alias(name))
        else:
            cols.append(parse_count(src, na_tokens).alias(name))
    return cols


def typed_lines(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """source_file, line_no, the typed register columns and ``invalid_count`` per raw row (copies kept).

    A single projection; it drops the raw columns the register does not load,
    so any later shuffle carries only loaded columns.
    """
    invalid = F.lit(False)
    for name in COUNT_COLUMNS:
        invalid = invalid | count_is_invalid(F.col(REGISTER_SOURCE_COLUMNS[name]), na_tokens)
    return rows.select(*[F.col(c) for c in LINE], *_typed_columns(na_tokens), invalid.alias("invalid_count"))


def conform_lines(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """As ``typed_lines``, one row per distinct line.

    Copies are equal in every column, so whole rows are compared, which needs no
    sort, and a delivery in one big member still spreads evenly.
    """
    return typed_lines(rows, na_tokens).distinct()


def rows_per_key(lines: DataFrame) -> DataFrame:
    """One row per cleaned key: its typed row, whether distinct lines share the key, whether a count is bad.

    Copies of a line carry the same (source_file, line_no), so a key has
    more than one distinct line exactly when the smallest and largest line
    differ.  min, max and max_by are all partially aggregated before the
    shuffle, so raw rows need no separate de-duplication pass and a key held
    by very many lines costs one row per input partition.
    """
    line = F.struct(*LINE)
    return lines.groupBy(KEY).agg(
        (F.min(line) != F.max(line)).alias("repeated_key"),
        F.max("invalid_count").alias("invalid_count"),
        F.max_by(F.struct(*REGISTER_COLUMNS), line).alias("row"),
    )


def conform_register_rows(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Typed, cleaned columns per distinct raw line; bad counts are NULL and repeated keys are kept."""
    return conform_lines(rows, na_tokens).select(*LINE, *REGISTER_COLUMNS)


def _violation(lines: DataFrame, kind: str) -> DataFrame:
    return lines.select(*LINE, KEY, F.lit(kind).alias("violation"))


def duplicate_key_lines(lines: DataFrame) -> DataFrame:
    """Every line whose cleaned key another line shares.

    The repeated keys are found by an aggregate (partially aggregated, so a
    massively repeated key costs one row per partition), then matched back
    to their lines with a semi-join.  Adaptive execution splits a skewed
    key's partition in that join.
    """
    repeated = lines.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(KEY)
    return lines.join(repeated, KEY, "left_semi")


def load_violations(lines: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """source_file, line_no, company_number, violation: one row per violating line and kind."""
    found = _violation(duplicate_key_lines(lines), DUPLICATE_KEY).unionByName(
        _violation(lines.where(F.col("invalid_count")), INVALID_COUNT)
    )
    if stored_keys is not None:
        existing = lines.join(stored_keys.select(KEY), KEY, "left_semi")
        found = found.unionByName(_violation(existing, EXISTING_KEY))
    return found


def register_load_violations(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """The lines that would make a full register load fail (empty when it would succeed)."""
    return load_violations(conform_lines(rows, na_tokens))


COMPARED_COLUMNS = [c for c in REGISTER_COLUMNS if c != KEY]


def register_snapshot_changes(rows: DataFrame, stored: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """How a snapshot delivery differs from the stored register, per company.

    company_number, change ('added', 'removed' or 'changed'), changed_columns
    (the register columns whose cleaned values differ, in table order; NULL
    counts as a value), source_file and line_no of the delivery line (NULL
    for removed companies).  Unchanged companies are left out.  A key repeated
    in the delivery is compared once per line.  A left join and an anti-join, unlike
    one full join, can be split where very many lines share a key.
    """
    new = conform_lines(rows, na_tokens).select(
        *LINE, KEY, *[F.col(c).alias(f"_new_{c}") for c in COMPARED_COLUMNS]
    )
    old = stored.select(KEY, *[F.col(c).alias(f"_old_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_in_old"))
    joined = new.join(old, KEY, "left")
    differs = [F.when(~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = F.when(F.col("_in_old").isNull(), F.lit("added")).when(F.size(changed) > 0, F.lit("changed"))
    found = joined.select(KEY, change.alias("change"), F.when(change == "changed", changed).alias("changed_columns"), *LINE)
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("changed_columns", *LINE)]
    removed = stored.select(KEY).join(new.select(KEY), KEY, "left_anti").select(KEY, F.lit("removed").alias("change"), *nothing)
    return found.where(F.col("change").isNotNull()).unionByName(removed)


def register_column_profile(rows: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """How well each column of a snapshot delivery is filled: one row per column, also without lines.

    Values are counted per column and text first, so a value that most lines
    share costs one row per input partition.
    """
    names = [c for c in rows.columns if c not in LINE]
    cells = [F.struct(F.lit(c).alias("column_name"), F.when(~F.col(c).isin(*na_tokens), F.col(c)).alias("value")) for c in names]
    values = (
        rows.distinct()
        .select(F.inline(F.array(*cells)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = values.groupBy("column_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    columns = rows.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    counts = columns.join(per_column, "column_name", "left").fillna(0, ["lines", "filled", "distinct_values"])
    always = (F.col("lines") > 0) & (F.col("filled") == F.col("lines"))
    return counts.select("column_name", "lines", "filled", always.alias("always_filled"), "distinct_values", "max_length")
