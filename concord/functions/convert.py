"""Typed conversion of raw register text: day-first dates and mortgage counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from concord.functions.text import NA_TOKENS, _col, is_missing

# Day/month/four-digit-year with one- or two-digit day and month.
DAYFIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAYFIRST_DATE_FORMAT = "d/M/yyyy"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optionally padded with spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def parse_dayfirst_date(c: Column | str, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Parse ``d/M/yyyy`` text to a DATE; any other shape, an impossible date or a missing field gives NULL.

    Old dates are kept (the calendar is proleptic Gregorian), and ISO text
    such as ``2014-09-23`` is not accepted.
    """
    c = _col(c)
    return F.when(
        ~is_missing(c, na_tokens) & c.rlike(DAYFIRST_DATE_PATTERN),
        F.try_to_date(c, DAYFIRST_DATE_FORMAT),
    )


def count_is_invalid(c: Column | str, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when a count field is neither missing nor a decimal number that fits an INT."""
    c = _col(c)
    return ~is_missing(c, na_tokens) & parse_count(c, na_tokens).isNull()


def parse_count(c: Column | str, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Missing gives 0, a decimal number its integer part (``3.9`` gives 3), anything else, ``1e3`` too, NULL."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^ *[+-]?([0-9]*)", 1)
    magnitude = F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("int"))
    signed = F.when(F.ltrim(c).startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(is_missing(c, na_tokens), F.lit(0)).when(c.rlike(DECIMAL_PATTERN), signed)
