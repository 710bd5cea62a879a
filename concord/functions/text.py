"""Text cleaning expressions for register fields.

All functions return Column expressions, so cleaning stays inside Spark's
generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() holds, in code point
# order: TAB, LF, VT, FF, CR, the four information separators U+001C..U+001F,
# SPACE, NEXT LINE U+0085, NO-BREAK SPACE U+00A0, OGHAM SPACE MARK U+1680,
# U+2000..U+200A, LINE SEPARATOR U+2028, PARAGRAPH SEPARATOR U+2029,
# NARROW NO-BREAK SPACE U+202F, MEDIUM MATHEMATICAL SPACE U+205F and
# IDEOGRAPHIC SPACE U+3000.  Spark's trim() removes only U+0020, so register
# text is stripped against this set instead.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values that mean "missing" when a field equals one exactly (no
# stripping first): the empty field and the usual spreadsheet/export spellings
# of not-available, null and not-a-number.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_missing(c: Column | str, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when the raw field is NULL or exactly one of the NA tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*na_tokens)


def clean_text(c: Column | str, max_chars: int | None, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Missing becomes '', then strip Unicode whitespace, then keep the first ``max_chars``.

    Truncation follows stripping, so a cut value may end in inner whitespace.
    """
    c = _col(c)
    stripped = strip_ws(F.when(is_missing(c, na_tokens), F.lit("")).otherwise(c))
    return F.substring(stripped, 1, max_chars) if max_chars else stripped


def text_or_none(c: Column | str) -> Column:
    """A value as comparison text: NULL becomes the word 'None', as a Python str() would print it."""
    return F.coalesce(_col(c), F.lit("None"))
