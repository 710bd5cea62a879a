"""Formatting of report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` as text with exactly one decimal.

    The ratio is computed in double precision and the decimal is rounded from
    that double's exact value, ties to even, so 1 of 16 gives '6.2' and 2 of 3
    gives '66.7'.  A zero total gives NULL.
    """
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    ratio = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.format_number(ratio, 1)
