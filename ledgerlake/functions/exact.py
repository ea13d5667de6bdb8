"""Exact decimal arithmetic and NULL-propagating comparisons.

Spark widens ``decimal(38,10) - decimal(38,10)`` to 39 digits and then drops
the tenth fraction digit to fit 38. Narrowing both operands to 37 digits
first keeps the result at ``decimal(38,10)`` with nothing lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.variant import DEC


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sub(a, b) -> Column:
    """``a - b`` exactly at ten fraction digits."""
    return (_c(a).cast("decimal(37,10)") - _c(b).cast("decimal(37,10)")).cast(DEC)


def add(a, b) -> Column:
    """``a + b`` exactly at ten fraction digits."""
    return (_c(a).cast("decimal(37,10)") + _c(b).cast("decimal(37,10)")).cast(DEC)


def dec_sum(x) -> Column:
    """Sum kept at ``decimal(38,10)``; NULLs skipped, NULL when all are."""
    return F.sum(_c(x)).cast(DEC)


def greatest_strict(*cols) -> Column:
    """``greatest`` that is NULL when any input is NULL (Spark's skips NULLs)."""
    cs = [_c(c) for c in cols]
    cond = cs[0].isNotNull()
    for c in cs[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.greatest(*cs))


def midnights_between(start, end) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, not 24-hour spans."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")
