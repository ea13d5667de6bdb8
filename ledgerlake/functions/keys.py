"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for NULL inside a surrogate key; it must stay this exact
# value so that ids agree with tables built by other tools.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# How a timestamp is written before it is hashed.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``; NULL as a fixed marker."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def key_timestamp(c) -> Column:
    """A timestamp formatted the way surrogate keys hash it."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, KEY_TIMESTAMP_FORMAT)
