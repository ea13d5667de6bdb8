"""Timestamp text formats used by the feed API."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cursor text the update API accepts: ISO time, six fraction digits, UTC 'Z'.
CURSOR_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def cursor_text(c) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, CURSOR_FORMAT)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock UTC).

    Built from text so that neither the Python process's nor the session's
    time zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def hour_floor(c) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
