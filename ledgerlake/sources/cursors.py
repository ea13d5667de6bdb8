"""Feed cursors: where the next ingest run resumes, and what it receives.

The update API is paged by ``(migration_id, record_time)``. A run resumes one
minute before the newest record time already loaded, so consecutive runs
overlap and re-read a few updates; later stages de-duplicate them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timefmt import cursor_text, ts_lit

# Cursor of a cold start (empty raw table): before any ledger history.
COLD_START_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)
COLD_START_MIGRATION = 0
OVERLAP = dt.timedelta(minutes=1)
PAGE_SIZE = 1000
PAGES_PER_RUN = 10


def resume_cursor(raw: DataFrame, overlap: dt.timedelta = OVERLAP) -> DataFrame:
    """One row: newest record time less the overlap (as API text), and the newest migration.

    The two maxima are taken independently. An empty table gives the cold
    start cursor.
    """
    agg = raw.agg(F.max("record_time").alias("t"), F.max("migration_id").alias("m"))
    t = F.coalesce(F.col("t"), ts_lit(COLD_START_TIME)) - F.expr(f"INTERVAL {int(overlap.total_seconds())} SECONDS")
    return agg.select(
        cursor_text(t).alias("cursor_record_time"),
        F.coalesce(F.col("m"), F.lit(COLD_START_MIGRATION)).cast("bigint").alias("cursor_migration_id"),
    )


def backfill_cursor(raw: DataFrame, day: dt.date) -> DataFrame:
    """Cursor for a backfill of one day: that day's newest record time, floored at its midnight.

    No overlap is subtracted; NULL when the day has no rows.
    """
    midnight = dt.datetime(day.year, day.month, day.day)
    rows = raw.filter(
        (F.col("record_time") >= ts_lit(midnight)) & (F.col("record_time") < ts_lit(midnight + dt.timedelta(days=1)))
    )
    agg = rows.agg(F.max("record_time").alias("t"), F.max("migration_id").alias("m"))
    t = F.when(F.col("t").isNotNull(), F.greatest(F.col("t"), ts_lit(midnight)))
    return agg.select(cursor_text(t).alias("cursor_record_time"), F.col("m").cast("bigint").alias("cursor_migration_id"))


def after_cursor(archive: DataFrame, migration_id, record_time) -> DataFrame:
    """Archive updates strictly after a cursor in feed order: a later migration, or the same with a later time."""
    m = F.lit(migration_id) if not hasattr(migration_id, "_jc") else migration_id
    t = ts_lit(record_time) if isinstance(record_time, dt.datetime) else record_time
    return archive.filter((F.col("migration_id") > m) | ((F.col("migration_id") == m) & (F.col("record_time") > t)))


def updates_after(
    archive: DataFrame,
    migration_id: int,
    record_time: dt.datetime,
    page_size: int = PAGE_SIZE,
    pages: int = PAGES_PER_RUN,
) -> DataFrame:
    """The next ``page_size * pages`` updates after a cursor, numbered from 1 in feed order.

    The limit is the ingest ceiling of one run; it is applied as a distributed
    top-k, so only that many rows ever reach one task.
    """
    order = [F.col("migration_id"), F.col("record_time"), F.col("update_id")]
    nxt = after_cursor(archive, migration_id, record_time).orderBy(*order).limit(page_size * pages)
    return nxt.select(
        "update_id", "migration_id", "record_time", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position")
    )
