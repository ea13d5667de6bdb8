"""Repeated ingest until the raw table has caught up with the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import fresh_path, work_dir
from ledgerlake.functions.timefmt import hour_floor, ts_lit
from ledgerlake.sources import cursors

KEY = ["update_id", "migration_id"]
HOUR = dt.timedelta(hours=1)


def hours_after(feed: DataFrame, hours: list, migration_id: int, since: dt.datetime, wanted: int) -> DataFrame:
    """The feed up to the hour by which ``wanted`` updates have followed a cursor.

    ``hours`` holds (migration_id, hour, updates) in feed order. Only whole hours after
    the cursor's own are counted, so there may be more updates, but never fewer.
    """
    for migration, hour, updates in hours:
        if migration > migration_id or (migration == migration_id and hour is not None and hour > since):
            wanted -= updates
            if wanted <= 0:
                m, t = F.col("migration_id"), F.col("record_time")
                in_time = t.isNull() if hour is None else t.isNull() | (t < ts_lit(hour + HOUR))
                return feed.filter((m < migration) | ((m == migration) & in_time))
    return feed


def catch_up(spark: SparkSession, archive: DataFrame, raw_table: str) -> DataFrame:
    """Ingest from the raw table's own cursor, run after run, until one brings no new update.

    The stored table is the only state: a stopped ingest goes on where it was. Every run
    re-reads the last minute, so updates may be stored more than once. Returns each
    update once, with the number of runs that it took in all.

    The archive is first stored in feed order, so that a run reads only the hours that
    it takes updates from, and looks for repeated updates only behind its cursor.
    """
    schema = "update_id string, migration_id bigint, record_time timestamp_ntz, run int"
    archive.limit(0).select(*KEY, "record_time", F.lit(0).alias("run")).write.mode("append").parquet(raw_table)
    stored = spark.read.schema(schema).parquet(raw_table)
    run = before = stored.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    order, path = ["migration_id", "record_time", "update_id"], fresh_path(spark, "feed_in_order")
    archive.select(order).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    feed = spark.read.schema(archive.select(order).schema).parquet(path)
    # One row an hour, however many updates there are.
    hours = feed.groupBy("migration_id", hour_floor("record_time").alias("hour")).count().where("migration_id IS NOT NULL").orderBy("migration_id", "hour").collect()
    # Updates that the archive dates otherwise than earlier ingests did may lie behind a cursor here and not there.
    work_dir(spark)
    dated = stored.select(*KEY, F.col("record_time").alias("_stored_time"))
    moved = feed.join(dated, KEY).where(~F.col("record_time").eqNullSafe(F.col("_stored_time"))).select(*KEY).distinct().checkpoint() if before else None
    while True:
        cursor = cursors.resume_cursor(spark.read.schema(schema).parquet(raw_table)).first()
        since = dt.datetime.strptime(cursor.cursor_record_time, "%Y-%m-%dT%H:%M:%S.%fZ")
        run += 1
        near = hours_after(feed, hours, cursor.cursor_migration_id, since, cursors.PAGE_SIZE * cursors.PAGES_PER_RUN)
        batch = cursors.updates_after(near, cursor.cursor_migration_id, since).select(*KEY, "record_time", F.lit(run).alias("run"))
        batch.write.mode("append").parquet(raw_table)
        final = spark.read.schema(schema).parquet(raw_table)
        received = cursors.after_cursor(final, cursor.cursor_migration_id, since)
        present = received.where(F.col("run") < run).select(*KEY)
        if moved is not None:
            present = present.union(moved)
        if received.where(F.col("run") == run).join(present, KEY, "left_anti").isEmpty():
            return final.groupBy(*KEY).agg(F.min("record_time").alias("record_time")).withColumn("runs", F.lit(run).cast("bigint"))
