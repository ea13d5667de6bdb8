"""The landed-file registry: when each page file was registered."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timefmt import ts_lit

# Lookback of the incremental form.
REGISTRY_LOOKBACK = dt.timedelta(days=3)


def date_partition(file_name: Column) -> Column:
    """The ``date=YYYY-MM-DD`` partition value in a landed file name, as a date; NULL where there is none."""
    return F.regexp_extract(file_name, r"date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def files_with_load_time(
    pages: DataFrame,
    registry: DataFrame,
    since: dt.datetime | None = None,
    partition_expr: Callable[[Column], Column] = date_partition,
) -> DataFrame:
    """Pages joined to their registry entries on file name and partition key (inner).

    ``partition_expr`` derives the partition key from a file name (by default
    the ``date=`` folder). A file registered twice gives two rows; an
    unregistered page gives none. With ``since`` (the incremental form), only
    registrations in the three days before it are used.
    """
    reg = registry.select("file_name", "_inserted_timestamp")
    if since is not None:
        reg = reg.filter(F.col("_inserted_timestamp") >= ts_lit(since - REGISTRY_LOOKBACK))
    reg = reg.withColumn("partition_key", partition_expr(F.col("file_name")))
    left = pages.select("page_id", "file_name").withColumn("partition_key", partition_expr(F.col("file_name")))
    joined = left.join(reg, ["file_name", "partition_key"], "inner")
    return joined.select("page_id", "file_name", "partition_key", "_inserted_timestamp")


def registry_from_files(landed: DataFrame) -> DataFrame:
    """A file registry straight from the landed files: name and modification time of each file.

    ``landed`` is any DataFrame read from the landed files (for example
    ``spark.read.text("feed/")``); Spark's hidden ``_metadata`` column gives
    each row's source file, so no separate listing job is needed.
    """
    meta = landed.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_inserted_timestamp"),
        F.col("_metadata.file_size").alias("file_size"),
    ).distinct()
    return meta.withColumn("file_name", F.regexp_extract(F.col("file_path"), r"(feed/.*)$", 1))
