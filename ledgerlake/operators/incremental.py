"""Incremental maintenance of Parquet tables: watermarks, merges and layout.

Parquet has no ``MERGE``. A merge is computed as a DataFrame (one full outer
join on the key, so each side is shuffled once) and written over the target:
only the touched date partitions (dynamic partition overwrite) for
date-laid-out tables, the whole table for others. Spark puts new partitions in
place when all of them are written, so the target can be read until then. A whole
table is overwritten at once; its rows are first stored in the shared work
folder, and removed from there when the table is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import scratch_path
from ledgerlake.functions.timefmt import ts_lit

EPOCH = dt.datetime(1970, 1, 1)


class DuplicateKeyError(ValueError):
    """A merge batch holds one key more than once."""


# ---------------------------------------------------------------- watermarks

def watermark(target: DataFrame | None, col: str = "modified_timestamp"):
    """Newest ``col`` of the target (one scalar); None for a missing or empty table."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def changed_since(
    source: DataFrame,
    mark,
    col: str = "modified_timestamp",
    lookback: dt.timedelta = dt.timedelta(0),
    strict: bool = False,
    null_mark_selects_all: bool = True,
) -> DataFrame:
    """Source rows at or after the watermark less a lookback (``>`` when ``strict``).

    The watermark is a literal, so the predicate reaches the Parquet scan and
    prunes files. A NULL watermark (missing or empty target) selects all rows;
    with ``null_mark_selects_all=False`` it is read as 1970-01-01 instead.
    """
    if mark is None:
        if null_mark_selects_all:
            return source
        mark = EPOCH
    bound = ts_lit(mark - lookback)
    return source.filter(F.col(col) > bound if strict else F.col(col) >= bound)


# ------------------------------------------------------------------- merges

def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice in the batch."""
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge batch holds key {tuple(dup[0][k] for k in keys)} more than once")


def _ordered_columns(target: DataFrame, batch: DataFrame) -> list[str]:
    cols = list(target.columns)
    cols += [c for c in batch.columns if c not in cols]
    return cols


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    preserve: tuple[str, ...] = ("inserted_timestamp",),
) -> DataFrame:
    """Merge ``batch`` into ``target`` by key.

    Matched rows take the batch's values except the ``preserve`` columns,
    which keep the target's; new keys are inserted; other target rows are
    unchanged. Columns only one side has are kept (NULL on the other side's
    rows), target columns first. NULL keys never match.
    """
    cols = _ordered_columns(target, batch)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"b_{k}")
        cond = c if cond is None else cond & c
    j = t.join(b, cond, "full_outer")
    in_b = F.col("_in_b").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    out = []
    for c in cols:
        tc = F.col(f"t_{c}") if c in target.columns else F.lit(None)
        bc = F.col(f"b_{c}") if c in batch.columns else F.lit(None)
        if c in preserve and c in target.columns:
            expr = F.when(in_b & in_t, tc).when(in_b, bc).otherwise(tc)
        else:
            expr = F.when(in_b, bc).otherwise(tc)
        dtype = (target.schema[c] if c in target.columns else batch.schema[c]).dataType
        out.append(expr.cast(dtype).alias(c))
    return j.select(*out)


def date_range(batch: DataFrame, date_col: str):
    """(least, greatest) of a date column in the batch, one collected row."""
    row = batch.agg(F.min(date_col), F.max(date_col)).first()
    return row[0], row[1]


def in_range(col: Column, lo, hi) -> Column:
    return (col >= F.lit(lo)) & (col <= F.lit(hi))


def dates_of(df: DataFrame, date_col: str) -> set:
    """The dates on which ``df`` has rows: one value per calendar day, and None for undated rows."""
    return {r[0] for r in df.select(date_col).distinct().collect()}


def on_dates(date_col: str, dates: set) -> Column:
    """Rows dated on one of ``dates``, which may hold None for undated rows."""
    known = [d for d in dates if d is not None]
    return F.coalesce(F.col(date_col).isin(known), F.lit(None in dates))


def upsert_in_range(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    date_col: str,
    preserve: tuple[str, ...] = ("inserted_timestamp",),
    bounds: tuple | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge matching only target rows whose ``date_col`` lies in the batch's range.

    Returns ``(merged_partitions, whole_table)``: the rows of the date range
    after the merge (to overwrite just those partitions) and the full result.
    All old rows with a batch key make way for all batch rows with it, however many
    there are on either side; the ``preserve`` columns keep their least old value.
    A key present in the target only outside the range is inserted again.
    """
    lo, hi = bounds if bounds is not None else date_range(batch, date_col)
    if lo is None:
        return batch.limit(0), target
    inside = target.filter(in_range(F.col(date_col), lo, hi))
    outside = target.filter(~in_range(F.col(date_col), lo, hi) | F.col(date_col).isNull())
    kept = [c for c in preserve if c in target.columns and c in batch.columns]
    old = inside.groupBy(*keys).agg(F.lit(True).alias("_known"), *(F.min(c).alias(f"_old_{c}") for c in kept))
    new = batch.join(old, keys, "left").select(
        *(F.when(F.col("_known"), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) if c in kept else F.col(c) for c in batch.columns)
    )
    merged = inside.join(batch.select(*keys).distinct(), keys, "left_anti").select(*target.columns).unionByName(new, allowMissingColumns=True)
    return merged, outside.unionByName(merged, allowMissingColumns=True)


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    bound_col: str | None = None,
) -> DataFrame:
    """Delete target rows holding a batch key, then insert the whole batch.

    With ``bound_col`` only target rows whose value rounded to hundred-thousands
    is at least the batch's minimum so rounded are deleted; a NULL minimum
    removes the bound.
    """
    bkeys = batch.select(*keys).distinct().withColumn("_hit", F.lit(True))
    j = target.join(bkeys, keys, "left")
    hit = F.col("_hit").isNotNull()
    if bound_col is not None:
        lo = batch.agg(F.min(bound_col)).first()[0]
        if lo is not None:
            hit = hit & (F.round(F.col(bound_col), -5) >= F.round(F.lit(lo), -5))
    kept = j.filter(~hit).select(*target.columns)
    return kept.unionByName(batch, allowMissingColumns=True)


def apply_tombstones(target: DataFrame, source: DataFrame, key: str, flag: str) -> DataFrame:
    """Remove every target row whose key is flagged deleted on any source row."""
    dead = source.filter(F.col(flag)).select(key).distinct()
    return target.join(dead, key, "left_anti")


def append_new_columns(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert where the batch may carry new columns: they are added (NULL in old rows), none dropped.

    Like any upsert it refuses a batch that repeats a key.
    """
    assert_unique_keys(batch, keys)
    return upsert(target, batch, keys)


#: Called before a write with a table's old rows (None: no table yet) and the new ones. If only some
#: groups are replaced, the new rows are theirs, and the groups and their columns follow.
Observer = Callable[..., None]


def count_new(
    old: DataFrame | None, new: DataFrame, columns: list[str], groups: DataFrame | None = None, group: list[str] | None = None
) -> int:
    """Rows of ``new`` that ``old`` doesn't hold, compared on ``columns``; of a repeated row only the surplus counts.

    With ``groups``, only old rows of these groups (named by the columns ``group``) are compared.
    """
    if old is None:
        return new.count()

    def prints(df: DataFrame, *keep: str) -> DataFrame:
        values = [*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns)]
        return df.select(*keep, F.xxhash64(*values).alias("_a"), F.hash(*values).alias("_b"))

    # Hashes are taken before groups are looked up, so that the lookup moves no whole rows.
    before = prints(old) if groups is None else join_groups(prints(old, *group), groups, group, "left_semi").select("_a", "_b")
    added = prints(new).withColumn("n", F.lit(1)).union(before.withColumn("n", F.lit(-1)))
    surplus = added.groupBy("_a", "_b").agg(F.sum("n").alias("n")).where("n > 0")
    return surplus.agg(F.sum("n")).first()[0] or 0


# -------------------------------------------------------------------- writes

COMPRESSION = "zstd"


def read_if_exists(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    ``merge_schema`` reconciles files written before a schema change (it reads
    every file footer, so it is off unless a table has evolved).
    """
    try:
        reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def write_table(
    df: DataFrame,
    path: str,
    partition_col: str | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    shuffle: bool = True,
    bloom_columns: tuple[str, ...] = (),
) -> None:
    """Write a table laid out by a date column and sorted within files.

    The ``rebalance`` hint shuffles rows by date, and adaptive execution then
    splits a busy day over several tasks and merges small ones, so files come
    out near the advisory size without a sampling pass. Sorted files give
    tight min/max statistics for key lookups and watermark scans. Pass
    ``shuffle=False`` when the input already comes from a table laid out by
    the same date (a narrow projection of it): each task then writes the
    dates it read, with no exchange.

    Files are compressed with zstd: most of a ledger table are ids and parties in
    hexadecimal digits, which Parquet's default codec can't pack any closer.
    """
    order = ([partition_col] if partition_col else []) + list(sort_by or [])
    out = df
    if shuffle and order:
        out = df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")
    if order:
        out = out.sortWithinPartitions(*order)
    # Explicit per write: a whole-table rewrite must not keep stale partitions.
    w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static").option("compression", COMPRESSION)
    # Bloom filters serve point lookups on high-cardinality keys (ids, addresses).
    for c in bloom_columns:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str | None = None,
    sort_by: list[str] | None = None,
    shuffle: bool = True,
    observe: Observer | None = None,
) -> DataFrame:
    """Write ``df`` over ``path``, which ``df`` may itself read; returns the new table.

    The result is first stored in the session's shared work folder, which cuts its
    lineage to the old files before they are overwritten (and survives the loss of
    an executor).
    """
    with scratch_path(spark, "staged") as staging:
        df.write.option("compression", COMPRESSION).parquet(staging)
        staged = spark.read.schema(df.schema).parquet(staging)
        if observe is not None:
            observe(read_if_exists(spark, path), staged)
        write_table(staged, path, partition_col, sort_by, shuffle=True)
    return spark.read.schema(df.schema).parquet(path)


def replace_dates(
    spark: SparkSession,
    target: DataFrame,
    merged: DataFrame,
    dates: set,
    path: str,
    date_col: str,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Write ``merged``, which may read the table at ``path``, in place of the given dates there; returns the new table.

    Other dates keep their files. Overwriting partitions can't clear a date that
    has no rows left, so then the whole table is written anew.
    """
    held = dates_of(merged, date_col)
    if dates - held:
        rest = target.filter(~on_dates(date_col, dates | held))
        return replace_table(spark, rest.unionByName(merged, allowMissingColumns=True), path, date_col, sort_by)
    write_table(merged, path, date_col, sort_by, dynamic=True)
    return spark.read.schema(merged.schema).parquet(path)


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    preserve: tuple[str, ...] = ("inserted_timestamp",),
    partition_col: str | None = None,
    sort_by: list[str] | None = None,
    check_keys: bool = True,
    shuffle: bool = True,
    target: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``path`` (created by the first call)."""
    target = target if target is not None else read_if_exists(spark, path)
    if target is None:
        write_table(batch, path, partition_col, sort_by, shuffle=shuffle)
        return spark.read.schema(batch.schema).parquet(path)
    if not batch.limit(1).count():
        return target
    if check_keys:
        assert_unique_keys(batch, keys)
    return replace_table(spark, upsert(target, batch, keys, preserve), path, partition_col, sort_by, shuffle=shuffle)


def join_groups(df: DataFrame, groups: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows of ``df`` that belong to one of the groups (``left_semi``) or to none (``left_anti``); NULL equals NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return df.join(groups.select(*[F.col(c).alias(f"_group_{c}") for c in columns]), cond, how)


def replace_groups(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    changed: DataFrame,
    group: list[str],
    keys: list[str],
    partition_col: str,
    sort_by: list[str] | None = None,
    target: DataFrame | None = None,
    within: set | None = None,
    keep_first: bool = True,
    observe: Observer | None = None,
) -> DataFrame:
    """Replace all rows of the ``changed`` groups by the batch, whatever dates they lie on.

    ``changed`` holds each group's ``group`` columns once; a group without rows in
    the batch disappears. Rows found again by ``keys`` keep the
    ``inserted_timestamp`` they were first stored with, unless ``keep_first`` is off.
    Old rows are found by reading the key and date columns alone, on the dates
    ``within`` if the caller knows them, and only dates that lose or gain rows are
    written anew.
    """
    target = target if target is not None else read_if_exists(spark, path)
    if target is None:
        if observe is not None:
            observe(None, batch)
        write_table(batch, path, partition_col, sort_by)
        return spark.read.schema(batch.schema).parquet(path)
    near = target if within is None else target.filter(on_dates(partition_col, within))
    old = join_groups(near, changed, group, "left_semi")
    dates = dates_of(old.select(partition_col).union(batch.select(partition_col)), partition_col)
    if not dates:
        return target
    if observe is not None:
        observe(near, batch, changed, group)
    new = batch
    if keep_first:
        first = old.filter(on_dates(partition_col, dates)).groupBy(*keys).agg(F.min("inserted_timestamp").alias("_first"))
        new = batch.join(first, keys, "left").withColumn("inserted_timestamp", F.coalesce("_first", "inserted_timestamp"))
    kept = join_groups(target.filter(on_dates(partition_col, dates)), changed, group, "left_anti")
    merged = kept.unionByName(new.select(*batch.columns), allowMissingColumns=True)
    return replace_dates(spark, target, merged, dates, path, partition_col, sort_by)


def merge_into_range(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    partition_col: str,
    preserve: tuple[str, ...] = ("inserted_timestamp",),
    sort_by: list[str] | None = None,
    shuffle: bool = True,
    target: DataFrame | None = None,
) -> DataFrame:
    """Date-bounded upsert that rewrites only the partitions in the batch's date range.

    Undated target rows stay as they are; undated batch rows are added to them. A key
    may be repeated on either side (see :func:`upsert_in_range`), so a merge can be
    run again without changing anything.
    """
    target = target if target is not None else read_if_exists(spark, path)
    if target is None:
        write_table(batch, path, partition_col, sort_by, shuffle=shuffle)
        return spark.read.schema(batch.schema).parquet(path)
    lo, hi = date_range(batch, partition_col)
    if lo is None:
        return target
    merged, _ = upsert_in_range(target, batch, keys, partition_col, preserve, bounds=(lo, hi))
    undated = F.col(partition_col).isNull()
    merged = merged.unionByName(target.filter(undated), allowMissingColumns=True)
    dates = dates_of(target.filter(in_range(F.col(partition_col), lo, hi) | undated), partition_col)
    return replace_dates(spark, target, merged, dates, path, partition_col, sort_by)
