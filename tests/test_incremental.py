"""Merges, watermarks and layout on small made-up tables, checked against plain Python."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from ledgerlake.context import fresh_path, local_path, work_dir
from ledgerlake.operators import incremental as inc

T1 = dt.datetime(2025, 11, 1)
T2 = dt.datetime(2025, 12, 2)
SCHEMA = "k bigint, d date, v string, inserted_timestamp timestamp_ntz, modified_timestamp timestamp_ntz"


def _key(row):
    return tuple((x is None, x) for x in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_upsert_preserves_first_insert_and_keeps_untouched(spark):
    day = dt.date(2025, 10, 1)
    target = spark.createDataFrame([(1, day, "a", T1, T1), (2, day, "b", T1, T1), (None, day, "n", T1, T1)], SCHEMA)
    batch = spark.createDataFrame([(2, day, "B", T2, T2), (3, day, "c", T2, T2), (None, day, "m", T2, T2)], SCHEMA)
    got = rows(inc.upsert(target, batch, ["k"]))
    expected = [(1, day, "a", T1, T1), (2, day, "B", T1, T2), (3, day, "c", T2, T2),
                (None, day, "n", T1, T1), (None, day, "m", T2, T2)]
    assert got == sorted(expected, key=_key)


def test_merge_into_rejects_duplicate_batch_keys_and_is_idempotent(spark):
    day = dt.date(2025, 10, 1)
    path = fresh_path(spark, "t")
    inc.merge_into(spark, path, spark.createDataFrame([(1, day, "a", T1, T1)], SCHEMA), ["k"])
    dup = spark.createDataFrame([(1, day, "x", T2, T2), (1, day, "y", T2, T2)], SCHEMA)
    with pytest.raises(inc.DuplicateKeyError):
        inc.merge_into(spark, path, dup, ["k"])
    assert rows(spark.read.parquet(path)) == [(1, day, "a", T1, T1)]
    batch = spark.createDataFrame([(1, day, "b", T2, T2), (2, day, "c", T2, T2)], SCHEMA)
    once = rows(inc.merge_into(spark, path, batch, ["k"]))
    twice = rows(inc.merge_into(spark, path, batch, ["k"]))
    assert once == twice == [(1, day, "b", T1, T2), (2, day, "c", T2, T2)]


def test_upsert_in_range_inserts_again_outside_range(spark):
    d1, d2, d3 = dt.date(2025, 10, 1), dt.date(2025, 10, 2), dt.date(2025, 10, 3)
    path = fresh_path(spark, "ranged")
    target = spark.createDataFrame([(1, d1, "old-out", T1, T1), (2, d2, "old-in", T1, T1), (4, d3, "keep", T1, T1)], SCHEMA)
    inc.write_table(target, path, "d")
    batch = spark.createDataFrame([(1, d2, "moved", T2, T2), (2, d2, "new", T2, T2), (3, d3, "ins", T2, T2)], SCHEMA)
    inc.merge_into_range(spark, path, batch, ["k"], "d")
    got = rows(spark.read.parquet(path).select("k", "d", "v", "inserted_timestamp", "modified_timestamp"))
    assert got == [(1, d1, "old-out", T1, T1), (1, d2, "moved", T2, T2), (2, d2, "new", T1, T2),
                   (3, d3, "ins", T2, T2), (4, d3, "keep", T1, T1)]


def test_delete_insert_with_and_without_bound(spark):
    s = "k bigint, c bigint, v string"
    target = spark.createDataFrame([(1, 50_000, "a"), (2, 350_000, "b"), (3, 10, "c")], s)
    batch = spark.createDataFrame([(1, 300_000, "A"), (2, 400_000, "B")], s)
    assert rows(inc.delete_insert(target, batch, ["k"])) == [(1, 300_000, "A"), (2, 400_000, "B"), (3, 10, "c")]
    bounded = rows(inc.delete_insert(target, batch, ["k"], bound_col="c"))
    assert bounded == [(1, 50_000, "a"), (1, 300_000, "A"), (2, 400_000, "B"), (3, 10, "c")]


def test_append_new_columns_keeps_all(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, old string")
    batch = spark.createDataFrame([(2, "x", "B"), (3, "y", "C")], "k bigint, new string, old string")
    got = inc.append_new_columns(target, batch, ["k"])
    assert got.columns == ["k", "old", "new"]
    assert rows(got) == [(1, "a", None), (2, "B", "x"), (3, "C", "y")]


def test_changed_since_variants(spark):
    src = spark.createDataFrame([(1, T1 - dt.timedelta(minutes=6)), (2, T1 - dt.timedelta(minutes=5)), (3, T1)], "k bigint, m timestamp_ntz")
    assert [r.k for r in inc.changed_since(src, T1, "m", dt.timedelta(minutes=5)).collect()] == [2, 3]
    assert [r.k for r in inc.changed_since(src, T1, "m", strict=True).collect()] == []
    assert inc.changed_since(src, None, "m").count() == 3
    assert inc.watermark(src.limit(0), "m") is None


def test_replaced_groups_leave_no_old_rows_and_other_days_keep_their_files(spark, tmp_path):
    days = [dt.date(2025, 10, d) for d in range(1, 6)]
    path = str(tmp_path / "groups")
    target = spark.createDataFrame(
        [(1, days[0], "a", T1, T1), (1, days[0], "b", T1, T1), (2, days[0], "c", T1, T1), (3, days[2], "d", T1, T1),
         (4, days[4], "e", T1, T1), (None, None, "f", T1, T1), (5, None, "g", T1, T1)], SCHEMA)
    inc.write_table(target, path, "d")
    untouched = sorted((tmp_path / "groups" / "d=2025-10-03").iterdir())
    # Key 1 is replaced, 4 moves from the only row of its day, 5 disappears, and the row without a key is replaced.
    changed = spark.createDataFrame([(1,), (4,), (5,), (None,)], "k bigint")
    batch = spark.createDataFrame([(1, days[0], "a", T2, T2), (4, days[1], "E", T2, T2), (None, None, "F", T2, T2)], SCHEMA)
    inc.replace_groups(spark, path, batch.where("k = 1 or k is null"), changed.where("k in (1, 5) or k is null"), ["k"], ["k", "v"], "d")
    assert sorted((tmp_path / "groups" / "d=2025-10-03").iterdir()) == untouched
    inc.replace_groups(spark, path, batch.where("k = 4"), changed.where("k = 4"), ["k"], ["k", "v"], "d")
    got = rows(spark.read.schema(SCHEMA).parquet(path).select(*target.columns))
    assert got == rows(spark.createDataFrame(
        [(1, days[0], "a", T1, T2), (2, days[0], "c", T1, T1), (3, days[2], "d", T1, T1), (4, days[1], "E", T2, T2),
         (None, None, "F", T2, T2)], SCHEMA))


def test_stored_tables_pack_hexadecimal_ids(spark, tmp_path):
    ids = spark.range(50_000).selectExpr("sha2(string(id), 256) AS id")
    inc.write_table(ids, str(tmp_path / "ids"))
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 0.65 * 64 * 50_000


def test_merges_leave_no_copies_in_the_work_folder(spark, tmp_path):
    def files():
        return {f for f in Path(local_path(work_dir(spark))).rglob("*") if f.is_file()}

    path, days = str(tmp_path / "merged"), [dt.date(2025, 10, d) for d in (1, 2)]
    inc.write_table(spark.createDataFrame([(1, days[0], "a", T1, T1), (2, days[0], "b", T1, T1), (3, days[1], "c", T1, T1)], SCHEMA), path, "d")
    before, counted = files(), []
    batch = spark.createDataFrame([(1, days[0], "a", T2, T2), (1, days[0], "a", T2, T2), (3, days[0], "c", T2, T2)], SCHEMA)
    for keys, new in (([1], 1), ([3], 1)):  # the second merge leaves a day without rows
        some = batch.where(batch.k.isin(keys))
        inc.replace_groups(spark, path, some, some.select("k").distinct(), ["k"], ["k", "v"], "d",
                           observe=lambda old, rows, *groups: counted.append(inc.count_new(old, rows, ["k", "d", "v"], *groups)))
        assert counted.pop() == new
    assert files() <= before
    assert rows(spark.read.schema(SCHEMA).parquet(path).select("k", "d", "v")) == [(1, days[0], "a"), (1, days[0], "a"), (2, days[0], "b"), (3, days[0], "c")]


def test_empty_batch_leaves_table_untouched(spark):
    day = dt.date(2025, 10, 1)
    path = fresh_path(spark, "empty-batch")
    target = spark.createDataFrame([(1, day, "a", T1, T1)], SCHEMA)
    inc.write_table(target, path, "d")
    empty = target.limit(0)
    inc.merge_into_range(spark, path, empty, ["k"], "d")
    inc.replace_groups(spark, path, empty, empty.select("k"), ["k"], ["k"], "d")
    assert rows(spark.read.parquet(path).select("k", "d", "v", "inserted_timestamp", "modified_timestamp")) == [(1, day, "a", T1, T1)]
    flat = fresh_path(spark, "empty-batch-flat")
    inc.merge_into(spark, flat, target, ["k"])
    assert rows(inc.merge_into(spark, flat, empty, ["k"])) == [(1, day, "a", T1, T1)]


def test_range_merge_clears_a_day_and_takes_repeated_keys(spark, tmp_path):
    from ledgerlake.operators.incremental import merge_into_range

    def rows(*values):
        return spark.createDataFrame([(k, dt.date(2025, 10, d)) for k, d in values], "id long, day date")

    path = str(tmp_path / "table")
    merge_into_range(spark, path, rows((1, 2), (2, 3), (3, 4)), ["id"], "day")
    merge_into_range(spark, path, rows((1, 3), (5, 1)), ["id"], "day")
    got = sorted((r.id, r.day.day) for r in spark.read.parquet(path).collect())
    assert got == [(1, 3), (2, 3), (3, 4), (5, 1)]
    for _ in range(2):  # a merge that is run again changes nothing
        merge_into_range(spark, path, rows((2, 3), (2, 3), (7, 4)), ["id"], "day")
        got = sorted((r.id, r.day.day) for r in spark.read.parquet(path).collect())
        assert got == [(1, 3), (2, 3), (2, 3), (3, 4), (5, 1), (7, 4)]


def test_new_columns_refuse_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, old string")
    with pytest.raises(inc.DuplicateKeyError):
        inc.append_new_columns(target, spark.createDataFrame([(1, 2), (1, 3)], "k bigint, new int"), ["k"])
