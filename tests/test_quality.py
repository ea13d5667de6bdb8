"""Quality checks on small made-up tables, against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlake.operators import quality as q

AS_OF = dt.datetime(2025, 12, 1)


def brute_pairs(values):
    s = sorted(values)
    return sorted((s[i - 1], s[i]) for i in range(1, len(s)))


def test_predecessors_across_buckets_match_a_plain_sort(spark):
    rng = random.Random(7)
    values = [rng.randrange(0, 400) for _ in range(300)] + [5, 5, 5, 399, 0]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = sorted((r.prev, r.value) for r in q.predecessor_pairs(df, "n", bucket_width=16).collect() if r.prev is not None)
    assert got == brute_pairs(values)


def test_predecessors_per_partition(spark):
    rows = [("a", 1), ("a", 3), ("b", 10), ("b", 10), ("b", 11)]
    got = sorted(tuple(r) for r in q.predecessor_pairs(spark.createDataFrame(rows, "p string, n bigint"), "n", ["p"], 4).collect()
                 if r.prev is not None)
    assert got == [("a", 1, 3), ("b", 10, 10), ("b", 10, 11)]


def _counting(rows, read):
    """The rows, adding to ``read`` how many of them were computed."""

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(counted, rows.schema)


def test_gaps_compute_their_table_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = _counting(spark.range(0, 300_000, 3).selectExpr("id AS round_number"), read)
    assert q.sequence_gaps(rows, "round_number").count() == 99_999
    assert read.value == 100_000


def test_sequential_check_computes_its_table_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = _counting(spark.range(200_000).where("id % 1000 <> 7").selectExpr("id AS round_number"), read)
    assert q.check_sequential(rows, "round_number").count() == 200
    assert read.value == 199_800


def test_sequential_and_gaps(spark):
    t = dt.datetime(2025, 11, 1)
    rows = [(1, t), (2, t), (4, t), (4, t), (5, t), (9, AS_OF - dt.timedelta(hours=1)), (None, t)]
    df = spark.createDataFrame(rows, "round_number bigint, effective_at timestamp_ntz")
    recent = df["effective_at"] < AS_OF - dt.timedelta(hours=4)
    seq = sorted(tuple(r) for r in q.check_sequential(df, "round_number", where=recent).collect())
    assert seq == [(4, 2), (4, 4)]
    gaps = [tuple(r) for r in q.sequence_gaps(df, "round_number", time_col="effective_at", as_of=AS_OF).collect()]
    assert gaps == [(5, 9, 3), (2, 4, 1), (4, 4, -1)]


def test_value_checks(spark):
    df = spark.createDataFrame([(1, "deposit", -1.0), (1, "Deposit", 0.0), (None, None, None), (2, "x", 5.0)],
                               "k bigint, d string, a double")
    assert q.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in q.check_unique(df, "k").collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in q.check_accepted_values(df, "d", ["deposit"]).collect()) == [("Deposit", 1), ("x", 1)]
    assert [r.a for r in q.check_accepted_range(df, "a", lo=0).collect()] == [-1.0]
    assert q.check_unique_combination(df, ["k", "d"]).count() == 0


def test_recency_fails_stale_and_empty_tables(spark):
    s = "t timestamp_ntz"
    fresh = spark.createDataFrame([(AS_OF - dt.timedelta(hours=1),)], s)
    stale = spark.createDataFrame([(AS_OF - dt.timedelta(hours=25),)], s)
    assert q.check_recency(fresh, "t", 24, AS_OF).count() == 0
    assert q.check_recency(stale, "t", 24, AS_OF).count() == 1
    empty = q.check_recency(fresh.limit(0), "t", 24, AS_OF).collect()
    assert len(empty) == 1 and empty[0].newest is None and empty[0].limit_hours == 24


def test_compare_subset_is_two_way_and_distinct(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 3)], "k bigint, n bigint")
    e = spark.createDataFrame([(1, None), (2, 4)], "k bigint, n bigint")
    got = sorted(tuple(r) for r in q.compare_subset(a, e, ["k", "n"]).collect())
    assert got == [(2, 3, "in_actual_not_in_expected"), (2, 4, "in_expected_not_in_actual")]


def test_report_counts_seeded_defects(spark):
    t = AS_OF - dt.timedelta(hours=1)
    df = spark.createDataFrame([(1, "a", t), (1, "b", t), (None, "c", t)], "k bigint, v string, modified_timestamp timestamp_ntz")
    checks = [q.Check("unique", "k"), q.Check("not_null", "k"), q.Check("accepted_values", "v", {"values": ["a", "b", "c"]})]
    got = {(r.check, r.column): r.failures for r in q.quality_report({"t": (df, checks)}, AS_OF).collect()}
    assert got == {("unique", "k"): 1, ("not_null", "k"): 1, ("accepted_values", "v"): 0}
