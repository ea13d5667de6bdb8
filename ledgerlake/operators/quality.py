"""Data-quality checks. Each returns a DataFrame of violations; empty means pass."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timefmt import ts_lit


def _where(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def check_not_null(df: DataFrame, col: str, report: list[str] | None = None, where=None) -> DataFrame:
    """Rows whose ``col`` is NULL (repeated rows give repeated violations)."""
    rows = _where(df, where).filter(F.col(col).isNull())
    return rows.select(*(report or [col]))


def check_unique(df: DataFrame, col: str, where=None) -> DataFrame:
    """Non-NULL values held by more than one row, with ``n_records``."""
    rows = _where(df, where).filter(F.col(col).isNotNull())
    return rows.groupBy(col).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def check_unique_combination(df: DataFrame, cols: list[str], where=None) -> DataFrame:
    """Column combinations held by more than one row (NULLs compare equal), with ``n_records``."""
    return (
        _where(df, where).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list, where=None) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, counted; comparison is exact."""
    rows = _where(df, where).filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def check_accepted_range(df: DataFrame, col: str, lo=None, hi=None, report: list[str] | None = None, where=None) -> DataFrame:
    """Rows whose value lies outside inclusive bounds; NULL values pass."""
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (F.col(col) < F.lit(lo))
    if hi is not None:
        bad = bad | (F.col(col) > F.lit(hi))
    return _where(df, where).filter(bad).select(*(report or [col]))


def check_recency(df: DataFrame, col: str, hours: int, as_of: dt.datetime) -> DataFrame:
    """One row when the newest value is older than ``as_of`` less ``hours``, or the table is empty."""
    agg = df.agg(F.max(col).alias("newest"))
    stale = F.col("newest").isNull() | (F.col("newest") < ts_lit(as_of - dt.timedelta(hours=hours)))
    return agg.filter(stale).select("newest", F.lit(hours).cast("int").alias("limit_hours"))


# ------------------------------------------------------- ordered predecessors

# Values are grouped into buckets of this width so that the ordering window
# runs per bucket in parallel; only the ends of the buckets meet in a single task.
SEQUENCE_BUCKET_WIDTH = 1 << 16


def predecessor_pairs(
    df: DataFrame,
    col: str,
    partition_by: list[str] | None = None,
    bucket_width: int = SEQUENCE_BUCKET_WIDTH,
) -> DataFrame:
    """Every row paired with the previous row's value when sorted by ``col`` (per partition).

    Returns ``partition_by..., prev, value``; the first row of each partition
    has ``prev`` NULL. Rows are first counted per value (a map-side
    aggregation), so a value repeated many times never lands in one task: a
    value seen ``n`` times yields one pair with the previous distinct value and
    ``n - 1`` pairs with itself. The sort over distinct values runs per value
    bucket; a second one over the buckets' first and last values links them.
    Nothing is joined, so ``df`` is computed once, however costly it is.
    """
    parts = list(partition_by or [])
    counted = df.filter(F.col(col).isNotNull()).groupBy(*parts, col).agg(F.count(F.lit(1)).alias("_n"))
    bucketed = counted.withColumn("_bucket", F.floor(F.col(col) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*parts, "_bucket").orderBy(col)
    ranked = bucketed.withColumns({"_prev": F.lag(col).over(in_bucket), "_next": F.lead(col).over(in_bucket)})
    # The ends of all buckets share the NULL group, where a first value follows the last one of the bucket before.
    inner = F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), F.col("_bucket"))
    linked = ranked.withColumn("_inner", inner).withColumn("_before", F.lag(col).over(Window.partitionBy(*parts, "_inner").orderBy(col)))
    copies = linked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    prev = F.when(F.col("_copy") > 1, F.col(col)).otherwise(F.coalesce("_prev", "_before"))
    return copies.select(*parts, prev.alias("prev"), F.col(col).alias("value"))


def check_sequential(
    df: DataFrame,
    col: str,
    step: int = 1,
    where=None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Rows whose value is not the previous row's plus ``step``, with ``previous_<col>``."""
    pairs = predecessor_pairs(_where(df, where), col, partition_by)
    bad = pairs.filter(F.col("prev").isNotNull() & (F.col("value") != F.col("prev") + F.lit(step)))
    return bad.select(*(partition_by or []), F.col("value").alias(col), F.col("prev").alias(f"previous_{col}"))


def sequence_gaps(
    df: DataFrame,
    col: str,
    partition_by: list[str] | None = None,
    time_col: str | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Gaps in an integer sequence: previous value, value and ``gap = value - prev - 1``, largest first.

    With ``time_col`` only rows dated up to the day before ``as_of`` count.
    A repeated value gives gap -1.
    """
    if time_col is not None and as_of is not None:
        df = df.filter(F.to_date(F.col(time_col)) <= F.date_sub(F.lit(as_of.date()), 1))
    pairs = predecessor_pairs(df, col, partition_by)
    gaps = pairs.filter(F.col("prev").isNotNull() & (F.col("value") - F.col("prev") != 1))
    return gaps.select(
        *(partition_by or []),
        F.col("prev").alias(f"prev_{col}"),
        F.col("value").alias(col),
        (F.col("value") - F.col("prev") - 1).alias("gap"),
    ).orderBy(F.col("gap").desc())


def compare_subset(actual: DataFrame, expected: DataFrame, cols: list[str], condition=None) -> DataFrame:
    """Two-way set difference over ``cols``; the condition filters only ``actual``."""
    a = _where(actual, condition).select(*cols)
    e = expected.select(*cols)
    return a.subtract(e).withColumn("diff_type", F.lit("in_actual_not_in_expected")).unionByName(
        e.subtract(a).withColumn("diff_type", F.lit("in_expected_not_in_actual"))
    )


# -------------------------------------------------------------- the report

@dataclass(frozen=True)
class Check:
    """One declared check on a table column."""

    kind: str
    column: str | tuple[str, ...]
    args: dict = field(default_factory=dict)
    where: str | None = None


def run_check(df: DataFrame, check: Check, as_of: dt.datetime) -> DataFrame:
    c, a = check.column, check.args
    if check.kind == "not_null":
        return check_not_null(df, c, where=check.where)
    if check.kind == "unique":
        return check_unique(df, c, where=check.where)
    if check.kind == "unique_combination":
        return check_unique_combination(df, list(c), where=check.where)
    if check.kind == "accepted_values":
        return check_accepted_values(df, c, a["values"], where=check.where)
    if check.kind == "accepted_range":
        return check_accepted_range(df, c, a.get("lo"), a.get("hi"), where=check.where)
    if check.kind == "recency":
        return check_recency(df, c, a["hours"], as_of)
    if check.kind == "sequential":
        grace = dt.timedelta(hours=a.get("grace_hours", 4))
        recent = F.col(a.get("time_col", "effective_at")) < ts_lit(as_of - grace)
        return check_sequential(df, c, a.get("step", 1), where=recent)
    raise ValueError(f"unknown check kind {check.kind!r}")


# Rows a report looks at unless a check brings its own filter.
DEFAULT_WINDOW_HOURS = 36


def _row_violation(check: Check) -> Column | None:
    """The per-row violation predicate of a row-level check, or None for grouped checks."""
    c, a = check.column, check.args
    if check.kind == "not_null":
        return F.col(c).isNull()
    if check.kind == "accepted_values":
        return F.col(c).isNotNull() & ~F.col(c).isin(list(a["values"]))
    if check.kind == "accepted_range":
        bad = F.lit(False)
        if a.get("lo") is not None:
            bad = bad | (F.col(c) < F.lit(a["lo"]))
        if a.get("hi") is not None:
            bad = bad | (F.col(c) > F.lit(a["hi"]))
        return bad
    return None


def quality_report(
    tables: dict[str, tuple[DataFrame, list[Check]]],
    as_of: dt.datetime,
    window_hours: int = DEFAULT_WINDOW_HOURS,
    time_col: str = "modified_timestamp",
) -> DataFrame:
    """Apply every declared check to each table's recent rows; one row per check with its failure count.

    Recent rows have ``date(time_col) > as_of - window_hours``; a check with its
    own ``where``, and table-level checks (recency, sequence), see the whole
    table. All row-level checks and the freshness check of a table run as one
    conditional aggregation (one scan); key and sequence checks group
    separately. Returns ``table, check, column, failures, passed``.
    """
    cutoff = F.lit((as_of - dt.timedelta(hours=window_hours)).date())
    parts = []
    for name, (df, checks) in tables.items():
        recent = (F.to_date(F.col(time_col)) > cutoff) if time_col in df.columns else F.lit(True)
        aggs, labels = [], []
        for i, chk in enumerate(checks):
            col_name = chk.column if isinstance(chk.column, str) else ",".join(chk.column)
            bad = _row_violation(chk)
            if bad is not None:
                scope = F.expr(chk.where) if isinstance(chk.where, str) else (chk.where if chk.where is not None else recent)
                aggs.append(F.count(F.when(scope & bad, F.lit(1))).alias(f"c{i}"))
                labels.append((i, chk.kind, col_name))
            elif chk.kind == "recency":
                limit = ts_lit(as_of - dt.timedelta(hours=chk.args["hours"]))
                newest = F.max(F.col(chk.column))
                aggs.append(F.when(newest.isNull() | (newest < limit), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(f"c{i}"))
                labels.append((i, chk.kind, col_name))
            else:
                scope_df = df if (chk.where is not None or chk.kind == "sequential") else df.filter(recent)
                parts.append(
                    run_check(scope_df, chk, as_of).agg(F.count(F.lit(1)).alias("failures")).select(
                        F.lit(name).alias("table"), F.lit(chk.kind).alias("check"), F.lit(col_name).alias("column"),
                        "failures",
                    )
                )
        if aggs:
            one = df.agg(*aggs)
            stacked = F.explode(F.array(*[
                F.struct(F.lit(kind).alias("check"), F.lit(col).alias("column"), F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, kind, col in labels
            ])).alias("r")
            parts.append(one.select(stacked).select(
                F.lit(name).alias("table"), F.col("r.check").alias("check"), F.col("r.column").alias("column"),
                F.col("r.failures").alias("failures"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
