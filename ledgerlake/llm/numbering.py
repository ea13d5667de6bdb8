"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is dealt into at least, and the rows for which there is one more.
PARTS = 64
ROWS_PER_PART = 100_000


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number each group's rows from 0 without gaps, in the column `name`.

    A group is dealt into parts by a hash of the `order` columns, so no task holds a
    whole group; rows are counted within their part, after those of the parts
    before. `rows` is read twice and must give the same rows each time.
    """
    parts = max(PARTS, -(-rows.count() // ROWS_PER_PART))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        dealt.join(offsets, [group, "_part"])
        .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_part", "_before")
    )
