"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Marks the quarter of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def even_sample(labelled: DataFrame, label: str, each: int) -> DataFrame:
    """About `each` documents of every label value, or all where there are fewer.

    Documents are chosen by a hash of doc_id, so the same ones come back on every
    run. Only the number of documents per label value passes through the driver.
    """
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, each / count))).otherwise(share)
    # Two hashes of six digits each: a share can be as small as one in a million million.
    first, then = (F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1_000_000)) for name in ("sample", "digits"))
    return labelled.where(first + then / 1_000_000 < share * 1_000_000)
