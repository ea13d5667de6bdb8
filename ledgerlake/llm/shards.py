"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: the key's own
random numbers say at which shard counts it moves on. With one more shard, only the
rows that the new shard takes change their place. No table of ranges is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.numbering import number_rows

#: Jumps that are followed. n shards take about ln(n) jumps; more than 128 have a chance below 1e-40 for any 32-bit n.
JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to shards - 1, of a key of any type.

    From shard b a key jumps to the next count of shards at which it would move,
    (b + 1) / r for a random r in (0, 1], until that lies beyond `shards`.
    """

    def jump(at: Column, step: Column) -> Column:
        random = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        there = F.floor((at["next"] + 1) / random)
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), F.least(there, F.lit(shards).cast("long")).alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(JUMPS, shards))), start, jump)["shard"].cast("int")


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard, a gapless slot within it, and its shard if there were one more.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot and
    grown_shard. A null text counts as empty; documents without an id share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
