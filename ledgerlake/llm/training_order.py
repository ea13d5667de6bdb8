"""Token sequences in training order.

All texts become one stream of tokens that is cut into sequences of equal length. A
keyed Feistel network permutes their numbers: it mixes the halves of a number with
each other, so it maps a square of numbers onto itself, and a number that lands beyond
the last sequence is mixed again until it falls inside. So each sequence gets a slot of
its own without a shuffle of all of them in one place, and the same key gives the same
order again. Slots are written in ranges, one shard each, as compressed Parquet: a
reader finds slot n in shard n // slots_per_shard by its number, not by a byte position,
and goes on from there in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.context import fresh_path
from ledgerlake.llm.tokens import word_tokenizer
from ledgerlake.llm.words import mix, slices

ROUNDS = 4


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Map numbers from 0 to total - 1 one to one onto the same range."""
    half = np.uint64(max((int(total - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % 2**64) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= total]
    return out.astype(np.int64)


def cut_sequences(documents: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Join the texts of each task, each followed by `end`, and cut them into `size` tokens.

    Returns part and number (which tell sequences apart), doc_ids (whose tokens it
    holds, in order), length, and tokens: unsigned 16-bit little-endian ids, or 32-bit
    ones if the vocabulary needs them, filled up with `end`. Only the last sequence of
    a task is shorter than `size`.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(sent.value)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        part, number = TaskContext.get().partitionId(), 0
        ids, owners, starts = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)
        names: list = []

        def cut(count: int) -> pa.RecordBatch:
            bounds = np.arange(count) * size
            lengths = np.minimum(len(ids) - bounds, size)
            low = np.searchsorted(starts, bounds, "right") - 1
            high = np.searchsorted(starts, bounds + lengths, "left")
            content = [np.pad(ids[i : i + n], (0, size - n), constant_values=end).tobytes() for i, n in zip(bounds, lengths, strict=True)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(count, part, np.int64)),
                    pa.array(np.arange(number, number + count)),
                    pa.array([names[i:j] for i, j in zip(low, high, strict=True)], pa.list_(pa.int64())),
                    pa.array(lengths.astype(np.int64)),
                    pa.array(content, pa.binary()),
                ],
                names=["part", "number", "doc_ids", "length", "tokens"],
            )

        for batch in slices(batches):
            more, first = encoder.encode(batch.column("text"), end)
            starts = np.concatenate([starts, first[:-1] + len(ids)])
            names += batch.column("doc_id").to_pylist()
            ids = np.concatenate([ids, more.astype(kind)])
            if count := len(ids) // size:
                yield cut(count)
                number += count
                ids = ids[count * size :]
                past = max(int(np.searchsorted(starts, count * size, "right")) - 1, 0) if len(ids) else len(starts)
                starts, names = np.maximum(starts[past:] - count * size, 0), names[past:]
        if len(ids):
            yield cut(1)

    schema = "part long, number long, doc_ids array<long>, length long, tokens binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def write_training_order(sequences: DataFrame, path: str, key: int, slots_per_shard: int) -> DataFrame:
    """Write sequences (part, number, ...) to `path` in the order that `key` gives, and return them from there.

    Adds slot, from 0 without gaps, and shard. The sequences are first stored as they
    come, so that a lost task can't number them anew.
    """
    spark = sequences.sparkSession
    staged = fresh_path(spark, "sequences")
    sequences.write.option("compression", "zstd").parquet(staged)
    stored = spark.read.schema(sequences.schema).parquet(staged)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("part").count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    offsets = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # one small row for each task that cut sequences, so the sequences needn't move for it
    numbered = stored.join(F.broadcast(offsets), "part").withColumn("slot", F.col("_before") + F.col("number")).drop("part", "number", "_before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("slot")
            yield batch.set_column(at, "slot", pa.array(permute(np.asarray(batch.column(at)), total, key)))

    placed = numbered.mapInArrow(run, numbered.schema).withColumn("shard", F.floor(F.col("slot") / slots_per_shard))
    shards = max(-(-total // slots_per_shard), 1)
    ordered = placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    ordered.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def read_from(spark: SparkSession, path: str, slot: int, slots_per_shard: int) -> DataFrame:
    """The sequences from `slot` on, in order; earlier shards aren't opened."""
    return spark.read.parquet(path).where((F.col("shard") >= slot // slots_per_shard) & (F.col("slot") >= slot)).orderBy("slot")
